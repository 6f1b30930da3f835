"""Binary token records: their layout, their index, and reading them back."""

import io
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from cartilha.llm import queries
from cartilha.llm.settings import BYTE_TOKENIZER
from cartilha.llm.tokens.encoding import resolve_tokenizer_path
from cartilha.llm.tokens.records import (
    CorruptRecordError,
    TokenRecords,
    serialize_record,
    masked_checksum,
    read_record,
)
from tests.builders import settings
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    pack_uint32,
    create_corpus_df,
    load_reference_tokenizer,
    needs_tokenizers,
    prose,
    read_document_texts,
)

pytestmark = needs_tokenizers


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "token records"


@pytest.fixture
def records(spark, folder):
    token_records = TokenRecords(spark, str(folder))
    documents_df = create_corpus_df(
        spark, [(7 * i % 60, prose(i, 20)) for i in range(60)]
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        token_records.write(
            documents_df, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2
        )
    return token_records


def test_records_match_reference_tokenizer_in_doc_id_order(spark, data_dir):
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    encoded = [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        for doc_id, text in read_document_texts(data_dir)
    ]
    rows = sorted(
        queries.token_records(spark, data_dir).collect(), key=lambda row: row.start
    )
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows],
        [
            (doc_id, len(token_ids), zlib.crc32(pack_uint32(token_ids)))
            for doc_id, token_ids in encoded
        ],
    )
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [row.n_tokens for row in rows]
    ).tolist()


def test_record_contains_length_and_payload_with_masked_checksums():
    assert masked_checksum(b"") == struct.pack("<I", 0xA282EAD8)
    # The CRC-32 of these digits is 0xCBF43926; rotating it right by 15 bits gives 0x724D97E8.
    assert masked_checksum(b"123456789") == struct.pack(
        "<I", (0x724D97E8 + 0xA282EAD8) % 2**32
    )
    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", 9, 1, 2, 513, 2)
    assert serialize_record(9, np.array([513, 2])) == length + masked_checksum(
        length
    ) + payload + masked_checksum(payload)


def test_large_token_ids_use_four_bytes():
    doc_id, token_ids = read_record(
        io.BytesIO(serialize_record(None, np.array([1, 65_536])))
    )
    assert (doc_id, token_ids.tolist()) == (None, [1, 65_536])


def test_detects_bit_flip_or_truncation_at_any_offset():
    record = serialize_record(1, np.array([5, 6, 7]))
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_sequential_shard_scan_matches_index(records, folder):
    scanned_rows, start = [], 0
    for shard in sorted((folder / "shards").iterdir()):
        with shard.open("rb") as file:
            while (offset := file.tell()) < shard.stat().st_size:
                doc_id, token_ids = read_record(file)
                scanned_rows.append(
                    (doc_id, int(shard.stem), offset, len(token_ids), start)
                )
                start += len(token_ids)
    assert [row[0] for row in scanned_rows] == list(range(60)) and scanned_rows[-1][
        1
    ] == 2
    assert_rows_equal(records.index(), scanned_rows)


def test_index_supports_shuffled_and_filtered_reads(records):
    ordered = records.read().collect()
    shuffled = records.read(shuffle_seed=1).collect()
    assert shuffled != ordered and sorted(shuffled) == ordered
    assert shuffled == records.read(shuffle_seed=1).collect()
    assert records.read(records.index().filter("doc_id IN (3, 58)")).collect() == [
        ordered[3],
        ordered[58],
    ]


def test_read_rejects_corrupt_shard_and_write_rejects_existing_directory(
    spark, records, folder
):
    shard = min((folder / "shards").iterdir())
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        records.read().collect()
    with pytest.raises(FileExistsError):
        records.write(
            create_corpus_df(spark, []),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            end_id=2,
        )
