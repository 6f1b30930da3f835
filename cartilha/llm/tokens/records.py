"""Storage of token IDs as length-delimited binary records, with an index for random access.

A directory contains ``shards/<number>.records`` and the Parquet table ``index``. All integers are little-endian::

    record  = length: u64, checksum of length: u32, payload, checksum of payload: u32
    payload = doc_id: i64, doc_id is set: u8, bytes per id: u8 (2 or 4), ids

Checksums are CRC-32 values, masked (rotated and offset) to stay reliable on data that itself contains checksums.
The index stores each record's ``doc_id``, ``shard``, ``byte_offset``, ``n_tokens``, and ``start``: the total
number of tokens in all preceding records.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.errors import LakeError
from cartilha.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    iter_bounded_slices,
    lengths_to_offsets,
    prepare_workers,
)
from cartilha.llm.corpus import select_id_and_text
from cartilha.llm.tokens.encoding import DocumentEncoder, crc32_per_segment
from cartilha.operators.joins import lookup_join
from cartilha.runtime.filesystem import Folder
from cartilha.runtime.scratch import materialized

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")

# The offset that the Snappy framing format adds to its rotated checksums.
_MASK_OFFSET = 0xA282EAD8

_INDEX_SCHEMA = "doc_id long, shard int, byte_offset long, n_tokens long, start long"
_RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class CorruptRecordError(LakeError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return the four-byte masked CRC-32 that follows ``data`` in a record."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document's ID and token IDs as a binary record."""
    id_width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = (
        _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, id_width)
        + ids.astype(f"<u{id_width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(file: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the document ID and token IDs at the current file position and advance to the next record."""
    (length,) = _LENGTH.unpack(_read_and_verify(file, _LENGTH.size))
    payload = _read_and_verify(file, length)
    doc_id, has_doc_id, id_width = _PAYLOAD_HEADER.unpack_from(payload)
    return doc_id if has_doc_id else None, np.frombuffer(
        payload, f"<u{id_width}", offset=_PAYLOAD_HEADER.size
    )


class TokenRecords:
    """A directory of token records that all executors can access through PyArrow (shared disk, HDFS, S3 or GCS)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._shards_uri = quote(
            f"{self.folder.qualified_path()}/shards", safe="/:@"
        ).replace("s3a://", "s3://", 1)
        prepare_workers(spark)

    def write(self, documents_df: DataFrame, tokenizer_file: str, end_id: int) -> None:
        """Write one record per row to a new directory, sorted by ascending ``doc_id`` across shards.

        Null IDs sort last, and ties are broken by text hash. A null or empty text is encoded as just ``end_id``.
        Texts are sorted before tokenization because they are smaller than their token IDs and cheaper to sample.
        """
        if self.folder.exists():
            raise FileExistsError(f"{self.folder.path} already exists")
        encoder = DocumentEncoder(self.spark, tokenizer_file, end_id)
        uri = self._shards_uri
        # Include the source partition ID in the sort key so that heavily duplicated rows can span shards.
        sort_keys = [F.col("doc_id").asc_nulls_last(), "tie", "origin"]
        sorted_df = (
            select_id_and_text(documents_df)
            .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        with materialized(
            sorted_df.mapInArrow(
                lambda batches: _write_shard(batches, uri, encoder), _INDEX_SCHEMA
            )
        ) as entries_df:
            prior_shards = Window.orderBy("shard").rowsBetween(
                Window.unboundedPreceding, -1
            )
            shard_starts_df = (
                entries_df.groupBy("shard")
                .agg(F.sum("n_tokens").alias("total"))
                .select(
                    "shard",
                    F.coalesce(F.sum("total").over(prior_shards), F.lit(0)).alias(
                        "shard_start"
                    ),
                )
            )
            with materialized(shard_starts_df) as starts_df:
                index_df = lookup_join(entries_df, starts_df, ["shard"]).withColumn(
                    "start", F.expr("start + shard_start")
                )
                index_df.select(*entries_df.columns).write.parquet(
                    f"{self.folder.path}/index"
                )

    def index(self) -> DataFrame:
        """Read the index, with one row per record. It is written last, so its presence marks a complete write."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.folder.path}/index"
        )

    def read(
        self,
        index_df: DataFrame | None = None,
        shuffle_seed: int | None = None,
        with_ids: bool = True,
    ) -> DataFrame:
        """Read all records, or only those referenced by ``index_df``.

        Returns ``doc_id``, ``start``, ``n_tokens``, the checksum ``ids_crc32`` and, if ``with_ids``, ``token_ids``.
        Rows are in storage order, or in a random order determined only by ``shuffle_seed``. In both cases only
        index rows are shuffled. A corrupt record raises ``CorruptRecordError``.
        """
        index_df = self.index() if index_df is None else index_df
        sort_key = (
            F.col("start")
            if shuffle_seed is None
            else F.xxhash64(F.lit(shuffle_seed), "start")
        )
        # Spark would otherwise size partitions by the index rows, which are much smaller than their records.
        num_partitions = max(index_df.select("shard").distinct().count(), 1)
        uri = self._shards_uri
        schema = _RECORD_SCHEMA + (", token_ids array<int>" if with_ids else "")
        return (
            index_df.repartitionByRange(num_partitions, sort_key)
            .sortWithinPartitions(sort_key)
            .mapInArrow(lambda batches: _read_entries(batches, uri, with_ids), schema)
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    """Write one partition as a shard and yield its index rows, with ``start`` relative to the shard.

    The shard is written to a temporary file and renamed once complete. Task retries write identical bytes.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, shards_dir = FileSystem.from_uri(uri)
    fs.create_dir(shards_dir)
    shard = TaskContext.get().partitionId()
    temp_path = f"{shards_dir}/.{uuid.uuid4().hex}.draft"
    token_count = 0
    with fs.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], batches):
            for row_slice in iter_bounded_slices(batch["text"]):
                doc_ids = batch["doc_id"][row_slice]
                ids, offsets = encoder(batch["text"][row_slice])
                records = [
                    serialize_record(doc_id, ids[a:b])
                    for doc_id, (a, b) in zip(doc_ids.to_pylist(), pairwise(offsets))
                ]
                byte_offsets = file.tell() + lengths_to_offsets(
                    [len(record) for record in records]
                )
                file.write(b"".join(records))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": np.full(len(records), shard, np.int32),
                        "byte_offset": byte_offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "start": token_count + offsets[:-1],
                    }
                )
                token_count += len(ids)
    fs.move(temp_path, _shard_path(shards_dir, shard))


def _read_entries(
    batches: Iterator[pa.RecordBatch], uri: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    fs, shards_dir = FileSystem.from_uri(uri)
    for batch in batches:
        slice_ids = np.cumsum(4 * batch["n_tokens"].to_numpy()) // SLICE_BYTES
        for slice_id in np.unique(slice_ids):
            entries = batch.filter(pa.array(slice_ids == slice_id))
            locations = list(
                zip(entries["shard"].to_pylist(), entries["byte_offset"].to_pylist())
            )
            records_by_location = dict(_fetch_records(fs, shards_dir, locations))
            doc_ids, id_arrays = zip(
                *(records_by_location[location] for location in locations)
            )
            ids = np.concatenate(id_arrays).astype(np.int32)
            offsets = lengths_to_offsets([len(arr) for arr in id_arrays])
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": entries["start"],
                "n_tokens": np.diff(offsets),
                "ids_crc32": crc32_per_segment(ids, offsets),
            }
            yield pa.record_batch(
                columns | {"token_ids": to_list_array(ids, offsets)}
                if with_ids
                else columns
            )


def _fetch_records(
    fs: FileSystem, shards_dir: str, locations: list[tuple[int, int]]
) -> Iterator[tuple]:
    """Yield ``(location, record)`` pairs, opening each shard once and reading it in offset order."""
    for shard, shard_locations in groupby(sorted(locations), itemgetter(0)):
        with fs.open_input_file(_shard_path(shards_dir, shard)) as file:
            for location in shard_locations:
                file.seek(location[1])
                yield location, read_record(file)


def _shard_path(shards_dir: str, shard: int) -> str:
    return f"{shards_dir}/{shard:07d}.records"


def _read_and_verify(file: BinaryIO, size: int) -> bytes:
    position = file.tell()
    content = file.read(size + _CHECKSUM.size)
    data = content[:size]
    if content[size:] != masked_checksum(data):
        raise CorruptRecordError(
            f"the {size} bytes at offset {position} are cut short or damaged"
        )
    return data
