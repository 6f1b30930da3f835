"""Small synthetic corpora for tests."""

import os
import random
import struct
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cartilha.llm.tokens.encoding import TOKENIZER_DIR_ENV_VAR, resolve_tokenizer_path

needs_tokenizers = pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ, reason="no folder of tokenizers"
)

# Column names that the operators use internally, plus one that looks like a nested field.
CLASHING_COLUMNS = (
    "key",
    "row",
    "length",
    "digest",
    "kept",
    "score",
    "label",
    "spans",
    "token_ids",
    "piece",
    "a.b",
)


def prose(seed: int, words: int) -> str:
    """Generate text from random pseudo-words, so that different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdlmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (1, "Plain words in a short text, and then some more."),
    (1, "Plain words in a short text, and then some more."),
    (1, "The same id on another text."),
    (2, "PLAIN words in a short text, and then some more."),
    (3, ""),
    (4, None),
    (None, "A text without an id."),
    (None, "A text without an id."),
    (None, None),
    (-5, " \t\n\x0b\x0c\r "),
    (
        6,
        "\ufeffÉcole ΟΔΟΣ İ e\u0301 \u0301 😀 語\u00a0 \u2003x\x00\x1c\x85 it's  we'LL   end  ",
    ),
    (
        7,
        "\ufefféCOLE ΟΔΟΣ İ e\u0301 \u0301 😀 語\u00a0 \u2003x\x00\x1c\x85 it's  we'LL   end  ",
    ),
    (8, "a\n\n <|endoftext|> b<|startoftext|><|ENDOFTEXT|> <| c"),
    (2**62, prose(0, 60_000)),
    (10, "ab" * 4_000 + " " + "7" * 30_000),
]


def create_corpus_table(rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from ``(doc_id, text)`` rows, adding all ``CLASHING_COLUMNS``."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return pa.table(
        columns
        | {name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS}
    )


def create_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_corpus_table(rows))


def write_tables(
    data_dir: Path, documents: Iterable[Sequence], labels: Iterable[Sequence]
) -> str:
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(create_corpus_table(documents), data_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in labels], schema),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def read_document_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Read ``(doc_id, text)`` pairs from ``data_dir``, replacing null text with an empty string."""
    return [
        (row["doc_id"], row["text"] or "")
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").to_table("documents")
    return connection


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def pack_uint32(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
