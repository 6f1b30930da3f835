"""Helpers for building small test inputs and inspecting job outputs."""

import hashlib
import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartilha import tables
from cartilha.operators.joins import HOT_KEY_SETTING
from cartilha.runtime.sizing import SMALL_INPUT_BYTES_KEY
from cartilha.tables import Table

ARCHIVED_TABLES = (
    *tables.SOURCES,
    tables.ARCHIVED_EVENTS,
    tables.STAGED_FILES,
    tables.LANDING_FILES,
)

# Disable the library's small-input optimizations and Spark's auto broadcast, and treat every repeated key as hot.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES_KEY: "-1",
    HOT_KEY_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Rows given as tuples, under a schema such as ``"id string, rate double"``."""
    columns = dict(column.split() for column in ddl.split(","))
    return spark.createDataFrame(
        _to_arrow_table(columns, [dict(zip(columns, row, strict=True)) for row in rows])
    )


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries using the table's schema. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table.columns, rows))


def write_archive(
    archive_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write an archive with the given rows. Tables that are not listed are created empty."""
    for table in ARCHIVED_TABLES:
        add_to_archive(archive_dir, table, rows_by_table.get(table, []))
    return str(archive_dir)


def add_to_archive(
    archive_dir: str | Path, table: Table, rows: Iterable[Mapping]
) -> None:
    """Append a Parquet file to an archived table. Streams read the files in the order they were added."""
    table_dir = Path(archive_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(table.columns, rows), table_dir / f"{file_index}.parquet"
    )
    _set_arrival_time(table_dir / f"{file_index}.parquet", file_index)


def write_files(base_dir: Path, text_by_path: Mapping[str, str]) -> str:
    """Write each text verbatim to its relative path, with increasing modification times."""
    for relative_path, text in text_by_path.items():
        file = base_dir / relative_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
        _set_arrival_time(file, len(list(base_dir.rglob("*"))))
    return str(base_dir)


def get_file_digests(base_dir: str | Path) -> dict[str, str]:
    """Return the SHA-256 digest of each data file under a directory, keyed by relative path."""
    files = Path(base_dir).rglob("part-*")
    return {
        str(file.relative_to(base_dir)): hashlib.sha256(file.read_bytes()).hexdigest()
        for file in files
    }


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def _set_arrival_time(file: Path, offset_seconds: int) -> None:
    arrival_time = time.time() - 3_600 + offset_seconds
    os.utime(file, (arrival_time, arrival_time))
