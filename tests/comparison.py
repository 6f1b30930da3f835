"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import ARCHIVED_TABLES


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the archive's tables loaded by name."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in ARCHIVED_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_table(table.name)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Converting via Arrow keeps timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    got: pa.Table, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected = connection.sql(query).to_arrow_table()
    assert _get_column_types(got) == _get_column_types(
        expected
    ), f"got {_get_column_types(got)}, expected {_get_column_types(expected)}"
    assert_rows_equal(collect_rows(got), collect_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: Sequence) -> list[str]:
    return [_to_sortable_string(value) for value in row]


def _to_sortable_string(value) -> str:
    if isinstance(value, datetime):
        return str(value.timestamp())
    if isinstance(value, int | float):
        # The offset shifts the rounding boundaries away from the round numbers in the data.
        return f"{value + 1.234e-7:.4f}"
    return repr(value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
