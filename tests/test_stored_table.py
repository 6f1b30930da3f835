"""Tests for StoredTable partition overwrites, including failed and interrupted jobs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartilha.errors import MissingTableError, IncompleteWriteError
from cartilha.sources.stored_table import StoredTable
from cartilha.tables import Table
from tests.builders import get_file_digests, create_df
from tests.comparison import assert_rows_equal, collect_rows

COLUMNS = {"ano": "int", "uf": "string", "rate": "double"}
PARTITIONED_TABLE = Table("silver", "by_state", COLUMNS, ("ano", "uf"))
UNPARTITIONED_TABLE = Table("silver", "single_file", COLUMNS)

ROWS = [(2023, "RO", 1), (2024, "RO", 2), (2024, "SP", 3)]


@pytest.fixture
def stored(spark, empty_lake):
    table = empty_lake.table(PARTITIONED_TABLE)
    table.write(create_df(spark, PARTITIONED_TABLE.ddl, ROWS))
    return table


def doubled(rows):
    return rows.withColumn("rate", F.col("rate") * 2)


def test_read_missing_table_raises_unless_missing_ok(empty_lake):
    with pytest.raises(MissingTableError):
        empty_lake.table(PARTITIONED_TABLE).read()
    assert_rows_equal(empty_lake.table(PARTITIONED_TABLE).read(missing_ok=True), [])


def test_read_prunes_partitions_by_year(stored):
    assert stored.partitions() == [row[:2] for row in ROWS]
    assert_rows_equal(stored.read([2023, 2030]), ROWS[:1])
    assert all("ano=2023" in file for file in stored.read([2023]).inputFiles())
    assert_rows_equal(stored.read([2030]), [])


@pytest.mark.parametrize(
    ("partitions", "expected"),
    [
        ([(2024, "RO"), (2024, "SP")], ROWS[1:]),
        ([(2023, "RO"), (2024, "RO"), (2024, "XX")], ROWS[:2]),
        ([(2023,), (2024, "RO")], ROWS[:2]),
        ([(2024,), (2024, "RO")], ROWS[1:]),
        ([(2023, "XX")], []),
    ],
)
def test_read_partitions_scans_only_requested_partitions_without_duplicates(
    stored, partitions, expected
):
    assert_rows_equal(stored.read_partitions(partitions), expected)
    assert len(stored.read_partitions(partitions).inputFiles()) == len(expected)


@pytest.mark.usefixtures("any_size")
def test_replace_years_clears_stale_partitions_and_preserves_other_years(spark, stored):
    other_year_digests = get_file_digests(f"{stored.path}/ano=2023")
    write_result = stored.replace_years(
        create_df(spark, PARTITIONED_TABLE.ddl, [(2024, "RO", 7), (2024, "RO", 7)]),
        [2024, 2025],
    )
    assert write_result.rows_by_year == {2024: 2, 2025: 0}
    assert_rows_equal(stored.read(), [ROWS[0], (2024, "RO", 7), (2024, "RO", 7)])
    assert get_file_digests(f"{stored.path}/ano=2023") == other_year_digests


def test_replace_years_with_empty_df_clears_year(spark, stored):
    assert stored.replace_years(
        PARTITIONED_TABLE.empty(spark), [2024]
    ).rows_by_year == {2024: 0}
    assert_rows_equal(stored.read(), ROWS[:1])


def test_clearing_empty_partition_is_noop_until_repopulated(spark, stored):
    stored.replace_years(PARTITIONED_TABLE.empty(spark), [2023])
    digests_after_clear = get_file_digests(stored.path)
    stored.replace_years(PARTITIONED_TABLE.empty(spark), [2023])
    assert get_file_digests(stored.path) == digests_after_clear
    stored.write(create_df(spark, PARTITIONED_TABLE.ddl, ROWS[:1]))
    stored.replace_years(PARTITIONED_TABLE.empty(spark), [2023])
    assert_rows_equal(stored.read(), ROWS[1:])


def test_special_partition_values_round_trip(spark, empty_lake):
    rows = [
        (-1, state, 1) for state in ["", "01", "a/b=c", "100%", "S P", "a+b", "null"]
    ]
    table = empty_lake.table(PARTITIONED_TABLE)
    for _ in range(2):
        table.replace_years(create_df(spark, PARTITIONED_TABLE.ddl, rows), [-1])
    assert table.partitions() == sorted(row[:2] for row in rows)
    table.rewrite(table.partitions(), doubled)
    assert_rows_equal(table.read(), [(year, state, 2) for year, state, _ in rows])


def test_failed_job_leaves_table_unchanged(spark, stored):
    digests_before = get_file_digests(stored.path)
    failing_df = spark.range(100).selectExpr(
        "2024 AS ano", "'RO' AS uf", "IF(id < 99, 1, raise_error('made up')) AS rate"
    )
    with pytest.raises(PySparkException, match="made up"):
        stored.replace_years(failing_df, [2024])
    assert get_file_digests(stored.path) == digests_before


def test_rewrite_modifies_only_target_partitions_and_removes_staging_files(
    stored, empty_lake
):
    digests_before = get_file_digests(stored.path)
    stored.rewrite([(2024, "RO")], doubled)
    assert_rows_equal(stored.read(), [ROWS[0], (2024, "RO", 4), ROWS[2]])
    assert {
        str(Path(file).parent)
        for file in digests_before.keys() ^ get_file_digests(stored.path).keys()
    } == {"ano=2024/uf=RO"}
    assert get_file_digests(f"{empty_lake.root}/pending") == {}


def test_rewrite_interrupted_during_publish_is_recovered_exactly_once(
    spark, stored, monkeypatch
):
    def truncate_partition_and_raise(*_):
        create_df(spark, "rate double", []).write.parquet(
            f"{stored.path}/ano=2024/uf=RO", mode="overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_publish", truncate_partition_and_raise)
        stored.rewrite([(2024, "RO"), (2024, "SP")], doubled)

    with pytest.raises(IncompleteWriteError):
        stored.read()
    stored.rewrite([(2024, "SP")], doubled)
    stored.recover()
    assert_rows_equal(stored.read(), [ROWS[0], (2024, "RO", 4), (2024, "SP", 12)])


def test_unpartitioned_table_merges_years_into_single_sorted_file(spark, empty_lake):
    table = empty_lake.table(UNPARTITIONED_TABLE)
    table.replace_years(
        create_df(spark, UNPARTITIONED_TABLE.ddl, [(2025, "BR", 1), (2024, "BR", 2)]),
        [2024, 2025],
    )
    write_result = table.replace_years(
        create_df(spark, UNPARTITIONED_TABLE.ddl, [(2024, "BR", 3), (2023, "BR", 4)]),
        [2023, 2024],
    )
    assert write_result.rows_by_year == {2023: 1, 2024: 1}
    assert collect_rows(table.read()) == [
        (2023, "BR", 4),
        (2024, "BR", 3),
        (2025, "BR", 1),
    ]
    assert table.years() == [2023, 2024, 2025]
    assert len(get_file_digests(table.path)) == 1
