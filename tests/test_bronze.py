"""Tests for bronze history: snapshots, latest load selection and change detection between loads."""

from datetime import UTC, datetime, timedelta

import pytest

from cartilha import tables
from cartilha.errors import MissingSnapshotError, MissingTableError
from cartilha.plans import history
from cartilha.sources.archive import Archive
from cartilha.tables import (
    INGESTED_AT,
    MUNICIPAL_RESULTS,
    MUNICIPALITY,
    STUDENTS,
    RATE,
    YEAR,
)
from tests.builders import add_to_archive, get_file_digests, create_df, create_table_df
from tests.comparison import assert_rows_equal
from tests.example import ALFA, BETA, GAMA, LOADED_AT, RELOADED_AT, RESULT_COLUMNS, load


def test_snapshots_preserve_all_values(spark, empty_lake):
    ids = [
        " 0123 ",
        "",
        None,
        "NA",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#1",
        "São",
    ]
    scores = [0.1 + 0.2, 1e-300, 1e300, -5.0, None] * 2
    columns = ("id_aluno", YEAR, MUNICIPALITY, "proficiencia")
    rows = load(
        columns,
        *(
            (2**62 + 1, 2024, municipality_id, score)
            for municipality_id, score in zip(ids, scores)
        ),
    )
    students_df = create_table_df(
        spark, STUDENTS, [*rows, *load([YEAR], [2024], [2024])]
    )
    empty_lake.snapshots.append(STUDENTS, students_df)
    assert_rows_equal(empty_lake.bronze.newest(STUDENTS), students_df)


def test_reads_entire_latest_load_per_year(spark, empty_lake):
    first_load = load(("id_aluno", YEAR), (1, 2023), (2, 2024), (3, 2024))
    second_load = load(
        ("id_aluno", YEAR), (4, 2024), stamp=LOADED_AT + timedelta(microseconds=1)
    )
    empty_lake.snapshots.append(STUDENTS, create_table_df(spark, STUDENTS, first_load))
    original_digests = get_file_digests(empty_lake.root)
    for _ in range(2):
        empty_lake.snapshots.append(
            STUDENTS, create_table_df(spark, STUDENTS, second_load)
        )

    assert_rows_equal(empty_lake.bronze.newest(STUDENTS).select("id_aluno"), [[1], [4]])
    assert_rows_equal(
        empty_lake.bronze.newest(STUDENTS, [2023]).select("id_aluno"), [[1]]
    )
    assert empty_lake.bronze.history(STUDENTS).count() == 4
    assert original_digests.items() <= get_file_digests(empty_lake.root).items()


def test_loads_with_different_schemas_resolve_columns_by_name(spark, empty_lake):
    older_df = create_df(
        spark,
        f"ano int, serie int, rede int, {INGESTED_AT} timestamp",
        [(2023, 2, 3, LOADED_AT)],
    )
    newer_df = create_df(
        spark,
        f"rede int, extra int, ano int, {INGESTED_AT} timestamp",
        [(5, 9, 2024, RELOADED_AT)],
    )
    for df in (older_df, newer_df):
        empty_lake.snapshots.append(STUDENTS, df)
    assert_rows_equal(
        empty_lake.bronze.newest(STUDENTS).select(YEAR, "serie", "rede"),
        [(2023, 2, 3), (2024, None, 5)],
    )


def test_snapshot_supersedes_archive_after_its_ingestion_timestamp(spark, lake):
    reloaded_rows = load(
        RESULT_COLUMNS, (2024, ALFA, 2, 3, 99, None), stamp=RELOADED_AT
    )
    lake.snapshots.append(
        MUNICIPAL_RESULTS, create_table_df(spark, MUNICIPAL_RESULTS, reloaded_rows)
    )
    assert_rows_equal(
        lake.bronze.newest(MUNICIPAL_RESULTS).select(YEAR, RATE),
        [(2023, 30), (2024, 99)],
    )
    assert lake.bronze.as_of(RELOADED_AT).newest_loads(MUNICIPAL_RESULTS) == {
        2023: LOADED_AT,
        2024: LOADED_AT,
    }
    assert lake.bronze.changes_since(RELOADED_AT, tables.SOURCES) == [
        ("municipio", 2024)
    ]
    assert list(lake.bronze.loads(MUNICIPAL_RESULTS).items()) == [
        (LOADED_AT, [2023, 2024]),
        (RELOADED_AT, [2024]),
    ]


def test_next_timestamp_is_monotonic_under_clock_skew(lake, archive):
    future_timestamp = datetime(2999, 1, 1, tzinfo=UTC)
    add_to_archive(archive, STUDENTS, load([YEAR], [2024], stamp=future_timestamp))
    assert lake.bronze.next_stamp(tables.SOURCES) > future_timestamp


def test_missing_table_or_year_raises(spark, lake, tmp_path):
    with pytest.raises(MissingSnapshotError, match="2030"):
        lake.bronze.newest(STUDENTS, [2024, 2030])
    with pytest.raises(MissingTableError):
        Archive(spark, str(tmp_path)).stream(tables.ARCHIVED_EVENTS)


@pytest.mark.usefixtures("any_size")
def test_rate_revisions_compare_consecutive_loads(spark):
    third_loaded_at = RELOADED_AT + timedelta(days=1)
    rows = [
        *load(
            RESULT_COLUMNS,
            (2024, ALFA, 2, 3, 60, 1),
            (2024, BETA, 2, 3, 70, 1),
            (2024, None, 2, 3, None, 1),
        ),
        *load(
            RESULT_COLUMNS,
            (2024, ALFA, 2, 3, 60, 2),
            (2024, None, 2, 3, 5, 2),
            (2023, GAMA, 2, 3, 1, 2),
            stamp=RELOADED_AT,
        ),
        *load(
            RESULT_COLUMNS,
            (2024, ALFA, 2, 3, 60, 3),
            (2024, None, 2, 3, 5, 3),
            (2024, BETA, 2, 3, None, 3),
            stamp=third_loaded_at,
        ),
    ]
    assert_rows_equal(
        history.find_rate_revisions(
            create_table_df(spark, MUNICIPAL_RESULTS, rows), MUNICIPALITY
        ),
        [
            (2024, RELOADED_AT, BETA, 2, 3, "removido", 70, None),
            (2024, RELOADED_AT, None, 2, 3, "alterado", None, 5),
            (2024, third_loaded_at, BETA, 2, 3, "incluido", None, None),
        ],
    )


def test_lookup_change_impact_counts_affected_rows(lake, archive):
    new_states = load(("ibge_code", "uf"), (11, "AC"), (99, "ZZ"), stamp=RELOADED_AT)
    add_to_archive(archive, tables.STATE_PREFIXES, new_states)
    unchanged = [
        (year, column, 0, 0, 0)
        for year in (2023, 2024)
        for column in ("rede", "serie", "nome_municipio")
    ]
    assert_rows_equal(
        history.compute_lookup_change_impact(lake.bronze),
        [(2023, "uf", 0, 0, 1), (2024, "uf", 1, 2, 4), *unchanged],
    )
