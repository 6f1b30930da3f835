"""Tests for the Silver and Gold tables built from the example dataset, and the reports that read them."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.errors import MissingTableError
from cartilha.lake import Lake
from cartilha.plans import gold, inventory, pupils, quality, reports, scorecard, silver
from cartilha.tables import (
    DEFICIT,
    INGESTED_AT,
    MUNICIPALITY,
    RATE,
    SCORE,
    STATE,
    TARGET,
    UPDATED_AT,
    YEAR,
)
from tests import example
from tests.builders import get_file_digests, write_archive
from tests.comparison import assert_rows_equal, collect_rows
from tests.example import ALFA, BETA, DELTA, GAMA, LOADED_AT, PUBLIC, STATELESS

FLAG_COLUMNS = ("possui_resultado", "possui_meta", "baixa_confiabilidade")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    lake = Lake(
        spark,
        str(base_dir / "lake"),
        write_archive(base_dir / "archive", example.SOURCES),
        "example_gold",
    )
    silver.rebuild(lake).raise_errors()
    gold.rebuild(lake).raise_errors()
    return lake


def test_silver_results_are_decoded_and_enriched_with_state_and_name(built):
    results_df = built.table(tables.SILVER_MUNICIPAL_RESULTS).read([2024])
    assert_rows_equal(
        results_df.select("uf", "nome_municipio", "serie", "rede", "rede_codigo", RATE),
        [
            ("RO", "Alfa", "2º ano", "Municipal", 3, 60),
            ("RO", "Alfa", "3º ano", "Municipal", 3, 70),
            ("RO", "Alfa", "2º ano", "Estadual", 2, 55),
            ("RO", "Beta", "2º ano", "Municipal", 3, 80),
            ("SP", "Gama", "2º ano", PUBLIC, 5, None),
            ("SP", "Gama", "2º ano", None, 9, 50),
        ],
    )


def test_results_without_state_are_quarantined(built):
    assert_rows_equal(
        built.table(tables.RESULTS_WITHOUT_STATE).read().select(YEAR, MUNICIPALITY),
        [(2024, STATELESS)],
    )


def test_silver_does_not_store_student_or_lookup_tables(built):
    stored_tables = {
        path.split("/")[0] for path in get_file_digests(f"{built.root}/silver")
    }
    assert stored_tables == {table.name for table in tables.SILVER}


def test_students_are_decoded_with_table_specific_dictionary_entries(built):
    counts_df = (
        silver.derive(built.bronze, tables.SILVER_STUDENTS)
        .groupBy("uf", "nome_municipio", "rede")
        .count()
    )
    assert_rows_equal(
        counts_df, [("RO", "Alfa", "Rede do aluno", 5), ("SP", "Delta", None, 1)]
    )


def test_municipal_indicator_has_one_row_per_target(built):
    indicator_df = built.table(tables.GOLD_MUNICIPAL_INDICATOR).read()
    assert_rows_equal(
        indicator_df.select(
            YEAR,
            MUNICIPALITY,
            "uf",
            TARGET,
            *FLAG_COLUMNS,
            DEFICIT,
            "nome_municipio",
            SCORE,
        ),
        [
            (2023, ALFA, "RO", None, True, False, False, None, None, None),
            (2024, ALFA, "RO", 66, True, True, False, -6, "Alfa", 740),
            (2024, GAMA, "SP", 50, False, True, False, None, None, None),
            (2024, DELTA, "SP", 70, True, True, True, 2, None, None),
        ],
    )


def test_state_indicator_uses_public_network_score(built):
    indicator_df = built.table(tables.GOLD_STATE_INDICATOR).read()
    assert_rows_equal(
        indicator_df.select(STATE, DEFICIT, SCORE),
        [("RO", -3, 738), ("SP", None, None)],
    )


def test_gaps_average_over_grades_and_skip_municipalities_without_values(built):
    assert_rows_equal(
        built.table(tables.GOLD_MUNICIPAL_GAPS).read([2024]),
        [
            (2024, ALFA, "RO", "Alfa", 65, 55, None, 10, 735, 720, None, 15),
            (2024, BETA, "RO", "Beta", 80, *[None] * 7),
        ],
    )


def test_gold_records_target_lineage_with_utc_timestamp_strings(built):
    indicator_df = built.table(tables.GOLD_NATIONAL_INDICATOR).read()
    ((origin, updated_at, ingested_at),) = collect_rows(
        indicator_df.select(tables.ORIGIN, UPDATED_AT, INGESTED_AT).distinct()
    )
    assert (origin, ingested_at) == ("batch", LOADED_AT.isoformat())
    assert (
        0
        < (datetime.now(UTC) - datetime.fromisoformat(updated_at)).total_seconds()
        < 1_800
    )


@pytest.mark.parametrize("table", tables.GOLD, ids=lambda table: table.name)
def test_gold_derived_from_bronze_matches_stored_table(built, table):
    assert_rows_equal(
        gold.derive(built.bronze, table).drop(UPDATED_AT),
        built.table(table).read().drop(UPDATED_AT),
    )


def test_rankings_over_catalog_tables_sort_nulls_last(built):
    def collect_ranks(report_df, *columns):
        return collect_rows(report_df.select("posicao", *columns))

    read = built.catalog.read
    worst_deficits_df = reports.get_worst_deficits(
        read(tables.GOLD_MUNICIPAL_INDICATOR), 2024, 20
    )
    assert collect_ranks(worst_deficits_df, MUNICIPALITY) == [(1, ALFA), (2, DELTA)]
    assert collect_ranks(
        reports.get_largest_gaps(read(tables.GOLD_MUNICIPAL_GAPS), 2024, 20),
        MUNICIPALITY,
    ) == [(1, ALFA)]
    assert collect_ranks(
        reports.rank_states_by_deficit(read(tables.GOLD_STATE_INDICATOR), 2024), STATE
    ) == [(1, "RO"), (2, "SP")]
    assert collect_ranks(
        reports.rank_states_by_gap(read(tables.GOLD_STATE_GAPS), 2024), tables.RATE_GAP
    ) == [(1, 5), (2, None)]
    assert collect_ranks(
        reports.get_national_trend(read(tables.GOLD_NATIONAL_INDICATOR)), DEFICIT
    ) == [(1, None), (2, -1)]


def test_registration_is_idempotent_and_copies_no_files(built):
    digests_before = get_file_digests(built.root)
    gold.register(built)
    assert_rows_equal(
        reports.count_gold_rows(built.catalog),
        zip((table.name for table in tables.GOLD), [4, 2, 2, 3, 2]),
    )
    assert {
        table.tableType for table in built.spark.catalog.listTables("example_gold")
    } == {"EXTERNAL"}
    assert get_file_digests(built.root) == digests_before


def test_quality_report_includes_violations_and_zero_counts(built):
    report_df = quality.build_quality_report(built)
    assert report_df.count() == 27
    assert_rows_equal(
        report_df.filter("valor > 0").select("tabela", "secao", "item", "valor"),
        [
            ("municipio", "duplicidade", "linhas_duplicadas", 1),
            ("municipio", "nulos", "rede", 1),
            ("municipio", "nulos", RATE, 1),
            ("municipio", "decodificacao", "rede", 1),
            ("municipio", "integridade_referencial", "sem_meta_correspondente", 2),
            ("municipio", "integridade_referencial", "sem_resultado_correspondente", 3),
            ("uf", "integridade_referencial", "sem_resultado_correspondente", 1),
            ("meta_alfabetizacao_municipio", "nulos", RATE, 1),
            ("meta_alfabetizacao_uf", "nulos", RATE, 1),
        ],
    )


def test_quality_report_raises_on_missing_table(empty_lake):
    with pytest.raises(MissingTableError):
        quality.build_quality_report(empty_lake)


def test_partition_summary_reports_missing_years_and_tables_as_empty(built):
    assert_rows_equal(
        inventory.summarize_year_partitions(
            built,
            [tables.SILVER_MUNICIPAL_RESULTS, tables.SILVER_STUDENTS],
            [2024, 2025],
        ),
        [
            ("municipio", 2024, True, 6, "RO,SP"),
            ("municipio", 2025, False, 0, ""),
            ("alunos", 2024, False, 0, ""),
            ("alunos", 2025, False, 0, ""),
        ],
    )


def test_literacy_rates_are_weighted_over_assessed_students(built):
    cells_df = pupils.compute_literacy_by_cell(
        built.bronze.newest(tables.STUDENTS)
    ).filter(F.col(MUNICIPALITY) != STATELESS)
    assert_rows_equal(
        cells_df,
        [
            (2024, ALFA, 2, 3, 5, 2, 75, 733, 80),
            (2024, DELTA, 2, 2, 1, 1, 0, 742.5, 100),
        ],
    )


def test_scorecard_joins_deficit_gap_and_sample_size(built):
    scorecard_df = (
        scorecard.build_from_gold(built)
        .filter(F.col(YEAR) == 2024)
        .select(MUNICIPALITY, DEFICIT, "gap_rede", "avaliados")
    )
    assert_rows_equal(
        scorecard_df, [(ALFA, -6, 10, 3), (GAMA, None, None, 0), (DELTA, 2, None, 0)]
    )
