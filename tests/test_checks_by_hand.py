"""Tests for data quality checks and profiles on the example dataset, with all expected rows computed by hand."""

import pytest

from cartilha import tables
from cartilha.queries import profiles, pupils, quality, reports
from cartilha.tables import MUNICIPALITY, RATE, STATE, YEAR
from tests import example
from tests.builders import write_archive
from tests.comparison import assert_rows_equal, collect_rows
from tests.example import ALFA, BETA, DELTA, RESULT_COLUMNS, load

STUDENT_COLUMNS = (
    YEAR,
    MUNICIPALITY,
    "serie",
    "rede",
    "id_escola",
    "presenca",
    "proficiencia",
    "peso_aluno",
)

# Rows added to the example dataset: an ID that is too short, more years of state targets, a duplicate dictionary
# entry, and third-grade students with school IDs.
EXTRA_ROWS = {
    tables.MUNICIPAL_RESULTS: load(RESULT_COLUMNS, (2024, "11001", 7, 3, 1, None)),
    tables.STATE_TARGETS: load(
        (YEAR, STATE, RATE), (2023, "RO", 57), (2025, "RO", None), (2025, None, None)
    ),
    tables.DICTIONARY: load(
        ("id_tabela", "nome_coluna", "chave", "valor", "cobertura_temporal"),
        ("alunos", "rede", "3", "Rede do aluno", "2024"),
    ),
    tables.STUDENTS: load(
        STUDENT_COLUMNS,
        (2025, ALFA, 3, 3, 1, 1, 698, 0.5),
        (2025, ALFA, 3, 3, 1, 1, 702, 0.5),
        (2025, ALFA, 3, 3, 2, 1, 708, 1),
        (2025, ALFA, 3, None, 2, 1, 716, 2),
        (2025, BETA, 3, 3, 3, 1, 726, 4),
        (2025, DELTA, 3, 3, 4, 1, 738, 8),
        (2025, DELTA, 3, 3, 4, 0, 900, 8),
    ),
}

EXPECTED = {
    quality.orphan_drilldown: [("SP", 2024, 3)],
    quality.target_network_match: [
        (2023, 3, 1, 0, 0),
        (2024, 2, 3, 1, 0),
        (2024, 3, 3, 1, 1),
        (2024, 5, 3, 1, 0),
        (2024, 9, 3, 1, 0),
    ],
    quality.check_crosswalk: [
        ("linhas", 6),
        ("codigos_duplicados", 2),
        ("codigos_sem_uso", 1),
        ("ids_sem_nome", 2),
        ("comprimento_7", 6),
    ],
    quality.check_id_length: [
        ("municipio", 7, 8, True),
        ("municipio", 5, 1, False),
        ("meta_alfabetizacao_municipio", 7, 4, True),
    ],
    quality.undecoded_codes: [
        ("municipio", "rede", 9, 1),
        ("municipio", "serie", 7, 1),
        ("alunos", "rede", 2, 1),
        ("alunos", "serie", 2, 7),
        ("alunos", "serie", 3, 7),
    ],
    quality.coverage_gaps_by_year: [(2023, 1), (2024, 1), (2025, 2)],
    quality.unexpected_gaps: [(2023, "RO"), (2024, "SP")],
    profiles.dictionary_summary: [
        ("uf", "rede", 6, "1, 13, 2, 3, 4", None),
        ("municipio", "rede", 7, "09, 1, 13, 2, 3", None),
        *((table, "serie", 2, "2, 3", None) for table in ["municipio", "uf"]),
        ("alunos", "rede", 1, "3", "2024"),
        ("Municipio", "rede", 1, "9", None),
    ],
    profiles.municipalities_per_state: [
        ("municipio", "RO", 3, 4, 1),
        ("municipio", "SP", 1, 4, 2),
        ("meta_alfabetizacao_municipio", "SP", 2, 3, 1),
        ("meta_alfabetizacao_municipio", "RO", 1, 3, 2),
    ],
    reports.collection_priority: [
        (2023, "RO", 2, 2, 0, 0),
        (2024, "RO", 3, 2, 0, 0),
        (2024, "SP", 2, 0, 1, 1),
    ],
    reports.yearly_swing_check: [(2024, ALFA, "RO", 3, 2, 5, -3)],
    pupils.pupil_indicator_vs_target: [
        (2024, "RO", 2, 75, 65, 10),
        (2024, "SP", 1, 0, 70, -70),
        (2024, None, 3, 50, 60, -10),
    ],
    # The means are 700, 704, 710, 718 and 728; each level adds a group with the same weight as all earlier ones combined.
    pupils.pupil_score_inequality: [
        (2025, 3, 6, 728, 143.25, 10**2, 8**2 / 2, 6**2 / 4, 4**2 / 8, 2**2 / 16)
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows_by_table = {
        table: rows + EXTRA_ROWS.get(table, [])
        for table, rows in example.SOURCES.items()
    }
    return write_archive(tmp_path_factory.mktemp("archive"), rows_by_table)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_rows_equal(query(spark, data_dir), EXPECTED[query])


def test_dictionary_labels_are_deduplicated_without_merging_spelling_variants(
    spark, data_dir
):
    labels = collect_rows(profiles.dictionary_labels(spark, data_dir))
    assert (
        len(labels) == 19
        and labels.count(("rede", "alunos", "3", "Rede do aluno")) == 1
    )
    assert {
        ("rede", "Municipio", "9", "Wrong table"),
        ("rede", "municipio", "09", "Wrong spelling"),
    } < set(labels)


def test_column_is_decoded_only_if_present_with_dictionary_codes(spark, data_dir):
    coverage = {
        row[:2]: row[2:]
        for row in collect_rows(profiles.column_coverage(spark, data_dir))
    }
    assert (
        len(coverage) == 24
        and sum(present for present, _, _ in coverage.values()) == 13
    )
    assert coverage["municipio", "rede"] == (True, 7, True)
    assert (
        coverage["alunos", "serie"]
        == coverage["meta_alfabetizacao_uf", "rede"]
        == (True, 0, False)
    )
    assert coverage["uf", "nivel_alfabetizacao"] == (False, 0, False)
