"""Test exact deduplication against reference SQL and hand-computed results."""

from cartilha.llm import exact_dedup, queries, sql
from cartilha.llm.exact_dedup import drop_duplicates, find_duplicate_groups
from tests.builders import get_final_plan
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import CLASHING_COLUMNS, connect, create_corpus_df


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir).toArrow(),
        connect(data_dir),
        sql.EXACT_DUPLICATES,
    )


def test_texts_differing_in_suffix_or_non_ascii_case_are_not_duplicates(
    spark, any_size
):
    prefix = "x" * 500
    rows = [
        (1, prefix + "a"),
        (2, prefix + "b"),
        (3, prefix + "A"),
        (4, "É"),
        (5, "é"),
        (6, None),
        (7, ""),
    ]
    groups_df = find_duplicate_groups(create_corpus_df(spark, rows), carry=["length"])
    expected = [
        (1, 3, 2),
        (2, 2, 1),
        (3, 3, 2),
        (4, 4, 1),
        (5, 5, 1),
        (6, 7, 2),
        (7, 7, 2),
    ]
    assert_rows_equal(
        groups_df, [(*row, row[0] == row[1], "length") for row in expected]
    )
    assert "Python" not in get_final_plan(groups_df)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    rows = [(1, "own length"), (2, "aaX"), (3, "bbX"), (4, "ccX"), (5, "CCy")]
    marked_df = exact_dedup._mark_duplicates(
        create_corpus_df(spark, rows), (), prefix_length=2
    )
    assert_rows_equal(
        marked_df.filter("digest IS NOT NULL").select("doc_id"), [(4,), (5,)]
    )


def test_saturated_bitmap_does_not_change_results(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BITMAP_WORDS", 1)
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir).toArrow(),
        connect(sample_dir),
        sql.EXACT_DUPLICATES,
    )


def test_keeps_one_row_per_text_with_duplicate_and_null_ids(spark, any_size):
    rows = [
        (1, "a"),
        (2, "A"),
        (3, "b"),
        (3, "b"),
        (4, "c"),
        (4, "d"),
        (5, "c"),
        (None, "e"),
        (None, "e"),
        (None, "a"),
    ]
    expected = [(2, "A"), (3, "b"), (4, "d"), (5, "c"), (None, "e")]
    assert_rows_equal(
        drop_duplicates(create_corpus_df(spark, rows)),
        [(*row, *CLASHING_COLUMNS) for row in expected],
    )
