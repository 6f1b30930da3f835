"""Tests for the generic operators against brute-force results on small datasets with nulls, ties and duplicates."""

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.operators import checks, keys, profiling, ranking, reshape, statistics
from cartilha.operators.joins import max_per_key, lookup_join
from cartilha.operators.periods import build_state_periods
from cartilha.operators.upsert import upsert
from tests.builders import create_df, settings
from tests.comparison import assert_rows_equal, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (
            "left",
            [
                ("a", 1, "x"),
                ("a", 1, "x"),
                ("", 2, None),
                (None, 3, None),
                ("b", 4, "w"),
            ],
        ),
        ("inner", [("a", 1, "x"), ("a", 1, "x"), ("b", 4, "w")]),
        ("left_semi", [("a", 1), ("a", 1), ("b", 4)]),
        ("left_anti", [("", 2), (None, 3)]),
    ],
)
def test_lookup_join_never_matches_null_keys(spark, how, expected):
    df = create_df(
        spark,
        "number int, key string",
        [(1, "a"), (1, "a"), (2, ""), (3, None), (4, "b")],
    )
    lookup_df = create_df(
        spark,
        "key string, value string",
        [("a", "x"), ("b", "w"), (None, "y"), ("unused", "z")],
    )
    assert_rows_equal(lookup_join(df, lookup_df, ["key"], how), expected)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("key", [["a"], ["a", "b"]])
def test_lookup_join_preserves_rows_when_hot_keys_contain_nulls(spark, key):
    hot_rows = [(1, 1), (1, None), (None, 1), (None, None)] * 3
    cold_rows = [(1, 2), (2, 1), (3, None)]
    lookup_df = create_df(
        spark, "a int, b int, value string", [(1, 1, "hot"), (2, 1, "cold")]
    ).select(*key, "value")
    df = create_df(spark, "a int, b int", hot_rows + cold_rows)
    assert_rows_equal(lookup_join(df, lookup_df, key), df.join(lookup_df, key, "left"))


def test_max_per_key_orders_by_code_point(spark):
    df = create_df(
        spark,
        "key int, value string",
        [(1, "Z"), (1, "a"), (1, None), (2, None), (None, "x")],
    )
    assert_rows_equal(max_per_key(df, "key", "value"), [(1, "a")])


def test_first_and_last_per_key_prefer_non_null_sort_values(spark):
    data = [
        ("a", None, "null"),
        ("a", 1, "low"),
        ("a", 2, "high"),
        ("b", None, "only"),
        (None, 5, "keyless"),
    ]
    data = create_df(spark, "key string, rank int, name string", data)
    unique_key_rows = [("b", None, "only"), (None, 5, "keyless")]
    assert_rows_equal(
        reshape.first_per_key(data, ["key"], ["rank"]),
        [("a", 1, "low"), *unique_key_rows],
    )
    assert_rows_equal(
        reshape.last_per_key(data, ["key"], ["rank"]),
        [("a", 2, "high"), *unique_key_rows],
    )


def test_pivot_means_keeps_all_columns_and_drops_all_null_groups(spark):
    data = [
        ("a", "X", 1),
        ("a", "X", 1),
        ("a", "X", 4),
        ("a", "X", None),
        ("b", "X", None),
        ("c", "other", 9),
    ]
    data = create_df(spark, "key string, kind string, rate double", data)
    pivoted_df = reshape.pivot_means(
        data, ["key"], "kind", {"X": "x", "Y": "y"}, ["rate"]
    )
    assert pivoted_df.columns == ["key", "rate_x", "rate_y"]
    assert_rows_equal(pivoted_df, [("a", 2, None)])


def test_union_by_name_fills_missing_columns_and_keeps_duplicates(spark):
    left_df = create_df(spark, "a int, b int", [(1, 2), (1, 2)])
    right_df = create_df(spark, "c int, a int", [(3, 4)])
    assert_rows_equal(
        reshape.union_by_name([left_df, right_df]),
        [(1, 2, None), (1, 2, None), (4, None, 3)],
    )


def test_key_comparisons_are_null_safe(spark):
    left_df = create_df(spark, "key string", [["a"], ["a"], ["b"], [None]])
    right_df = create_df(spark, "key string", [["b"], ["c"], ["d"], [None]])
    assert_rows_equal(keys.find_missing_keys(left_df, right_df, ["key"]), [("a",)])
    assert_rows_equal(keys.count_key_overlap(left_df, right_df, ["key"]), [(2, 1, 2)])


def test_sample_depends_only_on_seed_and_distinct_values(spark):
    values = [[str(i)] for i in range(40)]
    clean_df = create_df(spark, "code string", values)
    dirty_df = create_df(
        spark, "code string", [*reversed(values), *[["0"]] * 100, [None]]
    ).repartition(5)
    sample_df = keys.sample_distinct(clean_df, "code", 5, seed=1)
    assert len(set(collect_rows(sample_df))) == 5
    assert_rows_equal(keys.sample_distinct(dirty_df, "code", 5, seed=1), sample_df)
    assert_rows_equal(keys.sample_distinct(dirty_df, "code", 99, seed=1), values)


def test_sample_is_uniform_over_distinct_values(spark):
    df = create_df(spark, "code string", [*[["a"]] * 50, ["b"], ["c"], ["d"]])
    samples_df = reshape.union_by_name(
        keys.sample_distinct(df, "code", 2, seed) for seed in range(60)
    )
    value_counts = Counter(collect_rows(samples_df))
    assert len(value_counts) == 4 and all(
        18 <= count <= 42 for count in value_counts.values()
    )


@pytest.mark.usefixtures("any_size")
def test_running_total_matches_cumulative_sum_per_group(spark):
    rng = random.Random(3)
    weights = {
        group: [rng.randrange(5) for _ in range(size)]
        for group, size in [("hot", 300), ("cold", 7)]
    }
    expected = [
        (group, rank, weight, total)
        for group, values in weights.items()
        for rank, (weight, total) in enumerate(zip(values, accumulate(values)))
    ]
    df = create_df(
        spark,
        "name string, rank int, weight int",
        [row[:3] for row in rng.sample(expected, len(expected))],
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(
            ranking.with_running_total(
                df, ["name"], ["rank"], F.col("weight"), "total"
            ),
            expected,
        )


@pytest.mark.usefixtures("any_size")
def test_row_number_is_unique_for_duplicate_rows(spark):
    df = create_df(spark, "value int", [[5], [None], [9], [5], [1]])
    with settings(spark, NO_COALESCE_CONF):
        ranked_rows = collect_rows(
            ranking.with_row_number(df, [F.desc_nulls_last("value")])
        )
    assert ranked_rows == [(1, 9), (2, 5), (3, 5), (4, 1), (5, None)]


@pytest.mark.usefixtures("any_size")
def test_describe_matches_numpy(spark):
    rng = random.Random(5)
    values = [rng.gauss(60, 15) for _ in range(203)] + [42.0] * 101
    rows = [*((value, None, None) for value in values), (None, 7.0, None)]
    df = create_df(spark, "many double, one double, none double", rows)
    expected_stats = [
        np.mean(values),
        np.std(values, ddof=1),
        *np.percentile(values, [0, 25, 50, 75, 100]),
    ]
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(
            statistics.describe({"t": df}, ["many", "one", "none", "absent"]),
            [
                (
                    "t",
                    "many",
                    len(values),
                    *(round(float(stat), 2) for stat in expected_stats),
                ),
                ("t", "one", 1, 7, None, 7, 7, 7, 7, 7),
                ("t", "none", 0, *[None] * 7),
            ],
        )


def test_approximate_quartiles_have_rank_error_within_one_percent(spark):
    rng = np.random.default_rng(1)
    scores = {"wide": rng.lognormal(size=30_000), None: np.array([1.0, 1.0, 9.0])}
    data = [
        (group, score) for group, values in scores.items() for score in [*values, None]
    ] + [("empty", None)]
    data = create_df(spark, "name string, score double", data).repartition(4)
    estimates = collect_rows(statistics.approximate_quartiles(data, ["name"], "score"))
    assert {row[0] for row in estimates} == set(scores)
    for group, count, min_score, *quartiles, max_score in estimates:
        values = scores[group]
        assert (count, min_score, max_score) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip([0.25, 0.5, 0.75], quartiles):
            assert (
                np.mean(values < estimate) <= quantile + 0.01
                and np.mean(values <= estimate) >= quantile - 0.01
            )


def test_approximate_distinct_ignores_duplicates_and_nulls(spark):
    df = spark.range(300_000).selectExpr(
        "1 AS year",
        "id % 100000 AS many",
        "IF(id % 2 = 0, string(id % 6), NULL) AS few",
        "bigint(NULL) AS none",
    )
    estimates_df = statistics.approximate_distinct(
        df, ["year"], ["many", "few", "none"]
    )
    assert {name: counts for _, name, *counts in collect_rows(estimates_df)} == {
        "many": [300_000, pytest.approx(100_000, rel=0.02)],
        "few": [150_000, 3],
        "none": [0, 0],
    }


def test_most_frequent_values_lists_null_but_excludes_it_from_distinct_count(spark):
    df = create_df(spark, "code int", [[None]] * 3 + [[2]] * 2 + [[13]] * 2 + [[5]])
    assert_rows_equal(
        profiling.most_frequent_values(
            {"t": df, "without": create_df(spark, "other int", [[1]])}, ["code"], 2
        ),
        [("t", "code", 1, "(NULO)", 3, 37.5, 3), ("t", "code", 2, "13", 2, 25, 3)],
    )


def test_audit_counts_null_keys_as_duplicates(spark):
    data = [
        (None, 1, "x"),
        (None, 9, None),
        ("a", None, None),
        ("a", 1, "x"),
        ("a", 1, "x"),
    ]
    data = create_df(spark, "key string, kind_codigo int, kind string", data)
    assert_rows_equal(
        checks.audit_rows(data, ["key"], required=["key"], decoded=["kind"]),
        [
            ("duplicidade", "linhas_duplicadas", 3),
            ("nulos", "key", 2),
            ("decodificacao", "kind", 1),
        ],
    )


@pytest.mark.usefixtures("any_size")
def test_upsert_applies_only_newer_versions_and_is_idempotent(spark):
    existing = [
        ("a", 1, None, "kept"),
        ("a", 2, None, "also kept"),
        ("b", 3, 9, "newer"),
        ("c", 4, None, "untouched"),
    ]
    existing = create_df(
        spark, "key string, rate double, version int, note string", existing
    )
    updates_df = create_df(
        spark,
        "key string, rate double, version int",
        [("a", None, 1), ("b", 0, 8), ("d", 5, 1)],
    )

    def apply_updates(target_df):
        return upsert(
            target_df,
            updates_df,
            ["key"],
            assign=["rate", "version"],
            version=["version"],
        )

    expected = [
        ("a", None, 1, "kept"),
        ("a", None, 1, "also kept"),
        *collect_rows(existing)[2:],
        ("d", 5, 1, None),
    ]
    assert_rows_equal(apply_updates(existing), expected)
    assert_rows_equal(apply_updates(apply_updates(existing)), expected)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("slice_length", [1, 4, 1_000])
def test_periods_merge_consecutive_equal_states_for_any_time_bucket_size(
    spark, slice_length
):
    rng, expected = random.Random(3), []
    rows = [
        (key, time, rng.choice("aaab"))
        for key in range(5)
        for time in sorted(rng.sample(range(80), 10 * key))
    ]
    for key, key_rows in groupby(rows, lambda row: row[0]):
        start_rows = [next(run) for _, run in groupby(key_rows, lambda row: row[2])]
        end_times = [time for _, time, _ in start_rows[1:]] + [None]
        expected += [
            (key, start, end, state)
            for (_, start, state), end in zip(start_rows, end_times)
        ]
    df = create_df(spark, "key int, time int, state string", rows)
    assert_rows_equal(
        build_state_periods(df, ["key"], F.floor(F.col("time") / slice_length)),
        expected,
    )
