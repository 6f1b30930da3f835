"""Set operations on the distinct keys of tables. Null is treated as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_key_presence(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct key from either side with ``in_left`` and ``in_right`` flags, using a single shuffle."""
    tagged_df = left_df.select(*key_cols, F.lit(True).alias("_left")).union(
        right_df.select(*key_cols, F.lit(False))
    )
    return tagged_df.groupBy(*key_cols).agg(
        F.bool_or("_left").alias("in_left"),
        F.bool_or(~F.col("_left")).alias("in_right"),
    )


def find_missing_keys(
    expected_df: DataFrame, actual_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``expected_df`` that are missing from ``actual_df``."""
    return (
        flag_key_presence(expected_df, actual_df, key_cols)
        .filter("NOT in_right")
        .select(*key_cols)
    )


def count_key_overlap(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a single row of distinct key counts: ``in_both``, ``only_left`` and ``only_right``."""
    return flag_key_presence(left_df, right_df, key_cols).selectExpr(
        "count_if(in_left AND in_right) AS in_both",
        "count_if(NOT in_right) AS only_left",
        "count_if(NOT in_left) AS only_right",
    )


def sample_distinct(
    df: DataFrame, column: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` distinct non-null values uniformly, regardless of their frequency.

    Values are ordered by a seeded hash, so the sample is deterministic across partitionings and task retries.
    """
    distinct_df = df.select(column).dropna().distinct()
    return distinct_df.orderBy(F.xxhash64(F.lit(seed), column), column).limit(
        sample_size
    )
