"""Many-to-one joins that handle lookups of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.predicates import any_of, is_one_of
from cartilha.runtime.sizing import fits_broadcast, is_small

# A key is hot if it has more rows than a single task should process.
HOT_KEY_SETTING = "spark.cartilha.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

# Any key outside the top 100 accounts for less than 1% of the rows.
MAX_HOT_KEYS = 100

# The sample fraction is chosen so that a key at the hot key threshold appears about this many times.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key. Null keys never match.

    The lookup is broadcast only if its in-memory size is small enough.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key_cols), how)
    return large_lookup_join(df, lookup_df, key_cols, how)


def large_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, for a lookup too large to broadcast, or as large as ``df`` and not worth measuring.

    To mitigate skew, rows with hot keys use a broadcast join against only those keys' lookup entries, while
    other rows use a shuffle join. Hot key detection affects only the join strategy, never the result.
    """
    key_cols = list(key_cols)
    hot_keys = [] if df.isStreaming or is_small(df) else find_hot_keys(df, key_cols)
    if not hot_keys:
        return _shuffle_join(df, lookup_df, key_cols, how)

    # A null in the value list would make the predicate null, dropping the row from both branches.
    is_hot = is_one_of(key_cols, (key for key in hot_keys if None not in key))
    is_hot_or_null = is_hot | any_of(F.isnull(name) for name in key_cols)
    broadcast_joined_df = df.filter(is_hot_or_null).join(
        F.broadcast(lookup_df.filter(is_hot)), key_cols, how
    )
    return _shuffle_join(df.filter(~is_hot_or_null), lookup_df, key_cols, how).union(
        broadcast_joined_df
    )


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> list[tuple]:
    """Return the most frequent hot keys, based on sampled row counts. Reads only the key columns."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / threshold, 1.0)
    counts_df = (
        df.select(*key_cols)
        .sample(fraction, seed=0)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("_rows"))
    )
    hot_keys_df = (
        counts_df.filter(F.col("_rows") >= threshold * fraction)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    return [tuple(row) for row in hot_keys_df.select(*key_cols).collect()]


def max_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Build a lookup with the maximum non-null value per key, so joining to it cannot duplicate rows."""
    return (
        df.dropna(subset=[key_col, value_col])
        .groupBy(key_col)
        .agg(F.max(value_col).alias(value_col))
    )


def _shuffle_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: list[str], how: str
) -> DataFrame:
    """Build a sort-merge join whose skewed partitions adaptive query execution (AQE) can split.

    AQE splits them only if both sides read directly from the join's own shuffle and nothing downstream depends
    on its partitioning. Spark would normally reuse the shuffle that deduplicated the lookup, or reuse the join's
    shuffle for a later aggregation. Null-safe equality partitions on different expressions, preventing both.

    The merge hint stops Spark from broadcasting the lookup based on its compressed size.
    """
    aliases = {name: f"_lookup_{name}" for name in key_cols}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    joined_df = df.join(
        lookup_df.dropna(subset=key_cols).withColumnsRenamed(aliases).hint("merge"),
        conditions,
        how,
    )
    return joined_df.select(
        *key_cols, *joined_df.drop(*key_cols, *aliases.values()).columns
    )
