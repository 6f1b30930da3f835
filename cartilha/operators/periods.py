"""Collapse timestamped state observations into periods of constant state per key (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.runtime.scratch import materialize_if_large


def build_state_periods(
    observations_df: DataFrame, key_cols: Sequence[str], time_bucket: Column
) -> DataFrame:
    """Return one row per key and maximal run of equal ``state``, with its ``start`` and ``end`` (the next run's start).

    ``observations_df`` must have at most one row per key and ``time``, and no null states. ``time_bucket`` must be
    non-decreasing in time, e.g. the time truncated to the hour. Runs are detected per bucket to spread a hot key
    across tasks; only the first and last run of each bucket are then shuffled by key and merged.
    """
    state, start = F.col("state"), F.col("start")
    bucket_window = Window.partitionBy(*key_cols, "slice").orderBy("start")
    runs_df = materialize_if_large(
        observations_df.select(
            *key_cols, time_bucket.alias("slice"), F.col("time").alias("start"), "state"
        )
        .withColumn("before", F.lag(state).over(bucket_window))
        .filter(~state.eqNullSafe(F.col("before")))
        .select(
            *key_cols,
            "start",
            F.lead(start).over(bucket_window).alias("end"),
            "state",
            F.isnull("before").alias("is_first")
        )
    )
    is_boundary = F.col("is_first") | F.isnull("end")
    asc_window, desc_window = (
        Window.partitionBy(*key_cols).orderBy(order) for order in (start, start.desc())
    )
    next_change = F.when(
        F.lead(state).over(asc_window) != state, F.lead(start).over(asc_window)
    )
    merged_df = (
        runs_df.filter(is_boundary)
        .withColumn(
            "goes_on",
            F.col("is_first") & state.eqNullSafe(F.lag(state).over(asc_window)),
        )
        .withColumn("end", F.coalesce("end", next_change))
        .withColumn("end", F.min("end").over(desc_window))
        .filter(~F.col("goes_on"))
    )
    output_cols = [*key_cols, "start", "end", "state"]
    return (
        runs_df.filter(~is_boundary)
        .select(*output_cols)
        .union(merged_df.select(*output_cols))
    )
