"""Rankings and running totals that avoid moving a large table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup_join
from cartilha.runtime.scratch import materialize
from cartilha.runtime.sizing import is_small

POSITION = "posicao"

Order = Sequence[Column | str]


def top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1. Each task emits only its local top N."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(POSITION), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows, numbered from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(POSITION, row_number).filter(F.col(POSITION) <= limit)


def with_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort by ``order_by`` and add a global row number starting at 1."""
    numbered_df = with_running_total(df, [], order_by, F.lit(1), POSITION)
    return numbered_df.select(F.col(POSITION).cast("int"), *df.columns).orderBy(
        POSITION
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of ``value`` per group, ordered by ``order_by``. Group keys must be non-null.

    Large inputs are range-partitioned. Each partition's running total is computed independently and then
    offset by the total of the preceding partitions, so a single group can span many tasks.
    """
    if is_small(df):
        return df.withColumn(
            output_col, F.sum(value).over(_cumulative_window(group_cols, order_by))
        )

    # Break ties by source partition ID, so that many rows with the same sort key can span several ranges.
    repartitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*group_cols, *order_by, "_origin")
    # Range boundaries are sampled, so materialize to give both consumers below the same partition assignment.
    ranged_df = materialize(
        repartitioned_df.withColumn("_range", F.spark_partition_id())
    )
    partition_cols = [*group_cols, "_range"]
    total = F.col("_total")
    offsets_df = (
        ranged_df.groupBy(*partition_cols)
        .agg(F.sum(value).alias("_total"))
        .select(
            *partition_cols,
            (
                F.sum(total).over(_cumulative_window(group_cols, ["_range"])) - total
            ).alias("_offset")
        )
    )
    with_offsets_df = lookup_join(ranged_df, materialize(offsets_df), partition_cols)
    local_running_total = F.sum(value).over(
        _cumulative_window(partition_cols, order_by)
    )
    return with_offsets_df.select(
        *df.columns, (F.col("_offset") + local_running_total).alias(output_col)
    )


def _cumulative_window(group_cols: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
