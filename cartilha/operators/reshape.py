"""Union, unpivot, pivot and deduplication operators.

Aggregating strings or structs makes Spark use a sort-based aggregate, which is much faster when the first
key column has high cardinality. Callers therefore list the ID before the year.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.functions.literals import nested_literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(
    tables: Mapping[str, DataFrame],
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Union the tables, or a summary of each, with the table name in a leading ``tabela`` column."""
    return union_by_name(
        (summarize(df) if summarize else df).select(F.lit(name).alias("tabela"), "*")
        for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small constant DataFrame. Unlike ``createDataFrame``, it has a known size and needs no Python worker."""
    column_names = StructType.fromDDL(ddl).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, f"array<struct<{ddl}>>"))
    )


def melt(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], sql_type: str
) -> DataFrame:
    """Unpivot ``value_cols`` into name (``coluna``) and value (``valor``) columns, keeping ``id_cols``."""
    cast_df = df.selectExpr(
        *id_cols, *(f"CAST(`{name}` AS {sql_type}) AS `{name}`" for name in value_cols)
    )
    return cast_df.unpivot(list(id_cols), None, "coluna", "valor")


def pivot_means(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    suffixes: Mapping[str, str],
    measure_cols: Sequence[str],
    attribute_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with the mean of each measure per pivot value, as ``<measure>_<suffix>``.

    Pivot values not in ``suffixes`` are ignored, and groups whose means are all null are dropped. The output
    schema is the same regardless of which values occur. ``attribute_cols`` describe the group and are passed
    through; if they vary within a group, the maximum is used.
    """
    mean_exprs = {
        f"{measure}_{suffix}": F.avg(F.when(F.col(pivot_col) == value, F.col(measure)))
        for measure in measure_cols
        for value, suffix in suffixes.items()
    }
    return (
        df.filter(F.col(pivot_col).isin(*suffixes))
        .groupBy(*group_cols)
        .agg(
            *(F.max(name).alias(name) for name in attribute_cols),
            *(expr.alias(name) for name, expr in mean_exprs.items()),
        )
        .dropna(how="all", subset=list(mean_exprs))
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (ascending, nulls last).

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    sort_key = F.struct(
        *(expr for name in order_by for expr in (F.isnull(name), F.col(name)))
    )
    payload = F.struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(F.min_by(payload, sort_key).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by`` (ascending, nulls first). Other columns break ties.

    As in ``first_per_key``, hot keys are partially aggregated before the shuffle. Any ``aggregates`` are
    computed over all of a key's rows and added as columns.
    """
    other_cols = (name for name in df.columns if name not in (*key_cols, *order_by))
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    deduplicated_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    return deduplicated_df.select(*key_cols, "_row.*", *aggregates)
