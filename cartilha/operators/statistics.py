"""Descriptive statistics: scalable exact computations and single-pass approximations using sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import round_half_away
from cartilha.operators.joins import lookup_join
from cartilha.operators.profiling import Tables, summarize_existing_columns
from cartilha.operators.ranking import with_running_total
from cartilha.operators.reshape import create_literal_df, melt
from cartilha.runtime.scratch import materialize_if_large

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Limits the relative rank error to 0.1%.
QUANTILE_ACCURACY = 1_000

# 2^15 HyperLogLog registers give a standard error of about 0.6% using 32 KB per sketch.
DISTINCT_SKETCH_BITS = 15


def describe(tables: Tables, columns: Sequence[str], decimals: int = 2) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles, ignoring nulls.

    Spark's ``percentile`` collects all distinct values of a column in one task. Here they stay distributed:
    a cumulative count gives each value its rank range, and the quartiles are selected by rank.
    """
    group_cols = ["tabela", "coluna"]
    values_df = summarize_existing_columns(tables, columns, _numeric_cells)
    histogram_df = materialize_if_large(
        values_df.groupBy(*group_cols, "valor").agg(F.count("valor").alias("n"))
    )
    mean = F.try_divide(F.sum(F.col("valor") * F.col("n")), F.sum("n"))
    totals_df = materialize_if_large(
        histogram_df.groupBy(group_cols).agg(
            F.sum("n").alias("contagem"), mean.alias("media")
        )
    )
    ranked_df = lookup_join(
        with_running_total(histogram_df, group_cols, ["valor"], F.col("n"), "up_to"),
        totals_df,
        group_cols,
    )
    stat_exprs = {
        "media": F.first("media"),
        "desvio": F.expr(
            "sqrt(try_divide(sum(n * pow(valor - media, 2)), sum(n) - 1))"
        ),
        "minimo": F.min("valor"),
        **{name: _quantile(fraction) for name, fraction in QUARTILES.items()},
        "maximo": F.max("valor"),
    }
    rounded_exprs = (
        round_half_away(expr, decimals).alias(name) for name, expr in stat_exprs.items()
    )
    return ranked_df.groupBy(group_cols).agg(
        F.sum("n").alias("contagem"), *rounded_exprs
    )


def approximate_quartiles(
    rows: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per group, ignoring nulls."""
    estimates = F.percentile_approx(column, list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        rows.filter(F.isnotnull(column))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("contagem"),
            F.min(column).alias("minimo"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(column).alias("maximo"),
        )
    )


def approximate_distinct(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count per group and column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("coluna"),
            F.count(name).alias("preenchidos"),
            F.hll_sketch_estimate(F.hll_sketch_agg(name, DISTINCT_SKETCH_BITS)).alias(
                "distintos"
            ),
        )
        for name in columns
    ]
    return (
        rows.groupBy(*group_cols)
        .agg(F.array(column_stats).alias("_columns"))
        .select(*group_cols, F.inline("_columns"))
    )


def _numeric_cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` as doubles, adding a null placeholder for each so that empty tables are described too."""
    placeholders_df = create_literal_df(
        rows.sparkSession,
        [(name, None) for name in columns],
        "coluna string, valor double",
    )
    return melt(rows, [], columns, "double").union(placeholders_df)


def _quantile(fraction: float) -> Column:
    """Linearly interpolate between the two values around the zero-based position ``fraction * (count - 1)``."""
    position = f"((contagem - 1) * {fraction}D)"
    lower = f"min(valor) FILTER (WHERE up_to > floor({position}))"
    upper = f"min(valor) FILTER (WHERE up_to > ceil({position}))"
    return F.expr(f"{lower} + ({upper} - {lower}) * first({position} % 1)")
