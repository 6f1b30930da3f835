"""Data quality checks that report findings as rows without modifying or rejecting data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.keys import count_key_overlap


def audit_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    required: Sequence[str],
    decoded: Sequence[str],
) -> DataFrame:
    """Run three checks in a single pass, returning rows of ``secao``, ``item`` and the count ``valor``.

    Counts duplicate rows (beyond the first per key), nulls in each ``required`` column, and, for each
    ``decoded`` column, rows that have a code in ``<column>_codigo`` but no label.
    """
    conditions = {("nulos", name): f"{name} IS NULL" for name in required} | {
        ("decodificacao", name): f"{name}_codigo IS NOT NULL AND {name} IS NULL"
        for name in decoded
    }
    count_exprs = {("duplicidade", "linhas_duplicadas"): "count(*) - 1"} | {
        check: f"count_if({condition})" for check, condition in conditions.items()
    }
    per_key_df = df.groupBy(*key_cols).agg(
        *(F.expr(f"{expr} AS _{i}") for i, expr in enumerate(count_exprs.values()))
    )
    totals_df = per_key_df.selectExpr(
        *(f"coalesce(sum(_{i}), 0) AS _{i}" for i in range(len(count_exprs)))
    )
    stack_args = ", ".join(
        f"'{section}', '{item}', _{i}" for i, (section, item) in enumerate(count_exprs)
    )
    return totals_df.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (secao, item, valor)"
    )


def audit_references(
    results_df: DataFrame, targets_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Count the distinct unmatched keys on each side, using the same output schema as ``audit_rows``."""
    counts_df = count_key_overlap(results_df, targets_df, key_cols).selectExpr(
        "'integridade_referencial' AS secao",
        "only_left AS sem_meta_correspondente",
        "only_right AS sem_resultado_correspondente",
    )
    return counts_df.unpivot("secao", None, "item", "valor")


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return duplicate keys with their row count (``linhas``) and distinct value count (``valores``)."""
    per_key_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("linhas"), F.count_distinct(value_col).alias("valores")
    )
    return per_key_df.filter("linhas > 1")


def length_histogram(df: DataFrame, column: str) -> DataFrame:
    """Count rows (``linhas``) by the length (``comprimento``) of the column's non-null values."""
    lengths_df = df.select(F.length(column).alias("comprimento")).dropna()
    return lengths_df.groupBy("comprimento").agg(F.count("*").alias("linhas"))
