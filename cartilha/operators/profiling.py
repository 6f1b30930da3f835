"""Data profiling for any set of tables. Functions take DataFrames by name and report the name in a ``tabela`` column.

Window functions here run only on aggregated counts: one row per table, year or listed value.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.numbers import percentage
from cartilha.operators.ranking import POSITION, top_n, top_n_per_group
from cartilha.operators.reshape import create_literal_df, melt, union_with_table_name

NULL_LABEL = "(NULO)"

Tables = Mapping[str, DataFrame]


def summarize_existing_columns(
    tables: Tables,
    columns: Sequence[str],
    summarize: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Summarize the ``columns`` present in each table and union the results. Tables with none are skipped."""
    cols_by_table = {
        name: [column for column in columns if column in df.columns]
        for name, df in tables.items()
    }
    return union_with_table_name(
        {
            name: summarize(tables[name], cols)
            for name, cols in cols_by_table.items()
            if cols
        }
    )


def row_counts(tables: Tables) -> DataFrame:
    """Return each table's row count as ``linhas``, with 0 for an empty table."""
    return union_with_table_name(tables, lambda df: df.selectExpr("count(*) AS linhas"))


def table_sizes(tables: Tables) -> DataFrame:
    """Return row and column counts per table, largest first, along with the total row count."""
    sizes_df = union_with_table_name(
        tables,
        lambda df: df.selectExpr("count(*) AS linhas", f"{len(df.columns)} AS colunas"),
    )
    ranked_df = top_n(sizes_df, [F.desc("linhas"), "tabela"], len(tables))
    return ranked_df.selectExpr(
        "tabela", POSITION, "linhas", "colunas", "sum(linhas) OVER () AS total_linhas"
    )


def null_counts(tables: Tables) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""

    def count_nulls(df: DataFrame) -> DataFrame:
        null_count_exprs = (
            f"count(*) - count(`{name}`) AS `{name}`" for name in df.columns
        )
        return df.selectExpr("count(*) AS _rows", *null_count_exprs).unpivot(
            "_rows", None, "coluna", "nulos"
        )

    null_pct = percentage(F.col("nulos"), F.col("_rows")).alias("percentual")
    return (
        union_with_table_name(tables, count_nulls)
        .filter("nulos > 0")
        .select("tabela", "coluna", "nulos", null_pct)
    )


def period_coverage(tables: Tables, period_col: str) -> DataFrame:
    """Count rows per table and year, with each table's year range. Tables without ``period_col`` are marked static."""

    def count_by_period(df: DataFrame) -> DataFrame:
        if period_col in df.columns:
            return df.groupBy(period_col).agg(
                F.count("*").alias("linhas"), F.lit(False).alias("estatica")
            )
        return df.selectExpr(
            f"int(NULL) AS {period_col}", "count(*) AS linhas", "true AS estatica"
        )

    table_window = Window.partitionBy("tabela")
    return union_with_table_name(tables, count_by_period).select(
        "tabela",
        period_col,
        "linhas",
        F.min(period_col).over(table_window).alias("primeiro_ano"),
        F.max(period_col).over(table_window).alias("ultimo_ano"),
        F.when(~F.col("estatica"), F.count(period_col).over(table_window)).alias(
            "qtd_anos"
        ),
        "estatica",
    )


def value_counts(
    tables: Tables, columns: Sequence[str], sql_type: str = "string"
) -> DataFrame:
    """Count rows (``linhas``) per value (``valor``) of each categorical column (``coluna``), including nulls.

    Rows are pre-aggregated by value combination, so only the distinct combinations are cast and unpivoted.
    """

    def count_combinations(df: DataFrame, cols: list[str]) -> DataFrame:
        return melt(
            df.groupBy(cols).agg(F.count("*").alias("linhas")),
            ["linhas"],
            cols,
            sql_type,
        )

    partial_counts_df = summarize_existing_columns(tables, columns, count_combinations)
    return partial_counts_df.groupBy("tabela", "coluna", "valor").agg(
        F.sum("linhas").alias("linhas")
    )


def most_frequent_values(
    tables: Tables, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return each column's top values with their percentage of rows. Null is listed but not counted as distinct."""
    group_cols = ["tabela", "coluna"]
    counts_df = value_counts(tables, columns)
    totals_df = counts_df.groupBy(group_cols).agg(
        F.sum("linhas").alias("_rows"), F.count("valor").alias("valores_unicos")
    )
    top_df = top_n_per_group(
        counts_df.fillna({"valor": NULL_LABEL}),
        group_cols,
        [F.desc("linhas"), "valor"],
        limit,
    )
    row_pct = percentage(F.col("linhas"), F.col("_rows")).alias("percentual")
    return top_df.join(totals_df, group_cols).select(
        *group_cols, POSITION, "valor", "linhas", row_pct, "valores_unicos"
    )


def value_presence(
    tables: Tables, column: str, expected_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows per non-null value of ``column``. Each table's ``expected_values`` are included even if absent."""
    counts_df = value_counts(tables, [column]).drop("coluna").dropna()
    zero_counts = [
        (name, value, 0) for name, values in expected_values.items() for value in values
    ]
    return (
        counts_df.union(
            create_literal_df(
                counts_df.sparkSession,
                zero_counts,
                "tabela string, valor string, linhas bigint",
            )
        )
        .groupBy("tabela", F.col("valor").alias(column))
        .agg(F.sum("linhas").alias("linhas"))
        .withColumn("presente", F.col("linhas") > 0)
    )
