"""Read undeclared columns introduced by schema drift in deliveries.

Silver and the Gold indicators store them all in a single map column, ``colunas_novas``. This avoids schema changes
to stored files and SQL tables, and allows names that differ only in case or collide with existing lake columns.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.lake import Lake
from cartilha.operators.reshape import union_with_table_name
from cartilha.tables import (
    GOLD,
    MUNICIPALITY,
    NEW_COLUMNS,
    RATE,
    SILVER,
    STATE,
    TARGET,
    YEAR,
    Table,
)

TABLES_WITH_NEW_COLUMNS = tuple(
    table for table in (*SILVER, *GOLD) if NEW_COLUMNS in table.columns
)


def flatten_new_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Promote the named map entries to top-level columns, using null for missing keys."""
    columns = (
        F.try_element_at(NEW_COLUMNS, F.lit(name)).alias(name) for name in column_names
    )
    return df.select("*", *columns).drop(NEW_COLUMNS)


def explode_new_columns(
    lake: Lake, selected_tables: Iterable[Table] = TABLES_WITH_NEW_COLUMNS
) -> DataFrame:
    """Explode each stored row's new columns into ``coluna`` and ``valor``. Rows with none appear once with nulls."""

    def read_and_explode(table: Table) -> DataFrame:
        entity_expr = next(
            (name for name in (MUNICIPALITY, STATE) if name in table.columns),
            "string(NULL)",
        )
        target_expr = TARGET if TARGET in table.columns else f"double(NULL) AS {TARGET}"
        explode_expr = f"explode_outer({NEW_COLUMNS}) AS (coluna, valor)"
        return (
            lake.table(table)
            .read()
            .selectExpr(
                YEAR, f"{entity_expr} AS entidade", RATE, target_expr, explode_expr
            )
        )

    return union_with_table_name(
        {table.name: read_and_explode(table) for table in selected_tables}
    )
