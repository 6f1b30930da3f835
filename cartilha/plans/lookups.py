"""Enrich rows with labels, states and names from the three lookup tables.

Lookups preserve the row count. Unmatched keys resolve to null, and duplicate keys resolve to the maximum value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import max_per_key, lookup_join
from cartilha.tables import CODED_COLUMNS, MUNICIPALITY, Table

STATE_PREFIX_LENGTH = 2


def extract_state_prefix() -> Column:
    """Extract the state prefix from the municipality ID."""
    return F.substring(MUNICIPALITY, 1, STATE_PREFIX_LENGTH)


def build_label_lookup(dictionary: DataFrame, table: Table, column: str) -> DataFrame:
    """Build a lookup from code (``<column>_codigo``) to dictionary label for one column of a table."""
    code = F.col("chave").try_cast("int")
    in_scope = (F.col("id_tabela") == table.name) & (F.col("nome_coluna") == column)
    # Codes are always written in canonical form, so a key such as "03" must not match the code 3.
    entries = dictionary.filter(in_scope & (code.cast("string") == F.col("chave")))
    return entries.select(code, "valor").toDF(f"{column}_codigo", column)


def build_state_lookup(state_prefixes: DataFrame) -> DataFrame:
    """Build a lookup from municipality ID prefix (``prefixo``) to state (``uf``)."""
    entries = state_prefixes.selectExpr("string(ibge_code) AS prefixo", "uf")
    return entries.filter(f"length(prefixo) <= {STATE_PREFIX_LENGTH}")


def build_name_lookup(names: DataFrame) -> DataFrame:
    """Build a lookup from municipality ID to ``nome_municipio``."""
    return names.selectExpr(f"codigo_municipio AS {MUNICIPALITY}", "nome_municipio")


def decode(
    df: DataFrame,
    dictionary: DataFrame,
    table: Table,
    columns: tuple[str, ...] = CODED_COLUMNS,
) -> DataFrame:
    """Replace codes with the dictionary labels for ``table``, keeping each code as ``<column>_codigo``."""
    for column in columns:
        code_column = f"{column}_codigo"
        labels = max_per_key(
            build_label_lookup(dictionary, table, column), code_column, column
        )
        df = lookup_join(
            df.withColumnRenamed(column, code_column), labels, [code_column]
        )
    return df


def with_state(df: DataFrame, state_prefixes: DataFrame) -> DataFrame:
    """Add ``uf``, the state of the row's municipality."""
    # Safe to broadcast: only 109 integers fit in two characters, which bounds the lookup size.
    states = F.broadcast(
        max_per_key(build_state_lookup(state_prefixes), "prefixo", "uf")
    )
    return (
        df.withColumn("prefixo", extract_state_prefix())
        .join(states, "prefixo", "left")
        .drop("prefixo")
    )


def filter_known_states(df: DataFrame, state_prefixes: DataFrame) -> DataFrame:
    """Return rows whose municipality maps to a state, with ``uf`` added."""
    return with_state(df, state_prefixes).filter("uf IS NOT NULL")


def filter_unknown_states(df: DataFrame, state_prefixes: DataFrame) -> DataFrame:
    """Return rows with no matching state, the complement of ``filter_known_states``."""
    return with_state(df, state_prefixes).filter("uf IS NULL").drop("uf")


def with_municipality_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``nome_municipio``. The lookup grows with the data, so it is broadcast only when small enough."""
    return lookup_join(
        df,
        max_per_key(build_name_lookup(names), MUNICIPALITY, "nome_municipio"),
        [MUNICIPALITY],
    )
