"""Summaries and coverage checks for the data dictionary's code-to-label mappings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.profiling import Tables, value_counts
from cartilha.operators.ranking import top_n_per_group
from cartilha.operators.reshape import create_literal_df
from cartilha.tables import CODED_COLUMNS

MAX_EXAMPLE_CODES = 5

_COLUMN_KEY = ["id_tabela", "nome_coluna"]


def summarize_codes(dictionary_df: DataFrame) -> DataFrame:
    """Return the distinct code count, the lowest codes as examples and the years covered, per table and column."""
    entries_df = dictionary_df.dropna(subset=_COLUMN_KEY)
    lowest_codes_df = top_n_per_group(
        entries_df.select(*_COLUMN_KEY, "chave").dropna().distinct(),
        _COLUMN_KEY,
        ["chave"],
        MAX_EXAMPLE_CODES,
    )
    examples_df = lowest_codes_df.groupBy(_COLUMN_KEY).agg(
        F.sort_array(F.collect_list("chave")).alias("examples")
    )
    summary_df = entries_df.groupBy(_COLUMN_KEY).agg(
        F.count_distinct("chave").alias("qtd_chaves"),
        F.min("cobertura_temporal").alias("cobertura"),
    )
    return summary_df.join(examples_df, _COLUMN_KEY, "left").select(
        *_COLUMN_KEY,
        "qtd_chaves",
        F.concat_ws(", ", "examples").alias("exemplo_chaves"),
        "cobertura"
    )


def labels(
    dictionary_df: DataFrame, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Return the distinct code-to-label mappings for ``columns`` in every table."""
    entries_df = dictionary_df.filter(F.col("nome_coluna").isin(*columns))
    return entries_df.select("nome_coluna", "id_tabela", "chave", "valor").distinct()


def check_column_coverage(
    sources: Tables, dictionary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report, per table and column, whether the column exists and has codes in the dictionary."""
    presence_rows = [
        (name, column, column in df.columns)
        for name, df in sources.items()
        for column in columns
    ]
    presence_df = create_literal_df(
        dictionary_df.sparkSession,
        presence_rows,
        "tabela string, coluna string, presente boolean",
    )
    code_counts_df = (
        dictionary_df.groupBy(_COLUMN_KEY)
        .agg(F.count_distinct("chave"))
        .toDF("tabela", "coluna", "qtd_chaves")
    )
    coverage_df = presence_df.join(code_counts_df, ["tabela", "coluna"], "left").fillna(
        {"qtd_chaves": 0}
    )
    return coverage_df.withColumn("decodificada", F.expr("presente AND qtd_chaves > 0"))


def find_unmapped_codes(
    sources: Tables, dictionary_df: DataFrame, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Return the codes in the source tables that have no dictionary label, with their row counts."""
    observed_df = (
        value_counts(sources, columns, "int")
        .dropna()
        .withColumn("chave", F.col("valor").cast("string"))
    )
    mapped_df = (
        dictionary_df.dropna(subset="valor")
        .select(*_COLUMN_KEY, "chave")
        .toDF("tabela", "coluna", "chave")
        .distinct()
    )
    return observed_df.join(mapped_df, mapped_df.columns, "left_anti").selectExpr(
        "tabela", "coluna", "valor AS codigo", "linhas"
    )
