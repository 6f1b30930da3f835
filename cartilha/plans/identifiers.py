"""Validate municipality IDs against the expected format and the two crosswalks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.checks import length_histogram
from cartilha.operators.keys import count_key_overlap
from cartilha.operators.profiling import Tables
from cartilha.operators.ranking import POSITION
from cartilha.operators.reshape import union_with_table_name, union_by_name
from cartilha.plans.lookups import (
    filter_known_states,
    filter_unknown_states,
    extract_state_prefix,
)
from cartilha.tables import MUNICIPALITY

ID_LENGTH = 7


def count_id_lengths(sources: Tables) -> DataFrame:
    """Count rows per table and ID length, flagging the valid length."""
    histograms = union_with_table_name(
        sources, lambda df: length_histogram(df, MUNICIPALITY)
    )
    return histograms.withColumn("valido", F.col("comprimento") == ID_LENGTH)


def find_unknown_prefixes(sources: Tables, state_prefixes: DataFrame) -> DataFrame:
    """Return ID prefixes that match no state, with their row counts and distinct ID counts."""
    return (
        filter_unknown_states(_ids(sources), state_prefixes)
        .groupBy("tabela", extract_state_prefix().alias("prefixo"))
        .agg(
            F.count("*").alias("linhas"),
            F.count_distinct(MUNICIPALITY).alias("municipios"),
        )
    )


def count_municipalities_per_state(
    sources: Tables, state_prefixes: DataFrame
) -> DataFrame:
    """Count distinct municipalities per table and state, adding a descending rank and the table total."""
    ids_with_state = filter_known_states(_ids(sources).distinct(), state_prefixes)
    state_counts = ids_with_state.groupBy("tabela", "uf").agg(
        F.count("*").alias("municipios")
    )
    table_window = Window.partitionBy("tabela")
    return state_counts.withColumns(
        {
            "total": F.sum("municipios").over(table_window),
            POSITION: F.row_number().over(
                table_window.orderBy(F.desc("municipios"), "uf")
            ),
        }
    )


def profile_name_crosswalk(names: DataFrame, results: DataFrame) -> DataFrame:
    """Profile the crosswalk's row count, duplicates and code lengths, and count unmatched codes and result IDs."""
    codes = names.selectExpr(f"codigo_municipio AS {MUNICIPALITY}")
    row_counts = codes.selectExpr(
        "count(*) AS linhas",
        f"count(*) - count(DISTINCT struct({MUNICIPALITY})) AS codigos_duplicados",
    )
    unmatched_counts = count_key_overlap(
        codes.dropna(), results.dropna(subset=MUNICIPALITY), [MUNICIPALITY]
    ).selectExpr("only_left AS codigos_sem_uso", "only_right AS ids_sem_nome")
    length_counts = length_histogram(codes, MUNICIPALITY).selectExpr(
        "concat('comprimento_', comprimento) AS metrica", "linhas AS valor"
    )
    return union_by_name(
        [
            *(
                df.unpivot([], None, "metrica", "valor")
                for df in (row_counts, unmatched_counts)
            ),
            length_counts,
        ]
    )


def _ids(sources: Tables) -> DataFrame:
    return union_with_table_name(sources, lambda df: df.select(MUNICIPALITY).dropna())
