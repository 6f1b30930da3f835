"""Analysis of coverage gaps between results and targets."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.operators.joins import lookup_join
from cartilha.operators.keys import (
    flag_key_presence,
    find_missing_keys,
    count_key_overlap,
)
from cartilha.operators.profiling import Tables
from cartilha.operators.reshape import union_by_name
from cartilha.tables import (
    MUNICIPAL_NETWORK_CODE,
    MUNICIPALITY,
    PUBLIC_NETWORK_CODE,
    RATE,
    STATE,
    YEAR,
)


def find_states_without_results(
    targets_df: DataFrame, silver_results_df: DataFrame
) -> DataFrame:
    """Return the (year, state) pairs that have a target but no public-network result."""
    return find_missing_keys(
        targets_df,
        silver_results_df.filter(F.col("rede") == tables.PUBLIC_NETWORK),
        [YEAR, STATE],
    )


def count_gaps_by_year(gaps_df: DataFrame) -> DataFrame:
    """Count the gaps from ``find_states_without_results`` per year."""
    return gaps_df.groupBy(YEAR).agg(F.count("*").alias("ufs_sem_resultado"))


def find_unexplained_gaps(
    gaps_df: DataFrame, unpublished_years: Collection[int]
) -> DataFrame:
    """Return the gaps from ``find_states_without_results``, excluding years with no published results."""
    return gaps_df.filter(~F.col(YEAR).isin(list(unpublished_years)))


def find_unmatched_municipalities(
    silver_results_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return the (year, municipality) pairs that have a municipal-network result or a target, but not both."""
    results_df = silver_results_df.filter(F.col("rede") == tables.MUNICIPAL_NETWORK)
    unmatched_df = flag_key_presence(
        results_df, targets_df, [YEAR, MUNICIPALITY]
    ).filter("in_left != in_right")
    return unmatched_df.selectExpr(
        YEAR, MUNICIPALITY, "IF(in_left, 'sem_meta', 'sem_resultado') AS lacuna"
    )


def count_entity_overlap(sources: Tables) -> DataFrame:
    """Count the municipalities and states in both Bronze results and targets, or on one side only."""
    municipal_df = sources[tables.MUNICIPAL_RESULTS.name]
    state_df = sources[tables.STATE_RESULTS.name]
    comparisons = {
        "municipio": (municipal_df, tables.MUNICIPAL_TARGETS, MUNICIPALITY),
        f"municipio_rede_{MUNICIPAL_NETWORK_CODE}": (
            municipal_df.filter(F.col("rede") == MUNICIPAL_NETWORK_CODE),
            tables.MUNICIPAL_TARGETS,
            MUNICIPALITY,
        ),
        f"uf_rede_{PUBLIC_NETWORK_CODE}": (
            state_df.filter(F.col("rede") == PUBLIC_NETWORK_CODE),
            tables.STATE_TARGETS,
            STATE,
        ),
    }
    return union_by_name(
        count_key_overlap(
            results_df.dropna(subset=key_col),
            sources[targets_table.name].dropna(subset=key_col),
            [key_col],
        ).selectExpr(
            f"'{name}' AS comparacao",
            "in_both AS em_ambas",
            "only_left AS so_resultado",
            "only_right AS so_meta",
        )
        for name, (results_df, targets_table, key_col) in comparisons.items()
    )


def find_orphan_state_results(
    results_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return Bronze results of all networks for states with a target but no public-network result in any year."""
    orphan_states_df = find_missing_keys(
        targets_df, results_df.filter(F.col("rede") == PUBLIC_NETWORK_CODE), [STATE]
    )
    return lookup_join(
        results_df.select(STATE, YEAR, "rede"), orphan_states_df, [STATE], "left_semi"
    )


def count_target_matches_by_network(
    results_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Count, per year and network code, how many municipalities with a target have a result, and a matching rate.

    Targets have no network code; the network they refer to is the one whose rates match theirs. All join
    inputs are deduplicated, with at most one row per network and join key.
    """
    key_cols = [MUNICIPALITY, YEAR]
    target_rates_df = (
        targets_df.select(*key_cols, RATE).dropna(subset=MUNICIPALITY).distinct()
    )
    target_keys_df = target_rates_df.select(key_cols).distinct()
    result_rates_df = (
        results_df.select(*key_cols, RATE, "rede").dropna(subset="rede").distinct()
    )

    compared_df = result_rates_df.join(
        target_rates_df.withColumn("same", F.lit(True)), [*key_cols, RATE], "left"
    )
    per_municipality_df = compared_df.groupBy(*key_cols, "rede").agg(
        F.max("same").alias("same")
    )
    per_network_df = (
        per_municipality_df.join(
            target_keys_df.withColumn("targeted", F.lit(True)), key_cols, "left"
        )
        .groupBy(YEAR, "rede")
        .agg(
            F.count("targeted").alias("com_resultado"),
            F.count("same").alias("mesma_taxa"),
        )
    )
    return per_network_df.join(
        target_keys_df.groupBy(YEAR).count(), YEAR, "left"
    ).selectExpr(
        YEAR, "rede", "coalesce(count, 0) AS metas", "com_resultado", "mesma_taxa"
    )


def summarize_collection_gaps(
    indicator_df: DataFrame, silver_results_df: DataFrame
) -> DataFrame:
    """Count municipalities with no target, no result or low participation, per year and state."""
    key_cols = [YEAR, "uf", MUNICIPALITY]
    flag_cols = ["possui_meta", "possui_resultado", "baixa_confiabilidade"]
    results_df = silver_results_df.filter(
        F.col("rede") == tables.MUNICIPAL_NETWORK
    ).selectExpr(
        *key_cols,
        "false AS possui_meta",
        f"{RATE} IS NOT NULL AS possui_resultado",
        "false AS baixa_confiabilidade",
    )
    combined_df = indicator_df.select(*key_cols, *flag_cols).unionByName(results_df)
    municipalities_df = combined_df.groupBy(key_cols).agg(
        *(F.bool_or(flag).alias(flag) for flag in flag_cols)
    )
    return municipalities_df.groupBy(YEAR, "uf").agg(
        F.count("*").alias("municipios"),
        F.count_if(~F.col("possui_meta")).alias("sem_meta"),
        F.count_if(~F.col("possui_resultado")).alias("sem_resultado"),
        F.count_if("baixa_confiabilidade").alias("baixa_participacao"),
    )
