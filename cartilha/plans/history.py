"""Reports on Bronze load history and changes between loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.operators.joins import lookup_join
from cartilha.operators.reshape import melt, union_with_table_name, union_by_name
from cartilha.plans.lookups import (
    build_label_lookup,
    build_name_lookup,
    build_state_lookup,
    extract_state_prefix,
)
from cartilha.runtime.concurrency import map_in_parallel
from cartilha.runtime.scratch import materialize_if_large
from cartilha.sources.bronze import Bronze
from cartilha.tables import CODED_COLUMNS, INGESTED_AT, MUNICIPALITY, RATE, YEAR, Table


def build_snapshot_catalog(
    bronze: Bronze, source_tables: Sequence[Table] = tables.SOURCES
) -> DataFrame:
    """List all snapshots with row counts, flagging the latest per table and year (the one Silver reads)."""
    load_timestamps = union_with_table_name(
        {
            table.name: bronze.history(table).select(*table.partition_by, INGESTED_AT)
            for table in source_tables
        }
    )
    snapshots = load_timestamps.groupBy("tabela", YEAR, INGESTED_AT).agg(
        F.count("*").alias("linhas")
    )
    latest_timestamp = F.max(INGESTED_AT).over(Window.partitionBy("tabela", YEAR))
    return snapshots.withColumn("mais_recente", F.col(INGESTED_AT) == latest_timestamp)


def find_rate_revisions(history: DataFrame, entity_column: str) -> DataFrame:
    """Find the rates each load inserted, deleted or updated relative to the previous load of the same year.

    Rates are keyed by ``entity_column``, grade and network. Each row is used in two comparisons: as the new
    side for its own load and as the old side for the next load. A single aggregation then computes all diffs
    without a join between loads.
    """
    key_columns = (entity_column, "serie", "rede")
    load_window = Window.partitionBy(YEAR).orderBy(INGESTED_AT)
    adjacent_loads = {
        "previous_load": F.lag(INGESTED_AT).over(load_window),
        "next_load": F.lead(INGESTED_AT).over(load_window),
    }
    loads = history.select(YEAR, INGESTED_AT).distinct().withColumns(adjacent_loads)
    stacked_df = lookup_join(
        history, materialize_if_large(loads), [YEAR, INGESTED_AT]
    ).selectExpr(
        YEAR,
        *key_columns,
        RATE,
        f"stack(2, true, IF(previous_load IS NULL, NULL, {INGESTED_AT}), false, next_load) AS (is_new, later_load)",
    )
    is_new = F.col("is_new")
    change_type = (
        F.when(F.every(is_new), "incluido")
        .when(F.every(~is_new), "removido")
        .otherwise("alterado")
    )
    comparison_df = (
        stacked_df.dropna(subset="later_load")
        .groupBy(YEAR, F.col("later_load").alias(INGESTED_AT), *key_columns)
        .agg(
            change_type.alias("mudanca"),
            F.max(F.when(~is_new, F.col(RATE))).alias("taxa_anterior"),
            F.max(F.when(is_new, F.col(RATE))).alias("taxa_nova"),
        )
    )
    return comparison_df.filter(
        "mudanca != 'alterado' OR taxa_anterior IS DISTINCT FROM taxa_nova"
    )


def compute_lookup_change_impact(bronze: Bronze) -> DataFrame:
    """Count the municipal results affected by the latest lookup changes, per year and derived column.

    Lookup loads are not tied to a year, so this shows which years need a rebuild. Rows are pre-aggregated
    by lookup key, and only those counts are joined to the changed entries.
    """
    results, *latest_lookups = bronze.newest_of(
        [tables.MUNICIPAL_RESULTS, *tables.LOOKUPS]
    ).values()
    previous_lookups = map_in_parallel(
        bronze.spark, lambda lookup: _read_previous_load(bronze, lookup), tables.LOOKUPS
    )
    join_keys = ["chave", "coluna"]
    changed_entries = (
        union_by_name(
            [
                _union_lookup_entries("old", *previous_lookups),
                _union_lookup_entries("new", *latest_lookups),
            ]
        )
        .groupBy(join_keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("old IS DISTINCT FROM new")
    )
    results_with_keys = results.withColumns(
        {"uf": extract_state_prefix(), "nome_municipio": F.col(MUNICIPALITY)}
    )
    key_counts = (
        melt(
            results_with_keys,
            [YEAR],
            [*CODED_COLUMNS, "uf", "nome_municipio"],
            "string",
        )
        .groupBy(F.col("valor").alias("chave"), "coluna", YEAR)
        .agg(F.count("*").alias("linhas"))
    )
    change_conditions = {
        "ganhos": "old IS NULL AND new IS NOT NULL",
        "perdidos": "old IS NOT NULL AND new IS NULL",
        "alterados": "old != new",
    }
    aggregations = (
        F.expr(f"sum(IF({condition}, linhas, 0)) AS {change_type}")
        for change_type, condition in change_conditions.items()
    )
    return (
        key_counts.join(changed_entries, join_keys, "left")
        .groupBy(YEAR, "coluna")
        .agg(*aggregations)
    )


def _read_previous_load(bronze: Bronze, lookup: Table) -> DataFrame:
    """Read the lookup's previous load, falling back to the latest if there is no earlier one."""
    latest_timestamp = bronze.newest_loads(lookup).get(None)
    if latest_timestamp and bronze.as_of(latest_timestamp).newest_loads(lookup):
        return bronze.as_of(latest_timestamp).newest(lookup)
    return bronze.newest(lookup)


def _union_lookup_entries(
    value_column: str,
    dictionary: DataFrame,
    state_prefixes: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """Union all three lookups into ``coluna`` (derived column), ``chave`` (string key) and ``value_column``."""
    lookups_by_column = {
        column: build_label_lookup(dictionary, tables.MUNICIPAL_RESULTS, column)
        for column in CODED_COLUMNS
    }
    lookups_by_column |= {
        "uf": build_state_lookup(state_prefixes),
        "nome_municipio": build_name_lookup(names),
    }
    return union_by_name(
        entries.toDF("chave", value_column).selectExpr(
            f"'{column}' AS coluna", "string(chave) AS chave", value_column
        )
        for column, entries in lookups_by_column.items()
    )
