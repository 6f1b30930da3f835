"""Queries that build, refresh and register the Silver and Gold tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartilha import tables
from cartilha.lake import Lake
from cartilha.operators.reshape import create_literal_df
from cartilha.plans import events, gold, inventory, new_columns, rate_history, silver
from cartilha.plans.batch import run_batch
from cartilha.queries.inputs import (
    build_gold_lake,
    build_silver_lake,
    load_packed_delivery,
)
from cartilha.runtime.scratch import materialize
from cartilha.sources.bronze import Bronze
from cartilha.tables import DEFICIT, MUNICIPALITY, RATE, SCORE, TARGET, YEAR, Table

# The refresh queries build the lake as of this timestamp and then apply the later loads incrementally.
LAST_BUILD_TIME = datetime(2026, 5, 1, tzinfo=UTC)

AS_OF_DATE = datetime(2026, 1, 1, tzinfo=UTC)
REQUESTED_YEARS = (2023, 2024, 2025, 2026)

_EXCLUDED_COLUMNS = (tables.UPDATED_AT, tables.NEW_COLUMNS, *tables.LAST_EVENT_FIELDS)


def silver_municipal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipal results with labels, state and municipality name. Rows with an unknown state are quarantined."""
    return _build_and_read_silver(spark, data_dir, tables.SILVER_MUNICIPAL_RESULTS)


def silver_state_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state results with their networks and grades decoded."""
    return _build_and_read_silver(spark, data_dir, tables.SILVER_STATE_RESULTS)


def silver_municipal_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest municipal targets for each year."""
    return _build_and_read_silver(spark, data_dir, tables.SILVER_MUNICIPAL_TARGETS)


def silver_state_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state targets for each year."""
    return _build_and_read_silver(spark, data_dir, tables.SILVER_STATE_TARGETS)


def silver_national_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loads of national targets into a single file, oldest first, each overwriting only its own years."""
    lake = Lake.scratch(spark, data_dir)
    for load_time, years in lake.bronze.loads(tables.NATIONAL_TARGETS).items():
        silver.merge_load(
            lake, tables.NATIONAL_TARGETS, load_time, years
        ).raise_errors()
    return (
        lake.table(tables.SILVER_NATIONAL_TARGETS)
        .read(missing_ok=True)
        .drop(*_EXCLUDED_COLUMNS)
    )


def silver_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods and origin of each municipal rate, across all loads and events."""
    lake = Lake.scratch(spark, data_dir)
    rate_history.rebuild(lake)
    return lake.table(rate_history.RATE_HISTORY).read()


def silver_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student microdata with labels, state and municipality name."""
    return _build_and_read_silver(spark, data_dir, tables.SILVER_STUDENTS)


def silver_quarantined_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal results that the Silver build quarantined because their ID maps to no known state."""
    lake = build_silver_lake(spark, data_dir, [tables.SILVER_MUNICIPAL_RESULTS])
    return lake.table(tables.RESULTS_WITHOUT_STATE).read()


def silver_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all Silver tables and report the row count, partition count and mean rate of each stored year."""
    summary = inventory.summarize_stored_years(
        build_silver_lake(spark, data_dir), tables.SILVER
    )
    return summary.withColumnRenamed("media", "taxa_media")


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an earlier Silver build by rebuilding only the years loaded since, and summarize each year."""
    lake = Lake.scratch(spark, data_dir)
    build_run = silver.rebuild(
        lake.as_of(LAST_BUILD_TIME, tables.YEARLY_SOURCES)
    ).raise_errors()
    refresh_run = silver.refresh(
        lake, lake.bronze.changes_since(LAST_BUILD_TIME, tables.SOURCES)
    ).raise_errors()
    report = inventory.summarize_refresh(lake, tables.SILVER, build_run, refresh_run)
    return report.withColumnRenamed("media", "taxa_media")


def silver_stale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years of an earlier Silver build that later loads made stale, without using change notifications."""
    lake = Lake.scratch(spark, data_dir)
    silver.rebuild(lake.as_of(LAST_BUILD_TIME, tables.YEARLY_SOURCES)).raise_errors()
    return inventory.find_stale_years(lake)


def silver_partition_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read individual year partitions of the Silver results and list the states in each."""
    results = [tables.SILVER_MUNICIPAL_RESULTS, tables.SILVER_STATE_RESULTS]
    return inventory.summarize_year_partitions(
        build_silver_lake(spark, data_dir, results), results, REQUESTED_YEARS
    )


def gold_target_municipal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's rate to its target for the same year."""
    return _build_and_read_gold(spark, data_dir, tables.GOLD_MUNICIPAL_INDICATOR)


def gold_target_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's rate to its target for the same year."""
    return _build_and_read_gold(spark, data_dir, tables.GOLD_STATE_INDICATOR)


def gold_target_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the national rate to its target for each year."""
    return _build_and_read_gold(spark, data_dir, tables.GOLD_NATIONAL_INDICATOR)


def gold_gap_municipal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's rate and score by school network, with the gaps between networks."""
    return _build_and_read_gold(spark, data_dir, tables.GOLD_MUNICIPAL_GAPS)


def gold_gap_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's rate and score by school network, with the gaps between networks."""
    return _build_and_read_gold(spark, data_dir, tables.GOLD_STATE_GAPS)


def gold_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all Gold tables and report the row count, partition count and mean deficit or gap of each stored year."""
    summary = inventory.summarize_stored_years(
        build_gold_lake(spark, data_dir), tables.GOLD
    )
    return summary.withColumnRenamed("media", "valor_medio")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an earlier Gold build by recomputing only the data downstream of changed Silver years."""
    lake = Lake.scratch(spark, data_dir)
    silver.rebuild(lake.as_of(LAST_BUILD_TIME, tables.YEARLY_SOURCES)).raise_errors()
    build_run = gold.rebuild(lake).raise_errors()
    new_loads = lake.bronze.changes_since(LAST_BUILD_TIME, tables.RESULTS_AND_TARGETS)
    silver_changes = silver.refresh(lake, new_loads).raise_errors().written
    refresh_run = gold.refresh(lake, silver_changes).raise_errors()
    report = inventory.summarize_refresh(lake, tables.GOLD, build_run, refresh_run)
    return report.drop("particoes").withColumnRenamed("media", "valor_medio")


def gold_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply loads and events to Silver, detect and refresh stale Gold years, and compare Gold before and after."""
    lake = Lake.scratch(spark, data_dir)
    silver.rebuild(lake.as_of(LAST_BUILD_TIME, tables.YEARLY_SOURCES)).raise_errors()
    gold.rebuild(lake).raise_errors()
    silver.refresh(
        lake, lake.bronze.changes_since(LAST_BUILD_TIME, tables.RESULTS_AND_TARGETS)
    ).raise_errors()
    events.merge_events(lake, events.resolve_events(lake.events(), lake.bronze))

    join_keys = ["tabela", YEAR]
    before = inventory.summarize_stored_years(lake, tables.GOLD)
    before = materialize(
        before.selectExpr(
            *join_keys, "linhas AS linhas_antes", "media AS valor_medio_antes"
        )
    )
    refreshed = [
        (*change, True) for change in gold.catch_up(lake).raise_errors().written
    ]
    return (
        inventory.summarize_stored_years(lake, tables.GOLD)
        .join(before, join_keys, "left")
        .join(
            create_literal_df(
                spark, refreshed, f"tabela string, {YEAR} int, desatualizado boolean"
            ),
            join_keys,
            "left",
        )
        .fillna({"desatualizado": False, "linhas_antes": 0})
        .selectExpr(
            *join_keys,
            "desatualizado",
            "linhas_antes",
            "linhas",
            "valor_medio_antes",
            "media AS valor_medio",
        )
    )


def gold_catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the Gold files as external tables and count the rows in each partition using SQL."""
    return inventory.count_rows_by_partition(
        build_gold_lake(spark, data_dir, registered=True).catalog, tables.GOLD
    )


def gold_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal indicators as of a past date, using the lookups in effect at that time."""
    indicator = gold.derive(
        Bronze.archived(spark, data_dir).as_of(AS_OF_DATE),
        tables.GOLD_MUNICIPAL_INDICATOR,
    )
    id_columns = (YEAR, "uf", MUNICIPALITY, "nome_municipio")
    return indicator.select(
        *id_columns, RATE, TARGET, DEFICIT, "baixa_confiabilidade", SCORE
    )


def landing_to_gold_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the pending CSV delivery through all three layers and return the municipal indicator."""
    lake = _process_delivery(Lake.scratch(spark, data_dir), data_dir)
    return (
        lake.table(tables.GOLD_MUNICIPAL_INDICATOR)
        .read()
        .drop(*tables.GOLD_METADATA_FIELDS)
    )


def lake_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the delivery with schema evolution enabled and list the new columns' values in Silver and Gold."""
    return new_columns.explode_new_columns(
        _process_delivery(
            Lake.scratch(spark, data_dir, keep_new_columns=True), data_dir
        )
    )


def _process_delivery(lake: Lake, data_dir: str) -> Lake:
    for summary in run_batch(lake, load_packed_delivery(lake.spark, data_dir)).values():
        summary.raise_errors()
    return lake


def _build_and_read_silver(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return (
        build_silver_lake(spark, data_dir, [table])
        .table(table)
        .read()
        .drop(*_EXCLUDED_COLUMNS)
    )


def _build_and_read_gold(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return (
        build_gold_lake(spark, data_dir, [table])
        .table(table)
        .read()
        .drop(*tables.GOLD_METADATA_FIELDS)
    )
