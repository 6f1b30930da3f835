"""Read-only CLI commands that report on the lake."""

from pyspark.sql import DataFrame

from cartilha import tables
from cartilha.lake import Lake
from cartilha.models import clusters, forecast, trend
from cartilha.plans import (
    coverage,
    delivery_profile,
    gold,
    history,
    inventory,
    pupils,
    quality,
    reports,
    scorecard,
)
from cartilha.sources.landing import FolderDelivery
from cartilha.tables import Table


def profile(lake: Lake, landing: str) -> DataFrame:
    """Profile a folder of CSV files before ingesting it."""
    return delivery_profile.build_profile_report(FolderDelivery(lake.spark, landing))


def snapshots(lake: Lake) -> DataFrame:
    """List the Bronze snapshots by table and year."""
    return history.build_snapshot_catalog(lake.bronze)


def revisions(lake: Lake) -> DataFrame:
    """List the municipal results that a load added, removed or corrected."""
    return history.find_rate_revisions(
        lake.bronze.history(tables.MUNICIPAL_RESULTS), tables.MUNICIPALITY
    )


def lookup_impact(lake: Lake) -> DataFrame:
    """Count the rows per year that resolve differently with the latest lookup tables."""
    return history.compute_lookup_change_impact(lake.bronze)


def stored_years(lake: Lake) -> DataFrame:
    """Count rows and partitions per year in Silver and Gold."""
    return inventory.summarize_stored_years(lake, [*tables.SILVER, *tables.GOLD])


def audit(lake: Lake) -> DataFrame:
    """Count duplicates, nulls, unmapped codes and unmatched keys in Silver."""
    return quality.build_quality_report(lake)


def duplicates(lake: Lake) -> DataFrame:
    """List the duplicate keys in Silver."""
    return quality.duplicate_keys(
        dict(zip(tables.SILVER, _read_tables(lake, *tables.SILVER)))
    )


def unmatched_municipalities(lake: Lake) -> DataFrame:
    """List the municipalities and years that have only a result or only a target."""
    results, targets = _read_tables(
        lake, tables.SILVER_MUNICIPAL_RESULTS, tables.SILVER_MUNICIPAL_TARGETS
    )
    return coverage.find_unmatched_municipalities(results, targets)


def unmeasured_states(lake: Lake) -> DataFrame:
    """List the states and years that have a target but no public-network result."""
    return coverage.find_states_without_results(
        *_read_tables(lake, tables.SILVER_STATE_TARGETS, tables.SILVER_STATE_RESULTS)
    )


def census(lake: Lake) -> DataFrame:
    """Count the rows in each Gold table through the SQL catalog."""
    gold.register(lake)
    return reports.count_gold_rows(lake.catalog)


def sql(lake: Lake, statement: str) -> DataFrame:
    """Run a Spark SQL query over the Gold tables, referenced as <database>.<table>."""
    gold.register(lake)
    return lake.spark.sql(statement)


def worst_deficits(lake: Lake, year: int, limit: int) -> DataFrame:
    """List the municipalities furthest below their target."""
    return reports.get_worst_deficits(
        lake.table(tables.GOLD_MUNICIPAL_INDICATOR).read([year]), year, limit
    )


def state_deficits(lake: Lake, year: int) -> DataFrame:
    """Rank the states by deficit against their target."""
    return reports.rank_states_by_deficit(
        lake.table(tables.GOLD_STATE_INDICATOR).read([year]), year
    )


def national_trend(lake: Lake) -> DataFrame:
    """Show the national rate against its target for each year."""
    return reports.get_national_trend(lake.table(tables.GOLD_NATIONAL_INDICATOR).read())


def largest_gaps(lake: Lake, year: int, limit: int) -> DataFrame:
    """List the municipalities whose municipal network is furthest ahead of their state network."""
    return reports.get_largest_gaps(
        lake.table(tables.GOLD_MUNICIPAL_GAPS).read([year]), year, limit
    )


def state_gaps(lake: Lake, year: int) -> DataFrame:
    """Rank the states by the gap between their municipal and state networks."""
    return reports.rank_states_by_gap(
        lake.table(tables.GOLD_STATE_GAPS).read([year]), year
    )


def rates(lake: Lake, municipality: str, year: int) -> DataFrame:
    """Show one municipality's current rates and whether a load or an event last updated them."""
    return reports.get_current_rates(
        lake.table(tables.SILVER_MUNICIPAL_RESULTS).read([year]), year, municipality
    )


def scorecards(lake: Lake) -> DataFrame:
    """Show the deficit, network gap, participation and sample size for each municipality and year."""
    return scorecard.build_from_gold(lake)


def swings(lake: Lake) -> DataFrame:
    """Show each municipality's year-over-year change and sample size alongside its state's change."""
    return scorecard.compute_yoy_changes(
        scorecard.build_from_gold(lake), lake.table(tables.SILVER_STATE_TARGETS).read()
    )


def margins(lake: Lake) -> DataFrame:
    """Show which municipalities miss or exceed their target by more than their margin of error."""
    return pupils.compute_rate_confidence_intervals(
        lake.bronze.newest(tables.STUDENTS),
        lake.table(tables.SILVER_MUNICIPAL_TARGETS).read(),
    )


def collection_priority(lake: Lake) -> DataFrame:
    """Count the municipalities per state with a missing target, a missing result or low participation."""
    return coverage.summarize_collection_gaps(
        *_read_tables(
            lake, tables.GOLD_MUNICIPAL_INDICATOR, tables.SILVER_MUNICIPAL_RESULTS
        )
    )


def reconcile(lake: Lake) -> DataFrame:
    """Reconcile published municipal rates with rates recomputed from student scores."""
    return pupils.reconcile_published_rates(
        lake.bronze.newest(tables.STUDENTS),
        lake.bronze.newest(tables.MUNICIPAL_RESULTS),
    )


def trajectories(lake: Lake) -> DataFrame:
    """Project each municipality's trend to the final target year."""
    return trend.project_trajectories(
        lake.table(tables.SILVER_MUNICIPAL_TARGETS).read(), tables.TARGET_YEARS[-1]
    )


def forecast_attainment(lake: Lake, year: int) -> DataFrame:
    """Estimate each municipality's probability of meeting its target in the year after the given one."""
    return forecast.forecast_attainment(
        scorecard.build_from_gold(lake), year
    ).predictions


def forecast_rate(lake: Lake, year: int) -> DataFrame:
    """Predict each municipality's rate in the year after the given one."""
    return forecast.forecast_rate(scorecard.build_from_gold(lake), year).predictions


def vulnerability(lake: Lake, year: int, groups: int) -> DataFrame:
    """Cluster the municipalities by educational vulnerability."""
    return clusters.cluster_by_vulnerability(
        scorecard.build_from_gold(lake), year, groups
    ).members


def vulnerability_levels(lake: Lake, year: int, groups: int) -> DataFrame:
    """Build a cluster hierarchy, from one cluster up to the given number, to help choose a cluster count."""
    return clusters.build_vulnerability_hierarchy(
        scorecard.build_from_gold(lake), year, groups
    )


def _read_tables(lake: Lake, *table_defs: Table) -> list[DataFrame]:
    return [lake.table(table).read() for table in table_defs]


HISTORY_COMMANDS = (profile, snapshots, revisions, lookup_impact, stored_years)
QUALITY_COMMANDS = (
    audit,
    duplicates,
    unmatched_municipalities,
    unmeasured_states,
    reconcile,
)
GOLD_COMMANDS = (
    census,
    sql,
    worst_deficits,
    state_deficits,
    national_trend,
    largest_gaps,
    state_gaps,
)
MUNICIPAL_COMMANDS = (rates, scorecards, swings, margins, collection_priority)
MODEL_COMMANDS = (
    trajectories,
    forecast_attainment,
    forecast_rate,
    vulnerability,
    vulnerability_levels,
)
