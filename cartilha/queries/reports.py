"""Reporting queries over the Gold layer."""

from pyspark.sql import DataFrame, SparkSession

from cartilha import tables
from cartilha.plans import coverage, gold, reports, scorecard, silver
from cartilha.queries import REPORT_YEAR
from cartilha.queries.inputs import build_gold_lake
from cartilha.sources.bronze import Bronze
from cartilha.tables import Table

TOP_N = 20


def gold_table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows via SQL to verify that all five Gold tables exist and are non-empty."""
    return reports.count_gold_rows(
        build_gold_lake(spark, data_dir, registered=True).catalog
    )


def worst_deficit_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 municipalities furthest below their target."""
    return reports.get_worst_deficits(
        _derive_gold(spark, data_dir, tables.GOLD_MUNICIPAL_INDICATOR),
        REPORT_YEAR,
        TOP_N,
    )


def state_deficit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by deficit against target, including states with no result."""
    targets = silver.derive(
        Bronze.archived(spark, data_dir), tables.SILVER_STATE_TARGETS
    )
    return reports.rank_states_by_deficit(gold.indicator(targets), REPORT_YEAR)


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the national rate with its target for each year."""
    return reports.get_national_trend(
        _derive_gold(spark, data_dir, tables.GOLD_NATIONAL_INDICATOR)
    )


def largest_gap_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 municipalities whose municipal network most exceeds the state network's rate."""
    return reports.get_largest_gaps(
        _derive_gold(spark, data_dir, tables.GOLD_MUNICIPAL_GAPS), REPORT_YEAR, TOP_N
    )


def state_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All states by the gap between their municipal and state networks."""
    return reports.rank_states_by_gap(
        _derive_gold(spark, data_dir, tables.GOLD_STATE_GAPS), REPORT_YEAR
    )


def municipal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deficit, network gap, participation and sample size for each municipality and year."""
    return scorecard.derive(Bronze.archived(spark, data_dir))


def yearly_swing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's year-over-year change and sample size, along with the state-level change."""
    bronze = Bronze.archived(spark, data_dir)
    return scorecard.compute_yoy_changes(
        scorecard.derive(bronze), bronze.newest(tables.STATE_TARGETS)
    )


def collection_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing targets, missing results and low participation by state to prioritize data collection."""
    bronze = Bronze.archived(spark, data_dir)
    indicator = gold.derive(bronze, tables.GOLD_MUNICIPAL_INDICATOR)
    return coverage.summarize_collection_gaps(
        indicator, silver.derive(bronze, tables.SILVER_MUNICIPAL_RESULTS)
    )


def _derive_gold(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return gold.derive(Bronze.archived(spark, data_dir), table)
