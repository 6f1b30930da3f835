"""Analytical queries over the pupil microdata."""

from pyspark.sql import DataFrame, SparkSession

from cartilha import tables
from cartilha.operators.statistics import approximate_distinct, approximate_quartiles
from cartilha.plans import pupils
from cartilha.queries.inputs import newest
from cartilha.sources.bronze import Bronze
from cartilha.tables import MUNICIPALITY, STUDENTS, YEAR


def pupil_literacy_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute literacy rate, mean score and participation by municipality, grade and network."""
    return pupils.compute_literacy_by_cell(
        Bronze.archived(spark, data_dir).newest(STUDENTS)
    )


def pupil_indicator_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state and national public-school rates from pupil scores and compare them with their targets."""
    sources = newest(
        spark,
        data_dir,
        STUDENTS,
        tables.STATE_TARGETS,
        tables.NATIONAL_TARGETS,
        tables.STATE_PREFIXES,
    )
    return pupils.compare_public_literacy_to_target(*sources.values())


def pupil_rate_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify municipalities that are below or above target by more than their sampling margin of error."""
    return pupils.compute_rate_confidence_intervals(
        *newest(spark, data_dir, STUDENTS, tables.MUNICIPAL_TARGETS).values()
    )


def pupil_published_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published municipal rates with rates recomputed from pupil scores."""
    return pupils.reconcile_published_rates(
        *newest(spark, data_dir, STUDENTS, tables.MUNICIPAL_RESULTS).values()
    )


def pupil_score_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose score variance into state, municipality, network, school and within-school components."""
    return pupils.decompose_score_variance(
        *newest(spark, data_dir, STUDENTS, tables.STATE_PREFIXES).values()
    )


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quartiles by year and network."""
    return approximate_quartiles(
        Bronze.archived(spark, data_dir).newest(STUDENTS),
        [YEAR, "rede"],
        "proficiencia",
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of pupils, schools and municipalities by year, across all loads."""
    history = Bronze.archived(spark, data_dir).history(STUDENTS)
    return approximate_distinct(
        history, [YEAR], ["id_aluno", "id_escola", MUNICIPALITY]
    )
