"""Queries for municipal trends, forecasts and clusters."""

from pyspark.sql import DataFrame, SparkSession

from cartilha import tables
from cartilha.models import clusters, forecast, trend
from cartilha.operators.reshape import create_literal_df
from cartilha.plans import scorecard
from cartilha.queries import REPORT_YEAR
from cartilha.sources.bronze import Bronze

NUM_CLUSTERS = 3
HIERARCHY_LEVELS = 8


def trajectory_to_2030(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each municipality's trend and report whether it reaches the 2030 target."""
    return trend.project_trajectories(
        Bronze.archived(spark, data_dir).newest(tables.MUNICIPAL_TARGETS), 2030
    )


def target_attainment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each municipality's probability of meeting next year's target. The feature weights are logged."""
    return forecast.forecast_attainment(
        _derive_scorecard(spark, data_dir), REPORT_YEAR
    ).predictions


def attainment_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in log-odds of meeting next year's target per standard deviation of each feature."""
    _, weights = forecast.forecast_attainment(
        _derive_scorecard(spark, data_dir), REPORT_YEAR
    )
    return create_literal_df(spark, weights.items(), "atributo string, peso double")


def next_year_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each municipality's rate for next year and include the actual rate where available."""
    return forecast.forecast_rate(
        _derive_scorecard(spark, data_dir), REPORT_YEAR
    ).predictions


def vulnerability_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each municipality to a vulnerability cluster. The cluster profiles are logged."""
    return clusters.cluster_by_vulnerability(
        _derive_scorecard(spark, data_dir), REPORT_YEAR, NUM_CLUSTERS
    ).members


def vulnerability_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each vulnerability cluster."""
    return clusters.cluster_by_vulnerability(
        _derive_scorecard(spark, data_dir), REPORT_YEAR, NUM_CLUSTERS
    ).profiles


def vulnerability_cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities hierarchically to help choose the number of vulnerability clusters."""
    return clusters.build_vulnerability_hierarchy(
        _derive_scorecard(spark, data_dir), REPORT_YEAR, HIERARCHY_LEVELS
    )


def _derive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.derive(Bronze.archived(spark, data_dir))
