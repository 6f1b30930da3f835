"""Feature scaling shared by the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALED_FEATURES = "point"


def standardize_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``point``, an array of feature z-scores based on the population standard deviation.

    Nulls are imputed with 0 (the mean) so that no rows are dropped. Constant features also become 0. This
    triggers one scan of ``df``, so it should be materialized first.
    """
    moments = [
        f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), NULL))"
        for name in feature_cols
    ]
    z_scores = [
        F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, df.selectExpr(*moments).first())
    ]
    return df.withColumn(SCALED_FEATURES, F.array(z_scores))
