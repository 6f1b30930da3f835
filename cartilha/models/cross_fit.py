"""Cross-fitted linear models that produce out-of-fold predictions.

Rows are split into folds, and each fold is scored by a model trained on the others. Every row gets a
prediction, and the predictions can be used to evaluate accuracy without label leakage.
"""

import math
from collections.abc import Sequence
from enum import StrEnum
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.models.features import SCALED_FEATURES, standardize_features
from cartilha.runtime.concurrency import map_in_parallel
from cartilha.runtime.scratch import materialize

FOLDS = 5
REGULARIZATION = 0.01
TOLERANCE = 1e-4


class ModelFamily(StrEnum):
    """GLM family, which determines how a model's score is interpreted."""

    LOG_ODDS = "binomial"
    VALUE = "gaussian"


class CrossFitResult(NamedTuple):
    """The rows with their ``score``, and each standardized feature's coefficient averaged across folds."""

    scored: DataFrame
    weights: dict[str, float]


class _LinearModel(NamedTuple):
    intercept: float
    weights: Sequence[float]

    def score(self) -> Column:
        terms = "".join(
            f" + {SCALED_FEATURES}[{i}] * {weight!r}D"
            for i, weight in enumerate(self.weights)
        )
        return F.expr(f"{self.intercept!r}D{terms}")


def cross_fit(
    examples_df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    family: ModelFamily,
) -> CrossFitResult:
    """Predict ``label`` out of fold from ``feature_cols``, using ``weight`` as the sample weight.

    Unlabeled rows are scored but excluded from training. Fold assignment depends only on ``key_col``. If the
    training folds have fewer than two distinct labels, the prediction falls back to their weighted mean.
    """
    folds_df = materialize(
        examples_df.withColumn("fold", F.pmod(F.xxhash64(key_col), FOLDS).cast("int"))
    )
    scaled_df = standardize_features(folds_df, feature_cols)
    labeled_df = scaled_df.filter("label IS NOT NULL").withColumn(
        "features", array_to_vector(SCALED_FEATURES)
    )
    fold_stats = (
        labeled_df.groupBy("fold")
        .agg(
            F.sum("weight").alias("size"),
            F.expr("sum(weight * label)").alias("total"),
            F.min("label").alias("lowest"),
            F.max("label").alias("highest"),
        )
        .collect()
    )

    def fit_fold(holdout_fold: int) -> _LinearModel:
        train_stats = [stats for stats in fold_stats if stats.fold != holdout_fold]
        if not _has_label_variation(train_stats):
            return _LinearModel(
                _mean_label(train_stats, family), [0.0] * len(feature_cols)
            )
        regression = GeneralizedLinearRegression(
            family=family.value,
            weightCol="weight",
            regParam=REGULARIZATION,
            tol=TOLERANCE,
        )
        model = regression.fit(labeled_df.filter(F.col("fold") != holdout_fold))
        return _LinearModel(model.intercept, model.coefficients.toArray().tolist())

    models = map_in_parallel(examples_df.sparkSession, fit_fold, range(FOLDS))
    return CrossFitResult(
        scaled_df.withColumn(
            "score", F.get(F.array([model.score() for model in models]), "fold")
        ),
        {
            name: fmean(model.weights[i] for model in models)
            for i, name in enumerate(feature_cols)
        },
    )


def _has_label_variation(fold_stats: Sequence[Row]) -> bool:
    return (
        len({bound for stats in fold_stats for bound in (stats.lowest, stats.highest)})
        > 1
    )


def _mean_label(fold_stats: Sequence[Row], family: ModelFamily) -> float:
    weight_sum = sum(stats.size for stats in fold_stats)
    label_sum = sum(stats.total for stats in fold_stats)
    if family == ModelFamily.LOG_ODDS:
        # Laplace (add-one) smoothing keeps the log-odds finite.
        return math.log((label_sum + 1) / (weight_sum - label_sum + 1))
    return label_sum / weight_sum if weight_sum else 0.0
