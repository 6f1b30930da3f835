"""Forecasts of next year's result from a municipality's last two years.

Both models are cross-fitted, and both are linear so that public managers can interpret their coefficients.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.models.cross_fit import ModelFamily, cross_fit
from cartilha.tables import DEFICIT, MUNICIPALITY, PARTICIPATION, RATE, SCORE, YEAR

log = logging.getLogger(__name__)

# Rates from small samples are noisy and tend to regress to the mean, so the last two features scale with noise.
FEATURES = {
    RATE: RATE,
    DEFICIT: DEFICIT,
    "gap_rede": "gap_rede",
    PARTICIPATION: PARTICIPATION,
    SCORE: SCORE,
    "variacao": f"{RATE} - previous_rate",
    "ruido": "1 / sqrt(peso)",
    "variacao_x_ruido": f"({RATE} - previous_rate) / sqrt(peso)",
}


class Forecast(NamedTuple):
    """One prediction per municipality, and the coefficient of each standardized feature."""

    predictions: DataFrame
    weights: dict[str, float]


def forecast_attainment(scorecards_df: DataFrame, year: int) -> Forecast:
    """Predict the probability that each municipality with a non-null deficit in ``year`` meets next year's target."""
    examples_df = (
        _build_examples(scorecards_df, year)
        .filter(F.isnotnull(DEFICIT))
        .withColumn("atingiu", F.col("next_deficit") >= 0)
        .withColumns({"label": F.col("atingiu").cast("double"), "weight": F.lit(1.0)})
    )
    scored_df, weights = cross_fit(
        examples_df, MUNICIPALITY, list(FEATURES), ModelFamily.LOG_ODDS
    )
    log.info("feature weights in the attainment model: %s", weights)
    predictions_df = scored_df.selectExpr(
        MUNICIPALITY, "atingiu", "1 / (1 + exp(-score)) AS probabilidade"
    )
    return Forecast(
        predictions_df.withColumn("previsto", F.col("probabilidade") >= 0.5), weights
    )


def forecast_rate(scorecards_df: DataFrame, year: int) -> Forecast:
    """Predict next year's rate for each municipality with a rate in ``year``, weighting examples by sample size.

    The model predicts the year-over-year change, so without any signal it falls back to the current rate.
    """
    examples_df = _build_examples(scorecards_df, year).selectExpr(
        "*", f"next_rate - {RATE} AS label", "double(peso) AS weight"
    )
    scored_df, weights = cross_fit(
        examples_df, MUNICIPALITY, list(FEATURES), ModelFamily.VALUE
    )
    log.info("feature weights in the rate model: %s", weights)
    predictions_df = scored_df.selectExpr(
        MUNICIPALITY,
        f"{RATE} AS taxa_{year}",
        f"next_rate AS taxa_{year + 1}",
        "peso",
        f"least(greatest({RATE} + score, 0), 100) AS taxa_prevista",
    )
    return Forecast(predictions_df, weights)


def _build_examples(scorecards_df: DataFrame, year: int) -> DataFrame:
    """Build one row of features and next-year outcomes for each municipality with a rate in ``year``."""

    def value_for_year(expr: str, source_year: int, alias: str) -> Column:
        return F.expr(f"max({expr}) FILTER (WHERE {YEAR} = {source_year}) AS {alias}")

    wide_df = (
        scorecards_df.filter(F.col(YEAR).between(year - 1, year + 1))
        .groupBy(MUNICIPALITY)
        .agg(
            *(
                value_for_year(name, year, name)
                for name in (RATE, DEFICIT, "gap_rede", PARTICIPATION, SCORE)
            ),
            value_for_year("greatest(avaliados, 1)", year, "peso"),
            value_for_year(RATE, year - 1, "previous_rate"),
            value_for_year(RATE, year + 1, "next_rate"),
            value_for_year(DEFICIT, year + 1, "next_deficit"),
        )
    )
    feature_exprs = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    return wide_df.filter(F.isnotnull(RATE)).selectExpr(
        MUNICIPALITY, "peso", "next_rate", "next_deficit", *feature_exprs
    )
