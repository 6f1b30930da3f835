"""Linear trend of each municipality's yearly rates, extrapolated to a target year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.tables import MUNICIPALITY, RATE, TARGET, YEAR

DECIMAL_PLACES = 6


def project_trajectories(targets_df: DataFrame, target_year: int) -> DataFrame:
    """Return each municipality's slope and projected rate, compared with its target for ``target_year``.

    Municipalities need at least two years of rates. Targets can be revised, so the latest non-null one is used.
    """
    target_col = f"meta_{target_year}"
    projection_col = f"taxa_{target_year}"
    yearly_df = (
        targets_df.dropna(subset=MUNICIPALITY)
        .groupBy(MUNICIPALITY, YEAR)
        .agg(
            F.avg(RATE).alias(RATE), F.max(f"{TARGET}_{target_year}").alias(target_col)
        )
    )
    # Center the years on the target year so that the intercept is the projected rate.
    x = F.col(YEAR).cast("double") - target_year
    projected_rate = F.least(
        F.greatest(F.regr_intercept(RATE, x), F.lit(0.0)), F.lit(100.0)
    )
    trends_df = yearly_df.groupBy(MUNICIPALITY).agg(
        F.count(RATE).alias("anos"),
        F.round(F.regr_slope(RATE, x), DECIMAL_PLACES).alias("inclinacao"),
        F.round(projected_rate, DECIMAL_PLACES).alias(projection_col),
        F.max_by(target_col, F.when(F.isnotnull(target_col), F.col(YEAR))).alias(
            target_col
        ),
    )
    return trends_df.filter("anos >= 2").withColumn(
        "atinge_meta", F.col(projection_col) >= F.col(target_col)
    )
