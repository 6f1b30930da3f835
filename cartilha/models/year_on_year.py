"""Per-year least-squares regression of a municipality's rate on its previous-year rate.

Both the coefficients and the error can be derived from the means and covariances of the rate pairs, so a
single aggregation supports both refitting and evaluating older models.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.tables import MUNICIPAL_NETWORK, MUNICIPALITY, RATE, YEAR

# A mean squared error below this fraction of the variance is treated as rounding error from an exact fit.
_NEGLIGIBLE = 1e-13


def build_rate_pairs(results_df: DataFrame) -> DataFrame:
    """Pair each municipality's yearly municipal-network rate (``y``) with its previous-year rate (``x``)."""
    rates_df = (
        results_df.filter((F.col("rede") == MUNICIPAL_NETWORK) & F.isnotnull(RATE))
        .groupBy(MUNICIPALITY, YEAR)
        .agg(F.avg(RATE).alias("y"))
    )
    previous_year_window = (
        Window.partitionBy(MUNICIPALITY).orderBy(YEAR).rangeBetween(-1, -1)
    )
    return rates_df.select(
        YEAR, F.first("y").over(previous_year_window).alias("x"), "y"
    ).dropna()


def fit(pairs_df: DataFrame) -> DataFrame:
    """Fit one regression per year, returning the pair count (``pares``), moments, ``intercepto`` and ``inclinacao``.

    The coefficients are null if there are fewer than two distinct previous-year rates.
    """
    moments_df = pairs_df.groupBy(YEAR).agg(
        F.count("*").alias("pares"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.var_pop("x").alias("var_x"),
        F.var_pop("y").alias("var_y"),
        F.covar_pop("x", "y").alias("cov_xy"),
        F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")).alias("inclinacao"),
    )
    return moments_df.withColumn("intercepto", F.expr("mean_y - inclinacao * mean_x"))


def compare_fits(new_fits_df: DataFrame, old_fits_df: DataFrame) -> DataFrame:
    """Return each year's new coefficients from ``fit``, with the RMSE of the new and old models on the same pairs."""
    old_coefficients_df = old_fits_df.selectExpr(
        YEAR, "intercepto AS old_intercept", "inclinacao AS old_slope"
    )
    return new_fits_df.join(old_coefficients_df, YEAR, "left").select(
        YEAR,
        "pares",
        _rmse("old_intercept", "old_slope").alias("rmse_modelo_antigo"),
        "intercepto",
        "inclinacao",
        _rmse("intercepto", "inclinacao").alias("rmse_modelo_novo"),
    )


def _rmse(intercept_col: str, slope_col: str) -> Column:
    residual_var = F.expr(
        f"var_y - 2 * {slope_col} * cov_xy + {slope_col} * {slope_col} * var_x"
    )
    bias = F.expr(f"mean_y - {intercept_col} - {slope_col} * mean_x")
    return F.sqrt(
        F.when(residual_var < F.col("var_y") * _NEGLIGIBLE, 0.0).otherwise(residual_var)
        + bias * bias
    )
