"""The municipal scorecard, with one row of metrics per municipality and year, and its year-over-year changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.lake import Lake
from cartilha.operators.joins import lookup_join
from cartilha.plans import gold
from cartilha.plans.pupils import compute_municipal_sample_sizes
from cartilha.runtime.concurrency import run_in_parallel
from cartilha.sources.bronze import Bronze
from cartilha.tables import (
    DEFICIT,
    MUNICIPALITY,
    PARTICIPATION,
    RATE,
    RATE_GAP,
    SCORE,
    STATE,
    TARGET,
    YEAR,
)


def build_scorecard(
    indicator: DataFrame, gaps: DataFrame, students: DataFrame
) -> DataFrame:
    """Combine deficit, participation, score, network gap and sample size. Duplicate indicator rows are averaged.

    All three inputs are reduced to one row per municipality and year before the joins, so there is no key skew.
    """
    keys = list(tables.MUNICIPALITY_YEAR)
    means = indicator.groupBy(keys).agg(
        F.max("uf").alias("uf"),
        *(F.avg(name).alias(name) for name in (RATE, TARGET, PARTICIPATION, SCORE)),
    )
    joined = means.join(gaps.select(*keys, RATE_GAP), keys, "left").join(
        compute_municipal_sample_sizes(students), keys, "left"
    )
    return joined.selectExpr(
        YEAR,
        MUNICIPALITY,
        "uf",
        RATE,
        TARGET,
        f"{RATE} - {TARGET} AS {DEFICIT}",
        PARTICIPATION,
        SCORE,
        f"{RATE_GAP} AS gap_rede",
        "coalesce(avaliados, 0) AS avaliados",
    )


def build_from_gold(lake: Lake) -> DataFrame:
    """Build the scorecard from the stored Gold tables, whose gaps include streamed rates."""
    indicator, gaps = (lake.table(table).read() for table in tables.GOLD_MUNICIPAL)
    return build_scorecard(indicator, gaps, lake.bronze.newest(tables.STUDENTS))


def derive(bronze: Bronze) -> DataFrame:
    """Compute the scorecard directly from Bronze. Year filters on the result are pushed down to the scans."""
    gold_dfs, students = run_in_parallel(
        bronze.spark,
        lambda: gold.derive_all(bronze, tables.GOLD_MUNICIPAL),
        lambda: bronze.newest(tables.STUDENTS),
    )
    return build_scorecard(*gold_dfs.values(), students)


def compute_yoy_changes(scorecard: DataFrame, state_targets: DataFrame) -> DataFrame:
    """Compute each municipality's year-over-year rate change and its excess over the state's change.

    A large excess on a small sample is more likely noise than progress.
    """
    state_rates = state_targets.groupBy(F.col(STATE).alias("uf"), YEAR).agg(
        F.avg(RATE).alias(RATE)
    )
    state_changes = _with_yoy_change(state_rates, "uf").selectExpr(
        YEAR, "uf", "variacao AS variacao_uf"
    )
    municipal_changes = _with_yoy_change(scorecard, MUNICIPALITY).dropna(
        subset="variacao"
    )
    return lookup_join(municipal_changes, state_changes, ["uf", YEAR]).selectExpr(
        YEAR,
        MUNICIPALITY,
        "uf",
        "avaliados",
        "variacao",
        "variacao_uf",
        "variacao - variacao_uf AS excesso",
    )


def _with_yoy_change(yearly_rates: DataFrame, entity_column: str) -> DataFrame:
    previous_year_window = (
        Window.partitionBy(entity_column).orderBy(YEAR).rangeBetween(-1, -1)
    )
    return yearly_rates.withColumn(
        "variacao", F.col(RATE) - F.first(RATE).over(previous_year_window)
    )
