"""Ranking and trend reports for Gold consumers. Tie-breaker columns keep the rankings deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.functions.numbers import round_half_away
from cartilha.operators.profiling import row_counts
from cartilha.operators.ranking import with_row_number, top_n
from cartilha.sources.catalog import Catalog
from cartilha.tables import (
    DEFICIT,
    MUNICIPALITY,
    ORIGIN,
    RATE,
    RATE_GAP,
    STATE,
    TARGET,
    UPDATED_AT,
    YEAR,
)

_MUNICIPALITY_COLUMNS = (MUNICIPALITY, "nome_municipio", "uf")


def count_gold_rows(catalog: Catalog) -> DataFrame:
    """Count the rows in each Gold table, as read through the SQL catalog."""
    counts = row_counts({table.name: catalog.read(table) for table in tables.GOLD})
    return counts.withColumnRenamed("linhas", "total_linhas")


def get_worst_deficits(
    municipal_indicator: DataFrame, year: int, limit: int
) -> DataFrame:
    """Return the municipalities furthest below their target, among those with both a target and a result."""
    eligible = municipal_indicator.filter(
        (F.col(YEAR) == year) & F.col("possui_meta") & F.col("possui_resultado")
    )
    report_df = eligible.select(
        *_MUNICIPALITY_COLUMNS, RATE, TARGET, DEFICIT, "baixa_confiabilidade"
    )
    return top_n(
        report_df, [DEFICIT, MUNICIPALITY, RATE, "baixa_confiabilidade"], limit
    )


def rank_states_by_deficit(state_indicator: DataFrame, year: int) -> DataFrame:
    """Rank all states, starting with the furthest below target. States without a result come last."""
    report_df = state_indicator.filter(F.col(YEAR) == year).select(
        STATE, RATE, TARGET, DEFICIT, "possui_resultado"
    )
    return with_row_number(report_df, _asc_nulls_last(DEFICIT, STATE, RATE, TARGET))


def get_national_trend(national_indicator: DataFrame) -> DataFrame:
    """Return the national rate, target and deficit by year."""
    return with_row_number(
        national_indicator.select(YEAR, RATE, TARGET, DEFICIT),
        _asc_nulls_last(YEAR, RATE, TARGET),
    )


def get_largest_gaps(municipal_gaps: DataFrame, year: int, limit: int) -> DataFrame:
    """The municipalities whose municipal network is furthest ahead of their state network."""
    report_df = _select_rate_gaps(
        municipal_gaps.filter(F.isnotnull(RATE_GAP)), year, *_MUNICIPALITY_COLUMNS
    )
    return top_n(report_df, [F.desc(RATE_GAP), MUNICIPALITY], limit)


def rank_states_by_gap(gaps: DataFrame, year: int) -> DataFrame:
    """Rank all states by descending rate gap (municipal network minus state network), with nulls last."""
    return with_row_number(
        _select_rate_gaps(gaps, year, STATE), [F.desc_nulls_last(RATE_GAP), STATE]
    )


def get_current_rates(
    silver_results: DataFrame, year: int, municipality_id: str | None
) -> DataFrame:
    """Return a municipality's rates for a year, each with its origin (batch or event) and last update time."""
    results = silver_results.filter(
        (F.col(YEAR) == year) & (F.col(MUNICIPALITY) == municipality_id)
    )
    return results.select(MUNICIPALITY, "serie", "rede", RATE, ORIGIN, UPDATED_AT)


def _select_rate_gaps(gaps: DataFrame, year: int, *id_columns: str) -> DataFrame:
    rounded_gap = round_half_away(F.col(RATE_GAP), 2).alias(RATE_GAP)
    return gaps.filter(F.col(YEAR) == year).select(
        *id_columns, f"{RATE}_municipal", f"{RATE}_estadual", rounded_gap
    )


def _asc_nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]
