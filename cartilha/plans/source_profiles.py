"""Profiling of the main numeric and categorical columns in the source tables, whether stored or newly delivered."""

from pyspark.sql import DataFrame

from cartilha import tables
from cartilha.operators.profiling import Tables, most_frequent_values, value_presence
from cartilha.operators.statistics import describe
from cartilha.tables import (
    CODED_COLUMNS,
    PARTICIPATION,
    RATE,
    SCORE,
    TARGET,
    TARGET_YEARS,
)

# The first and last target columns are profiled as representative of all seven.
MEASURES = (
    RATE,
    SCORE,
    f"{TARGET}_{TARGET_YEARS[0]}",
    f"{TARGET}_{TARGET_YEARS[-1]}",
    PARTICIPATION,
)

TOP_N_CATEGORIES = 10


def describe_measures(sources: Tables) -> DataFrame:
    """Compute exact descriptive statistics for rates, scores, targets and participation."""
    return describe(sources, MEASURES)


def get_top_categories(sources: Tables) -> DataFrame:
    """Return the most frequent networks and grades in each table, including nulls."""
    return most_frequent_values(sources, CODED_COLUMNS, TOP_N_CATEGORIES)


def count_rows_by_network(sources: Tables) -> DataFrame:
    """Count rows per network in each table, listing the federal and private networks even if they have no rows.

    The data dictionary defines both, but that doesn't guarantee they have any measurements.
    """
    codes = [str(tables.FEDERAL_NETWORK_CODE), str(tables.PRIVATE_NETWORK_CODE)]
    declared_networks = {
        table.name: (
            codes if table.columns["rede"] == "int" else [tables.PRIVATE_NETWORK]
        )
        for table in tables.YEARLY_SOURCES
        if table.name in sources
    }
    return value_presence(sources, "rede", declared_networks)
