"""Helpers that load or build query inputs from an archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartilha import tables
from cartilha.lake import Lake
from cartilha.plans import gold, silver
from cartilha.sources.archive import Archive
from cartilha.sources.bronze import Bronze
from cartilha.sources.landing import Delivery, PackedDelivery
from cartilha.tables import Table


def newest(
    spark: SparkSession, data_dir: str, *source_tables: Table
) -> dict[str, DataFrame]:
    """Return the latest loads of the archived tables, keyed by table name in the order given."""
    return Bronze.archived(spark, data_dir).newest_of(source_tables)


def load_packed_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Load the archived CSV files that are pending ingestion."""
    return PackedDelivery(Archive(spark, data_dir).read(tables.LANDING_FILES))


def build_silver_lake(
    spark: SparkSession, data_dir: str, silver_tables: Sequence[Table] = tables.SILVER
) -> Lake:
    """Create a scratch lake over the archive and build the given Silver tables."""
    lake = Lake.scratch(spark, data_dir)
    silver.rebuild(lake, silver_tables).raise_errors()
    return lake


def build_gold_lake(
    spark: SparkSession,
    data_dir: str,
    gold_tables: Sequence[Table] = tables.GOLD,
    registered: bool = False,
) -> Lake:
    """Create a scratch lake over the archive and build the given Gold tables and their upstream Silver tables."""
    lake = Lake.scratch(spark, data_dir, registered)
    silver.rebuild(lake, gold.get_silver_inputs(gold_tables)).raise_errors()
    gold.rebuild(lake, gold_tables).raise_errors()
    return lake
