"""SQL access to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.runtime.filesystem import Folder
from cartilha.sources.stored_table import StoredTable
from cartilha.tables import Table


class Catalog:
    """A database in the session catalog with external tables backed by the lake's files."""

    def __init__(self, spark: SparkSession, database: str, path: str):
        self.spark = spark
        self.database = database
        self._folder = Folder(spark, path)

    def register(self, stored_table: StoredTable) -> None:
        """Create the external table if it does not exist and discover any new partitions."""
        table = stored_table.table
        qualified_name = self._name(stored_table.table)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} {_build_location_clause(self._folder)}"
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {qualified_name} ({table.ddl}) "
            f"USING parquet OPTIONS (compression 'snappy') {partition_clause} {_build_location_clause(stored_table.folder)}"
        )
        if table.partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {qualified_name}")
        self.spark.catalog.refreshTable(qualified_name)

    def read(self, table: Table) -> DataFrame:
        """Read the registered table through the catalog. Partition columns come last."""
        return self.spark.table(self._name(table))

    def _name(self, table: Table) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table.name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_location_clause(folder: Folder) -> str:
    return (
        "LOCATION '"
        + folder.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
