"""Bronze load history, stored as one Parquet dataset per table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.errors import MissingTableError
from cartilha.functions.times import from_micros
from cartilha.runtime.filesystem import Folder
from cartilha.sources.loads import LoadTimestamps
from cartilha.sources.streams import create_file_stream_reader
from cartilha.tables import INGESTED_AT, YEAR, Table


class Archive:
    """A read-only directory with one ``<table>.parquet`` file or directory per table, containing all of its loads.

    Implements ``LoadStore``. The archive is assumed to be immutable, so load timestamp lookups are cached.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._known_loads: dict[tuple[Table, datetime | None], LoadTimestamps] = {}
        self._all_loads: dict[Table, list[tuple[int | None, datetime]]] = {}

    def holds(self, table: Table) -> bool:
        return self.folder.exists(f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder.path}/{table.name}.parquet"
        )

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read the table with the schema inferred from its files instead of the declared schema."""
        return self.spark.read.parquet(f"{self.folder.path}/{table.name}.parquet")

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        if not self.holds(table):
            raise MissingTableError(
                f"the archive at {self.folder.path} has no table {table.name}"
            )
        # A file stream source requires a directory or glob; the braces form a glob that also matches a single file.
        path = f"{self.folder.path}/{{{table.name}.parquet}}"
        return create_file_stream_reader(
            self.spark, table.ddl, files_per_batch
        ).parquet(path)

    def newest_loads(self, table: Table, before: datetime | None) -> LoadTimestamps:
        if (table, before) not in self._known_loads:
            self._known_loads[table, before] = self._scan_newest_loads(table, before)
        return self._known_loads[table, before]

    def all_loads(self, table: Table) -> list[tuple[int | None, datetime]]:
        if table not in self._all_loads:
            loads_df = (
                self.read(table)
                .selectExpr(
                    *table.partition_by, f"unix_micros({INGESTED_AT}) AS micros"
                )
                .distinct()
            )
            self._all_loads[table] = _collect_load_timestamps(table, loads_df)
        return self._all_loads[table]

    def read_loads(self, table: Table, loads: LoadTimestamps) -> DataFrame:
        """Read the given loads. Timestamp literals enable predicate pushdown, which skips other loads' row groups."""
        predicates = (
            f"{INGESTED_AT} = TIMESTAMP_LTZ '{timestamp.isoformat()}'"
            + (f" AND {YEAR} = {year}" if table.yearly else "")
            for year, timestamp in loads.items()
        )
        return self.read(table).filter(" OR ".join(predicates) or "false")

    def _scan_newest_loads(
        self, table: Table, before: datetime | None
    ) -> LoadTimestamps:
        """Find the latest load timestamps, scanning only two low-cardinality columns and collecting one row per year."""
        df = self.read(table)
        if before:
            df = df.filter(F.col(INGESTED_AT) < before)
        latest_df = df.groupBy(*table.partition_by).agg(
            F.expr(f"unix_micros(max({INGESTED_AT})) AS micros")
        )
        return dict(_collect_load_timestamps(table, latest_df))


def _collect_load_timestamps(
    table: Table, loads_df: DataFrame
) -> list[tuple[int | None, datetime]]:
    rows = sorted(loads_df.dropna().collect())
    return [
        (row[YEAR] if table.yearly else None, from_micros(row.micros)) for row in rows
    ]
