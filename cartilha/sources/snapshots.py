"""Bronze history stored as CSV snapshots with headers: ``<table>/ano=<year>/snapshot=<timestamp>``."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.parsing import parse, without_null_markers
from cartilha.functions.times import iso_text
from cartilha.operators.reshape import union_by_name
from cartilha.runtime.filesystem import Folder
from cartilha.sources.loads import LoadTimestamps
from cartilha.tables import INGESTED_AT, NEW_COLUMNS, YEAR, Table

SNAPSHOT = "snapshot"

# JSON array of fields not mapped to a declared column. Occurrences of a name after the first are flagged ``repetido``.
OTHER_FIELDS = "outros_campos"
_OTHER_FIELDS_TYPE = "array<struct<nome string, valor string, repetido boolean>>"

# Microsecond precision distinguishes loads within the same second, and the IDs sort chronologically.
_SNAPSHOT_ID_FORMAT = "%Y%m%dT%H%M%S%f"

# Quoted fields may contain line breaks, so files are not splittable and their size must be capped.
MAX_RECORDS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and the empty string as "". The reader distinguishes them only if
# nullValue is set to a different sentinel.
_LOSSLESS_READ_OPTIONS = {"multiLine": True, "nullValue": "\0null"}

# (year, load timestamp). The year is None for lookup tables.
_SnapshotKey = tuple[int | None, datetime]


def format_snapshot_id(timestamp: datetime) -> str:
    """Format a load timestamp as a snapshot ID."""
    return timestamp.astimezone(UTC).strftime(_SNAPSHOT_ID_FORMAT)


class SnapshotStore:
    """An append-only ``LoadStore``. Lookup tables are not partitioned by year.

    With ``keep_new_columns``, reads include an extra map column containing the non-null undeclared columns.
    """

    def __init__(self, spark: SparkSession, path: str, keep_new_columns: bool = False):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.keep_new_columns = keep_new_columns

    def append(self, table: Table, df: DataFrame) -> None:
        """Write one snapshot per year and load timestamp in ``df``, preserving all columns.

        Dynamic partition overwrite touches only those snapshots' directories and moves each into place as a
        unit. Readers therefore never see a partial snapshot, and appending the same load is idempotent.
        """
        snapshot_id = F.translate(F.substring_index(INGESTED_AT, "+", 1), "-:.", "")
        snapshot_df = df.withColumn(
            INGESTED_AT, iso_text(F.col(INGESTED_AT))
        ).withColumn(SNAPSHOT, snapshot_id)
        (
            snapshot_df.write.mode("overwrite")
            .options(
                partitionOverwriteMode="dynamic",
                maxRecordsPerFile=MAX_RECORDS_PER_FILE,
                **_CSV_OPTIONS,
            )
            .partitionBy(*table.partition_by, SNAPSHOT)
            .csv(f"{self.folder.path}/{table.name}")
        )

    def holds(self, table: Table) -> bool:
        return self.folder.exists(table.name)

    def read(self, table: Table) -> DataFrame:
        return self._read_folders(table, self._folders(table))

    def newest_loads(self, table: Table, cutoff: datetime | None) -> LoadTimestamps:
        oldest_first = sorted(
            self._folders(table), key=lambda snapshot_key: snapshot_key[1]
        )
        return {
            year: timestamp
            for year, timestamp in oldest_first
            if cutoff is None or timestamp < cutoff
        }

    def all_loads(self, table: Table) -> list[_SnapshotKey]:
        return list(self._folders(table))

    def read_loads(self, table: Table, loads: LoadTimestamps) -> DataFrame:
        snapshot_paths = self._folders(table)
        return self._read_folders(
            table,
            {
                snapshot_key: snapshot_paths[snapshot_key]
                for snapshot_key in loads.items()
            },
        )

    def _folders(self, table: Table) -> dict[_SnapshotKey, str]:
        """Map each (year, timestamp) to its snapshot path, using only directory names."""
        partition_glob = "/".join(
            f"{column}=*" for column in (*table.partition_by, SNAPSHOT)
        )
        snapshot_paths = {}
        for relative_path in self.folder.find(f"{table.name}/{partition_glob}"):
            partition_values = dict(
                segment.split("=") for segment in relative_path.split("/")[1:]
            )
            timestamp = datetime.strptime(
                partition_values[SNAPSHOT], _SNAPSHOT_ID_FORMAT
            ).replace(tzinfo=UTC)
            snapshot_paths[
                int(partition_values[YEAR]) if table.yearly else None, timestamp
            ] = f"{self.folder.path}/{relative_path}"
        return snapshot_paths

    def _read_folders(
        self, table: Table, snapshot_paths: dict[_SnapshotKey, str]
    ) -> DataFrame:
        """Read and union the snapshots. Each load is read with its own header because schemas may differ."""
        paths_by_timestamp: dict[datetime, list[str]] = {}
        for (_, timestamp), path in snapshot_paths.items():
            paths_by_timestamp.setdefault(timestamp, []).append(path)
        load_dfs = [
            self._read_load(table, timestamp, paths)
            for timestamp, paths in paths_by_timestamp.items()
        ]
        return union_by_name(load_dfs) if load_dfs else table.empty(self.spark)

    def _read_load(
        self, table: Table, timestamp: datetime, paths: list[str]
    ) -> DataFrame:
        reader = self.spark.read.options(
            basePath=f"{self.folder.path}/{table.name}", **_CSV_OPTIONS
        )
        raw_df = reader.options(**_LOSSLESS_READ_OPTIONS).csv(paths)
        parsed_columns = {
            name: parse(F.col(name), table.columns[name])
            for name in table.delivered_columns
            if name in raw_df.columns and name != YEAR
        }
        if self.keep_new_columns and OTHER_FIELDS in raw_df.columns:
            parsed_columns[NEW_COLUMNS] = _build_new_columns_map(table)
            table = replace(
                table, columns=table.columns | {NEW_COLUMNS: "map<string,string>"}
            )
        return table.conform(
            raw_df.withColumns({**parsed_columns, INGESTED_AT: F.lit(timestamp)})
        )


def _build_new_columns_map(table: Table) -> Column:
    def is_new_column(field: Column) -> Column:
        has_value = without_null_markers(field["valor"]).isNotNull()
        return (
            has_value & field["repetido"].isNull() & ~field["nome"].isin(*table.columns)
        )

    new_fields = F.filter(F.from_json(OTHER_FIELDS, _OTHER_FIELDS_TYPE), is_new_column)
    return F.map_from_entries(
        F.transform(new_fields, lambda field: field.dropFields("repetido"))
    )
