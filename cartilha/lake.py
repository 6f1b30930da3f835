"""Access to a data lake: a root folder on shared storage and the tables under it."""

import copy
import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.reshape import union_by_name
from cartilha.runtime.scratch import create_scratch_folder
from cartilha.sources.archive import Archive
from cartilha.sources.bronze import Bronze
from cartilha.sources.catalog import Catalog
from cartilha.sources.event_log import EventLog
from cartilha.sources.snapshots import SnapshotStore
from cartilha.sources.stored_table import StoredTable
from cartilha.sources.versions import VersionStore
from cartilha.tables import (
    ARCHIVED_EVENTS,
    EVENT_JOURNAL,
    LANDED_EVENTS,
    INGESTED_AT,
    SOURCES,
    Table,
)


class Lake:
    """Entry point to a lake's tables and settings, passed as the first argument to every job.

    ``archive`` is a folder of historical Bronze data in Parquet. It is read in place, together with the
    snapshots ingested under ``root``. If ``database`` is set, Gold tables are registered in the SQL catalog on
    every write. If ``keep_new_columns`` is set, source columns missing from the declared schemas are propagated
    from Bronze to Silver and Gold.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive: str | None = None,
        database: str | None = None,
        keep_new_columns: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.archive = Archive(spark, archive) if archive else None
        self.snapshots = SnapshotStore(spark, f"{self.root}/bronze", keep_new_columns)
        self.bronze = Bronze(
            spark, [self.archive, self.snapshots] if self.archive else [self.snapshots]
        )
        self.catalog = (
            Catalog(spark, database, f"{self.root}/catalog") if database else None
        )

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        archive: str | None = None,
        with_database: bool = False,
        keep_new_columns: bool = False,
    ) -> "Lake":
        """Create an empty lake in the shared checkpoint folder, with its own database if ``with_database`` is set."""
        database = f"gold_{uuid.uuid4().hex}" if with_database else None
        return cls(
            spark,
            create_scratch_folder(spark, "lake").path,
            archive,
            database,
            keep_new_columns,
        )

    def as_of(self, cutoff: datetime, tables: Iterable[Table] = SOURCES) -> "Lake":
        """Return a point-in-time view that excludes Bronze loads of ``tables`` at or after ``cutoff``."""
        view = copy.copy(self)
        view.bronze = self.bronze.as_of(cutoff, tables)
        return view

    def table(self, table: Table) -> StoredTable:
        """Return a handle for reading and writing a table in this lake."""
        return StoredTable(self.spark, self.root, table)

    def versions(self, table: Table) -> VersionStore:
        """Return the version store that tracks writes to each year of a Silver or Gold table."""
        return VersionStore(self.spark, self.root, table)

    def event_log(self) -> EventLog:
        """Return the log of Bronze events landed in this lake."""
        return EventLog(self.table(LANDED_EVENTS), self.table(EVENT_JOURNAL))

    def events(self) -> DataFrame:
        """Return all Bronze events: the latest delivery of each landed event, plus archived events."""
        return self._with_archived(self.event_log().read())

    def deliveries(self) -> DataFrame:
        """Like ``events``, but include superseded deliveries."""
        return self._with_archived(self.table(EVENT_JOURNAL).read(missing_ok=True))

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept with the stream's output tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _with_archived(self, landed_events: DataFrame) -> DataFrame:
        if not self.archive or not self.archive.holds(ARCHIVED_EVENTS):
            return landed_events
        return union_by_name(
            [
                landed_events,
                self.archive.read(ARCHIVED_EVENTS).withColumn(
                    "recebido_em", F.col(INGESTED_AT)
                ),
            ]
        )
