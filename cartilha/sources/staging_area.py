"""Staging directories for event files awaiting ingestion.

Spark's file streams track files by name only and skip empty files. Pending files are therefore first copied
to the lake's append-only *inbox* table, and streams read from there.
"""

from abc import ABC, abstractmethod
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.lake import Lake
from cartilha.runtime.filesystem import (
    Folder,
    WorkFolder,
    list_input_files,
    escape_glob,
)
from cartilha.tables import BATCH, RECEIVED_FILES, STAGED_FILES

_DELIVERY_KEY = ["id_objeto", "caminho"]


class StagingArea(ABC):
    """A source of event files for a lake. Only one process may ingest files at a time."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._inbox = lake.table(RECEIVED_FILES)

    def take_in(self) -> DataFrame:
        """Copy new deliveries to the inbox and return the inbox as a stream."""
        inbox_batches = self._inbox.partitions()
        pending_df = self._present()
        if inbox_batches:
            pending_df = pending_df.join(
                self._inbox.read().select(*_DELIVERY_KEY).hint("merge"),
                _DELIVERY_KEY,
                "left_anti",
            )
        self._inbox.write(
            pending_df.withColumn(
                BATCH, F.lit(inbox_batches[-1][0] + 1 if inbox_batches else 0)
            )
        )
        return self._inbox.stream().drop(BATCH)

    def release(self) -> None:
        """Cleanup hook, called after all ingested files have been consumed."""

    @abstractmethod
    def _present(self) -> DataFrame:
        """Return the deliveries currently in the staging area, with the ``RECEIVED_FILES`` columns."""


class SenderFolder(StagingArea):
    """A directory tree where producers write one JSON file per event. Modification time is used as arrival time.

    A file is a new delivery if its name, modification time or content is new. Producers own the directory,
    so it is treated as read-only; they may delete any file once it has been ingested. Files whose base name
    starts with ``_`` or ``.`` are treated as in-progress uploads.
    """

    def __init__(self, lake: Lake, path: str):
        super().__init__(lake)
        self._folder = Folder(lake.spark, path)

    def _present(self) -> DataFrame:
        roots = [
            escape_glob(root)
            for root in (self._folder.path, *self._folder.hidden_entries()[0])
        ]
        scan_df = self._spark.read.load(
            roots, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
        )
        # Join on the path, since the scan and its file listing may format the same URI differently.
        file_path = F.parse_url("uri", F.lit("PATH")).alias("caminho")
        non_empty_files_df = scan_df.withColumn(
            "uri", F.col("_metadata.file_path")
        ).select(file_path, "modificationTime", "content")
        empty_files_df = (
            list_input_files(scan_df)
            .select(file_path)
            .join(non_empty_files_df.select("caminho"), "caminho", "left_anti")
        )
        return non_empty_files_df.unionByName(
            empty_files_df, allowMissingColumns=True
        ).selectExpr(
            "xxhash64(caminho, modificationTime, content) AS id_objeto",
            "coalesce(modificationTime, current_timestamp()) AS recebido_em",
            "coalesce(string(content), '') AS conteudo",
            "caminho",
        )


class BackfillArea(StagingArea):
    """A new directory written and consumed by the current run, with many deliveries per Parquet file.

    Consumed files are deleted and their names are reused by later files.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.folder = WorkFolder(lake.spark, lake.root, "staging")
        self._taken: list[str] = []

    def deliver(self, files_df: DataFrame) -> None:
        """Write ``STAGED_FILES`` rows to the staging directory."""
        used_names = set(self.waiting())
        STAGED_FILES.conform(files_df).write.parquet(self.folder.path, mode="append")
        available_names = (
            name
            for index in count()
            if (name := f"entrega-{index}.parquet") not in used_names
        )
        for part_file, name in zip(self.folder.find("part-*"), available_names):
            self.folder.rename(part_file, name)

    def waiting(self) -> list[str]:
        """Return the names of files that have not been consumed yet."""
        return self.folder.find("entrega-*")

    def release(self) -> None:
        while self._taken:
            self.folder.remove_file(self._taken.pop())

    def _present(self) -> DataFrame:
        self._taken = self.waiting()
        paths = [f"{escape_glob(self.folder.path)}/{name}" for name in self._taken]
        if not paths:
            return RECEIVED_FILES.empty(self._spark)
        staged_df = self._spark.read.schema(STAGED_FILES.ddl).parquet(*paths)
        return staged_df.selectExpr("*", "_metadata.file_name AS caminho")
