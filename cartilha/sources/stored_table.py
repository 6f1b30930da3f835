"""Current-state tables stored as plain files in Hive-style ``column=value`` directories, overwritten by partition."""

import posixpath
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from cartilha.errors import MissingTableError, IncompleteWriteError
from cartilha.functions.times import ISO_FORMAT
from cartilha.runtime.concurrency import map_in_parallel, run_in_parallel
from cartilha.runtime.filesystem import Folder, WorkFolder, escape_glob
from cartilha.runtime.sizing import rebalance
from cartilha.sources.streams import create_file_stream_reader
from cartilha.tables import YEAR, Table

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {
        "timestampFormat": ISO_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    },
}
_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"
_EMPTIED_MARKER = "_EMPTIED"

# Spark's directory name for an empty-string partition value. Partition values are never null here.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition column values in declared order. A prefix matches every partition that starts with those values.
Partition = tuple


class WriteResult(NamedTuple):
    """Row counts for a write: the total and the count for each requested year."""

    rows: int
    rows_by_year: dict[int, int]


class StoredTable:
    """A declared table stored under the lake root. Unpartitioned tables are written as a single file.

    Partitions are staged and swapped in only after the whole job succeeds, so a failed job or a
    lost executor leaves existing data unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self.spark = spark
        self.table = table
        self.path = f"{root}/{table.layer}/{table.name}"
        self.folder = Folder(spark, self.path)
        self.format_options = _FORMAT_OPTIONS[table.file_format]
        self._pending = Folder(spark, f"{root}/pending/{table.layer}/{table.name}")

    def partitions(self, depth: int | None = None) -> list[Partition]:
        """Return the sorted existing partitions, optionally truncated to the first ``depth`` partition columns."""
        return sorted(self._partition_folders(depth))

    def years(self) -> list[int]:
        """Return the stored years in ascending order."""
        if self.table.partition_by:
            return [year for (year,) in self.partitions(1)]
        return sorted(
            year
            for (year,) in self.read(missing_ok=True).select(YEAR).distinct().collect()
        )

    def read(
        self, years: Collection[int] | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Read the whole table, or only ``years`` without listing files in other partitions.

        Missing years yield no rows. Raises if a partition swap is pending, or if the table does not exist
        and ``missing_ok`` is false.
        """
        self._require_no_swap()
        if not self.folder.exists():
            if missing_ok:
                return self.table.empty(self.spark)
            raise MissingTableError(
                f"table {self.table.name} is not stored at {self.path}"
            )
        if years is None:
            return self._load([self.path])
        if not self.table.partition_by:
            return self._load([self.path]).filter(F.col(YEAR).isin(list(years)))
        return self.read_partitions([(year,) for year in years])

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions, skipping missing ones. Files in other partitions are not listed."""
        self._require_no_swap()
        requested, partition_paths = set(partitions), {}
        for depth in {len(partition) for partition in requested}:
            partition_paths |= self._partition_folders(depth)
        # Spark launches a listing job when given many paths, so pass a fully requested year as a single directory.
        partial_years = {
            existing[:1]
            for existing in partition_paths.keys() - requested
            if len(existing) > 1
        } - requested
        paths = (
            (
                partition_paths[partition]
                if partition[:1] in partial_years
                else self._top_folder(partition_paths[partition])
            )
            for partition in sorted(requested & partition_paths.keys())
        )
        return self._load(list(dict.fromkeys(paths)))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read an append-only table as a stream."""
        table = self.table
        if not self.folder.exists():
            raise MissingTableError(f"table {table.name} is not stored at {self.path}")
        # A file stream expects the partition columns last, even before it has discovered any partitions.
        columns = sorted(table.columns, key=lambda name: name in table.partition_by)
        ddl = ", ".join(f"{name} {table.columns[name]}" for name in columns)
        return create_file_stream_reader(self.spark, ddl, files_per_batch).load(
            self.path, table.file_format, **self.format_options
        )

    def write(self, df: DataFrame, years_to_count: Collection[int] = ()) -> WriteResult:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self.recover()
        return self._publish(df, years=years_to_count)

    def replace(self, df: DataFrame, partitions: Collection[Partition]) -> WriteResult:
        """Overwrite ``partitions`` (years or their subpartitions) with ``df``, leaving the others unchanged."""
        self.recover()
        replaced_partitions = [
            existing
            for existing in self.partitions()
            if existing in partitions or existing[:1] in partitions
        ]
        return self._publish(
            df, replaced_partitions, {partition[0] for partition in partitions}
        )

    def replace_years(self, df: DataFrame, years: Collection[int]) -> WriteResult:
        """Overwrite ``years`` with ``df``, leaving all other years unchanged."""
        if self.table.partition_by:
            return self.replace(df, {(year,) for year in years})
        self.recover()
        if not self.folder.exists():
            return self._publish(df, years=years)
        other_years_df = self.read().filter(~F.col(YEAR).isin(list(years)))
        return self._stage_and_publish(
            other_years_df.unionByName(self.table.conform(df)), years=years
        )

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        before_swap: Sequence[Callable[[], object]] = (),
    ) -> WriteResult:
        """Rewrite the given partitions by applying ``transform`` to their rows, creating any that are missing.

        The ``before_swap`` jobs run in parallel with the transform, and the table is updated only if they succeed.
        """
        self.recover()
        if not partitions:
            run_in_parallel(self.spark, *before_swap)
            return WriteResult(0, {})
        return self._stage_and_publish(
            transform(self.read_partitions(partitions)),
            partitions,
            before_swap=before_swap,
        )

    def recover(self) -> None:
        """Complete any rewrite that was interrupted during its partition swap."""
        for staging_dir in self._pending_swaps():
            self._publish(self._read_staged(f"{self._pending.path}/{staging_dir}"))
            self._pending.mark(f"{staging_dir}/{_PUBLISHED_MARKER}")

    def _pending_swaps(self) -> list[str]:
        ready_dirs = map(posixpath.dirname, self._pending.find(f"*/{_READY_MARKER}"))
        return [
            staging_dir
            for staging_dir in ready_dirs
            if not self._pending.exists(f"{staging_dir}/{_PUBLISHED_MARKER}")
        ]

    def _require_no_swap(self) -> None:
        if self._pending_swaps():
            raise IncompleteWriteError(
                f"{self.table.name} is being rewritten; if its writer stopped, resume it or catch up"
            )

    def _top_folder(self, path: str) -> str:
        return posixpath.join(
            self.path, path.removeprefix(f"{self.path}/").partition("/")[0]
        )

    def _partition_folders(self, depth: int | None = None) -> dict[Partition, str]:
        def parse_partition_value(folder_name: str) -> int | str:
            column, _, raw_value = folder_name.partition("=")
            if self.table.columns[column] != "string":
                return int(raw_value)
            return "" if raw_value == _HIVE_DEFAULT_PARTITION else unquote(raw_value)

        columns = self.table.partition_by[:depth]
        paths = (
            self.folder.find("/".join(f"{column}=*" for column in columns))
            if columns
            else []
        )
        return {
            tuple(map(parse_partition_value, path.split("/"))): f"{self.path}/{path}"
            for path in paths
        }

    def _load(self, paths: list[str]) -> DataFrame:
        table = self.table
        if not paths:
            return table.empty(self.spark)
        escaped_paths = [escape_glob(path) for path in paths]
        df = self.spark.read.load(
            escaped_paths,
            table.file_format,
            table.ddl,
            basePath=self.path,
            **self.format_options,
        )
        string_partition_columns = [
            name for name in table.partition_by if table.columns[name] == "string"
        ]
        return df.selectExpr(
            *(
                (
                    f"coalesce({name}, '') AS {name}"
                    if name in string_partition_columns
                    else name
                )
                for name in table.columns
            )
        )

    def _read_staged(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.table.ddl).parquet(path)

    def _stage_and_publish(
        self,
        df: DataFrame,
        replaced_partitions: Collection[Partition] = (),
        years: Collection[int] = (),
        before_swap: Sequence[Callable[[], object]] = (),
    ) -> WriteResult:
        """Stage and then publish rows derived from this table's own files.

        Spark swaps partitions one at a time, so a crash mid-swap could lose the only copy of some rows.
        A full staged copy is therefore kept until the swap completes, so that ``recover`` can republish it.
        """
        staging_folder = WorkFolder(self.spark, self._pending.path, "rewrite")
        run_in_parallel(
            self.spark,
            lambda: self.table.conform(df).write.parquet(staging_folder.path),
            *before_swap,
        )
        staging_folder.mark(_READY_MARKER)
        result = self._publish(
            self._read_staged(staging_folder.path), replaced_partitions, years
        )
        staging_folder.remove_file(_READY_MARKER)
        staging_folder.remove()
        return result

    def _publish(
        self,
        df: DataFrame,
        replaced_partitions: Collection[Partition] = (),
        years: Collection[int] = (),
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and truncate any ``replaced_partitions`` that receive no rows."""
        partition_by = self.table.partition_by
        metric_exprs = [
            "count(*) AS rows",
            *(f"count_if({YEAR} = {year}) AS `{year}`" for year in years),
        ]
        if replaced_partitions:
            metric_exprs.append(
                f"collect_set(struct({', '.join(partition_by)})) AS partitions"
            )
        observation = Observation()
        observed_df = self._arrange(self.table.conform(df)).observe(
            observation, *map(F.expr, metric_exprs)
        )
        self._overwriter(observed_df).option("partitionOverwriteMode", "dynamic").save(
            self.path, partitionBy=partition_by
        )

        metrics = observation.get
        if partitions_to_truncate := set(replaced_partitions) - set(
            metrics.get("partitions", ())
        ):
            self._empty(partitions_to_truncate)
        return WriteResult(
            metrics.get("rows", 0),
            {year: metrics.get(str(year), 0) for year in sorted(years)},
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition rows to limit the number of output files and avoid oversized tasks.

        Partitioned tables need a shuffle only if partitioned by state; otherwise each task already writes to few partitions.
        """
        partition_by = self.table.partition_by
        if not partition_by:
            return df.repartition(1).sortWithinPartitions(YEAR)
        return rebalance(df, *partition_by) if self.table.partitioned_by_state else df

    def _empty(self, partitions: Collection[Partition]) -> None:
        """Truncate partitions. A marker file lets later writes skip this job until new rows overwrite it."""
        empty_df = self.table.empty(self.spark).drop(*self.table.partition_by)

        def truncate_partition(path: str) -> None:
            folder = Folder(self.spark, path)
            if not folder.exists(_EMPTIED_MARKER):
                self._overwriter(empty_df).save(path)
                folder.mark(_EMPTIED_MARKER)

        partition_paths = self._partition_folders()
        map_in_parallel(
            self.spark,
            truncate_partition,
            [
                path
                for partition, path in partition_paths.items()
                if partition in partitions
            ],
        )

    def _overwriter(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.mode("overwrite")
            .format(self.table.file_format)
            .options(**self.format_options)
        )
