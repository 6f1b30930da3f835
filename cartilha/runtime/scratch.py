"""Materialization of intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartilha.errors import MissingSettingError
from cartilha.runtime.filesystem import WorkFolder
from cartilha.runtime.sizing import is_small

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """A new folder under ``spark.checkpoint.dir``. Only a single-machine session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise MissingSettingError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartilha-"))
        checkpoint_dir = sc.getCheckpointDir()
    return WorkFolder(spark, checkpoint_dir, label)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage and giving Spark accurate size statistics.

    The returned DataFrame reads the files lazily, so they are retained until the enclosing ``scratch_scope``
    exits, or until the application exits if there is no scope.
    """
    folder = create_scratch_folder(rows.sparkSession, "rows")
    materialized_df = _write_and_read(rows, folder, ())
    if (scope := _SCRATCH_SCOPE.get()) is None:
        folder.remove_on_exit()
    else:
        scope.callback(folder.remove)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files this thread materialized in the block. Final results must be written elsewhere."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` only if the input is expensive to scan. Intended for reused or joined aggregates."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block and delete the files on exit."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, folder, partition_by)
    finally:
        folder.remove()


def _write_and_read(
    rows: DataFrame, folder: WorkFolder, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
