"""Run pipeline stages, writing each output to Parquet and reading it back as the next stage's input.

``run_stages`` keeps only the final output. ``run_stages_with_checkpoints`` keeps every output, so an interrupted run
can resume from its last completed stage. Both delete a stage's intermediate results once its output is written.

When checkpointing, each attempt at a stage writes to its own subfolder and only then commits a ``<stage>.json``
manifest that points to it. A stage is skipped if its manifest records the same source: the same input files for the
first stage, or the same upstream output for later ones. The caller is responsible for cleaning up orphaned subfolders.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.corpus import read_table
from cartilha.operators.reshape import union_by_name
from cartilha.runtime.filesystem import Folder, WorkFolder, escape_glob
from cartilha.runtime.scratch import create_scratch_folder, scratch_scope

# A stage takes the session, the upstream documents and the input table directory, and returns its output.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

INPUT_TABLES = ("documents", "labels")


@dataclass(frozen=True)
class StageManifest:
    """Metadata for a completed stage: its input identifier, output subfolder and row count."""

    stage: str
    source: str
    folder: str
    rows: int


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages and return the final output, which stays in shared scratch storage until the application exits.

    Each earlier output is deleted as soon as the next is complete, so at most two exist at a time.
    """
    documents = read_table(spark, data_dir, "documents")
    with ExitStack() as cleanup_stack:
        for name, stage in stages:
            stage_folder = create_scratch_folder(spark, name)
            with cleanup_stack.pop_all():
                cleanup_stack.callback(stage_folder.remove)
                documents = _write_stage(stage, documents, data_dir, stage_folder)
            stage_folder.remove_on_exit()
        cleanup_stack.pop_all()
    return documents


def run_stages_with_checkpoints(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StageManifest]:
    """Checkpoint each stage's output as Parquet, reusing valid checkpoints, and return the manifests in order.

    Concurrent runs must not share an output folder. Use a new folder after changing stage code or parameters.
    """
    output_folder = Folder(spark, output_dir)
    manifests = []
    documents = read_table(spark, data_dir, "documents")
    source_id = _fingerprint_inputs(spark, data_dir)
    for name, stage in stages:
        manifest = _read_manifest(output_folder, name)
        if manifest is None or manifest.source != source_id:
            attempt_folder = WorkFolder(spark, output_folder.path, name)
            row_count = _write_stage(stage, documents, data_dir, attempt_folder).count()
            manifest = StageManifest(
                name, source_id, attempt_folder.path.rpartition("/")[2], row_count
            )
            output_folder.create(
                f"{name}.json", json.dumps(asdict(manifest)).encode(), overwrite=True
            )
        manifests.append(manifest)
        documents = spark.read.parquet(
            escape_glob(f"{output_folder.path}/{manifest.folder}")
        )
        source_id = manifest.folder
    return manifests


def _write_stage(
    stage: Stage, documents: DataFrame, data_dir: str, folder: WorkFolder
) -> DataFrame:
    spark = documents.sparkSession
    with scratch_scope():
        stage(spark, documents, data_dir).write.parquet(folder.path)
    return spark.read.parquet(escape_glob(folder.path))


def _read_manifest(output_folder: Folder, stage_name: str) -> StageManifest | None:
    """Read a stage's manifest. Return None if it is missing, truncated or points to a deleted folder."""
    if not output_folder.exists(f"{stage_name}.json"):
        return None
    try:
        manifest = StageManifest(
            **json.loads(output_folder.content(f"{stage_name}.json"))
        )
    except json.JSONDecodeError:
        return None
    return manifest if output_folder.exists(manifest.folder) else None


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading any data columns."""
    metadata_columns = [
        f"_metadata.{field}"
        for field in ("file_path", "file_size", "file_modification_time")
    ]
    file_hashes = union_by_name(
        read_table(spark, data_dir, name).select(
            F.xxhash64(*metadata_columns).alias("file")
        )
        for name in INPUT_TABLES
    )
    return (
        file_hashes.distinct().selectExpr("hex(coalesce(bit_xor(file), 0))").first()[0]
    )
