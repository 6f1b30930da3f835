"""Utilities for running Python on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import cartilha
from cartilha.runtime.scratch import create_scratch_folder

# Intermediate arrays use roughly 10x the memory of the input texts or ids.
SLICE_BYTES = 2 * 1024 * 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of roughly ``SLICE_BYTES`` over an array of texts or id lists, never splitting a value."""
    is_list = pa.types.is_nested(values.type)
    byte_sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if is_list
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        np.diff(
            lengths_to_offsets(byte_sizes.fill_null(0))[:-1] // SLICE_BYTES, prepend=-1
        )
    ).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield slice(start, end)
        # Arrow's pool would otherwise retain this slice's memory, so NumPy couldn't reuse it for the next slice.
        pa.default_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``target_bytes``. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def make_sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a string or array column one bounded slice at a time."""
    prepare_workers(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_bounded_slices(batch):
                yield func(batch[batch_slice])

    return F.arrow_udf(apply_to_slices, return_type)


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and offsets, where list i is ``values[offsets[i]:offsets[i + 1]]``."""
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        pc.list_value_length(list_array).fill_null(0)
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of ``flatten_list_array``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Much faster than the hash-based ``np.unique`` for high-cardinality integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to executors and limit Arrow batches to roughly one slice.

    Spark sizes batches by row count, and both the JVM and the Python worker hold a copy of each batch. Any byte
    limit already set on the session is preserved.
    """
    _distribute_package(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(cartilha.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, e.g. one already distributed via ``--py-files``.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = create_scratch_folder(SparkSession.active(), "library")
    folder.create("cartilha.zip", buffer.getvalue())
    folder.remove_on_exit()
    context.addPyFile(f"{folder.qualified_path()}/cartilha.zip")
