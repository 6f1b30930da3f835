"""Shared reader configuration for streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Limits how much data is reprocessed after a failure when a stream starts with a large backlog.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# By default, Spark silently ignores files over a week older than the latest one seen, which would skip backfills.
_MAX_FILE_AGE = "10000000d"


def create_file_stream_reader(
    spark: SparkSession, schema_ddl: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for files of any age, limiting micro-batches by file count if given, otherwise by size."""
    reader = spark.readStream.schema(schema_ddl).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
