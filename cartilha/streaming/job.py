"""Base classes for streaming jobs, providing checkpointing in the lake, trigger modes and counters."""

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.errors import MissingCheckpointError
from cartilha.lake import Lake
from cartilha.runs import get_overall_status
from cartilha.runtime.filesystem import Folder
from cartilha.sources.staging_area import StagingArea
from cartilha.tables import BATCH, Table

log = logging.getLogger(__name__)

POLL_SECONDS = 60

Counts = dict[str, int]

# A run's counters and its overall ``status``.
Report = dict[str, int | str]


def define_batch_log_table(layer: str, name: str, columns: dict[str, str]) -> Table:
    """Define a log table partitioned by micro-batch ID."""
    return Table(layer, name, {**columns, BATCH: "bigint"}, (BATCH,))


class StreamJob(ABC):
    """Base class for jobs that process a stream in micro-batches with ``foreachBatch``.

    On restart, Spark replays the uncommitted micro-batch with the same ID and rows. ``process``
    must therefore be idempotent, which gives exactly-once semantics.

    ``name`` identifies the checkpoint. ``batch_logs`` lists the output tables partitioned by micro-batch ID.
    """

    name: str
    batch_logs: Sequence[Table] = ()
    output_mode = "append"

    def __init__(self, lake: Lake):
        self.lake = lake
        self.counts: Counter[str] = Counter()

    def set_up(self, is_resuming: bool) -> None:
        """Hook called before the stream starts or resumes from a checkpoint."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> Counts:
        """Write the output of one micro-batch and return its counts."""

    def finish(self) -> None:
        """Hook called after ``drain`` has processed all available input."""

    def drain(self, stream: DataFrame) -> Report:
        """Process all available input, then stop. The returned status reflects any quarantined input."""
        self._start(stream, availableNow=True).awaitTermination()
        self.finish()
        return {
            "status": get_overall_status(
                self.counts["failed"] + self.counts["rejected"] > 0
            ),
            **self.counts,
        }

    def consume(self, staging_area: StagingArea) -> Report:
        """Process the files in a staging area, releasing them only after their output is written."""
        report = self.drain(staging_area.take_in())
        staging_area.release()
        return report

    def start(
        self, stream: DataFrame, interval: str = f"{POLL_SECONDS} seconds"
    ) -> StreamingQuery:
        """Start and return a query that triggers every ``interval`` until it is stopped."""
        return self._start(stream, processingTime=interval)

    def append(self, table: Table, df: DataFrame, batch_id: int) -> int:
        """Write a micro-batch to a batch log table, overwriting any earlier attempt, and return the row count."""
        return self.lake.table(table).write(df.withColumn(BATCH, F.lit(batch_id))).rows

    def _start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        checkpoint_path = self.lake.checkpoint(self.name)
        is_resuming = Folder(self.lake.spark, checkpoint_path).exists()
        if not is_resuming:
            self._require_first_run()
        self.counts.clear()
        self.set_up(is_resuming)
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )

    def _require_first_run(self) -> None:
        """Raise if micro-batch output exists, since a new checkpoint restarts IDs at 0 and would overwrite it."""
        for table in self.batch_logs:
            if any(
                batch_id >= 0 for *_, batch_id in self.lake.table(table).partitions()
            ):
                raise MissingCheckpointError(
                    f"{table.name} has micro-batches, but stream {self.name} has no checkpoint"
                )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        counts = self.process(batch, batch_id)
        self.counts.update(counts, batches=1)
        log.info("%s, batch %d: %s", self.name, batch_id, counts)


class ReportingJob(StreamJob):
    """A streaming job whose results can be queried at any time, including while it is running."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the results across all micro-batches processed so far."""
