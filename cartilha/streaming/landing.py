"""Ingestion jobs for staged event files: Bronze only, Bronze with validation, or end to end through Gold."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.plans import events, gold
from cartilha.runtime.concurrency import map_in_parallel
from cartilha.runtime.sizing import SMALL_INPUT_TASKS, is_small
from cartilha.sources.staging import is_event, parse_events
from cartilha.streaming.job import Counts, StreamJob, define_batch_log_table

REJECTED_FILES = define_batch_log_table(
    "quarantine",
    "arquivos_rejeitados",
    tables.STAGED_FILES.columns | {"caminho": "string", "motivo": "string"},
)

BatchStep = Callable[[DataFrame, int], Counts]


class EventLandingJob(StreamJob):
    """Add an ingestion timestamp to staged files and write them to Bronze by year. Requires no lookup tables.

    Bronze accepts any JSON object with an event ID and a year. Other files are quarantined. The jobs in this
    module share a checkpoint, so each file is consumed once per lake, regardless of which job runs.
    """

    name = "staging"
    batch_logs = (tables.EVENT_JOURNAL, REJECTED_FILES)

    def transform(self, stream: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
        return stream.withColumn(tables.INGESTED_AT, F.current_timestamp())

    def with_reason(self, files: DataFrame) -> DataFrame:
        """Add a ``motivo`` column with the rejection reason, or null for valid files."""
        return files.withColumn("motivo", F.when(~is_event(), F.col("defeito")))

    def steps(self) -> list[BatchStep]:
        """Return the independent write steps to run on each micro-batch."""
        return [self._land, self._quarantine]

    def process(self, batch: DataFrame, batch_id: int) -> Counts:
        with _parse_and_cache(batch) as (parsed_df, file_count):
            counts = {"files": file_count}
            for step_counts in map_in_parallel(
                self.lake.spark, lambda step: step(parsed_df, batch_id), self.steps()
            ):
                counts |= step_counts
        return counts | {"processed": counts["files"] - counts["failed"]}

    def _land(self, files: DataFrame, batch_id: int) -> Counts:
        return (
            self.lake.event_log().append(files.filter(is_event()), batch_id)._asdict()
        )

    def _quarantine(self, files: DataFrame, batch_id: int) -> Counts:
        rejected_df = self.with_reason(files).filter("motivo IS NOT NULL")
        return {"failed": self.append(REJECTED_FILES, rejected_df, batch_id)}


class EventValidationJob(EventLandingJob):
    """Landing job that also quarantines files that cannot be applied to Silver, based on the latest lookups."""

    def with_reason(self, files: DataFrame) -> DataFrame:
        return events.resolve_events(files, self.lake.bronze)


class StagingToGoldJob(EventValidationJob):
    """Validation job that also upserts valid events into Silver and refreshes Gold for the affected years and states.

    A micro-batch is committed only after all three layers are written, so they all catch up after a restart.
    """

    def steps(self) -> list[BatchStep]:
        return [*super().steps(), self._update_silver_and_gold]

    def _update_silver_and_gold(self, files: DataFrame, _: int) -> Counts:
        years = events.merge_events(self.lake, self.with_reason(files))
        gold.catch_up(self.lake, tables.GOLD_MUNICIPAL, years).raise_errors()
        return {"refreshed_years": len(years)}


@contextmanager
def _parse_and_cache(batch: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield a micro-batch's parsed files and their count, keeping them cached until the context exits.

    A small batch is often a single file, which would be parsed by one task. It is repartitioned for parallel
    parsing, then coalesced so that each log gets only one new file. A large batch keeps its input partitioning.
    """
    is_small_batch = is_small(batch)
    parsed_df = parse_events(
        batch.repartition(SMALL_INPUT_TASKS) if is_small_batch else batch
    ).persist()
    try:
        file_count = parsed_df.count()
        yield parsed_df.coalesce(1) if is_small_batch else parsed_df, file_count
    finally:
        parsed_df.unpersist()
