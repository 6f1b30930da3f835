"""CLI commands that write to the lake."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cartilha import tables
from cartilha.lake import Lake
from cartilha.plans import events, gold, rate_history, silver
from cartilha.plans.batch import run_batch, run_catch_up
from cartilha.plans.events import Winner
from cartilha.plans.ingest import ingest as ingest_delivery
from cartilha.runs import RunSummary
from cartilha.sources.landing import FolderDelivery
from cartilha.sources.loads import TableChange
from cartilha.sources.staging import deliveries
from cartilha.sources.staging_area import SenderFolder
from cartilha.streaming.job import POLL_SECONDS, Counts, Report, StreamJob
from cartilha.streaming.landing import (
    EventLandingJob,
    EventValidationJob,
    StagingToGoldJob,
)
from cartilha.streaming.model_tracking import ModelTrackingJob
from cartilha.streaming.monitors import (
    ActionLogJob,
    EnrichmentJob,
    IngestMonitorJob,
    LiveDeficitJob,
)
from cartilha.streaming.upsert import RateUpsert, ReloadingUpsert

CONSUMERS = {
    "bronze": EventLandingJob,
    "validation": EventValidationJob,
    "gold": StagingToGoldJob,
}
MONITORS = {
    "enrichment": EnrichmentJob,
    "actions": ActionLogJob,
    "volume": IngestMonitorJob,
    "deficit": LiveDeficitJob,
}


def batch(lake: Lake, landing: str) -> dict[str, RunSummary]:
    """Run the Bronze, Silver and Gold batch pipeline on a folder of CSV files."""
    return run_batch(lake, FolderDelivery(lake.spark, landing))


def ingest(lake: Lake, landing: str) -> RunSummary:
    """Append a folder of CSV files to Bronze as one new load per table."""
    return ingest_delivery(lake, FolderDelivery(lake.spark, landing))


def catch_up(lake: Lake) -> dict[str, RunSummary]:
    """Refresh stale Silver years from Bronze, then stale Gold data from Silver."""
    return run_catch_up(lake)


def build_silver(lake: Lake, changed: Sequence[TableChange] | None) -> RunSummary:
    """Rebuild Silver from Bronze, either in full or for the changed years only."""
    return silver.refresh(lake, changed) if changed else silver.rebuild(lake)


def build_pupils(lake: Lake) -> RunSummary:
    """Rebuild the Silver students table, which no other command updates."""
    return silver.rebuild(lake, [tables.SILVER_STUDENTS])


def build_history(lake: Lake) -> Counts:
    """Rebuild the rate validity periods for each municipality and network from all loads and events."""
    return {"periods": rate_history.rebuild(lake)}


def build_gold(lake: Lake, changed: Sequence[TableChange] | None) -> RunSummary:
    """Rebuild Gold from Silver, either in full or only where it depends on the changed years."""
    return gold.refresh(lake, changed) if changed else gold.rebuild(lake)


def register(lake: Lake) -> Counts:
    """Register the Gold tables in the database and discover their partitions."""
    gold.register(lake)
    return {"tables": len(tables.GOLD)}


def consume(lake: Lake, staging: str, up_to: str, follow: bool) -> Report:
    """Consume staged event files, processing each delivery once."""
    job = CONSUMERS[up_to](lake)
    staging_area = SenderFolder(lake, staging)
    return _run_or_poll(lambda: job.consume(staging_area), follow)


def upsert(lake: Lake, winner: Winner, with_reloads: bool, follow: bool) -> Report:
    """Upsert Bronze events into the Silver municipal results and refresh Gold."""
    job = ReloadingUpsert(lake, winner) if with_reloads else RateUpsert(lake, winner)
    return _run_streaming_job(job, lake.event_log().stream(), follow)


def track_model(lake: Lake, winner: Winner, follow: bool) -> DataFrame:
    """Upsert events and re-evaluate the year-over-year rate model after each micro-batch."""
    job = ModelTrackingJob(lake, winner)
    _run_streaming_job(job, lake.event_log().stream(), follow)
    return job.report()


def replay(lake: Lake, winner: Winner) -> DataFrame:
    """Replay the full event log into Silver and Gold to restore streamed rates after a rebuild."""
    changes = events.replay_events(lake, winner)
    gold.refresh_result_dependents(lake).raise_errors()
    return changes


def monitor(lake: Lake, subject: str, staging: str, follow: bool) -> DataFrame:
    """Monitor staged events without modifying Silver."""
    job = MONITORS[subject](lake)
    staging_area = SenderFolder(lake, staging)
    _run_or_poll(lambda: job.drain(deliveries(staging_area.take_in())), follow)
    return job.report()


def _run_or_poll(run_once: Callable[[], Report], follow: bool) -> Report:
    while follow:
        run_once()
        time.sleep(POLL_SECONDS)
    return run_once()


def _run_streaming_job(job: StreamJob, stream: DataFrame, follow: bool) -> Report:
    if not follow:
        return job.drain(stream)
    job.start(stream).awaitTermination()
    return dict(job.counts)


BATCH_COMMANDS = (
    batch,
    ingest,
    catch_up,
    build_silver,
    build_pupils,
    build_history,
    build_gold,
    register,
)
EVENT_COMMANDS = (consume, upsert, track_model, replay, monitor)
