"""Queries for the event pipeline. Each stream processes all available archive files and then stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.lake import Lake
from cartilha.plans import events, reports, silver
from cartilha.plans.events import Winner
from cartilha.queries import REPORT_YEAR
from cartilha.queries.inputs import build_gold_lake, build_silver_lake
from cartilha.streaming import backfill
from cartilha.streaming.job import ReportingJob
from cartilha.streaming.landing import (
    REJECTED_FILES,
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
from cartilha.streaming.upsert import RateUpsert, ReloadingUpsert, SilverWriter
from cartilha.tables import (
    ARCHIVED_EVENTS,
    EVENT_RATE,
    EVENT_TIME,
    MUNICIPALITY,
    ORIGIN,
    RATE,
    SCORE,
    SILVER_MUNICIPAL_RESULTS,
    STAGED_FILES,
    UPDATED_AT,
    YEAR,
)


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the staged files into Bronze and return the latest delivery of each event."""
    lake = Lake.scratch(spark, data_dir)
    EventLandingJob(lake).drain(lake.archive.stream(STAGED_FILES))
    bronze_events = lake.event_log().read()
    return bronze_events.select(
        YEAR, "evento_id", MUNICIPALITY, "rede", EVENT_RATE, "tipo_evento", EVENT_TIME
    )


def staging_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and ingest the files month by month, and count the events inserted and replaced by each run."""
    lake = Lake.scratch(spark, data_dir)
    return backfill.land_by_month(lake, lake.archive.read(STAGED_FILES))


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged files and return the quarantined files with their rejection reasons."""
    lake = Lake.scratch(spark, data_dir)
    EventValidationJob(lake).drain(lake.archive.stream(STAGED_FILES))
    return (
        lake.table(REJECTED_FILES)
        .read(missing_ok=True)
        .select("id_objeto", "motivo", "conteudo")
    )


def staging_to_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the staged files through Bronze, Silver and Gold, and return the municipal network gaps."""
    lake = build_gold_lake(spark, data_dir, tables.GOLD_MUNICIPAL)
    StagingToGoldJob(lake).drain(lake.archive.stream(STAGED_FILES))
    return lake.table(tables.GOLD_MUNICIPAL_GAPS).read()


def silver_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all events into the municipal results, keeping the latest event per key by arrival order."""
    return _run_upsert(
        RateUpsert(_build_results_lake(spark, data_dir), Winner.LAST_ARRIVAL)
    )


def silver_upsert_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert incrementally by quarter, and report each run's updates, inserts and rejections by state."""
    lake = _build_results_lake(spark, data_dir)
    return backfill.upsert_by_quarter(lake, lake.archive.read(ARCHIVED_EVENTS))


def stream_upsert_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the municipal results by event time, so late or replayed events never overwrite newer ones."""
    return _run_upsert(
        RateUpsert(_build_results_lake(spark, data_dir), Winner.LAST_SENT)
    )


def batch_stream_interleave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply batch reloads and events to the municipal results. A reload overwrites earlier events for its year."""
    return _run_upsert(ReloadingUpsert(Lake.scratch(spark, data_dir)))


def event_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full event log into freshly rebuilt results and return the changes for each key."""
    return events.replay_events(_build_results_lake(spark, data_dir))


def stream_model_reevaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate and refit each year's rate model after applying the events."""
    return _run_and_report(ModelTrackingJob(_build_results_lake(spark, data_dir)))


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its state, network label and municipality name."""
    return _run_and_report(EnrichmentJob(Lake.scratch(spark, data_dir)))


def upsert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event delivery as a Silver update, an insert or a rejection."""
    return _run_and_report(ActionLogJob(Lake.scratch(spark, data_dir)))


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event volume, redeliveries and lateness."""
    return _run_and_report(IngestMonitorJob(Lake.scratch(spark, data_dir)))


def stream_live_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's deficit against target from its latest streamed rate."""
    return _run_and_report(LiveDeficitJob(Lake.scratch(spark, data_dir)))


def point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rates of the municipality with the most events, and the source of each last update."""
    lake = Lake.scratch(spark, data_dir)
    year_events = (
        lake.events().filter(F.col(YEAR) == REPORT_YEAR).dropna(subset=MUNICIPALITY)
    )
    top_row = (
        year_events.groupBy(MUNICIPALITY)
        .count()
        .orderBy(F.desc("count"), MUNICIPALITY)
        .first()
    )
    municipality_id = top_row[MUNICIPALITY] if top_row else None

    key_filter = (F.col(YEAR) == REPORT_YEAR) & (F.col(MUNICIPALITY) == municipality_id)
    results = silver.derive(lake.bronze, SILVER_MUNICIPAL_RESULTS).filter(key_filter)
    updates = events.get_latest_updates(
        events.resolve_events(year_events.filter(key_filter), lake.bronze), lake.bronze
    )
    return _mask_batch_timestamps(
        reports.get_current_rates(
            events.apply_updates(results, updates), REPORT_YEAR, municipality_id
        )
    )


def _build_results_lake(spark: SparkSession, data_dir: str) -> Lake:
    return build_silver_lake(spark, data_dir, [SILVER_MUNICIPAL_RESULTS])


def _run_and_report(job: ReportingJob) -> DataFrame:
    job.drain(job.lake.archive.stream(ARCHIVED_EVENTS))
    return job.report()


def _run_upsert(job: SilverWriter) -> DataFrame:
    job.drain(job.lake.archive.stream(ARCHIVED_EVENTS))
    results = _mask_batch_timestamps(
        job.lake.table(SILVER_MUNICIPAL_RESULTS).read(missing_ok=True)
    )
    return results.select(
        YEAR,
        "uf",
        MUNICIPALITY,
        "nome_municipio",
        "serie",
        "rede",
        RATE,
        SCORE,
        ORIGIN,
        UPDATED_AT,
    )


def _mask_batch_timestamps(results: DataFrame) -> DataFrame:
    """Null out the update timestamp of batch rows, which varies per run, to keep the output deterministic."""
    return results.withColumn(
        UPDATED_AT, F.when(F.col(ORIGIN) == tables.STREAM_ORIGIN, F.col(UPDATED_AT))
    )
