"""Backfill the streaming jobs one calendar period at a time and report metrics for each run.

Each run resumes from the previous run's checkpoint, just as scheduled runs would.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.functions.times import utc_date
from cartilha.lake import Lake
from cartilha.operators.reshape import create_literal_df
from cartilha.plans.events import UpsertAction
from cartilha.runtime.scratch import materialized
from cartilha.sources.staging_area import BackfillArea
from cartilha.streaming.landing import EventLandingJob
from cartilha.streaming.upsert import ACTIONS, RateUpsert
from cartilha.tables import EVENT_RATE, INGESTED_AT, ORIGIN, RATE, YEAR, Table

QUARTER = "trimestre"

DELIVERED_EVENTS = Table(
    "inbox", "eventos", tables.ARCHIVED_EVENTS.columns | {QUARTER: "string"}, (QUARTER,)
)
UPSERT_RUNS = Table(
    "audit",
    "execucoes_do_upsert",
    {QUARTER: "string", YEAR: "int", "uf": "string"}
    | dict.fromkeys(
        ["atualizados", "criados", "rejeitados", "linhas", "linhas_streaming"], "bigint"
    )
    | {"taxa_media": "double"},
    (QUARTER,),
)

# Maps the counters reported by a drain to their output column names.
_DRAIN_COUNT_COLUMNS = {
    "processed": "processados",
    "failed": "falhas",
    "new": "novos",
    "redelivered": "substituidos",
}


def land_by_month(lake: Lake, staged_files_df: DataFrame) -> DataFrame:
    """Stage and ingest files by UTC arrival month. Return one row per run with its counts and post-run Bronze stats."""
    staging_area = BackfillArea(lake)
    job = EventLandingJob(lake)
    run_metrics = []
    month_col = F.substring(
        utc_date(F.col("recebido_em")).cast("string"), 1, len("yyyy-mm")
    )
    for month, month_df in _iter_periods(staged_files_df, month_col):
        staging_area.deliver(month_df)
        report = job.consume(staging_area)
        bronze_stats = (
            lake.event_log().read().agg(F.count("*"), F.avg(EVENT_RATE)).first()
        )
        run_metrics.append(
            (
                month,
                *(report.get(metric, 0) for metric in _DRAIN_COUNT_COLUMNS),
                *bronze_stats,
            )
        )
    counts_ddl = ", ".join(
        f"{column} bigint" for column in _DRAIN_COUNT_COLUMNS.values()
    )
    return create_literal_df(
        lake.spark,
        run_metrics,
        f"mes string, {counts_ddl}, registros bigint, taxa_media double",
    )


def upsert_by_quarter(lake: Lake, events_df: DataFrame) -> DataFrame:
    """Upsert events by UTC ingestion quarter.

    Return one row per run, year and state that had deliveries, with upsert action counts and post-run Silver stats.
    """
    inbox_table, actions_table, runs_table = (
        lake.table(table) for table in (DELIVERED_EVENTS, ACTIONS, UPSERT_RUNS)
    )
    ingest_date = utc_date(F.col(INGESTED_AT))
    for quarter, quarter_df in _iter_periods(
        events_df, F.concat_ws("-Q", F.year(ingest_date), F.quarter(ingest_date))
    ):
        previous_batches = set(actions_table.partitions())
        inbox_table.write(quarter_df.withColumn(QUARTER, F.lit(quarter)))
        RateUpsert(lake).drain(inbox_table.stream().drop(QUARTER))
        new_actions_df = actions_table.read_partitions(
            set(actions_table.partitions()) - previous_batches
        )
        runs_table.write(
            _summarize_by_state(lake, new_actions_df).withColumn(
                QUARTER, F.lit(quarter)
            )
        )
    return runs_table.read(missing_ok=True)


def _iter_periods(df: DataFrame, period_col: Column) -> Iterator[tuple[str, DataFrame]]:
    """Yield each period and its rows, oldest first. Partition the input once to avoid a full scan per period."""
    with materialized(
        df.withColumn("_period", period_col), ["_period"]
    ) as partitioned_df:
        for (period,) in sorted(partitioned_df.select("_period").distinct().collect()):
            yield period, partitioned_df.filter(F.col("_period") == period).drop(
                "_period"
            )


def _summarize_by_state(lake: Lake, actions_df: DataFrame) -> DataFrame:
    action_counts_df = actions_df.groupBy(YEAR, "uf").agg(
        *(
            F.count_if(F.col("acao") == action).alias(f"{action}s")
            for action in UpsertAction
        )
    )
    results_df = lake.table(tables.SILVER_MUNICIPAL_RESULTS).read(missing_ok=True)
    silver_stats_df = results_df.groupBy(YEAR, "uf").agg(
        F.count("*").alias("linhas"),
        F.count_if(F.col(ORIGIN) == tables.STREAM_ORIGIN).alias("linhas_streaming"),
        F.avg(RATE).alias("taxa_media"),
    )
    return action_counts_df.join(silver_stats_df, [YEAR, "uf"], "left").fillna(
        0, ["linhas", "linhas_streaming"]
    )
