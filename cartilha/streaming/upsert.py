"""Jobs that upsert streamed events into the Silver municipal results and refresh downstream Gold tables."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.functions.predicates import any_of
from cartilha.functions.times import from_micros
from cartilha.lake import Lake
from cartilha.operators.reshape import create_literal_df, union_by_name
from cartilha.plans import events, gold, silver
from cartilha.plans.events import UpsertAction, Winner
from cartilha.runtime.concurrency import run_in_parallel
from cartilha.runtime.scratch import materialized
from cartilha.sources.loads import LoadTimestamps
from cartilha.streaming.job import Counts, StreamJob, define_batch_log_table
from cartilha.tables import INGESTED_AT, MUNICIPALITY, YEAR, Table

REJECTED_EVENTS = define_batch_log_table(
    "quarantine",
    "eventos_rejeitados",
    tables.ARCHIVED_EVENTS.columns
    | {"rede": "string", "rede_codigo": "int", "motivo": "string"},
)
ACTIONS = define_batch_log_table(
    "audit",
    "acoes",
    {"evento_id": "string", INGESTED_AT: "timestamp", YEAR: "int"}
    | dict.fromkeys(["uf", MUNICIPALITY, "acao"], "string"),
)
LAST_LANDED = define_batch_log_table(
    "audit", "ultimo_evento", {INGESTED_AT: "timestamp"}
)
APPLIED_LOADS = Table(
    "audit", "cargas_aplicadas", {YEAR: "int", INGESTED_AT: "timestamp"}, (YEAR,)
)


class SilverWriter(StreamJob):
    """Base class for upsert jobs, which share a checkpoint and quarantine table and refresh existing Gold tables."""

    name = "rate_upsert"
    batch_logs = (REJECTED_EVENTS, ACTIONS, LAST_LANDED)

    def __init__(self, lake: Lake, winner: Winner = Winner.LAST_ARRIVAL):
        super().__init__(lake)
        self.winner = winner

    def quarantine(self, resolved_df: DataFrame, batch_id: int) -> int:
        """Write rejected events to the quarantine table and return their count."""
        return self.append(
            REJECTED_EVENTS, resolved_df.filter("motivo IS NOT NULL"), batch_id
        )


class RateUpsert(SilverWriter):
    """Upsert each micro-batch into the Silver table and log each delivery's action in ``ACTIONS``."""

    def process(self, batch: DataFrame, batch_id: int) -> Counts:
        resolved_df = events.resolve_events(batch, self.lake.bronze)
        actions_table = self.lake.table(ACTIONS)
        # A retried batch may match rows it already inserted, so keep the actions logged by the first attempt.
        log_actions = (
            None
            if (batch_id,) in actions_table.partitions()
            else lambda df: self.append(ACTIONS, df, batch_id)
        )
        years, rejected_count = run_in_parallel(
            self.lake.spark,
            lambda: events.merge_events(
                self.lake, resolved_df, self.winner, log_actions
            ),
            lambda: self.quarantine(resolved_df, batch_id),
        )
        self.follow_up(years, batch_id)
        action_counts = dict(
            actions_table.read_partitions([(batch_id,)])
            .groupBy("acao")
            .count()
            .collect()
        )
        applied_counts = {
            action.value: action_counts.get(action, 0)
            for action in (UpsertAction.UPDATED, UpsertAction.CREATED)
        }
        return applied_counts | {
            "rejected": rejected_count,
            "touched_years": len(years),
        }

    def follow_up(self, years: Collection[int], batch_id: int) -> None:
        """Post-upsert hook that refreshes downstream Gold tables for the changed years."""
        gold.refresh_result_dependents(self.lake, years).raise_errors()


class ReloadingUpsert(SilverWriter):
    """Apply Bronze loads and events in ingestion timestamp order, as the table's single writer.

    Each micro-batch is split at the timestamps of pending loads, and its events are interleaved with those loads.
    A load overwrites the streamed values for its years. An event read after a newer load has been applied to
    its year is skipped, because that load would have overwritten it.
    """

    def process(self, batch: DataFrame, batch_id: int) -> Counts:
        with materialized(
            events.resolve_events(batch, self.lake.bronze)
        ) as resolved_df:
            counts = {"rejected": self.quarantine(resolved_df, batch_id), "loads": 0}
            max_ingested_ts = _max_ingestion_timestamp(resolved_df)
            pending_df = resolved_df.filter(
                F.isnull("motivo") & ~_ingested_before_loads(self._applied_loads())
            )
            for load_ts, years in self._new_loads().items():
                if max_ingested_ts is None or load_ts > max_ingested_ts:
                    break
                self._apply_events(pending_df.filter(F.col(INGESTED_AT) < load_ts))
                self._apply_load(load_ts, years)
                pending_df = pending_df.filter(F.col(INGESTED_AT) >= load_ts)
                counts["loads"] += 1
            self._apply_events(pending_df)
            self.append(
                LAST_LANDED,
                resolved_df.select(F.max(INGESTED_AT).alias(INGESTED_AT)),
                batch_id,
            )
        gold.refresh_result_dependents(self.lake).raise_errors()
        return counts

    def finish(self) -> None:
        for load_ts, years in self._new_loads().items():
            self._apply_load(load_ts, years)
            self.counts.update(loads=1)
        gold.refresh_result_dependents(self.lake).raise_errors()

    def _apply_events(self, resolved_df: DataFrame) -> None:
        if not resolved_df.isEmpty():
            events.merge_events(self.lake, resolved_df, self.winner)

    def _apply_load(self, load_ts: datetime, years: list[int]) -> None:
        lake = self.lake
        silver.merge_load(lake, tables.MUNICIPAL_RESULTS, load_ts, years).raise_errors()
        # A load becomes visible some time after its timestamp. Replay events applied in that gap so they are not lost.
        log_dfs = (
            lake.table(table).read(missing_ok=True).select(INGESTED_AT)
            for table in (LAST_LANDED, ACTIONS)
        )
        if (
            max_applied_ts := _max_ingestion_timestamp(union_by_name(log_dfs))
        ) and max_applied_ts >= load_ts:
            in_replay_window = F.col(INGESTED_AT).between(load_ts, max_applied_ts)
            replay_df = lake.deliveries().filter(
                F.col(YEAR).isin(years) & in_replay_window
            )
            self._apply_events(events.resolve_events(replay_df, lake.bronze))
        load_records = [(year, load_ts.isoformat()) for year in years]
        lake.table(APPLIED_LOADS).write(
            create_literal_df(lake.spark, load_records, APPLIED_LOADS.ddl)
        )

    def _applied_loads(self) -> LoadTimestamps:
        loads_df = self.lake.table(APPLIED_LOADS).read(missing_ok=True)
        return {
            year: from_micros(micros)
            for year, micros in loads_df.select(
                YEAR, F.unix_micros(INGESTED_AT)
            ).collect()
        }

    def _new_loads(self) -> dict[datetime, list[int]]:
        """Map each pending load's timestamp to the years it has yet to be applied to, oldest load first."""
        applied_loads = self._applied_loads()
        pending_loads = {
            load_ts: [
                year
                for year in years
                if year not in applied_loads or applied_loads[year] < load_ts
            ]
            for load_ts, years in self.lake.bronze.loads(
                tables.MUNICIPAL_RESULTS
            ).items()
        }
        return {load_ts: years for load_ts, years in pending_loads.items() if years}


def _max_ingestion_timestamp(df: DataFrame) -> datetime | None:
    (micros,) = df.select(F.unix_micros(F.max(INGESTED_AT))).first()
    return None if micros is None else from_micros(micros)


def _ingested_before_loads(loads: LoadTimestamps) -> Column:
    return any_of(
        (F.col(YEAR) == year) & (F.col(INGESTED_AT) < load_ts)
        for year, load_ts in loads.items()
    )
