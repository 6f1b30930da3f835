"""Apply rate-update events to the Silver municipal results.

An event sets the rate for one municipality, year and network label across all grades. Each Silver row
stores the version of the event that last updated it, and only a later event can overwrite it. The merge
is therefore idempotent and independent of batch boundaries and batch order.
"""

from collections.abc import Callable
from enum import Enum, StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.lake import Lake
from cartilha.operators.joins import lookup_join
from cartilha.operators.reshape import last_per_key
from cartilha.operators.upsert import find_unmatched_updates, upsert
from cartilha.plans.lookups import decode, with_municipality_name, with_state
from cartilha.runtime.scratch import materialize, materialized
from cartilha.sources.bronze import Bronze
from cartilha.sources.staging import RejectionReason
from cartilha.tables import (
    EVENT_RATE,
    EVENT_TIME,
    INGESTED_AT,
    MUNICIPALITY,
    ORIGIN,
    RATE,
    UPDATED_AT,
    YEAR,
)

# Networks are keyed by label rather than code because two codes can share a label.
UPSERT_KEY = (MUNICIPALITY, YEAR, "rede")

# Archived events have no staging file metadata, so their arrival time defaults to the Bronze ingestion time.
_STAGING_DEFAULTS = {
    "recebido_em": INGESTED_AT,
    "id_objeto": "bigint(NULL)",
    "defeito": "string(NULL)",
}

_ARRIVAL_ORDER = ("recebido_em", "id_objeto", "evento_id")

# Maps each updated Silver column to its source event column.
_UPDATE_ASSIGNMENTS = {
    RATE: EVENT_RATE,
    UPDATED_AT: EVENT_TIME,
    "ultimo_evento_id": "evento_id",
    "ultima_chegada": "recebido_em",
    "ultimo_objeto": "id_objeto",
}


class UpsertAction(StrEnum):
    """Action taken on the table for a single event delivery."""

    UPDATED = "atualizado"
    CREATED = "criado"
    REJECTED = "rejeitado"


class Winner(Enum):
    """Silver columns that order a key's events. The event with the greatest values is the latest."""

    LAST_ARRIVAL = ("ultima_chegada", "ultimo_objeto", "ultimo_evento_id")
    LAST_SENT = (UPDATED_AT, "ultimo_evento_id", "ultima_chegada", "ultimo_objeto")


def resolve_events(events: DataFrame, bronze: Bronze) -> DataFrame:
    """Enrich events with the state (``uf``), network label (``rede``) and rejection reason (``motivo``).

    Supports both batch and streaming DataFrames.
    """
    dictionary, state_prefixes = bronze.newest_of(
        [tables.DICTIONARY, tables.STATE_PREFIXES]
    ).values()
    missing_columns = {
        name: F.expr(sql)
        for name, sql in _STAGING_DEFAULTS.items()
        if name not in events.columns
    }
    staging_error = F.col("defeito")
    rejection_reason = (
        F.when(staging_error != RejectionReason.INVALID_RATE, staging_error)
        .when(F.isnull("uf"), RejectionReason.UNKNOWN_STATE)
        .when(F.isnull("rede"), RejectionReason.UNKNOWN_NETWORK)
        .otherwise(staging_error)
    )
    events_with_state = with_state(events.withColumns(missing_columns), state_prefixes)
    return decode(
        events_with_state, dictionary, tables.MUNICIPAL_RESULTS, ("rede",)
    ).withColumn("motivo", rejection_reason)


def get_latest_updates(
    resolved_events: DataFrame, bronze: Bronze, ordering: Winner = Winner.LAST_ARRIVAL
) -> DataFrame:
    """Return the latest valid event per key as an insertable Silver row.

    ``primeira_chegada`` identifies the key's first arrival.
    """
    valid_updates = resolved_events.filter("motivo IS NULL").selectExpr(
        *UPSERT_KEY,
        "uf",
        "rede_codigo",
        *(f"{source} AS {name}" for name, source in _UPDATE_ASSIGNMENTS.items()),
    )
    first_arrival = F.min(F.struct(*Winner.LAST_ARRIVAL.value))
    latest_updates = last_per_key(
        valid_updates, UPSERT_KEY, ordering.value, primeira_chegada=first_arrival
    )
    return with_municipality_name(
        latest_updates.withColumn(ORIGIN, F.lit(tables.STREAM_ORIGIN)),
        bronze.newest(tables.MUNICIPALITY_NAMES),
    )


def apply_updates(
    results: DataFrame,
    updates: DataFrame,
    ordering: Winner = Winner.LAST_ARRIVAL,
    inserts: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``get_latest_updates`` output into the Silver municipal results. Null rates also overwrite."""
    # Origin is the first version column and "streaming" sorts after "batch", so events always override batch values.
    return upsert(
        results,
        updates,
        UPSERT_KEY,
        [ORIGIN, *_UPDATE_ASSIGNMENTS],
        [ORIGIN, *ordering.value],
        inserts,
    )


def merge_events(
    lake: Lake,
    resolved_events: DataFrame,
    ordering: Winner = Winner.LAST_ARRIVAL,
    on_actions: Callable[[DataFrame], object] | None = None,
) -> list[int]:
    """Merge resolved events into the stored table and return the affected years.

    Before the table changes, ``on_actions`` receives the distinct deliveries with their ``UpsertAction`` in ``acao``.
    """
    with materialized(
        get_latest_updates(resolved_events, lake.bronze, ordering)
    ) as updates:
        return _write_updates(
            lake,
            updates,
            ordering,
            on_actions
            and (
                lambda inserts: on_actions(_classify_actions(resolved_events, inserts))
            ),
        )


def replay_events(lake: Lake, ordering: Winner = Winner.LAST_ARRIVAL) -> DataFrame:
    """Replay the full Bronze event log in one merge to restore streamed values after a batch rebuild.

    Returns one row per key with its latest event, matched row count and mean rate before the merge.
    """
    stored_table = lake.table(tables.SILVER_MUNICIPAL_RESULTS)
    stored_table.recover()
    previous_stats = (
        stored_table.read(missing_ok=True)
        .groupBy(*UPSERT_KEY)
        .agg(
            F.count("*").alias("linhas_atualizadas"), F.avg(RATE).alias("taxa_anterior")
        )
    )
    with materialized(
        get_latest_updates(
            resolve_events(lake.events(), lake.bronze), lake.bronze, ordering
        )
    ) as updates:
        changes = materialize(
            updates.join(previous_stats, list(UPSERT_KEY), "left").selectExpr(
                YEAR,
                MUNICIPALITY,
                "rede",
                "ultimo_evento_id AS evento_id",
                "coalesce(linhas_atualizadas, 0) AS linhas_atualizadas",
                "taxa_anterior",
                f"{RATE} AS taxa_nova",
            )
        )
        _write_updates(lake, updates, ordering)
    return changes


def _write_updates(
    lake: Lake,
    updates: DataFrame,
    ordering: Winner,
    on_inserts: Callable[[DataFrame], object] | None = None,
) -> list[int]:
    """Rewrite the year and state partitions affected by the updates, without reading any others."""
    stored_table = lake.table(tables.SILVER_MUNICIPAL_RESULTS)
    stored_table.recover()
    partitions = [
        tuple(row)
        for row in updates.select(*stored_table.table.partition_by).distinct().collect()
    ]
    with materialized(
        find_unmatched_updates(
            stored_table.read_partitions(partitions), updates, UPSERT_KEY
        )
    ) as inserts:
        callbacks = [lambda: on_inserts(inserts)] if on_inserts else []
        with lake.versions(stored_table.table).updating(partitions):
            stored_table.rewrite(
                partitions,
                lambda results: apply_updates(results, updates, ordering, inserts),
                callbacks,
            )
    return sorted({year for year, _ in partitions})


def _classify_actions(resolved_events: DataFrame, inserts: DataFrame) -> DataFrame:
    """Assign an ``UpsertAction`` to each delivery. A new key's first arrival is an insert; the rest are updates."""
    deliveries = resolved_events.select(
        *_ARRIVAL_ORDER, INGESTED_AT, *UPSERT_KEY, "uf", "motivo"
    ).distinct()
    action = (
        F.when(F.isnotnull("motivo"), UpsertAction.REJECTED)
        .when(
            F.struct(*_ARRIVAL_ORDER) == F.col("primeira_chegada"), UpsertAction.CREATED
        )
        .otherwise(UpsertAction.UPDATED)
    )
    new_keys = inserts.select(*UPSERT_KEY, "primeira_chegada")
    return lookup_join(deliveries, new_keys, UPSERT_KEY).withColumn("acao", action)
