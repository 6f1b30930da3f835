"""SCD Type 2 history of the rate and its origin (batch load or event) per municipality, year and network.

The result is equivalent to applying all loads and events to Silver in timestamp order, but is computed in a single
query plan rather than by replaying them. States and labels come from the latest lookups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.lake import Lake
from cartilha.operators.joins import lookup_join
from cartilha.operators.periods import build_state_periods
from cartilha.operators.reshape import union_by_name
from cartilha.plans import events
from cartilha.plans.events import UPSERT_KEY
from cartilha.plans.lookups import decode, filter_known_states
from cartilha.tables import (
    EVENT_RATE,
    INGESTED_AT,
    MUNICIPALITY,
    ORIGIN,
    RATE,
    YEAR,
    Table,
)

RATE_HISTORY = Table(
    "silver",
    "historico_de_taxas",
    {
        YEAR: "int",
        MUNICIPALITY: "string",
        "rede": "string",
        "valido_de": "timestamp",
        "valido_ate": "timestamp",
        RATE: "double",
        ORIGIN: "string",
    },
    (YEAR,),
)

# Tombstone origin for a key with no rows. When changes share a timestamp, the origin that sorts last takes precedence.
_ABSENT = "absent"


def rebuild(lake: Lake) -> int:
    """Rebuild the rate history table and return the number of validity periods written."""
    history_table = lake.table(RATE_HISTORY)
    return history_table.replace_years(derive(lake), history_table.years()).rows


def derive(lake: Lake) -> DataFrame:
    """Return one row per key and period of unchanged origin and rate, using the maximum rate across grades."""
    bronze = lake.bronze
    dictionary, state_prefixes = bronze.newest_of(
        [tables.DICTIONARY, tables.STATE_PREFIXES]
    ).values()
    loads = bronze.history(tables.MUNICIPAL_RESULTS)
    results = decode(
        filter_known_states(loads, state_prefixes),
        dictionary,
        tables.MUNICIPAL_RESULTS,
        ("rede",),
    )
    batch_rates = results.dropna(subset="rede").select(
        *UPSERT_KEY, INGESTED_AT, RATE, F.lit(tables.BATCH_ORIGIN).alias(ORIGIN)
    )
    stream_rates = (
        events.resolve_events(lake.deliveries(), bronze)
        .filter("motivo IS NULL")
        .withColumns({RATE: F.col(EVENT_RATE), ORIGIN: F.lit(tables.STREAM_ORIGIN)})
        .select(
            *batch_rates.columns,
            F.struct("recebido_em", "id_objeto", "evento_id").alias("arrival"),
        )
    )

    # Each value expires at the next load of its year: emit a tombstone, which that load overrides if it has the key.
    load_times = loads.groupBy(YEAR).agg(F.collect_set(INGESTED_AT).alias("reloads"))
    next_load_time = F.array_min(
        F.filter("reloads", lambda timestamp: timestamp > F.col(INGESTED_AT))
    )
    changes = F.array(
        _build_change_struct(F.col(INGESTED_AT), F.col(ORIGIN), F.col(RATE)),
        _build_change_struct(
            next_load_time, F.lit(_ABSENT), F.lit(None).cast("double")
        ),
    )
    change_points = (
        lookup_join(union_by_name([batch_rates, stream_rates]), load_times, [YEAR])
        .select(*UPSERT_KEY, "arrival", F.inline(changes))
        .dropna(subset="time")
        .groupBy(*UPSERT_KEY, "time")
        .agg(
            F.max(F.struct(ORIGIN, "arrival", RATE))
            .dropFields("arrival")
            .alias("state")
        )
    )
    return (
        build_state_periods(
            change_points, UPSERT_KEY, F.floor(F.unix_seconds("time") / 3_600)
        )
        .selectExpr(*UPSERT_KEY, "start AS valido_de", "end AS valido_ate", "state.*")
        .filter(F.col(ORIGIN) != _ABSENT)
    )


def _build_change_struct(timestamp: Column, origin: Column, rate: Column) -> Column:
    return F.struct(timestamp.alias("time"), origin.alias(ORIGIN), rate.alias(RATE))
