"""Jobs that monitor the Bronze event stream without modifying the Silver results.

These jobs do not use watermarks, because events can arrive months late and must not be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.functions.targets import get_target_for_year
from cartilha.functions.times import seconds_between, utc_date
from cartilha.operators.joins import lookup_join
from cartilha.operators.reshape import last_per_key
from cartilha.plans import events, silver
from cartilha.plans.events import UPSERT_KEY, UpsertAction
from cartilha.plans.lookups import with_municipality_name
from cartilha.runtime.sizing import is_small
from cartilha.streaming.job import Counts, ReportingJob, define_batch_log_table
from cartilha.tables import (
    EVENT_RATE,
    EVENT_TIME,
    INGESTED_AT,
    MUNICIPALITY,
    MUNICIPALITY_YEAR,
    RATE,
    TARGET,
    YEAR,
)

LATE_AFTER_SECONDS = 3_600

ENRICHED_EVENTS = define_batch_log_table(
    "silver",
    "eventos",
    {
        "evento_id": "string",
        YEAR: "int",
        MUNICIPALITY: "string",
        "uf": "string",
        "nome_municipio": "string",
        "rede_codigo": "int",
        "rede": "string",
        EVENT_RATE: "double",
        EVENT_TIME: "timestamp",
        INGESTED_AT: "timestamp",
    },
)
DELIVERIES = define_batch_log_table(
    "audit",
    "entregas",
    {
        "evento_id": "string",
        INGESTED_AT: "timestamp",
        YEAR: "int",
        MUNICIPALITY: "string",
        "rede": "string",
        "motivo": "string",
        "chave_nova": "boolean",
    },
)
DAILY_DELIVERIES = define_batch_log_table(
    "audit",
    "entregas_por_dia",
    {
        "dia": "string",
        YEAR: "int",
        "evento_id": "string",
        "entregas": "bigint",
        "atrasadas": "bigint",
        "atraso_maximo": "double",
    },
)
LIVE_RATES = define_batch_log_table(
    "audit",
    "taxas_atuais",
    {YEAR: "int", MUNICIPALITY: "string", "uf": "string", "taxa_atual": "double"},
)


class EnrichmentJob(ReportingJob):
    """Store each event enriched with its state, network label and municipality name (null when unmatched)."""

    name = "enrichment"
    batch_logs = (ENRICHED_EVENTS,)

    def process(self, batch: DataFrame, batch_id: int) -> Counts:
        bronze = self.lake.bronze
        enriched_df = with_municipality_name(
            events.resolve_events(batch, bronze),
            bronze.newest(tables.MUNICIPALITY_NAMES),
        )
        return {"events": self.append(ENRICHED_EVENTS, enriched_df, batch_id)}

    def report(self) -> DataFrame:
        return self.lake.table(ENRICHED_EVENTS).read(missing_ok=True).drop(tables.BATCH)


class ActionLogJob(ReportingJob):
    """Log whether each delivery updates existing Silver rows, inserts a new row, or is rejected.

    Deliveries are matched against the keys of the latest batch loads rather than the stored table, so the
    log is the same whether this job runs before or after the upsert.
    """

    name = "action_log"
    batch_logs = (DELIVERIES,)

    def process(self, batch: DataFrame, batch_id: int) -> Counts:
        bronze = self.lake.bronze
        loaded_years_df = batch.select(YEAR).filter(
            F.col(YEAR).isin(bronze.years(tables.MUNICIPAL_RESULTS))
        )
        years = [year for (year,) in loaded_years_df.distinct().collect()]
        (loaded_df,) = silver.derive_all(
            bronze, [tables.SILVER_MUNICIPAL_RESULTS], years
        ).values()
        if is_small(batch):
            # Semi-join first so that only keys present in the micro-batch are shuffled.
            loaded_df = lookup_join(
                loaded_df,
                batch.select(*MUNICIPALITY_YEAR).distinct(),
                MUNICIPALITY_YEAR,
                "left_semi",
            )
        loaded_keys_df = (
            loaded_df.select(*UPSERT_KEY).distinct().withColumn("_loaded", F.lit(True))
        )
        joined_df = lookup_join(
            events.resolve_events(batch, bronze), loaded_keys_df, UPSERT_KEY
        )
        deliveries_df = joined_df.withColumn(
            "chave_nova", F.isnull("motivo") & F.isnull("_loaded")
        )
        return {"deliveries": self.append(DELIVERIES, deliveries_df, batch_id)}

    def report(self) -> DataFrame:
        """Return one row per delivery. Inserts are identified here, as a key's first arrival depends on all batches."""
        deliveries_df = (
            self.lake.table(DELIVERIES).read(missing_ok=True).drop(tables.BATCH)
        )
        arrival_order = F.struct(INGESTED_AT, "evento_id")
        first_arrivals_df = (
            deliveries_df.filter("chave_nova")
            .groupBy(*UPSERT_KEY)
            .agg(F.min(arrival_order).alias("_first"))
        )
        action = F.when(F.isnotnull("motivo"), UpsertAction.REJECTED).when(
            arrival_order == F.col("_first"), UpsertAction.CREATED
        )
        return (
            lookup_join(deliveries_df, first_arrivals_df, UPSERT_KEY)
            .select(
                "evento_id",
                INGESTED_AT,
                YEAR,
                MUNICIPALITY,
                action.otherwise(UpsertAction.UPDATED).alias("acao"),
            )
            .distinct()
        )


class IngestMonitorJob(ReportingJob):
    """Track delivery counts, distinct events and lateness per ingestion date and reference year.

    An exact distinct count requires retaining every event ID. The IDs are pre-aggregated per
    micro-batch and stored in a table to avoid unbounded streaming state.
    """

    name = "ingest_monitor"
    batch_logs = (DAILY_DELIVERIES,)

    def process(self, batch: DataFrame, batch_id: int) -> Counts:
        delay_seconds = seconds_between(F.col(EVENT_TIME), F.col(INGESTED_AT))
        event_stats_df = batch.groupBy(
            utc_date(F.col(INGESTED_AT)).alias("dia"), YEAR, "evento_id"
        ).agg(
            F.count("*").alias("entregas"),
            F.count_if(delay_seconds > LATE_AFTER_SECONDS).alias("atrasadas"),
            F.max(delay_seconds).alias("atraso_maximo"),
        )
        return {"events": self.append(DAILY_DELIVERIES, event_stats_df, batch_id)}

    def report(self) -> DataFrame:
        event_stats_df = self.lake.table(DAILY_DELIVERIES).read(missing_ok=True)
        return event_stats_df.groupBy("dia", YEAR).agg(
            F.sum("entregas").alias("entregas"),
            F.count_distinct("evento_id").alias("eventos_distintos"),
            F.sum("atrasadas").alias("atrasadas"),
            F.max("atraso_maximo").alias("atraso_maximo"),
        )


class LiveDeficitJob(ReportingJob):
    """Compare each municipality's latest streamed rate with its target, which the Gold indicator does not do.

    Streaming state is bounded to one row per year and municipality, regardless of event volume, and each
    micro-batch writes only the updated rows. State codes and network labels come from the latest lookup
    tables as of stream startup.
    """

    name = "live_deficit"
    batch_logs = (LIVE_RATES,)
    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        order_columns = ["recebido_em", "id_objeto", "evento_id"]
        rates_df = (
            events.resolve_events(stream, self.lake.bronze)
            .filter(F.isnull("motivo") & (F.col("rede") == tables.MUNICIPAL_NETWORK))
            .select(
                *MUNICIPALITY_YEAR,
                *order_columns,
                "uf",
                F.col(EVENT_RATE).alias("taxa_atual"),
            )
        )
        return last_per_key(rates_df, MUNICIPALITY_YEAR, order_columns)

    def process(self, batch: DataFrame, batch_id: int) -> Counts:
        return {"municipalities": self.append(LIVE_RATES, batch, batch_id)}

    def report(self) -> DataFrame:
        """Return the latest streamed rates with the published rates and the deficits against the latest targets."""
        key_columns = list(MUNICIPALITY_YEAR)
        latest_df = last_per_key(
            self.lake.table(LIVE_RATES).read(missing_ok=True),
            key_columns,
            [tables.BATCH],
        )
        published_df = (
            self.lake.bronze.newest(tables.MUNICIPAL_TARGETS)
            .groupBy(key_columns)
            .agg(
                F.avg(RATE).alias("taxa_publicada"),
                F.avg(get_target_for_year()).alias(TARGET),
            )
        )
        return latest_df.join(published_df, key_columns, "left").selectExpr(
            YEAR,
            MUNICIPALITY,
            "uf",
            "taxa_atual",
            "taxa_publicada",
            TARGET,
            f"taxa_atual - {TARGET} AS deficit_atual",
        )
