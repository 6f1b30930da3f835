"""Bronze events stored as JSON, partitioned by year and ingestion micro-batch."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup_join
from cartilha.operators.reshape import last_per_key
from cartilha.runtime.concurrency import run_in_parallel
from cartilha.runtime.scratch import materialized
from cartilha.sources.stored_table import StoredTable
from cartilha.tables import BATCH, YEAR

EVENT_KEY = ["evento_id", YEAR]
ARRIVAL_ORDER = ["recebido_em", "id_objeto"]


class LandedCounts(NamedTuple):
    """Counts of distinct new and redelivered events in a micro-batch."""

    new: int
    redelivered: int


class EventLog:
    """Events deduplicated by year and event ID, keeping the latest delivery and its raw payload.

    Alongside ``records``, an append-only Parquet ``journal`` stores every delivery. Its key columns locate
    the partition containing the record that a redelivery supersedes. Downstream streams read the journal
    because the files in ``records`` can be rewritten.
    """

    def __init__(self, records: StoredTable, journal: StoredTable):
        self.records = records
        self.journal = journal

    def append(self, events_df: DataFrame, batch_id: int) -> LandedCounts:
        """Write one micro-batch idempotently. Replaying it returns the same counts."""
        deliveries_df = self.records.table.conform(
            events_df.withColumn(BATCH, F.lit(batch_id))
        )
        journal_batches = self.journal.partitions()
        previous_batches = [batch for batch in journal_batches if batch < (batch_id,)]

        def write_records() -> LandedCounts:
            if not previous_batches:
                return LandedCounts(
                    self.records.write(
                        last_per_key(deliveries_df, EVENT_KEY, ARRIVAL_ORDER)
                    ).rows,
                    0,
                )
            return self._replace(
                deliveries_df, self.journal.read_partitions(previous_batches)
            )

        def write_journal() -> None:
            # Rewriting a batch would generate new file names, causing streams to read its rows twice.
            if (batch_id,) not in journal_batches:
                self.journal.write(deliveries_df)

        return run_in_parallel(events_df.sparkSession, write_records, write_journal)[0]

    def read(self) -> DataFrame:
        """Read the latest record for each event."""
        return self.records.read(missing_ok=True)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the journal, emitting each delivery once as it is written."""
        return self.journal.stream(files_per_batch).drop(BATCH)

    def _replace(self, deliveries_df: DataFrame, history_df: DataFrame) -> LandedCounts:
        """Upsert the batch's records in a single swap of only the affected partitions."""

        def get_latest_arrivals(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy(*EVENT_KEY).agg(
                F.max(F.struct(*ARRIVAL_ORDER, BATCH)).alias(alias)
            )

        incoming_df = get_latest_arrivals(deliveries_df, "arrived")
        existing_df = get_latest_arrivals(
            lookup_join(
                history_df, incoming_df.select(*EVENT_KEY), EVENT_KEY, "left_semi"
            ),
            "held",
        )
        with materialized(
            incoming_df.join(existing_df, EVENT_KEY, "left")
        ) as arrivals_df:
            updated_keys_df = arrivals_df.filter("arrived > held").select(*EVENT_KEY)
            stale_keys_df = arrivals_df.filter("arrived < held").select(*EVENT_KEY)
            upserts_df = lookup_join(
                last_per_key(deliveries_df, EVENT_KEY, ARRIVAL_ORDER),
                stale_keys_df,
                EVENT_KEY,
                "left_anti",
            )
            new_count, redelivered_count, affected_partitions = arrivals_df.selectExpr(
                "count_if(held IS NULL)",
                "count(held)",
                f"collect_set(struct({YEAR}, held.{BATCH})) FILTER (WHERE arrived > held)",
            ).first()
            if affected_partitions:
                self.records.rewrite(
                    affected_partitions,
                    lambda df: lookup_join(
                        df, updated_keys_df, EVENT_KEY, "left_anti"
                    ).unionByName(upserts_df),
                )
            else:
                self.records.write(upserts_df)
        return LandedCounts(new_count, redelivered_count)
