"""Re-evaluate the year-on-year rate model as events update its input data."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.models import year_on_year
from cartilha.operators.reshape import create_literal_df, union_by_name
from cartilha.sources.stored_table import StoredTable
from cartilha.streaming.job import ReportingJob, define_batch_log_table
from cartilha.streaming.upsert import RateUpsert
from cartilha.tables import BATCH, YEAR

# Sentinel ID for the baseline evaluation, computed before the first micro-batch (ID 0).
BASELINE_BATCH_ID = -1

EVALUATIONS = define_batch_log_table(
    "audit",
    "avaliacoes_do_modelo",
    {YEAR: "int", "pares": "bigint"}
    | dict.fromkeys(
        ["rmse_modelo_antigo", "intercepto", "inclinacao", "rmse_modelo_novo"], "double"
    ),
)


class ModelTrackingJob(RateUpsert, ReportingJob):
    """Upsert events, then score and refit the baseline models after each micro-batch.

    Every batch's evaluation is retained so that baseline model drift can be tracked over time.
    """

    batch_logs = (*RateUpsert.batch_logs, EVALUATIONS)

    def set_up(self, is_resuming: bool) -> None:
        if BASELINE_BATCH_ID not in self._evaluated_batches():
            self._evaluate(self._results().years(), BASELINE_BATCH_ID)

    def follow_up(self, years: Collection[int], batch_id: int) -> None:
        super().follow_up(years, batch_id)
        # Another upsert job may have processed the previous batch, leaving no evaluation to update incrementally.
        is_consecutive = batch_id - 1 in self._evaluated_batches()
        self._evaluate(years if is_consecutive else self._results().years(), batch_id)

    def report(self) -> DataFrame:
        """Return the latest evaluation, with one row per year that has rate pairs."""
        return self._evaluation(
            max(self._evaluated_batches(), default=BASELINE_BATCH_ID)
        )

    def _evaluate(self, changed_years: Collection[int], batch_id: int) -> None:
        """Refit each changed year and the following year. Carry forward the previous evaluation for other years."""
        affected_years = sorted(
            {year + offset for year in changed_years for offset in (0, 1)}
        )
        input_years = {year - offset for year in affected_years for offset in (0, 1)}
        results_df = self._results().read(input_years, missing_ok=True)
        refitted_df = year_on_year.fit(
            year_on_year.build_rate_pairs(results_df).filter(
                F.col(YEAR).isin(affected_years)
            )
        )
        baseline_df = (
            refitted_df
            if batch_id == BASELINE_BATCH_ID
            else self._evaluation(BASELINE_BATCH_ID)
        )
        unchanged_df = self._evaluation(batch_id - 1).filter(
            ~F.col(YEAR).isin(affected_years)
        )
        # A marker row with a null year records the batch even when no rate pairs remain.
        marker_df = create_literal_df(self.lake.spark, [[None]], f"{YEAR} int")
        self.append(
            EVALUATIONS,
            union_by_name(
                [
                    year_on_year.compare_fits(refitted_df, baseline_df),
                    unchanged_df,
                    marker_df,
                ]
            ),
            batch_id,
        )

    def _results(self) -> StoredTable:
        return self.lake.table(tables.SILVER_MUNICIPAL_RESULTS)

    def _evaluation(self, batch_id: int) -> DataFrame:
        return (
            self.lake.table(EVALUATIONS)
            .read_partitions([(batch_id,)])
            .dropna(subset=YEAR)
            .drop(BATCH)
        )

    def _evaluated_batches(self) -> list[int]:
        return [batch_id for (batch_id,) in self.lake.table(EVALUATIONS).partitions()]
