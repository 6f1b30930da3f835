"""Run summaries and table writes with per-item failure isolation."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from enum import StrEnum

from pyspark.sql import SparkSession

from cartilha.errors import RunFailedError
from cartilha.runtime.concurrency import map_in_parallel
from cartilha.sources.loads import TableChange
from cartilha.tables import Table

log = logging.getLogger(__name__)

# The years of a table to process, or None for all years.
Years = Collection[int] | None


def get_overall_status(any_failed: bool) -> str:
    """Return the overall status string for a run."""
    return "concluido_com_falhas" if any_failed else "sucesso"


class Status(StrEnum):
    """Status of a single item in a run."""

    WRITTEN = "gravado"
    WITHOUT_YEAR = "sem_ano"
    IGNORED = "ignorado"
    MISSING = "ausente"
    FAILED = "falha"


@dataclass(frozen=True)
class Outcome:
    """Result of processing one year of a table, or the whole table if ``year`` is None.

    ``quarantined`` is the number of quarantined rows or files. ``cause`` is the exception, if one was raised.
    """

    table: str
    year: int | None
    status: Status
    rows: int = 0
    quarantined: int = 0
    error: str | None = None
    cause: Exception | None = field(default=None, repr=False, compare=False)


@dataclass(frozen=True)
class RunSummary:
    """Per-item outcomes of a run, returned by every batch job."""

    outcomes: list[Outcome]

    @property
    def failures(self) -> list[Outcome]:
        """Outcomes of items that raised an error or had unreadable or missing input files."""
        return [
            outcome
            for outcome in self.outcomes
            if outcome.status in (Status.FAILED, Status.MISSING)
        ]

    @property
    def status(self) -> str:
        """The overall status of the run."""
        return get_overall_status(bool(self.failures))

    @property
    def written(self) -> dict[TableChange, int]:
        """Row counts written per table and year. The keys can be passed directly to the next layer as changes."""
        return {
            (outcome.table, outcome.year): outcome.rows
            for outcome in self.outcomes
            if outcome.status == Status.WRITTEN
        }

    def raise_errors(self) -> "RunSummary":
        """Raise ``RunFailedError`` if any item failed with an exception. Quarantined input does not raise."""
        for outcome in self.outcomes:
            if outcome.cause:
                raise RunFailedError(
                    f"{outcome.table}: {outcome.error}"
                ) from outcome.cause
        return self

    def as_dict(self) -> dict:
        """Return the summary as a JSON-serializable dict."""
        field_names = [
            outcome_field.name
            for outcome_field in fields(Outcome)
            if outcome_field.repr
        ]
        items = [
            {name: getattr(outcome, name) for name in field_names}
            for outcome in self.outcomes
        ]
        return {"status": self.status, "items": items}


WriteFn = Callable[[Table, Years], list[Outcome]]


def write_tables(
    spark: SparkSession, years_by_table: Mapping[Table, Years], write_fn: WriteFn
) -> list[Outcome]:
    """Write the tables concurrently, with one job per table covering all of its requested years.

    Exceptions are recorded as failed outcomes. If a write of several explicit years fails, each year is
    retried separately so that one bad year doesn't block the others.
    """

    def try_write(table: Table, years: Years) -> list[Outcome]:
        try:
            outcomes = write_fn(table, years)
        except Exception as error:
            if years and len(years) > 1:
                return [
                    outcome
                    for year in sorted(years)
                    for outcome in try_write(table, [year])
                ]
            log.error("could not write %s/%s: %s", table.layer, table.name, error)
            return [
                Outcome(
                    table.name,
                    min(years) if years else None,
                    Status.FAILED,
                    error=str(error),
                    cause=error,
                )
            ]
        log.info(
            "wrote %d rows to %s/%s",
            sum(outcome.rows for outcome in outcomes),
            table.layer,
            table.name,
        )
        return outcomes

    results = map_in_parallel(
        spark, lambda item: try_write(*item), years_by_table.items()
    )
    return [outcome for outcomes in results for outcome in outcomes]


def write_downstream_tables(
    spark: SparkSession,
    changes: Iterable[TableChange],
    get_dependents: Callable[[str], Sequence[Table]],
    write_fn: WriteFn,
) -> list[Outcome]:
    """Write the tables downstream of ``changes``, processing each affected year once.

    Changes with no downstream tables are reported as ignored.
    """
    changed_years: dict[Table, set[int | None]] = {}
    ignored = []
    for table_name, year in dict.fromkeys(changes):
        for table in get_dependents(table_name):
            changed_years.setdefault(table, set()).add(year)
        if not get_dependents(table_name):
            ignored.append(Outcome(table_name, year, Status.IGNORED))
    years_by_table = {
        table: None if None in years else years
        for table, years in changed_years.items()
    }
    return write_tables(spark, years_by_table, write_fn) + ignored
