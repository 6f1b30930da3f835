"""Bronze to Silver: decode each year's latest load, enrich it with location data and tag it with its origin."""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.lake import Lake
from cartilha.plans.lookups import (
    decode,
    filter_known_states,
    filter_unknown_states,
    with_municipality_name,
)
from cartilha.runs import (
    Outcome,
    RunSummary,
    Status,
    Years,
    write_downstream_tables,
    write_tables,
)
from cartilha.runtime.concurrency import run_in_parallel
from cartilha.sources.bronze import Bronze
from cartilha.sources.loads import TableChange
from cartilha.tables import BATCH_ORIGIN, ORIGIN, UPDATED_AT, Table


class TableTransform(NamedTuple):
    """The transformation that produces a table. ``build`` takes one DataFrame per table in ``inputs``, in order."""

    build: Callable[..., DataFrame]
    inputs: Sequence[Table]

    @property
    def base(self) -> Table:
        """The primary input, which determines the output rows and years. The other inputs are lookups."""
        return self.inputs[0]


def municipal_results(
    rows: DataFrame, dictionary: DataFrame, state_prefixes: DataFrame, names: DataFrame
) -> DataFrame:
    """Enrich municipal results with state, municipality name and labels, dropping rows with an unknown state."""
    return decode(
        with_municipality_name(filter_known_states(rows, state_prefixes), names),
        dictionary,
        tables.MUNICIPAL_RESULTS,
    )


def pupils(
    rows: DataFrame, dictionary: DataFrame, state_prefixes: DataFrame, names: DataFrame
) -> DataFrame:
    """Enrich student records with state, municipality name and labels, dropping rows with an unknown state."""
    return decode(
        with_municipality_name(filter_known_states(rows, state_prefixes), names),
        dictionary,
        tables.STUDENTS,
    )


def state_results(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Decode the coded columns of the state results. The same code may have a different label in another table."""
    return decode(rows, dictionary, tables.STATE_RESULTS)


def targets(rows: DataFrame) -> DataFrame:
    """Return targets unchanged, since their network column already holds labels."""
    return rows


TABLE_TRANSFORMS = {
    tables.SILVER_MUNICIPAL_RESULTS: TableTransform(
        municipal_results, (tables.MUNICIPAL_RESULTS, *tables.LOOKUPS)
    ),
    tables.SILVER_STATE_RESULTS: TableTransform(
        state_results, (tables.STATE_RESULTS, tables.DICTIONARY)
    ),
    tables.SILVER_MUNICIPAL_TARGETS: TableTransform(
        targets, (tables.MUNICIPAL_TARGETS,)
    ),
    tables.SILVER_STATE_TARGETS: TableTransform(targets, (tables.STATE_TARGETS,)),
    tables.SILVER_NATIONAL_TARGETS: TableTransform(targets, (tables.NATIONAL_TARGETS,)),
    tables.SILVER_STUDENTS: TableTransform(pupils, (tables.STUDENTS, *tables.LOOKUPS)),
}


def rebuild(lake: Lake, silver_tables: Iterable[Table] = tables.SILVER) -> RunSummary:
    """Overwrite every year present in Bronze. This erases streamed values; ``events.replay_events`` restores them."""
    return RunSummary(
        write_tables(
            lake.spark,
            dict.fromkeys(silver_tables),
            partial(_write_years, lake, datetime.now(UTC)),
        )
    )


def refresh(lake: Lake, changes: Iterable[TableChange]) -> RunSummary:
    """Overwrite only the years in ``changes``, once each. Student and lookup changes are reported as ignored."""
    return RunSummary(
        write_downstream_tables(
            lake.spark,
            changes,
            dependants,
            partial(_write_years, lake, datetime.now(UTC)),
        )
    )


def merge_load(
    lake: Lake, source: Table, stamp: datetime, years: Iterable[int]
) -> RunSummary:
    """Overwrite ``years`` with the data from the load at timestamp ``stamp``, even if newer loads exist."""
    lake_as_of_load = lake.as_of(stamp + timedelta(microseconds=1), [source])
    return refresh(lake_as_of_load, [(source.name, year) for year in years])


def dependants(source_name: str) -> list[Table]:
    """Return the tables in ``tables.SILVER`` whose primary input is the named source table."""
    return [
        table
        for table in tables.SILVER
        if TABLE_TRANSFORMS[table].base.name == source_name
    ]


def derive(bronze: Bronze, table: Table) -> DataFrame:
    """Compute one Silver table from Bronze without writing it."""
    return derive_all(bronze, [table])[table]


def derive_all(
    bronze: Bronze,
    silver_tables: Collection[Table],
    years: Years = None,
    now: datetime | None = None,
) -> dict[Table, DataFrame]:
    """Compute the rows that a rebuild at time ``now`` would write to each table, in the order given."""
    required_sources = dict.fromkeys(
        source for table in silver_tables for source in TABLE_TRANSFORMS[table].inputs
    )
    source_dfs = bronze.newest_of(list(required_sources), years)
    provenance = {
        ORIGIN: F.lit(BATCH_ORIGIN),
        UPDATED_AT: F.lit(now or datetime.now(UTC)),
    }

    def apply_transform(table: Table) -> DataFrame:
        build, inputs = TABLE_TRANSFORMS[table]
        return table.conform(
            build(*(source_dfs[source.name] for source in inputs)).withColumns(
                provenance
            )
        )

    return {table: apply_transform(table) for table in silver_tables}


def _write_years(
    lake: Lake, now: datetime, table: Table, years: Years
) -> list[Outcome]:
    df = derive_all(lake.bronze, [table], years, now)[table]
    years = years or lake.bronze.years(TABLE_TRANSFORMS[table].base)
    with lake.versions(table).replacing([(year,) for year in years]):
        written, quarantined = run_in_parallel(
            lake.spark,
            lambda: lake.table(table).replace_years(df, years).rows_by_year,
            lambda: (
                _quarantine_unknown_states(lake, years)
                if table is tables.SILVER_MUNICIPAL_RESULTS
                else {}
            ),
        )
    return [
        Outcome(
            table.name, year, Status.WRITTEN, written[year], quarantined.get(year, 0)
        )
        for year in written
    ]


def _quarantine_unknown_states(lake: Lake, years: Collection[int]) -> dict[int, int]:
    results, state_prefixes = lake.bronze.newest_of(
        [tables.MUNICIPAL_RESULTS, tables.STATE_PREFIXES], years
    ).values()
    unknown_state_df = filter_unknown_states(results, state_prefixes)
    return (
        lake.table(tables.RESULTS_WITHOUT_STATE)
        .replace_years(unknown_state_df, years)
        .rows_by_year
    )
