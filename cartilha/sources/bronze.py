"""Unified read access to Bronze history across multiple stores."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartilha.errors import MissingSnapshotError, MissingTableError
from cartilha.operators.reshape import union_by_name
from cartilha.runtime.concurrency import map_in_parallel
from cartilha.sources.archive import Archive
from cartilha.sources.loads import TableChange, LoadTimestamps, LoadStore
from cartilha.tables import SOURCES, Table


@dataclass(frozen=True)
class Bronze:
    """Reads the latest load per year across all stores, ignoring loads at or after a table's cutoff."""

    spark: SparkSession
    stores: Sequence[LoadStore]
    cutoffs: Mapping[Table, datetime] = field(default_factory=dict)

    @classmethod
    def archived(cls, spark: SparkSession, path: str) -> "Bronze":
        """Create a Bronze view backed by a single ``Archive``."""
        return cls(spark, [Archive(spark, path)])

    def as_of(self, cutoff: datetime, tables: Iterable[Table] = SOURCES) -> "Bronze":
        """Return a point-in-time view in which ``tables`` include only loads before ``cutoff``."""
        return replace(self, cutoffs={**self.cutoffs, **dict.fromkeys(tables, cutoff)})

    def newest_loads(self, table: Table) -> LoadTimestamps:
        """Return the latest load timestamp for each year."""
        return {year: timestamp for year, (timestamp, _) in self._locate(table).items()}

    def years(self, table: Table) -> list[int]:
        """Return the sorted years that have at least one load."""
        return sorted(year for year in self._locate(table) if year is not None)

    def newest(self, table: Table, years: Collection[int] | None = None) -> DataFrame:
        """Read the latest load for each year, or the latest load of a lookup table.

        Each load is a full snapshot, so rows that exist only in older loads are excluded. ``years`` filters
        a yearly table, and every requested year must have a load.
        """
        latest_by_year = self._locate(table)
        if years is not None and table.yearly:
            if missing_years := sorted(set(years) - set(latest_by_year)):
                raise MissingSnapshotError(
                    f"Bronze has no snapshot of {table.name} for {missing_years}"
                )
            latest_by_year = {year: latest_by_year[year] for year in years}
        loads_by_store: dict[LoadStore, LoadTimestamps] = {}
        for year, (timestamp, store) in latest_by_year.items():
            loads_by_store.setdefault(store, {})[year] = timestamp
        dfs = [
            store.read_loads(table, loads) for store, loads in loads_by_store.items()
        ]
        return union_by_name(dfs) if dfs else table.empty(self.spark)

    def newest_of(
        self, tables: Sequence[Table], years: Collection[int] | None = None
    ) -> dict[str, DataFrame]:
        """Return ``newest`` for each table, keyed by table name in input order."""
        dfs = map_in_parallel(
            self.spark, lambda table: self.newest(table, years), tables
        )
        return {table.name: df for table, df in zip(tables, dfs)}

    def history(self, table: Table) -> DataFrame:
        """Read the rows from all loads of the table."""
        return union_by_name(store.read(table) for store in self._stores_with(table))

    def changes_since(
        self, since: datetime, tables: Sequence[Table]
    ) -> list[TableChange]:
        """Return the (table name, year) pairs loaded at or after ``since``."""
        return [
            (table.name, year)
            for table, loads in zip(
                tables, map_in_parallel(self.spark, self.newest_loads, tables)
            )
            for year, timestamp in loads.items()
            if timestamp >= since
        ]

    def loads(self, table: Table) -> dict[datetime, list[int | None]]:
        """Map each load timestamp to the years it covers, oldest first."""
        load_keys = {
            (timestamp, year)
            for store in self._stores_with(table)
            for year, timestamp in store.all_loads(table)
        }
        years_by_timestamp: dict[datetime, list[int | None]] = {}
        for timestamp, year in sorted(load_keys):
            if table not in self.cutoffs or timestamp < self.cutoffs[table]:
                years_by_timestamp.setdefault(timestamp, []).append(year)
        return years_by_timestamp

    def next_stamp(self, tables: Iterable[Table]) -> datetime:
        """Return the next load timestamp: now, or just after the latest load if clock skew put it in the future."""
        existing_tables = [
            table
            for table in tables
            if any(store.holds(table) for store in self.stores)
        ]
        timestamps = [
            ts
            for loads in map_in_parallel(self.spark, self.newest_loads, existing_tables)
            for ts in loads.values()
        ]
        return max(
            [datetime.now(UTC), *(ts + timedelta(microseconds=1) for ts in timestamps)]
        )

    def _stores_with(self, table: Table) -> list[LoadStore]:
        stores = [store for store in self.stores if store.holds(table)]
        if not stores:
            raise MissingTableError(f"Bronze has no table {table.name}")
        return stores

    def _locate(self, table: Table) -> dict[int | None, tuple[datetime, LoadStore]]:
        latest_by_year: dict[int | None, tuple[datetime, LoadStore]] = {}
        for store in self._stores_with(table):
            for year, timestamp in store.newest_loads(
                table, self.cutoffs.get(table)
            ).items():
                if year not in latest_by_year or timestamp > latest_by_year[year][0]:
                    latest_by_year[year] = (timestamp, store)
        return latest_by_year
