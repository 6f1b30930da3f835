"""Common interface for Bronze history stores.

A load is a single delivery of a table, and all its rows share one ingestion timestamp. It contains
complete years but may not cover every year, so the latest load is tracked per year.
"""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from cartilha.tables import Table

# Maps each year to a load timestamp. Lookup tables have no years and use None as the only key.
LoadTimestamps = dict[int | None, datetime]

# (table name, changed year). The year is None if the entire table changed.
TableChange = tuple[str, int | None]


class LoadStore(Protocol):
    """A storage backend for source table loads."""

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this store."""

    def read(self, table: Table) -> DataFrame:
        """Read the rows from all loads of the table."""

    def newest_loads(self, table: Table, cutoff: datetime | None) -> LoadTimestamps:
        """Return the latest load timestamp per year, considering only loads before ``cutoff`` if given."""

    def all_loads(self, table: Table) -> list[tuple[int | None, datetime]]:
        """Return a (year, timestamp) pair for each year in each load."""

    def read_loads(self, table: Table, loads: LoadTimestamps) -> DataFrame:
        """Read each year in ``loads`` from the load with the corresponding timestamp."""
