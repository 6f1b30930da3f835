"""Per-year table version tracking, used by downstream layers to detect changes."""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from cartilha.runtime.filesystem import Folder
from cartilha.sources.stored_table import Partition
from cartilha.tables import Table


@dataclass
class Version:
    """Version metadata for one year of a table.

    ``whole`` is the ID of the last full overwrite, and ``states`` holds the IDs of later state-level writes.
    ``complete`` is false during an overwrite. ``sources`` maps each upstream table to the version used as input.
    """

    whole: str = ""
    states: dict[str, str] = field(default_factory=dict)
    complete: bool = True
    sources: dict[str, "Version"] = field(default_factory=dict)

    @classmethod
    def from_json(cls, data: dict) -> "Version":
        sources = {
            name: cls.from_json(source) for name, source in data["sources"].items()
        }
        return cls(**data | {"sources": sources})


class VersionStore:
    """Stores a table's versions in a small JSON file maintained by the table's single writer.

    Versions are bumped both before and after a write, so a crash or a concurrent read cannot mask a change.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self._folder = Folder(spark, f"{root}/versions/{table.layer}")
        self._name = f"{table.name}.json"

    def read(self) -> dict[int, Version]:
        """Return the version of each year that has been written."""
        content = (
            self._folder.content(self._name) if self._folder.exists(self._name) else b""
        )
        return {
            int(year): Version.from_json(data)
            for year, data in json.loads(content or "{}").items()
        }

    @contextmanager
    def replacing(
        self,
        partitions: Collection[Partition],
        sources: Mapping[int, dict[str, Version]] | None = None,
    ) -> Iterator[None]:
        """Track an overwrite of year or state partitions. On failure, the affected years remain incomplete."""
        self._renew(partitions, complete=False)
        yield
        self._renew(partitions, complete=True, sources=sources)

    @contextmanager
    def updating(self, partitions: Collection[Partition]) -> Iterator[None]:
        """Track a partition rewrite that an interruption cannot leave partially applied."""
        self._renew(partitions)
        yield
        self._renew(partitions)

    def _renew(
        self,
        partitions: Collection[Partition],
        complete: bool | None = None,
        sources: Mapping | None = None,
    ) -> None:
        if not partitions:
            return
        versions, write_id = self.read(), uuid.uuid4().hex
        for year, *state in partitions:
            version = versions.setdefault(year, Version())
            if state:
                version.states[state[0]] = write_id
            else:
                version.whole, version.states = write_id, {}
            if complete is not None:
                version.complete = complete
            if sources:
                version.sources = sources[year]
        content = json.dumps(
            {year: asdict(version) for year, version in versions.items()}
        )
        self._folder.create(self._name, content.encode(), overwrite=True)
