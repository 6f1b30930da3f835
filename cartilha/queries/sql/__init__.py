"""DuckDB SQL equivalents of the queries, run against views named after the archive tables.

Each file contains one ``SELECT``. It can reference another file's result by file name, and the latest loads
of a source table as ``newest_<table>``. Files in ``parts`` are shared CTEs rather than standalone queries.

A ``{{name}}`` placeholder expands to another file's full statement. A file can use this to run that statement
against different data, by first defining CTEs that shadow the source tables.
"""

import re
from functools import cache
from importlib import resources

from cartilha.tables import SOURCES, Table

LATEST_LOADS_SQL = "SELECT * FROM {table} QUALIFY rank() OVER ({per_year} ORDER BY data_ingestao_datalake DESC) = 1"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(_files(""))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query, with all of its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = _load_relations()[cte_name]
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
            if dependency in _load_relations() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\{\{(\w+)\}\}", lambda match: build_statement(match[1]), body
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _build_latest_loads_sql(table: Table) -> str:
    return LATEST_LOADS_SQL.format(
        table=table.name, per_year="PARTITION BY ano" if table.yearly else ""
    )


@cache
def _load_relations() -> dict[str, str]:
    return (
        {f"newest_{table.name}": _build_latest_loads_sql(table) for table in SOURCES}
        | _files("parts")
        | _files("")
    )


@cache
def _files(folder: str) -> dict[str, str]:
    files = (
        file
        for file in resources.files(__name__).joinpath(folder).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in files
    }
