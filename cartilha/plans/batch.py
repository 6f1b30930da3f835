"""Batch pipelines that process multiple layers in a single run."""

from cartilha.lake import Lake
from cartilha.plans import gold, inventory, silver
from cartilha.plans.ingest import ingest
from cartilha.runs import RunSummary
from cartilha.sources.landing import Delivery
from cartilha.tables import SILVER, YEAR


def run_batch(lake: Lake, delivery: Delivery) -> dict[str, RunSummary]:
    """Ingest the delivery, rebuild Silver and Gold, and return a summary per layer.

    All years are rebuilt because an updated lookup table also affects years outside the delivery. Each layer
    reads only the previous layer's persisted output, so a run interrupted at any point is safe to rerun.
    """
    return {
        "bronze": ingest(lake, delivery),
        "silver": silver.rebuild(lake),
        "gold": gold.rebuild(lake),
    }


def run_catch_up(lake: Lake) -> dict[str, RunSummary]:
    """Refresh Silver years that lag behind Bronze or are partially written, then Gold data that lags behind Silver.

    Unlike a regular refresh, this needs no change notification, so it also completes work left by any earlier run.
    """
    for table in SILVER:
        lake.table(table).recover()
    stale_years = {
        tuple(row)
        for row in inventory.find_stale_years(lake).select("tabela", YEAR).collect()
    }
    for table in SILVER:
        stale_years |= {
            (table.name, year)
            for year, version in lake.versions(table).read().items()
            if not version.complete
        }
    return {
        "silver": silver.refresh(lake, sorted(stale_years)),
        "gold": gold.catch_up(lake),
    }
