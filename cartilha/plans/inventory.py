"""Summaries of stored tables by year and partition."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.lake import Lake
from cartilha.operators.reshape import (
    create_literal_df,
    union_with_table_name,
    union_by_name,
)
from cartilha.plans import silver
from cartilha.runs import RunSummary
from cartilha.runtime.concurrency import map_in_parallel
from cartilha.sources.catalog import Catalog
from cartilha.tables import (
    DEFICIT,
    INGESTED_AT,
    RATE,
    RATE_GAP,
    SILVER,
    STATE,
    YEAR,
    Table,
)


def summarize_stored_years(lake: Lake, selected_tables: Iterable[Table]) -> DataFrame:
    """Return the row count, partition count and mean of the main measure (``media``) per table and stored year.

    The mean is a cheap fingerprint for detecting changes to a year's values.
    """

    def read_measure(table: Table) -> DataFrame:
        measure = next(
            name for name in (DEFICIT, RATE_GAP, RATE) if name in table.columns
        )
        partition_expr = "uf" if table.partitioned_by_state else "string(NULL)"
        return (
            lake.table(table)
            .read()
            .selectExpr(YEAR, f"{partition_expr} AS uf", f"{measure} AS valor")
        )

    df = union_with_table_name(
        {table.name: read_measure(table) for table in selected_tables}
    )
    return df.groupBy("tabela", YEAR).agg(
        F.count("*").alias("linhas"),
        F.greatest(F.count_distinct("uf"), F.lit(1)).alias("particoes"),
        F.avg("valor").alias("media"),
    )


def summarize_refresh(
    lake: Lake,
    selected_tables: Iterable[Table],
    build_summary: RunSummary,
    refresh_summary: RunSummary,
) -> DataFrame:
    """Extend ``summarize_stored_years`` with whether each year was refreshed and its row count from the prior build."""
    previous_counts = build_summary.written
    refreshed_counts = refresh_summary.written
    run_stats = create_literal_df(
        lake.spark,
        [
            (*change, change in refreshed_counts, previous_counts.get(change, 0))
            for change in previous_counts | refreshed_counts
        ],
        f"tabela string, {YEAR} int, reconstruido boolean, linhas_antes bigint",
    )
    return run_stats.join(
        summarize_stored_years(lake, selected_tables), ["tabela", YEAR], "right"
    )


def find_stale_years(lake: Lake) -> DataFrame:
    """Find the Silver tables and years that don't reflect their latest Bronze load.

    ``carga_bronze`` is that load's timestamp. ``carga_silver`` is the earliest ingestion timestamp of the year's
    stored and quarantined rows (null if there are none), so partially overwritten years are also detected.
    """

    def read_load_timestamps(table: Table) -> DataFrame:
        output_tables = (
            [table, tables.RESULTS_WITHOUT_STATE]
            if table is tables.SILVER_MUNICIPAL_RESULTS
            else [table]
        )
        return union_by_name(
            lake.table(output_table).read(missing_ok=True).select(YEAR, INGESTED_AT)
            for output_table in output_tables
        )

    latest_loads = map_in_parallel(
        lake.spark,
        lambda table: lake.bronze.newest_loads(silver.TABLE_TRANSFORMS[table].base),
        SILVER,
    )
    load_rows = [
        (table.name, year, timestamp.isoformat())
        for table, loads in zip(SILVER, latest_loads)
        for year, timestamp in loads.items()
    ]
    bronze_loads = create_literal_df(
        lake.spark, load_rows, f"tabela string, {YEAR} int, carga_bronze timestamp"
    )
    silver_timestamps = union_with_table_name(
        {table.name: read_load_timestamps(table) for table in SILVER}
    )
    silver_loads = silver_timestamps.groupBy("tabela", YEAR).agg(
        F.min(INGESTED_AT).alias("carga_silver")
    )
    return bronze_loads.join(silver_loads, ["tabela", YEAR], "left").filter(
        "carga_silver IS DISTINCT FROM carga_bronze"
    )


def count_rows_by_partition(
    catalog: Catalog, selected_tables: Iterable[Table]
) -> DataFrame:
    """Count the rows visible to SQL in each partition of the registered tables."""
    df = union_with_table_name(
        {
            table.name: catalog.read(table).select(*table.partition_by)
            for table in selected_tables
        }
    )
    return df.groupBy(df.columns).agg(F.count("*").alias("linhas"))


def summarize_year_partitions(
    lake: Lake, selected_tables: Sequence[Table], years: Sequence[int]
) -> DataFrame:
    """Return row counts and states for ``years``, reading only those partitions. Missing years have zero rows."""

    def read_states(table: Table) -> DataFrame:
        state_column = "uf" if "uf" in table.columns else STATE
        return (
            lake.table(table)
            .read(years, missing_ok=True)
            .selectExpr(YEAR, f"{state_column} AS uf", "1 AS linhas")
        )

    placeholder_rows = [
        (table.name, year, None, 0) for table in selected_tables for year in years
    ]
    df = union_with_table_name(
        {table.name: read_states(table) for table in selected_tables}
    ).union(
        create_literal_df(
            lake.spark,
            placeholder_rows,
            f"tabela string, {YEAR} int, uf string, linhas int",
        )
    )
    return df.groupBy("tabela", YEAR).agg(
        (F.sum("linhas") > 0).alias("existe"),
        F.sum("linhas").alias("linhas"),
        F.array_join(F.sort_array(F.collect_set("uf")), ",").alias("ufs"),
    )
