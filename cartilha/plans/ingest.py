"""Landing zone to Bronze: append the allow-listed CSV files as one new load of each table."""

from collections import Counter
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.functions.csv_text import find_header_index
from cartilha.functions.parsing import parse_integer, without_null_markers
from cartilha.lake import Lake
from cartilha.operators.reshape import create_literal_df, union_by_name
from cartilha.runs import Outcome, RunSummary, Status, Years, write_tables
from cartilha.runtime.concurrency import run_in_parallel
from cartilha.runtime.scratch import materialized
from cartilha.sources.landing import (
    Delivery,
    get_header_positions,
    is_table_file,
    find_missing_files,
    extract_table_name,
)
from cartilha.sources.snapshots import OTHER_FIELDS, SNAPSHOT, format_snapshot_id
from cartilha.tables import INGESTED_AT, SOURCES, YEAR, YEARLY_SOURCES, Table


def _define_load_log_table(layer: str, name: str, **columns: str) -> Table:
    """Define a log table with one partition per load."""
    return Table(
        layer, name, {"tabela": "string", **columns, SNAPSHOT: "string"}, (SNAPSHOT,)
    )


FAILED_FILES = _define_load_log_table(
    "quarantine", "arquivos_com_falha", caminho="string", erro="string"
)
UNDATED_RECORDS = _define_load_log_table(
    "quarantine",
    "registros_sem_ano",
    caminho="string",
    cabecalho="string",
    linha="string",
)
INGEST_AUDIT = _define_load_log_table(
    "audit", "ingestao", ano="int", status="string", total="bigint"
)

_ERROR_MESSAGES = {
    Status.WITHOUT_YEAR: f"records without a year, kept in {UNDATED_RECORDS.name}",
    Status.FAILED: f"unreadable files, listed in {FAILED_FILES.name}",
    Status.MISSING: "no file delivered",
}


def ingest(lake: Lake, delivery: Delivery, stamp: datetime | None = None) -> RunSummary:
    """Ingest the delivery under a single load timestamp, which defaults to one later than all previous loads.

    Each snapshot is written directly from its table's files. Failed files and records without a year are
    quarantined without aborting the run. The run's outcomes are appended to ``INGEST_AUDIT`` as the final step.
    """
    stamp = stamp or lake.bronze.next_stamp(SOURCES)
    write_log = partial(_append_to_log, lake, stamp)

    with delivery.filed_by_table() as partitioned_delivery, materialized(
        _count_records(partitioned_delivery)
    ) as record_counts:
        files = partitioned_delivery.files.filter(is_table_file(SOURCES))
        scan_outcomes = [
            _build_outcome(row)
            for row in sorted(_count_by_status(files, record_counts).collect(), key=str)
        ]
        valid_outcomes = [
            outcome for outcome in scan_outcomes if outcome.status == Status.WRITTEN
        ]

        def append_snapshot(table: Table, _: Years) -> list[Outcome]:
            lake.snapshots.append(
                table, _build_snapshot_rows(partitioned_delivery, table, stamp)
            )
            return [
                outcome for outcome in valid_outcomes if outcome.table == table.name
            ]

        delivered_tables = [
            table
            for table in SOURCES
            if any(outcome.table == table.name for outcome in valid_outcomes)
        ]
        undated_records = record_counts.filter("linha IS NOT NULL").withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "count"))
        )
        write_outcomes, _, _ = run_in_parallel(
            lake.spark,
            lambda: write_tables(
                lake.spark, dict.fromkeys(delivered_tables), append_snapshot
            ),
            lambda: write_log(
                FAILED_FILES,
                files.filter("erro IS NOT NULL").select("*", extract_table_name()),
            ),
            lambda: write_log(
                UNDATED_RECORDS, undated_records.select("*", extract_table_name())
            ),
        )
    outcomes = write_outcomes + [
        outcome for outcome in scan_outcomes if outcome.status != Status.WRITTEN
    ]
    write_log(INGEST_AUDIT, _build_audit_rows(lake, outcomes))
    return RunSummary(outcomes)


def _count_records(delivery: Delivery) -> DataFrame:
    """Count records per table and year. Records missing a year are also grouped by raw line and file."""
    is_yearly = is_table_file(YEARLY_SOURCES)
    lines = delivery.fields(
        SOURCES,
        year_position=F.when(is_yearly, find_header_index(F.col("nomes"), F.lit(YEAR))),
    )
    is_missing_year = is_yearly & F.isnull(YEAR)
    return (
        lines.withColumn(YEAR, parse_integer(F.get("campos", "year_position")))
        .groupBy(
            "arquivo",
            YEAR,
            F.when(is_missing_year, Status.WITHOUT_YEAR)
            .otherwise(Status.WRITTEN)
            .alias("status"),
            *(
                F.when(is_missing_year, F.col(name)).alias(name)
                for name in ("caminho", "cabecalho", "linha")
            ),
        )
        .count()
    )


def _build_snapshot_rows(
    delivery: Delivery, table: Table, stamp: datetime
) -> DataFrame:
    """Return a table's raw records as strings in the declared columns, with extra fields in ``OTHER_FIELDS``."""
    columns = table.delivered_columns
    header_names = F.col("nomes")
    positions = get_header_positions({table: columns})

    def describe_extra_column(position: Column) -> Column:
        is_duplicate = F.when(
            find_header_index(header_names, header_names[position]) < position, True
        )
        return F.struct(
            header_names[position].alias("nome"),
            position.alias("position"),
            is_duplicate.alias("repetido"),
        )

    def extract_field(index: int, name: str) -> Column:
        raw_value = F.expr(f"get(campos, positions[{index}])")
        return (
            parse_integer(raw_value)
            if table.yearly and name == YEAR
            else without_null_markers(raw_value)
        ).alias(name)

    extra_columns = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(header_names) - 1), positions),
        describe_extra_column,
    )
    extra_fields = F.expr(
        "transform(others, it -> struct(it.nome, get(campos, it.position) AS valor, it.repetido))"
    )
    record = F.struct(
        *(extract_field(index, name) for index, name in enumerate(columns)),
        F.when(F.size("others") > 0, F.to_json(extra_fields)).alias(OTHER_FIELDS),
    )
    # The generator blocks predicate pushdown of the year filter, which would split every line a second time.
    df = delivery.fields([table], positions=positions, others=extra_columns).select(
        F.inline(F.array(record))
    )
    return (df.dropna(subset=YEAR) if table.yearly else df).withColumn(
        INGESTED_AT, F.lit(stamp)
    )


def _count_by_status(files: DataFrame, record_counts: DataFrame) -> DataFrame:
    parsed = record_counts.groupBy("arquivo", YEAR, "status").agg(
        F.sum("count").alias("count")
    )
    failed = (
        files.filter("erro IS NOT NULL")
        .groupBy("arquivo", F.lit(Status.FAILED).alias("status"))
        .count()
    )
    missing = find_missing_files(files, SOURCES).withColumns(
        {"status": F.lit(Status.MISSING), "count": F.lit(0)}
    )
    return union_by_name([parsed, failed, missing]).select(
        extract_table_name(), YEAR, "status", F.col("count").alias("total")
    )


def _build_audit_rows(lake: Lake, outcomes: list[Outcome]) -> DataFrame:
    totals = Counter()
    for outcome in outcomes:
        totals[outcome.table, outcome.year, outcome.status] += (
            outcome.rows + outcome.quarantined
        )
    rows = [(*key, total) for key, total in totals.items()]
    return create_literal_df(
        lake.spark, rows, f"tabela string, {YEAR} int, status string, total bigint"
    )


def _append_to_log(lake: Lake, stamp: datetime, table: Table, rows: DataFrame) -> None:
    """Append this load's rows to a log table."""
    lake.table(table).write(rows.withColumn(SNAPSHOT, F.lit(format_snapshot_id(stamp))))


def _build_outcome(count_row: Row) -> Outcome:
    status = Status(count_row.status)
    if status == Status.WRITTEN:
        return Outcome(count_row.tabela, count_row[YEAR], status, rows=count_row.total)
    return Outcome(
        count_row.tabela,
        None,
        status,
        quarantined=count_row.total,
        error=_ERROR_MESSAGES[status],
    )
