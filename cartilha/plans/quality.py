"""Data quality checks for Silver. Findings are mostly known gaps in the sources, so they never fail the pipeline."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.lake import Lake
from cartilha.operators.checks import audit_references, audit_rows, find_duplicate_keys
from cartilha.operators.reshape import union_with_table_name
from cartilha.tables import CODED_COLUMNS, MUNICIPALITY, RATE, STATE, YEAR, Table


class Expectations(NamedTuple):
    """A table's unique key, the columns that should have no nulls, and those that should be decoded."""

    key: Sequence[str]
    required: Sequence[str] = ()
    decoded: Sequence[str] = ()


class ReferentialCheck(NamedTuple):
    """A referential integrity check between one network's results and a targets table, matched on ``key``."""

    targets: Table
    network: str
    key: Sequence[str]


EXPECTATIONS = {
    tables.SILVER_MUNICIPAL_RESULTS: Expectations(
        (MUNICIPALITY, YEAR, "rede_codigo"),
        (MUNICIPALITY, YEAR, "rede", RATE),
        CODED_COLUMNS,
    ),
    tables.SILVER_STATE_RESULTS: Expectations(
        (STATE, YEAR, "rede_codigo"), (STATE, YEAR, "rede", RATE), CODED_COLUMNS
    ),
    tables.SILVER_MUNICIPAL_TARGETS: Expectations(
        (MUNICIPALITY, YEAR), (MUNICIPALITY, YEAR, RATE)
    ),
    tables.SILVER_STATE_TARGETS: Expectations((STATE, YEAR), (STATE, YEAR, RATE)),
    tables.SILVER_NATIONAL_TARGETS: Expectations((YEAR,)),
}

REFERENTIAL_CHECKS = {
    tables.SILVER_MUNICIPAL_RESULTS: ReferentialCheck(
        tables.SILVER_MUNICIPAL_TARGETS, tables.MUNICIPAL_NETWORK, (MUNICIPALITY, YEAR)
    ),
    tables.SILVER_STATE_RESULTS: ReferentialCheck(
        tables.SILVER_STATE_TARGETS, tables.PUBLIC_NETWORK, (STATE, YEAR)
    ),
}

SilverFrames = Mapping[Table, DataFrame]


def build_quality_report(lake: Lake) -> DataFrame:
    """Build the quality report for the stored Silver tables. Raises an error if a table is missing."""
    return report({table: lake.table(table).read() for table in tables.SILVER})


def report(silver: SilverFrames) -> DataFrame:
    """Count duplicates, nulls, undecoded codes and unmatched keys, including checks with a count of zero."""
    row_audits = {
        table.name: audit_rows(silver[table], *expected)
        for table, expected in EXPECTATIONS.items()
    }
    ref_audits = {
        table.name: audit_references(
            silver[table].filter(F.col("rede") == network), silver[targets], key
        )
        for table, (targets, network, key) in REFERENTIAL_CHECKS.items()
    }
    return (
        union_with_table_name(row_audits)
        .unionByName(union_with_table_name(ref_audits))
        .select("secao", "tabela", "item", "valor")
    )


def duplicate_keys(silver: SilverFrames) -> DataFrame:
    """List the duplicate keys counted in the report, with the number of distinct rates for each."""
    keyed_rates = {
        table.name: silver[table].select(*expected.key, RATE)
        for table, expected in EXPECTATIONS.items()
    }
    entity_rates = union_with_table_name(keyed_rates).withColumn(
        "entidade", F.coalesce(MUNICIPALITY, STATE)
    )
    duplicates = find_duplicate_keys(
        entity_rates, ["tabela", "entidade", YEAR, "rede_codigo"], RATE
    )
    return duplicates.withColumnRenamed("valores", "taxas_distintas")
