"""Profiling report for an entire CSV delivery, for review before ingestion."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartilha import tables
from cartilha.operators import profiling
from cartilha.operators.profiling import Tables
from cartilha.operators.reshape import union_by_name
from cartilha.plans import (
    coverage,
    delivery_checks,
    dictionary,
    identifiers,
    source_profiles,
)
from cartilha.runtime.concurrency import map_in_parallel
from cartilha.runtime.scratch import materialize
from cartilha.sources.landing import Delivery
from cartilha.tables import SOURCES, YEAR


class ReportSection(NamedTuple):
    """A report section: ``compute`` builds its profile, and ``subject`` lists the columns that identify each row."""

    name: str
    subject: Sequence[str]
    compute: Callable[[], DataFrame]


def build_profile_report(delivery: Delivery) -> DataFrame:
    """Return one row per metric: ``secao``, ``tabela``, ``item``, ``metrica``, and numeric ``valor`` or string ``texto``.

    The sections cover files, headers, types, sizes, nulls, years, the dictionary, IDs, statistics, categories and
    key coverage. Record-level sections read the files that would be ingested, including records without a year.
    """
    spark = delivery.files.sparkSession
    with delivery.filed_by_table() as staged_delivery:
        source_dfs = map_in_parallel(
            spark,
            lambda table: materialize(staged_delivery.records(table).drop("caminho")),
            SOURCES,
        )
        sources = {table.name: df for table, df in zip(SOURCES, source_dfs)}
        sections = [
            *_build_file_sections(staged_delivery),
            *_build_value_sections(sources),
            *_build_key_sections(sources),
        ]
        # Run each section as a separate job. In a single plan, all sections would be re-optimized after every stage.
        return union_by_name(
            map_in_parallel(
                spark, lambda section: materialize(_unpivot_section(section)), sections
            )
        )


def _build_file_sections(delivery: Delivery) -> list[ReportSection]:
    def summarize_inventory() -> DataFrame:
        grouped_files = delivery_checks.build_file_inventory(delivery).groupBy(
            "arquivo", "status"
        )
        return grouped_files.agg(
            F.count("caminho").alias("arquivos"),
            F.sum("tamanho_mb").alias("tamanho_mb"),
        )

    def summarize_header_drift() -> DataFrame:
        grouped_files = delivery_checks.detect_header_drift(delivery).groupBy("tabela")
        return grouped_files.agg(
            F.count_if(F.col("faltando") != "").alias("com_colunas_faltando"),
            F.count_if(F.col("extras") != "").alias("com_colunas_extras"),
            F.count_if("reordenado").alias("reordenados"),
        )

    return [
        ReportSection("inventario", ["arquivo"], summarize_inventory),
        ReportSection(
            "falhas", ["caminho"], lambda: delivery_checks.find_failed_files(delivery)
        ),
        ReportSection("cabecalhos", [], summarize_header_drift),
        ReportSection(
            "tipos", ["coluna"], lambda: delivery_checks.infer_column_types(delivery)
        ),
    ]


def _build_value_sections(sources: Tables) -> list[ReportSection]:
    def count_rows_by_year() -> DataFrame:
        return profiling.period_coverage(sources, YEAR).select(
            "tabela", YEAR, "linhas", "estatica"
        )

    return [
        ReportSection("dimensoes", [], lambda: profiling.table_sizes(sources)),
        ReportSection("nulos", ["coluna"], lambda: profiling.null_counts(sources)),
        ReportSection("anos", [YEAR], count_rows_by_year),
        ReportSection(
            "estatisticas",
            ["coluna"],
            lambda: source_profiles.describe_measures(sources),
        ),
        ReportSection(
            "categorias",
            ["coluna", "valor"],
            lambda: source_profiles.get_top_categories(sources),
        ),
        ReportSection(
            "redes", ["rede"], lambda: source_profiles.count_rows_by_network(sources)
        ),
    ]


def _build_key_sections(sources: Tables) -> list[ReportSection]:
    def select_sources(*source_tables: tables.Table) -> Tables:
        return {table.name: sources[table.name] for table in source_tables}

    results_df = sources[tables.MUNICIPAL_RESULTS.name]
    id_sources = select_sources(
        tables.MUNICIPAL_RESULTS, tables.MUNICIPAL_TARGETS, tables.STUDENTS
    )
    coded_sources = select_sources(
        tables.MUNICIPAL_RESULTS, tables.STATE_RESULTS, tables.STUDENTS
    )
    codes_df, states_df, names_df = select_sources(*tables.LOOKUPS).values()
    return [
        ReportSection(
            "dicionario",
            ["id_tabela", "nome_coluna"],
            lambda: dictionary.summarize_codes(codes_df),
        ),
        ReportSection(
            "codigos_sem_rotulo",
            ["coluna", "codigo"],
            lambda: dictionary.find_unmapped_codes(coded_sources, codes_df),
        ),
        ReportSection(
            "comprimento_dos_ids",
            ["comprimento"],
            lambda: identifiers.count_id_lengths(id_sources),
        ),
        ReportSection(
            "prefixos_desconhecidos",
            ["prefixo"],
            lambda: identifiers.find_unknown_prefixes(id_sources, states_df),
        ),
        ReportSection(
            "municipios_por_uf",
            ["uf"],
            lambda: identifiers.count_municipalities_per_state(id_sources, states_df),
        ),
        ReportSection(
            "nomes",
            ["metrica"],
            lambda: identifiers.profile_name_crosswalk(names_df, results_df),
        ),
        ReportSection(
            "cobertura_de_chaves",
            ["comparacao"],
            lambda: coverage.count_entity_overlap(sources),
        ),
    ]


def _unpivot_section(section: ReportSection) -> DataFrame:
    """Compute a section's profile and unpivot every column except ``tabela`` and the ``subject`` columns."""
    profile_df = section.compute()
    metric_exprs = [
        (
            f"'{field.name}', double({field.name}), string(NULL)"
            if isinstance(field.dataType, NumericType)
            else f"'{field.name}', double(NULL), string({field.name})"
        )
        for field in profile_df.schema
        if field.name not in ("tabela", *section.subject)
    ]
    return profile_df.select(
        F.lit(section.name),
        (
            F.col("tabela")
            if "tabela" in profile_df.columns
            else F.lit(None).cast("string")
        ),
        F.concat_ws("/", *(F.col(name).cast("string") for name in section.subject)),
        F.expr(
            f"stack({len(metric_exprs)}, {', '.join(metric_exprs)}) AS (_metric, _number, _text)"
        ),
    ).toDF("secao", "tabela", "item", "metrica", "valor", "texto")
