"""Pre-ingestion checks for the files in a CSV delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.csv_text import find_header_index, split_fields
from cartilha.functions.parsing import without_null_markers
from cartilha.operators.reshape import union_by_name
from cartilha.sources.landing import (
    Delivery,
    is_table_file,
    find_missing_files,
    get_table_column_names,
    extract_table_name,
)
from cartilha.tables import SOURCES

BYTES_PER_MB = 1024 * 1024

# Inferred types from narrowest to widest, followed by the regexes for the two numeric types.
TYPE_NAMES = ["vazio", "inteiro", "decimal", "texto"]
_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+\.[0-9]+\z"

NO_EXAMPLE = "N/A"


def build_file_inventory(delivery: Delivery) -> DataFrame:
    """List each delivered file with its size and status (expected or extra), plus a row for each missing file."""
    delivered_df = delivery.files.select(
        "caminho",
        "arquivo",
        F.when(is_table_file(SOURCES), "encontrado").otherwise("extra").alias("status"),
        (F.col("bytes") / BYTES_PER_MB).alias("tamanho_mb"),
    )
    return union_by_name(
        [
            delivered_df,
            find_missing_files(delivery.files, SOURCES).withColumn(
                "status", F.lit("faltando")
            ),
        ]
    )


def find_failed_files(delivery: Delivery) -> DataFrame:
    """Return the expected files that ingestion would reject, with the reason in ``erro``."""
    return delivery.files.filter(is_table_file(SOURCES) & F.isnotnull("erro")).select(
        extract_table_name(), "caminho", "erro"
    )


def detect_header_drift(delivery: Delivery) -> DataFrame:
    """Return files whose header has missing, extra, duplicate or reordered columns relative to the declared schema."""
    expected_cols = get_table_column_names(
        {table: table.delivered_columns for table in SOURCES}
    )
    headers_df = delivery.files.select(
        "caminho",
        extract_table_name(),
        F.col("nomes").alias("found"),
        expected_cols.alias("wanted"),
    )
    # array_intersect preserves the order of its first argument, so swapping the arguments detects reordering.
    return headers_df.filter("found != wanted").selectExpr(
        "caminho",
        "tabela",
        "array_join(sort_array(array_except(wanted, found)), ',') AS faltando",
        "array_join(sort_array(array_except(found, wanted)), ',') AS extras",
        "array_intersect(found, wanted) != array_intersect(wanted, found) AS reordenado",
    )


def infer_column_types(delivery: Delivery) -> DataFrame:
    """Infer the narrowest type of each column in the readable files, with file count, non-null count and an example.

    Lines that differ only in their digits have the same types and the same empty fields, so only one line
    per pattern is parsed, weighted by the number of lines sharing that pattern.
    """
    headers_df = (
        delivery.files.filter(is_table_file(SOURCES) & F.isnull("erro"))
        .groupBy("arquivo", "cabecalho")
        .agg(F.count("*").alias("files"))
    )
    line_patterns_df = (
        delivery.lines(SOURCES)
        .groupBy(
            F.regexp_replace("linha", "[0-9]+", "0").alias("shape"),
            "arquivo",
            "cabecalho",
        )
        .agg(F.count("*").alias("lines"), F.min("linha").alias("linha"))
    )
    raw_value = F.get("campos", find_header_index(F.col("nomes"), F.col("coluna")))
    values_df = (
        union_by_name([headers_df, line_patterns_df])
        .withColumns(
            {
                "nomes": split_fields(F.col("cabecalho")),
                "campos": split_fields(F.col("linha")),
            }
        )
        .withColumn("coluna", F.explode(F.array_distinct("nomes")))
        .withColumn("valor", without_null_markers(raw_value))
    )
    value = F.col("valor")
    type_index = (
        F.when(value.isNull(), 0)
        .when(value.rlike(_INTEGER_PATTERN), 1)
        .when(value.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    column_stats_df = values_df.groupBy("coluna", "arquivo").agg(
        F.sum("files").alias("arquivos"),
        F.sum(F.when(value.isNull(), 0).otherwise(F.col("lines"))).alias("preenchidos"),
        F.get(F.lit(TYPE_NAMES), F.max(type_index)).alias("tipo"),
        F.coalesce(F.min(value), F.lit(NO_EXAMPLE)).alias("exemplo"),
    )
    return column_stats_df.select(
        extract_table_name(), "coluna", "arquivos", "preenchidos", "tipo", "exemplo"
    )
