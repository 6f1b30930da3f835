"""Helpers for reading a corpus and filtering its documents by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.columns import null_safe_key, text_or_empty
from cartilha.operators.joins import lookup_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with the empty string."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is among the distinct ids in ``ids``, using a null-safe semi join."""
    return _join_on_doc_id(documents, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``: the complement of ``filter_by_ids``."""
    return _join_on_doc_id(documents, ids, "left_anti")


def _join_on_doc_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    key = null_safe_key("doc_id").alias("key")
    # Wrap the document columns in a struct to avoid name collisions with the join columns.
    return lookup_join(
        documents.select(key, F.struct("*").alias("row")), ids.select(key), ["key"], how
    ).select("row.*")
