"""Partial upsert by key: ``MERGE`` semantics for plain file-based tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup_join


def find_unmatched_updates(
    target_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return updates with no match in the target. Reads only its key columns and deduplicates hot keys map-side."""
    return updates_df.join(
        target_df.select(*key_cols).distinct().hint("merge"),
        list(key_cols),
        "left_anti",
    )


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    assign: Sequence[str],
    version: Sequence[str],
    inserts_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` (at most one row per key) into ``target_df``, joining the full target rows only once.

    Every matched row has its ``assign`` columns updated and its other columns preserved. Unmatched updates
    are inserted, with missing columns set to null. Callers that already have the result of
    ``find_unmatched_updates`` can pass it as ``inserts_df``.

    ``version`` is a subset of the ``assign`` columns. An update applies only if its version is greater
    than the target row's, with null sorting lowest. The upsert is therefore idempotent and gives the same
    result however the updates are batched or ordered.
    """
    update = F.col("_update")
    joined_df = lookup_join(
        target_df,
        updates_df.select(*key_cols, F.struct(*assign).alias("_update")),
        key_cols,
    )
    is_newer = F.struct(*(update[name].alias(name) for name in version)) > F.struct(
        *version
    )
    updated_df = joined_df.withColumn(
        "_applies", update.isNotNull() & is_newer
    ).withColumns(
        {name: F.expr(f"IF(_applies, _update.`{name}`, `{name}`)") for name in assign}
    )
    unmatched_df = (
        find_unmatched_updates(target_df, updates_df, key_cols)
        if inserts_df is None
        else inserts_df
    )
    return updated_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *target_df.columns
    )
