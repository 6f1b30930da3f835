"""Exact deduplication in stages: match on length, then on prefix, then on the full text.

Texts are duplicates if they are identical after ASCII lowercasing. Exactly one row is kept per group: the one with
the largest ``doc_id``, with null ids sorting lowest. Ties on that id are broken arbitrarily.
Null text equals empty text, long texts are compared in full, and an empty table has no groups.
All other columns are ignored in the comparison, regardless of their names.

Only lengths and hashes are shuffled to find the groups, and they are aggregated map-side first, so a
group of any size costs no more than the same number of distinct texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.columns import ascii_lower, null_safe_key, text_or_empty
from cartilha.llm.corpus import filter_by_ids, exclude_ids
from cartilha.operators.joins import lookup_join
from cartilha.runtime.scratch import materialize, materialized

PREFIX_LENGTH = 64

# Maximum size, in 64-bit words, of the broadcast bitmap of candidate duplicate groups.
BITMAP_WORDS = 1 << 21


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text, used to compare texts."""
    return F.sha2(ascii_lower(text), 256)


def find_duplicate_groups(
    documents: DataFrame, carry: Sequence[str] = (), prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept``, and the ``carry`` columns."""
    marked = _mark_duplicates(documents, carry, prefix_length)
    passthrough = {
        name: F.col("carried")[name]
        for name in carry
        if name not in ("keep_id", "group_size", "kept")
    }
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        *(v.alias(name) for name, v in passthrough.items())
    )


def drop_duplicates(
    documents: DataFrame, prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Deduplicate documents by text, preserving all columns."""
    marked = materialize(
        _mark_duplicates(documents, (), prefix_length).select(
            "doc_id", "digest", "kept"
        )
    )
    dropped_ids = materialize(marked.filter(~F.col("kept")).select("doc_id").distinct())
    unaffected_rows = exclude_ids(documents, dropped_ids)

    # A non-unique id can belong to both kept and dropped rows. Disambiguate them by text digest.
    ambiguous_ids = materialize(
        filter_by_ids(marked.filter("kept"), dropped_ids).select("doc_id").distinct()
    )
    if ambiguous_ids.isEmpty():
        return unaffected_rows
    key = null_safe_key("doc_id").alias("key")
    dropped_keys = (
        filter_by_ids(marked, ambiguous_ids)
        .groupBy(key, "digest")
        .agg(F.bool_or("kept").alias("kept"))
        .filter(~F.col("kept"))
    )
    ambiguous_rows = filter_by_ids(documents, ambiguous_ids).select(
        key,
        F.unhex(text_digest(text_or_empty())).alias("digest"),
        F.struct("*").alias("row"),
    )
    retained_rows = lookup_join(
        ambiguous_rows.dropDuplicates(["key", "digest"]),
        dropped_keys,
        ["key", "digest"],
        "left_anti",
    )
    return unaffected_rows.union(retained_rows.select("row.*"))


def _mark_duplicates(
    documents: DataFrame, carry: Sequence[str], prefix_length: int
) -> DataFrame:
    """Mark the row to keep in each group. ``digest`` is null for rows already proven unique by length or prefix."""
    text = text_or_empty()
    fingerprinted = documents.select(
        "doc_id",
        F.struct("doc_id", *carry).alias("carried"),
        text.alias("text"),
        F.octet_length(text).alias("length"),
        F.xxhash64(ascii_lower(F.substring(text, 1, prefix_length))).alias("prefix"),
    )
    bitmap = _build_candidate_bitmap(fingerprinted.select("length", "prefix"))
    word_index, bit_mask = _bitmap_position()
    is_candidate = F.col("bits").bitwiseAND(bit_mask) != 0
    hashed_rows = materialize(
        fingerprinted.withColumn("word", word_index)
        .join(F.broadcast(bitmap), "word", "left")
        .select(
            "doc_id",
            "carried",
            F.monotonically_increasing_id().alias("row"),
            F.when(is_candidate, F.unhex(text_digest(F.col("text")))).alias("digest"),
        )
    )
    duplicate_groups = (
        hashed_rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.max(F.struct("doc_id", "row")).alias("keeper"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
    )
    return lookup_join(hashed_rows, materialize(duplicate_groups), ["digest"]).select(
        "doc_id",
        F.coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keeper.row") == F.col("row"), F.lit(True)).alias("kept"),
        "digest",
        "carried",
    )


def _build_candidate_bitmap(df: DataFrame) -> DataFrame:
    """Build a bitmap of the (length, prefix) pairs that occur in more than one row.

    Its size is bounded, so it can be broadcast and texts can be hashed without being shuffled. A
    false positive from a bit collision only costs an unnecessary hash.
    """
    with materialized(df) as fingerprints:
        shared_lengths = (
            fingerprints.groupBy("length").count().filter("count > 1").select("length")
        )
        length_matches = lookup_join(
            fingerprints, shared_lengths, ["length"], "left_semi"
        )
        shared_prefixes = (
            length_matches.groupBy("length", "prefix").count().filter("count > 1")
        )
        word_index, bit_mask = _bitmap_position()
        return materialize(
            shared_prefixes.groupBy(word_index.alias("word")).agg(
                F.bit_or(bit_mask).alias("bits")
            )
        )


def _bitmap_position() -> tuple[Column, Column]:
    group_hash = F.xxhash64("length", "prefix")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(group_hash, 64).cast("int")
    )
    return F.pmod(F.shiftright(group_hash, 6), BITMAP_WORDS), bit_mask
