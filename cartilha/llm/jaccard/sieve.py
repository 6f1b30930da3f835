"""Single-pass prefilter that identifies documents with too many unique shingles to match any other document.

A shingle unique to one document adds to the union of each of its pairs but never to the intersection. Undercounting
only lets extra documents through to the exact comparison, so the count is a cheap approximation: it samples the half
of the shingles with negative hashes and uses 32-bit keys within hash buckets, packed into arrays for the shuffle.

Keys are deduplicated within each slice of texts and again in each bucket's task, so even a shingle present in every
document neither inflates the shuffle nor exhausts a worker's memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.batches import (
    to_list_array,
    iter_bounded_slices,
    coalesce_batches,
    prepare_workers,
    sorted_distinct,
)
from cartilha.llm.jaccard.shingles import SimilarityConfig
from cartilha.operators.joins import lookup_join
from cartilha.runtime.scratch import materialize, materialized
from cartilha.runtime.sizing import estimate_input_bytes

# This much stored text yields about a million keys per bucket.
INPUT_BYTES_PER_BUCKET = 8 * 1024 * 1024

# A bucket's rows are processed in batches of this size. Only very common shingles require more than one batch.
PACKET_BYTES_AT_ONCE = 32 * 1024 * 1024

# Spark reports at least this value for a source of unknown size.
_UNKNOWN_SIZE = 1 << 62

_DOC_STATS_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, unshared long"
_BUCKET_ROW_SCHEMA = f"bucket int, keys array<int>, owners array<long>, shared_keys array<int>, tallies array<struct<{_DOC_STATS_SCHEMA}>>"


def prefilter_candidates(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and shingle set ``fingerprint`` (null if it cannot match)."""
    prepare_workers(documents.sparkSession)
    num_buckets = _estimate_bucket_count(documents)

    def emit_bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"]):
                yield _build_bucket_rows(
                    batch["doc_id"][row_slice],
                    similarity.shingle_sets(batch["text"][row_slice]),
                    num_buckets,
                )

    with materialized(
        documents.mapInArrow(emit_bucket_rows, _BUCKET_ROW_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_shared_keys, _DOC_STATS_SCHEMA)
    ) as bucket_results:
        match_counts = (
            bucket_results.filter("n_shingles IS NULL")
            .groupBy("doc_id")
            .agg(F.count("*").alias("met"))
        )
        with materialized(match_counts) as stored_match_counts:
            doc_stats = lookup_join(
                bucket_results.filter("n_shingles IS NOT NULL"),
                stored_match_counts,
                ["doc_id"],
            )
            size = F.col("n_shingles")
            max_overlap = F.least(
                size, size - F.col("unshared") + F.coalesce("met", F.lit(0))
            )
            is_candidate = (
                F.isnotnull("doc_id")
                & (size > 0)
                & similarity.links(max_overlap, size, max_overlap)
            )
            fingerprint = F.when(is_candidate, F.col("fingerprint")).alias(
                "fingerprint"
            )
            return materialize(doc_stats.select("doc_id", size, fingerprint))


def _estimate_bucket_count(documents: DataFrame) -> int:
    input_bytes = estimate_input_bytes(documents)
    buckets_by_size = (
        input_bytes // INPUT_BYTES_PER_BUCKET if input_bytes < _UNKNOWN_SIZE else 0
    )
    return max(
        buckets_by_size,
        4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _build_bucket_rows(
    doc_ids: pa.Array, shingle_sets: list[np.ndarray], buckets: int
) -> pa.RecordBatch:
    """Build one row per bucket with the keys unique to one text in the slice and the keys shared by several.

    Each text's statistics, including its unique key count, are attached to an arbitrary row.
    """
    samples = [shingles[: np.searchsorted(shingles, 0)] for shingles in shingle_sets]
    shingles = np.concatenate(samples)
    text_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(sample) for sample in samples]
    )
    distinct, inverse, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_unshared = doc_frequencies[inverse] == 1
    unshared = shingles[is_unshared]
    owner_indices = text_indices[is_unshared]
    shared = distinct[doc_frequencies > 1]
    doc_stats = {
        "doc_id": doc_ids,
        "n_shingles": [len(hashes) for hashes in shingle_sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
        ],
        "unshared": np.bincount(owner_indices, minlength=len(shingle_sets)),
    }

    unshared_buckets = (unshared >> 32) % buckets
    shared_buckets = (shared >> 32) % buckets
    stats_buckets = (len(shingles) + np.arange(len(shingle_sets))) % buckets
    used_buckets = sorted_distinct(
        np.concatenate([unshared_buckets, shared_buckets, stats_buckets])
    )

    def group_by_bucket(
        bucket_ids: np.ndarray, **columns: pa.Array
    ) -> dict[str, pa.ListArray]:
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        offsets = np.append(
            np.searchsorted(bucket_ids[order], used_buckets), len(order)
        )
        return {
            name: to_list_array(values.take(order), offsets)
            for name, values in columns.items()
        }

    return pa.record_batch(
        {"bucket": used_buckets.astype(np.int32)}
        | group_by_bucket(
            unshared_buckets,
            keys=pa.array(unshared.astype(np.int32)),
            owners=doc_ids.take(owner_indices),
        )
        | group_by_bucket(shared_buckets, shared_keys=pa.array(shared.astype(np.int32)))
        | group_by_bucket(
            stats_buckets, tallies=pa.record_batch(doc_stats).to_struct_array()
        )
    )


def _find_shared_keys(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's document statistics, plus a ``doc_id``-only row per unshared key also found in another slice.

    The state carried between batches is the keys seen once, with their document ids, and the keys seen repeatedly.
    """
    singletons = pa.schema({"key": "int32", "doc_id": "int64"}).empty_table()
    repeated_keys = np.empty(0, np.int32)
    for batch in coalesce_batches(packets, PACKET_BYTES_AT_ONCE):
        keys, doc_ids, shared_keys, doc_stats = (
            pc.list_flatten(batch[name]).combine_chunks()
            for name in ("keys", "owners", "shared_keys", "tallies")
        )
        postings = pa.concat_tables(
            [singletons, pa.table({"key": keys, "doc_id": doc_ids})]
        )
        sorted_keys = np.sort(postings["key"].to_numpy())
        duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        repeated_keys = sorted_distinct(
            np.concatenate([repeated_keys, shared_keys.to_numpy(), duplicate_keys])
        )
        is_shared = pc.is_in(postings["key"], pa.array(repeated_keys))
        singletons = postings.filter(pc.invert(is_shared))
        matches = postings.select(["doc_id"]).filter(is_shared)
        yield from pa.concat_tables(
            [pa.Table.from_struct_array(doc_stats), matches], promote_options="default"
        ).to_batches()
