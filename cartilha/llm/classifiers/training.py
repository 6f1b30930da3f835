"""Training data sampling and numeric helpers shared by the classifiers."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.predicates import any_of
from cartilha.llm.columns import passes_hash_prefilter
from cartilha.llm.corpus import select_id_and_text
from cartilha.operators.ranking import POSITION, top_n_per_group
from cartilha.runtime.scratch import materialized


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the collected sample. Texts larger than a quarter of the byte limit are excluded."""

    rows_per_class: int = 4_000
    bytes_per_class: int = 16 * 1024 * 1024


@dataclass(frozen=True)
class LabelledSample:
    """Distinct, untruncated texts in random order. The weights average 1 and restore the original class balance."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @property
    def prior_logit(self) -> float:
        """The log odds of label 1, smoothed to be always finite and 0 for an empty sample."""
        positive_weight = self.weights @ self.labels
        return float(
            np.log(
                (positive_weight + 0.25) / (self.weights.sum() - positive_weight + 0.25)
            )
        )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_per_group_by_hash(
    df: DataFrame, group_col: str, sizes: Mapping, row_hash: Column, limit: int
) -> DataFrame:
    """Return the ``limit`` rows with the lowest 64-bit ``row_hash`` per group, given the group ``sizes``.

    Hashes are uniform, so each group is prefiltered to about twice ``limit`` rows before it is shuffled to one task.
    """
    is_candidate = any_of(
        (F.col(group_col) == key) & passes_hash_prefilter(row_hash, limit, size)
        for key, size in sizes.items()
    )
    return top_n_per_group(df.filter(is_candidate), [group_col], [row_hash], limit)


def draw_labelled_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> LabelledSample:
    """Draw a deterministic, hash-based sample of the documents whose ``label`` in ``labels`` is 0 or 1.

    Null ids and other labels are ignored. An id with both labels counts for both. Texts are deduplicated per class.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    )
    valid_labels = typed_labels.filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).distinct()
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    sampled_ids = sample_per_group_by_hash(
        valid_labels, "label", class_counts, F.xxhash64("doc_id"), limits.rows_per_class
    )
    texts = (
        select_id_and_text(documents)
        .join(F.broadcast(sampled_ids), "doc_id")
        .select(
            "label",
            "text",
            F.xxhash64("label", "text").alias("lot"),
            F.octet_length("text").alias("bytes"),
        )
        .filter(F.col("bytes") <= limits.bytes_per_class // 4)
        .distinct()
    )
    with materialized(texts) as candidates:
        ranked = top_n_per_group(
            candidates.drop("text"), ["label"], ["lot"], limits.rows_per_class
        )
        running_totals = ranked.withColumn(
            "so_far", F.sum("bytes").over(Window.partitionBy("label").orderBy(POSITION))
        )
        sampled_hashes = running_totals.filter(
            F.col("so_far") <= limits.bytes_per_class
        ).select("lot")
        table = (
            candidates.join(F.broadcast(sampled_hashes), "lot", "left_semi")
            .toArrow()
            .sort_by("lot")
            .combine_chunks()
        )
    # Arrow would otherwise hold the unsorted copy's memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()

    sampled_labels = table["label"].to_numpy()
    weights = (
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)])[sampled_labels]
        / np.bincount(sampled_labels)[sampled_labels]
    )
    sampled_texts = table["text"].chunk(0) if len(table) else pa.array([], pa.string())
    return LabelledSample(
        sampled_texts, sampled_labels, weights * len(weights) / max(weights.sum(), 1)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))
