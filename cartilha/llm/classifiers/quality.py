"""Compression-based quality scoring: good text compresses better with a Zstandard dictionary trained on good text.

One dictionary is trained per label. A text's *gain* is its compressed size with the bad dictionary minus its size
with the good one, divided by its length. Logistic calibration converts the gain to a probability. It controls for
overall compressibility, since highly repetitive text benefits little from either dictionary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from cartilha.llm.batches import make_sliced_udf
from cartilha.llm.classifiers.training import (
    LabelledSample,
    SampleLimits,
    draw_labelled_sample,
    sigmoid,
)
from cartilha.llm.columns import text_or_empty

DICTIONARY_BYTES = 256 * 1024
COMPRESSION_LEVEL = 3

# Compress in independent blocks, since in a long text the compressor matches earlier input instead of the dictionary.
BLOCK_BYTES = 2_048

# Calibration is out-of-fold: each text is compressed with dictionaries trained on the other folds.
FOLDS = 4

# Additive smoothing: these label-neutral bytes are added to each length to keep very short texts near the prior.
_NEUTRAL_BYTES = 150


@dataclass(frozen=True)
class QualityModel:
    """Holds the (bad, good) dictionaries and the calibration weights for intercept, gain and compressibility."""

    dictionaries: tuple[bytes, bytes]
    usual_ratio: float
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
    ) -> "QualityModel":
        """Train on a sample capped by ``limits``, using ``labels`` (``doc_id``, ``label``: 1 is good).

        With a single class, all scores are biased towards it. With no labels, every text scores 0.5.
        """
        sample = draw_labelled_sample(documents, labels, limits)
        texts = sample.texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        folds = np.arange(len(texts)) % FOLDS
        sizes = np.zeros((len(texts), 3))
        for fold in range(FOLDS):
            held_out = folds == fold
            sizes[held_out] = compute_compressed_sizes(
                texts[held_out],
                _train_class_dictionaries(texts[~held_out], sample.labels[~held_out]),
            )
        _, good_size, raw_size = sample.weights @ sizes
        baseline_ratio = good_size / max(raw_size, 1)
        calibration = _calibrate(_build_features(sizes, baseline_ratio), sample)
        return cls(
            _train_class_dictionaries(texts, sample.labels), baseline_ratio, calibration
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability that each text is good."""
        sizes = compute_compressed_sizes(
            texts.cast(pa.binary()).to_pylist(), self.dictionaries
        )
        return pa.array(
            sigmoid(_build_features(sizes, self.usual_ratio) @ self.calibration)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column based only on each row's text. Null or empty text is scored as having zero gain."""
        return documents.withColumn("score", self._score(documents))

    def keep_good(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        return documents.filter(self._score(documents) >= min_score)

    def _score(self, documents: DataFrame) -> Column:
        return make_sliced_udf(documents.sparkSession, self.probabilities, "double")(
            text_or_empty()
        )


def compute_compressed_sizes(
    texts: Sequence[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return each text's size in bytes with the bad dictionary, with the good dictionary, and uncompressed."""
    sizes = []
    for dictionary in dictionaries:
        compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        frame_overhead = len(compress(b""))
        sizes.append(
            [
                sum(
                    len(compress(block)) - frame_overhead
                    for block in _split_into_blocks(text)
                )
                for text in texts
            ]
        )
    return np.array([*sizes, [len(text) for text in texts]], float).T


def _split_into_blocks(text: bytes) -> Iterator[bytes]:
    """Split the text into the fewest evenly sized blocks of at most ``BLOCK_BYTES``."""
    num_blocks = -(-len(text) // BLOCK_BYTES)
    return (
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    )


def _train_class_dictionaries(
    texts: np.ndarray, labels: np.ndarray
) -> tuple[bytes, bytes]:
    return _train_dictionary(texts[labels == 0]), _train_dictionary(texts[labels == 1])


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks. They are small enough to use as a raw content dictionary instead.
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _build_features(sizes: np.ndarray, baseline_ratio: float) -> np.ndarray:
    """Build the feature matrix: intercept, gain (in percent) and compression ratio above the baseline (in tenths)."""
    bad_size, good_size, raw_size = sizes.T
    smoothed_size = raw_size + _NEUTRAL_BYTES
    gain = (bad_size - good_size) / smoothed_size
    excess_ratio = (good_size - baseline_ratio * raw_size) / smoothed_size
    return np.column_stack([np.ones(len(sizes)), 100 * gain, 10 * excess_ratio])


def _calibrate(features: np.ndarray, sample: LabelledSample) -> np.ndarray:
    """Fit logistic regression by damped Newton steps. A small L2 penalty towards the prior keeps weights finite."""
    prior = np.array([sample.prior_logit, 0, 0])
    if len(set(sample.labels)) < 2:
        return prior
    weights, l2_penalty = prior.copy(), 0.1
    for _ in range(60):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (
            sample.weights * (probs - sample.labels)
        ) + l2_penalty * (weights - prior)
        hessian = (
            features.T * sample.weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(prior))
        weights -= 0.5 * np.linalg.solve(hessian, gradient)
    return weights
