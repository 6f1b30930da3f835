"""Toxicity classification with a factorization machine over hashed terms.

The model learns a weight per term as well as pairwise interactions, such as an insult combined with the name of a
group, where either alone is harmless. Terms are lowercased words and their stems, which generalise to inflections
not seen in training. Each term counts up to three times per text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartilha.llm.batches import (
    to_list_array,
    iter_bounded_slices,
    lengths_to_offsets,
    hash_strings,
    flatten_list_array,
    make_sliced_udf,
)
from cartilha.llm.classifiers.factorization import (
    FactorizationMachine,
    FeatureSets,
    TrainingConfig,
)
from cartilha.llm.classifiers.training import (
    LabelledSample,
    SampleLimits,
    draw_labelled_sample,
)
from cartilha.llm.columns import text_or_empty

STEM_LENGTHS = (4, 5, 6, 7)

# The vocabulary holds up to this many individually predictive terms, plus as many frequent terms,
# which may be predictive only through interactions.
TERMS_PER_KIND = 2_048

_HASH_BITS = 31


@dataclass(frozen=True)
class ToxicityModel:
    """Holds a sorted vocabulary of term hashes and a factorization machine over their indices."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on a sample capped by ``limits``, using ``labels`` (``doc_id``, ``label``: 1 is toxic).

        With a single class, all scores are biased towards it. With no labels, every text scores 0.5.
        """
        return cls.from_sample(draw_labelled_sample(documents, labels, limits), config)

    @classmethod
    def from_sample(
        cls, sample: LabelledSample, config: TrainingConfig = TrainingConfig()
    ) -> "ToxicityModel":
        """Train on an existing labelled sample."""
        batches = [
            extract_term_hashes(sample.texts[rows])
            for rows in [*iter_bounded_slices(sample.texts), slice(0)]
        ]
        terms = _select_features(_concat_feature_sets(batches), sample.labels)
        sets = _concat_feature_sets([batch.numbered_by(terms) for batch in batches])
        return cls(
            terms,
            FactorizationMachine.fit(
                sets, sample.labels, sample.weights, len(terms), config
            ),
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability that each text is toxic."""
        return pa.array(
            self.machine.probabilities(
                extract_term_hashes(texts).numbered_by(self.terms)
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column based only on each row's text. Null or empty text is scored by the bias alone."""
        toxicity_udf = make_sliced_udf(
            documents.sparkSession, self.probabilities, "double"
        )
        return documents.withColumn("score", toxicity_udf(text_or_empty()))


def extract_term_hashes(texts: pa.Array) -> FeatureSets:
    """Return the distinct term hashes of each text. Each distinct whitespace-delimited token is processed once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    words_by_token = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    is_word = pc.greater(pc.binary_length(words_by_token.flatten()), 0)
    words = words_by_token.flatten().filter(is_word)
    stems = (
        pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        for length in STEM_LENGTHS
    )
    hashes = np.column_stack(
        [
            hash_strings(words),
            *(hash_strings(stem.dictionary)[stem.indices] for stem in stems),
        ]
    )
    # Skip stems that equal the whole word, as they are redundant.
    is_term = pc.utf8_length(words).to_numpy()[:, None] > (0, *STEM_LENGTHS)
    token_offsets = lengths_to_offsets(is_term.sum(axis=1))[
        lengths_to_offsets(is_word)[words_by_token.offsets.to_numpy()]
    ]
    terms_by_token = to_list_array(
        (hashes[is_term] >> (64 - _HASH_BITS)).astype(np.int32), token_offsets
    )

    terms, offsets = flatten_list_array(terms_by_token.take(encoded_tokens.indices))
    text_base_keys = np.arange(len(texts) + 1) << _HASH_BITS
    keys = np.sort(
        np.repeat(text_base_keys[:-1], np.diff(offsets[tokens.offsets.to_numpy()]))
        + (terms & ~3)
    )
    # The two lowest bits count a term's earlier occurrences, so its second and third become separate features.
    keys[1:] += keys[1:] == keys[:-1]
    keys[1:] += keys[1:] == keys[:-1]
    unique_keys = keys[np.diff(keys, prepend=-1) != 0]
    return FeatureSets(
        (unique_keys % (1 << _HASH_BITS)).astype(np.int32),
        np.searchsorted(unique_keys, text_base_keys),
    )


def _concat_feature_sets(batches: list[FeatureSets]) -> FeatureSets:
    sizes = np.concatenate([batch.sizes for batch in batches])
    return FeatureSets(
        np.concatenate([batch.members for batch in batches]), lengths_to_offsets(sizes)
    )


def _select_features(sets: FeatureSets, labels: np.ndarray) -> np.ndarray:
    """Select the top terms by chi-square and by document frequency, among those found in at least two texts."""
    terms, doc_freq = np.unique(sets.members, return_counts=True)
    terms, doc_freq = terms[doc_freq > 1], doc_freq[doc_freq > 1]
    if not len(terms):
        return terms
    toxic_doc_terms = np.sort(sets.members[np.repeat(labels == 1, sets.sizes)])
    toxic_doc_freq = np.searchsorted(
        toxic_doc_terms, terms, side="right"
    ) - np.searchsorted(toxic_doc_terms, terms)
    chi_square = np.square(toxic_doc_freq - doc_freq * labels.mean()) / (
        doc_freq * (len(labels) - doc_freq + 1)
    )
    top_indices = [
        np.argsort(-scores, kind="stable")[:TERMS_PER_KIND]
        for scores in (chi_square, doc_freq)
    ]
    return terms[np.union1d(*top_indices)]
