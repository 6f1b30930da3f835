"""Train PII mention classifiers by weak supervision, using labeler votes on unlabelled mentions.

Expectation-maximisation alternates between inferring soft labels from the labelers' reliabilities and
re-estimating those reliabilities from the labels. The classifier is then trained on the soft labels with context
word and shape features that no labeler uses, which resolve the cases where the votes are borderline.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.functions.literals import nested_literal
from cartilha.llm.classifiers.training import sample_per_group_by_hash, sigmoid
from cartilha.llm.pii.labelers import CandidateGenerator
from cartilha.runtime.scratch import materialized

# Priors, weighted by a pseudo-count of PRIOR_MENTIONS: how often a labeler votes when its vote would be correct and
# when it would be incorrect, and the log odds when all labelers abstain. Under these priors, a mention needs two
# positive votes to be classified as PII.
PRIOR_MENTIONS = 20
PRIOR_HIT_RATE = 0.55
PRIOR_ERROR_RATE = 0.08
PRIOR_ABSTAIN_LOG_ODDS = -3.7

# A single vote leaves the log odds at least this margin below zero, so no labeler is sufficient on its own.
CORROBORATION = 0.7

# Every vote has a minimum weight. The rates aren't all identifiable from a few labelers, so estimates are clipped.
MIN_VOTE_WEIGHT = 1.2
ABSTAIN_LOG_ODDS_RANGE = (-4.5, -3.0)

# Maximum absolute contribution of a mention's features to its log odds.
MAX_FEATURE_EFFECT = 1.5

# Each classifier is fitted on at most this many distinct mentions. Reliabilities are estimated from all mentions.
MAX_TRAINING_MENTIONS = 5_000

FEATURE_BUCKETS = 512


def votes(generator: CandidateGenerator, mention: Column) -> list[Column]:
    """Return one vote column for each of the generator's labelers."""
    return [labeler.vote(mention) for labeler in generator.labelers]


def traits(mention: Column) -> list[Column]:
    """Return the hashed feature indices for a mention's previous word, next word and shape."""
    shape = F.regexp_replace(
        F.regexp_replace(mention["text"], r"\p{L}+", "a"), "[0-9]", "9"
    )
    prev_word = F.regexp_extract(F.lower(mention["before"]), r"(\p{L}+)\P{L}*$", 1)
    next_word = F.regexp_extract(F.lower(mention["after"]), r"\p{L}+", 0)
    return [
        F.pmod(F.hash(F.lit(i), feature), FEATURE_BUCKETS)
        for i, feature in enumerate([prev_word, next_word, shape])
    ]


@dataclass(frozen=True)
class LabelModel:
    """Generative label model that treats labelers as conditionally independent.

    ``sides`` holds each labeler's polarity (1 or -1). A labeler votes at its hit rate on mentions whose true label
    matches its polarity, and at its error rate on the rest. ``share`` is the fraction of mentions that are PII.
    """

    sides: np.ndarray
    share: float
    hit_rates: np.ndarray
    error_rates: np.ndarray

    @classmethod
    def fit(
        cls, polarities: np.ndarray, vote_patterns: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation, given the distinct vote patterns (one per row) and their counts."""
        abstain_log_ratio = np.log((1 - PRIOR_HIT_RATE) / (1 - PRIOR_ERROR_RATE))
        prior_pii_rate = sigmoid(
            PRIOR_ABSTAIN_LOG_ODDS - polarities.sum() * abstain_log_ratio
        )
        model = cls(
            polarities,
            prior_pii_rate,
            np.full(len(polarities), PRIOR_HIT_RATE),
            np.full(len(polarities), PRIOR_ERROR_RATE),
        )

        def estimate_vote_rate(weights: np.ndarray, prior: float) -> np.ndarray:
            return (
                counts @ (weights * np.abs(vote_patterns)) + PRIOR_MENTIONS * prior
            ) / (counts @ weights + PRIOR_MENTIONS)

        for _ in range(300):
            pii_probs = sigmoid(
                model.silent_log_odds + vote_patterns @ model.reliabilities
            )
            correct_probs = np.where(
                polarities > 0, pii_probs[:, None], 1 - pii_probs[:, None]
            )
            pii_rate = (counts @ pii_probs + PRIOR_MENTIONS * prior_pii_rate) / (
                counts.sum() + PRIOR_MENTIONS
            )
            model = cls(
                polarities,
                pii_rate,
                estimate_vote_rate(correct_probs, PRIOR_HIT_RATE),
                estimate_vote_rate(1 - correct_probs, PRIOR_ERROR_RATE),
            )
        return model

    @property
    def reliabilities(self) -> np.ndarray:
        """The shift in log odds towards each labeler's polarity when it votes instead of abstaining."""
        return _log_odds(self.hit_rates) - _log_odds(self.error_rates)

    @property
    def silent_log_odds(self) -> float:
        """The log odds that a mention is PII when all labelers abstain."""
        return _log_odds(self.share) + self.sides @ np.log(
            (1 - self.hit_rates) / (1 - self.error_rates)
        )


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic model for one candidate generator's mentions, with a weight per labeler and per feature bucket."""

    proposer: CandidateGenerator
    bias: float
    vote_weights: dict[str, float]
    trait_weights: list[float]

    def log_odds(self, mention: Column) -> Column:
        """Return the log odds that the mention is PII. Positive values are classified as PII."""
        bucket_weights = nested_literal(self.trait_weights, "array<double>")
        feature_score = reduce(
            operator.add, (bucket_weights[bucket] for bucket in traits(mention))
        )
        weighted_votes = (
            weight * vote
            for weight, vote in zip(
                self.vote_weights.values(), votes(self.proposer, mention)
            )
        )
        clipped_feature_score = F.least(
            F.greatest(feature_score, F.lit(-MAX_FEATURE_EFFECT)),
            F.lit(MAX_FEATURE_EFFECT),
        )
        return reduce(operator.add, weighted_votes) + clipped_feature_score + self.bias


def train_span_classifiers(
    candidates: DataFrame,
    generators: Sequence[CandidateGenerator],
    max_training_mentions: int,
) -> list[SpanClassifier]:
    """Train one classifier per candidate generator from the ``kind``, ``votes`` and ``traits`` of all mentions.

    The driver collects only the counts per vote pattern (up to 2 ** n for n labelers) and the training sample.
    """
    with materialized(
        candidates.groupBy("kind", "votes", "traits").count()
    ) as candidate_counts:
        pattern_counts = (
            candidate_counts.groupBy("kind", "votes")
            .agg(F.sum("count").alias("mentions"))
            .collect()
        )
        group_sizes = dict(candidate_counts.groupBy("kind").count().collect())
        sample = sample_per_group_by_hash(
            candidate_counts,
            "kind",
            group_sizes,
            F.xxhash64("votes", "traits"),
            max_training_mentions,
        ).collect()

    def fit_classifier(generator: CandidateGenerator) -> SpanClassifier:
        pattern_rows = sorted(
            row for row in pattern_counts if row.kind == generator.kind
        )
        polarities = np.array([labeler.side for labeler in generator.labelers])
        label_model = LabelModel.fit(
            polarities,
            _build_vote_matrix(pattern_rows, generator),
            np.array([row.mentions for row in pattern_rows]),
        )
        return _train_classifier(
            generator,
            label_model,
            sorted(row for row in sample if row.kind == generator.kind),
        )

    return [fit_classifier(generator) for generator in generators]


def _train_classifier(
    generator: CandidateGenerator, label_model: LabelModel, sample: list[Row]
) -> SpanClassifier:
    """Derive vote weights from the label model, then fit feature weights to the resulting soft labels.

    Votes are excluded from the feature fit: they fully determine the labels and would leave no signal to learn.
    """
    bias = np.clip(label_model.silent_log_odds, *ABSTAIN_LOG_ODDS_RANGE)
    # If clipping lowered the bias, raise the vote weights so that a mention with two votes keeps its log odds.
    bias_correction = max(label_model.silent_log_odds - bias, 0) / 2
    vote_weights = (label_model.reliabilities + bias_correction).clip(
        MIN_VOTE_WEIGHT, -bias - CORROBORATION
    )
    soft_labels = sigmoid(bias + _build_vote_matrix(sample, generator) @ vote_weights)
    base_log_odds = _log_odds((soft_labels.sum() + 0.5) / (len(soft_labels) + 1))

    buckets = np.array([bucket for row in sample for bucket in row.traits], int)
    row_indices = np.repeat(np.arange(len(sample)), [len(row.traits) for row in sample])
    feature_weights = np.zeros(FEATURE_BUCKETS)
    l2_penalty = 2.0
    step_sizes = 1 / (np.bincount(buckets, minlength=FEATURE_BUCKETS) + l2_penalty)
    for _ in range(100):
        errors = (
            sigmoid(base_log_odds + np.bincount(row_indices, feature_weights[buckets]))
            - soft_labels
        )
        feature_weights -= step_sizes * (
            np.bincount(buckets, errors[row_indices], FEATURE_BUCKETS)
            + l2_penalty * feature_weights
        )

    weights_by_labeler = {
        labeler.name: weight
        for labeler, weight in zip(generator.labelers, vote_weights.tolist())
    }
    return SpanClassifier(
        generator, float(bias), weights_by_labeler, feature_weights.round(4).tolist()
    )


def _build_vote_matrix(rows: list[Row], generator: CandidateGenerator) -> np.ndarray:
    return np.array([row.votes for row in rows], float).reshape(
        -1, len(generator.labelers)
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
