"""Detect and redact PII spans in documents.

Training scans the corpus once and shuffles only counts. Detection and redaction are column expressions with no
shuffle or join, so ids and all other columns pass through unchanged, including nulls and duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.columns import let, prefix_scan, text_or_empty, with_slicer
from cartilha.llm.pii.labelers import CANDIDATE_GENERATORS, CandidateGenerator
from cartilha.llm.pii.learning import (
    MAX_TRAINING_MENTIONS,
    SpanClassifier,
    train_span_classifiers,
    traits,
    votes,
)
from cartilha.llm.pii.mentions import mentions
from cartilha.llm.pii.rules import RULES, Rule


@dataclass(frozen=True)
class PersonalDataFinder:
    """PII detector that combines the fixed rules with one trained classifier per additional kind of PII."""

    classifiers: tuple[SpanClassifier, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        generators: Sequence[CandidateGenerator] = CANDIDATE_GENERATORS,
        max_training_mentions: int = MAX_TRAINING_MENTIONS,
    ) -> "PersonalDataFinder":
        """Fit the classifiers on an entire unlabelled corpus. An empty corpus falls back to the priors."""

        def extract_features(generator: CandidateGenerator, matches: Column) -> Column:
            return F.transform(
                matches,
                lambda mention: F.struct(
                    F.lit(generator.kind).alias("kind"),
                    F.array(*votes(generator, mention)).alias("votes"),
                    F.array(*traits(mention)).alias("traits"),
                ),
            )

        candidates = documents.select(
            F.inline(_collect_mentions(text_or_empty(), generators, extract_features))
        )
        return cls(
            tuple(train_span_classifiers(candidates, generators, max_training_mentions))
        )

    def find(self, documents: DataFrame) -> DataFrame:
        """Add a ``spans`` column with each span's ``kind``, ``start``, exclusive ``end`` and ``by_rule`` flag.

        Offsets are in code points. Spans are sorted by start, then by the declaration order of their kinds.
        Rule-based spans are always kept, even if they overlap; classifier spans contained in an earlier span are
        dropped. Null or empty text yields no spans.
        """
        return documents.withColumn("spans", self._spans(text_or_empty()))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each span with a placeholder for its kind, such as ``<EMAIL>``.

        Overlapping spans are merged and use the first span's placeholder. No rows are dropped. Text without spans
        is unchanged, and null text stays null.
        """
        text = F.col("text").cast("string")
        redacted = let(
            self._spans(text),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
                text
            ),
        )
        return documents.withColumn("text", redacted)

    def _spans(self, text: Column) -> Column:
        detectors = [*RULES, *(classifier.proposer for classifier in self.classifiers)]

        def select_pii_spans(
            detector: Rule | CandidateGenerator, matches: Column
        ) -> Column:
            order = detectors.index(detector)
            if order < len(RULES):
                pii_mentions = F.filter(
                    matches, lambda mention: detector.is_valid(mention["text"])
                )
            else:
                pii_mentions = F.filter(
                    matches,
                    lambda mention: self.classifiers[order - len(RULES)].log_odds(
                        mention
                    )
                    > 0,
                )
            return F.transform(
                pii_mentions, lambda mention: _to_sortable_span(mention, order)
            )

        def to_output_span(span: Column) -> Column:
            return F.struct(
                F.lit([detector.kind for detector in detectors])[span["order"]].alias(
                    "kind"
                ),
                span["start"].alias("start"),
                span["end"].alias("end"),
                (span["order"] < len(RULES)).alias("by_rule"),
            )

        def drop_nested_spans(spans: Column) -> Column:
            return let(
                prefix_scan(spans["end"], F.greatest),
                lambda max_ends: F.filter(
                    spans, lambda span, i: span["by_rule"] | (span["end"] > max_ends[i])
                ),
            )

        return let(
            F.transform(
                F.sort_array(_collect_mentions(text, detectors, select_pii_spans)),
                to_output_span,
            ),
            drop_nested_spans,
        )


def _collect_mentions(
    text: Column,
    detectors: Sequence[Rule | CandidateGenerator],
    convert: Callable[..., Column],
) -> Column:
    """Convert each detector's mentions and concatenate them into one array. Shared prefilters are evaluated once."""
    prefilters = sorted({detector.needs for detector in detectors})
    return let(
        F.array(*(text.rlike(prefilter) for prefilter in prefilters)),
        lambda prefilter_results: F.concat(
            *(
                convert(
                    detector,
                    mentions(
                        text,
                        detector.pattern,
                        prefilter_results[prefilters.index(detector.needs)],
                    ),
                )
                for detector in detectors
            )
        ),
    )


def _to_sortable_span(mention: Column, order: int) -> Column:
    return F.struct(
        mention["start"].alias("start"),
        F.lit(order).alias("order"),
        mention["end"].alias("end"),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(
        slice_text: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), mask),
            )

        trailing_text = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""), trailing_text
        )

    return with_slicer(
        text,
        lambda slice_text: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: build_redacted_text(slice_text, max_ends),
        ),
    )
