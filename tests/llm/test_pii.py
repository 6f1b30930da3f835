"""Tests for PII detection and redaction. All names, numbers, addresses and passwords here are fictitious."""

import hashlib
import random
import re

import numpy as np
import pytest

from cartilha.llm import queries
from cartilha.llm.pii.learning import MIN_VOTE_WEIGHT, LabelModel
from cartilha.llm.pii.spans import PersonalDataFinder
from tests.builders import get_final_plan
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    create_corpus_df,
    prose,
    read_document_texts,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

REDACTIONS = {
    "😀\ufeff write to jo.9@mail.example.com\ufeff now": "😀\ufeff write to <EMAIL>\ufeff now",
    "from 10.0.0.255, not 10.0.0.256": "from <IP>, not 10.0.0.256",
    "+4111 1111 1117": "<PHONE>",
    "1.2.3.44 4111111111111111": "<IP> <CARD_NUMBER>",
    "ring +1 (555) 555-0100 or (11) 95555-0100.": "ring <PHONE> or <PHONE_NUMBER>.",
    "met Maria da Silva and Dr. Zorb Miller": "met <PERSON> and Dr. <PERSON>",
    "ssn: 123-45-6789, born on 3/4/1985": "ssn: <NATIONAL_ID>, born on <BIRTH_DATE>",
    "who lives at 12 Elm Street now": "who lives at <ADDRESS> now",
    "try jo [at] example [dot] com": "try <SPELLED_EMAIL>",
    "password=hunter2abc ok": "password=<PASSWORD> ok",
}
NON_PII_TEXTS = [
    "order 4111111111111112 of 2020-01-05",
    "the Apache License and Maria Hospital, Anna Anna",
    "password: required, checksum=ab12cd34",
    prose(1, 300),
    "",
    None,
]


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text):
    # The email and IP patterns take quadratic time on long character runs and can't match without their separator.
    kinds = [
        kind
        for kind in REFERENCE_PATTERNS
        if {"email": "@", "ip": "."}.get(kind, "") in text
    ]
    candidates = [
        (kind, *match.span())
        for kind in kinds
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    return sorted(
        (span for span in candidates if is_valid(span[0], text[span[1] : span[2]])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def finder(spark):
    return PersonalDataFinder.fit(
        create_corpus_df(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS]))
    )


def test_rule_based_spans_match_reference_patterns(spark, data_dir):
    expected = []
    for doc_id, text in read_document_texts(data_dir):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )

    def filter_rule_spans(spans):
        return ",".join(
            span
            for span in spans.split(",")
            if span.partition(":")[0] in REFERENCE_PATTERNS
        )

    assert_rows_equal(
        [
            (*row[:-1], filter_rule_spans(row.spans))
            for row in queries.personal_data(spark, data_dir).collect()
        ],
        expected,
    )


def test_span_offsets_are_exact_for_adjacent_overlapping_and_numerous_matches(
    spark, finder
):
    rng = random.Random(0)
    fragments = [
        *"@@..++- ()_a0\n😀",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "007",
        "4111 1111 1117",
        "+1 555 0100",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1_500)]
    texts += ["é a@b.co 1.2.3.4" * 10_000, "1 " * 50_000, "a@b" + ".c" * 50_000]
    results = (
        finder.find(create_corpus_df(spark, enumerate(texts)))
        .select("text", "spans")
        .collect()
    )
    assert all(
        [span[:3] for span in spans if span.by_rule] == find_reference_spans(text)
        for text, spans in results
    )


def test_redaction_covers_learned_kinds_and_leaves_non_pii_unchanged(spark, finder):
    redacted_df = finder.redact(
        create_corpus_df(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS])).repartition(1)
    )
    assert_rows_equal(
        redacted_df,
        [
            (*row, *CLASHING_COLUMNS)
            for row in enumerate([*REDACTIONS.values(), *NON_PII_TEXTS])
        ],
    )
    assert not re.search("Python|Arrow|Join", get_final_plan(redacted_df))


def test_label_model_recovers_rates_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    polarities = np.array([1, 1, 1, -1])
    hit_rates = np.array([0.9, 0.5, 0.6, 0.4])
    error_rates = np.array([0.02, 0.1, 0.55, 0.05])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = polarities * (
        rng.random((50_000, 4))
        < np.where(true_labels == polarities, hit_rates, error_rates)
    )
    model = LabelModel.fit(polarities, *np.unique(votes, axis=0, return_counts=True))
    assert [model.share, *model.hit_rates, *model.error_rates] == pytest.approx(
        [0.3, *hit_rates, *error_rates], abs=0.03
    )


def test_fit_learns_labeler_weights_and_context_words_from_corpus(spark, finder):
    names = [
        f"{given} {family}"
        for given in ("Maria", "John", "Paulo", "Emma")
        for family in ("Silva", "Smith", "Costa")
    ]
    texts = [f"patient {names[i % 12]} {prose(i, 2)}" for i in range(150)]
    texts += [f"{prose(i, 2)} {names[i % 12]} recovered" for i in range(150)]
    texts += [
        f"{prose(i, 2)} Zorb {('Museum', 'Blick')[i % 2]} {prose(-i, 2)}"
        for i in range(300)
    ]
    texts += [f"{prose(i, 2)} build={i:06}a" for i in range(300)]
    retrained_finder = PersonalDataFinder.fit(create_corpus_df(spark, enumerate(texts)))
    weights = {
        classifier.proposer.kind: classifier.vote_weights
        for classifier in retrained_finder.classifiers
    }
    assert weights["password"]["regex:letters_and_digits"] == MIN_VOTE_WEIGHT
    assert weights["person"]["gazetteer:given_name"] > 3

    ambiguous_df = create_corpus_df(spark, [(1, "patient Maria Zorb recovered")])
    assert finder.redact(ambiguous_df).first().text == "patient Maria Zorb recovered"
    assert (
        retrained_finder.redact(ambiguous_df).first().text
        == "patient <PERSON> recovered"
    )
