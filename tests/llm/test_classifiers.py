"""Test the quality and toxicity classifiers, evaluating them on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartilha.llm import queries
from cartilha.llm.classifiers.factorization import (
    FactorizationMachine,
    FeatureSets,
    TrainingConfig,
)
from cartilha.llm.classifiers.quality import QualityModel
from cartilha.llm.classifiers.toxicity import ToxicityModel
from cartilha.llm.classifiers.training import (
    LabelledSample,
    SampleLimits,
    draw_labelled_sample,
    sample_per_group_by_hash,
)
from cartilha.operators.ranking import top_n_per_group
from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    create_corpus_df,
    prose,
    read_document_texts,
    write_tables,
)

# Each case is (query, label column, number of folds, held-out fold, threshold).
QUALITY_CASE = (queries.quality_scores, "quality", 4, 2, 0.7)
TOXICITY_CASE = (queries.toxicity_scores, "toxic", 5, 0, 0.5)
parametrize_queries = pytest.mark.parametrize(
    "query, label, folds, fold, threshold",
    [QUALITY_CASE, TOXICITY_CASE],
    ids=["quality", "toxicity"],
)


def in_fold(doc_id, folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def create_label_df(spark, rows):
    return create_df(spark, "doc_id bigint, label int", rows)


@parametrize_queries
def test_held_out_predictions_are_accurate_and_calibrated(
    spark, sample_archives, query, label, folds, fold, threshold
):
    labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(sample_archives / "sf0.1/labels.parquet").to_pylist()
    }
    rows = [
        row
        for row in query(spark, str(sample_archives / "sf0.1")).collect()
        if row.held_out and row.doc_id in labels
    ]
    y_true, scores, y_pred = np.array(
        [(labels[row.doc_id], row.score, row.predicted) for row in rows]
    ).T
    assert (y_pred == y_true).mean() > 0.97
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.1
    assert (
        abs(scores.mean() - y_true.mean()) < 0.02
        and np.square(scores - y_true).mean() < 0.025
    )


@parametrize_queries
@pytest.mark.parametrize("data_dir", ["awkward_dir", "empty_dir"], indirect=True)
def test_every_row_gets_a_score(spark, data_dir, query, label, folds, fold, threshold):
    rows = query(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [
            (doc_id, in_fold(doc_id, folds, fold))
            for doc_id, _ in read_document_texts(data_dir)
        ],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )


@parametrize_queries
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path_factory, query, label, folds, fold, threshold
):
    documents = [
        (doc_id, prose(doc_id, 40) + " ### odd" * 9 * (doc_id % 2))
        for doc_id in range(60)
    ]

    def compute_scores(flip_held_out):
        labels = [
            (doc_id, *[(doc_id + flip_held_out * in_fold(doc_id, folds, fold)) % 2] * 2)
            for doc_id in range(60)
        ]
        return query(
            spark, write_tables(tmp_path_factory.mktemp("labels"), documents, labels)
        )

    assert_rows_equal(
        compute_scores(flip_held_out=True), compute_scores(flip_held_out=False)
    )


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_scores_are_half_without_labels_and_high_with_only_positive_labels(
    spark, model
):
    documents_df = create_corpus_df(
        spark, [(1, "some words"), (2, "other words"), (3, None)]
    )
    assert_rows_equal(
        model.fit(documents_df, create_label_df(spark, []))
        .score(documents_df)
        .select("score"),
        [(0.5,)] * 3,
    )
    scored_df = model.fit(documents_df, create_label_df(spark, [(1, 1), (2, 1)])).score(
        documents_df
    )
    assert all(row.score > 0.7 for row in scored_df.collect())


def test_sample_respects_limits_and_weights_restore_class_proportions(spark):
    documents_df = create_corpus_df(
        spark,
        [(doc_id, f"{doc_id:0{100 if doc_id < 20 else 10}}") for doc_id in range(200)],
    )
    labels_df = create_label_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(200)]
    )
    sample = draw_labelled_sample(
        documents_df, labels_df, SampleLimits(rows_per_class=30, bytes_per_class=500)
    )
    assert np.bincount(sample.labels).tolist() == [30, 5]
    assert sample.weights @ sample.labels / sample.weights.sum() == pytest.approx(0.1)


def test_hash_prefilter_does_not_change_sample(spark):
    df = spark.range(50_000).selectExpr("id", "id < 10 AS rare")
    hash_col = F.xxhash64("id")
    sampled_df = sample_per_group_by_hash(
        df, "rare", {True: 10, False: 49_990}, hash_col, limit=50
    )
    assert_rows_equal(sampled_df, top_n_per_group(df, ["rare"], [hash_col], 50))


def test_drops_low_quality_text_with_high_quality_prefix(spark):
    def make_low_quality_text(seed, words):
        return prose(seed, words).upper().replace(" ", "!! ")

    train_df = create_corpus_df(
        spark,
        [
            (doc_id, (prose if doc_id % 2 else make_low_quality_text)(doc_id, 150))
            for doc_id in range(120)
        ],
    )
    model = QualityModel.fit(
        train_df,
        create_label_df(spark, [(doc_id, doc_id % 2) for doc_id in range(120)]),
    )
    rows = [
        (1, prose(500, 20_000)),
        (2, f"{prose(501, 1_000)} {make_low_quality_text(502, 19_000)}"),
    ]
    assert_rows_equal(
        model.keep_good(create_corpus_df(spark, rows), 0.7),
        [(*rows[0], *CLASHING_COLUMNS)],
    )


def test_detects_toxic_word_at_end_of_long_text():
    texts = [f"{prose(seed, 50)} {'Numbskull!' * (seed % 2)}" for seed in range(200)]
    model = ToxicityModel.from_sample(
        LabelledSample(pa.array(texts), np.arange(200) % 2, np.ones(200))
    )
    clean_score, toxic_score = model.probabilities(
        pa.array([prose(900, 30_000), f"{prose(900, 30_000)} numbskulls"])
    ).to_pylist()
    assert clean_score < 0.1 and toxic_score > 0.9


def test_latent_factors_learn_interactions_that_linear_weights_cannot():
    # Synthetic toxic text: each word is equally common in both classes, so only the word pair predicts the label.
    toxic_pairs = [("vermin", "islanders"), ("burn", "neighbours")]
    rng, texts, labels = random.Random(0), [], []
    for seed in range(1_000):
        pair = rng.choice(["vermin", "burn"]), rng.choice(["islanders", "neighbours"])
        texts.append(f"{pair[0]} {prose(seed, 15)} {pair[1]}")
        labels.append(int(pair in toxic_pairs))
    sample = LabelledSample(pa.array(texts[:800]), np.array(labels[:800]), np.ones(800))

    def compute_accuracy(config):
        scores = (
            ToxicityModel.from_sample(sample, config)
            .probabilities(pa.array(texts[800:]))
            .to_numpy()
        )
        return ((scores >= 0.5) == labels[800:]).mean()

    assert (
        compute_accuracy(TrainingConfig(rank=0)) < 0.65
        and compute_accuracy(TrainingConfig()) > 0.95
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    factors = np.array([[1.0, 2.0], [3.0, -1.0], [0.5, 0.5]])
    model = FactorizationMachine(0.25, np.array([1.0, 10.0, 100.0]), factors)
    feature_sets = FeatureSets(np.array([0, 1, 2, 1]), np.array([0, 3, 3, 4]))
    assert model.log_odds(feature_sets).tolist() == [
        0.25 + 111 + 1 + 1.5 + 1,
        0.25,
        10.25,
    ]
