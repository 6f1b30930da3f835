"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import queries, sql
from cartilha.llm.components import connected_components
from cartilha.llm.corpus import select_id_and_text
from cartilha.llm.jaccard import sieve
from cartilha.llm.jaccard.count_tree import CountTree, build_count_vectors
from cartilha.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from cartilha.llm.jaccard.shingles import SimilarityConfig
from cartilha.llm.jaccard.sieve import prefilter_candidates
from tests.builders import create_df
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import CLASHING_COLUMNS, connect, create_corpus_df, prose


def generate_near_duplicates(count, num_words=60):
    """Generate texts that each differ slightly from an earlier one, so many pairs are near the similarity threshold."""
    rng = random.Random(0)
    texts = [prose(seed, num_words).split() for seed in range(4)]
    while len(texts) < count:
        text = list(rng.choice(texts))
        pos = rng.randrange(len(text))
        text[pos : pos + rng.randint(0, 3)] = [f"new{rng.randrange(3)}"] * rng.randint(
            0, 2
        )
        texts.append(text)
    return [" ".join(text) for text in texts]


def build_shingles(text, size):
    words = text.split()
    return frozenset(zip(*(words[start:] for start in range(size))))


def brute_force_similar_pairs(sets, threshold_percent):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [pair for pair in pairs if 100 * pair[2] >= threshold_percent * pair[3]]


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b, *_ in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def test_near_duplicate_groups_match_brute_force_sql(spark, data_dir):
    groups = queries.near_duplicate_groups(spark, data_dir).toArrow()
    assert_matches_sql(groups, connect(data_dir), sql.NEAR_DUPLICATE_GROUPS)


@pytest.mark.parametrize(
    ("any_size", "similarity"),
    [("large", SimilarityConfig()), ("small", SimilarityConfig(2, 90))],
    indirect=["any_size"],
)
def test_join_finds_all_pairs_with_small_chunks(spark, any_size, similarity):
    texts = generate_near_duplicates(200)
    sets = [build_shingles(text, similarity.words) for text in texts]
    pairs = brute_force_similar_pairs(sets, similarity.percent)
    labels = reference_connected_components(range(len(sets)), pairs)
    assert 4 < len(set(labels.values())) < 100

    join = JaccardJoin.of(
        create_corpus_df(spark, enumerate(texts)).repartition(5),
        similarity,
        chunk_sets=8,
    )
    assert_rows_equal(
        join.groups(),
        [(doc_id, len(sets[doc_id]), label) for doc_id, label in labels.items()],
    )
    assert_rows_equal(
        join.pairs(),
        [
            pair
            for pair in pairs
            if all(sets.index(sets[doc_id]) == doc_id for doc_id in pair[:2])
        ],
    )
    assert_rows_equal(
        join.copies,
        [
            (i, sets.index(shingles))
            for i, shingles in enumerate(sets)
            if sets.index(shingles) != i
        ],
    )


def test_deduplication_threshold_is_inclusive_and_keeps_one_document_per_group(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        (3, " ".join(words)),
        (5, " ".join(words[:84]).upper()),
        (7, " ".join(words[21:])),
        (8, ""),
        (9, ""),
        (None, "x"),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_corpus_df(spark, rows)),
        [(*row, *CLASHING_COLUMNS) for row in rows if row[0] != 5],
    )


def test_large_near_duplicate_group_has_bounded_replication_and_cell_size(
    spark, monkeypatch
):
    cell_sizes = []
    original_links = JaccardJoin._links

    def record_cell_sizes(join, cells, spanning):
        cell_sizes.extend(
            row["count"]
            for row in cells.groupBy("neighbourhood", "chunk", "other_chunk")
            .count()
            .collect()
        )
        return original_links(join, cells, spanning)

    monkeypatch.setattr(JaccardJoin, "_links", record_cell_sizes)
    rows = [(doc_id, f"{prose(0, 60)} copy{doc_id}") for doc_id in range(3_000)]
    assert_rows_equal(
        JaccardJoin.of(create_corpus_df(spark, rows)).groups(),
        [(doc_id, 57, 0) for doc_id in range(3_000)],
    )
    assert sum(cell_sizes) < 3_500 and max(cell_sizes) < 350


def test_prefilter_excludes_documents_sharing_only_a_common_passage(spark):
    rows = [
        (doc_id, f"{prose(0, 60)} {prose(doc_id, 200)}") for doc_id in range(1, 30)
    ] + [(30, prose(1, 200))]
    prefiltered_df = prefilter_candidates(
        select_id_and_text(create_corpus_df(spark, rows).repartition(3)),
        SimilarityConfig(),
    )
    assert_rows_equal(prefiltered_df.dropna().select("doc_id"), [(1,), (30,)])


@pytest.mark.parametrize("run_bytes", [1, 2_000, sieve.PACKET_BYTES_AT_ONCE])
def test_shared_keys_are_independent_of_batch_size(monkeypatch, run_bytes):
    rng = np.random.default_rng(0)
    sets = [np.unique([-1, *rng.integers(-2_000, -1, 20)]) for _ in range(90)]
    id_batches = np.split(np.arange(90), [1, 2, 5, 6, 30, 31, 60, 89])
    bucket_batches = (
        sieve._build_bucket_rows(pa.array(ids), [sets[i] for i in ids], buckets=1)
        for ids in id_batches
    )
    monkeypatch.setattr(sieve, "PACKET_BYTES_AT_ONCE", run_bytes)

    unshared_counts = Counter()
    for row in pa.Table.from_batches(
        sieve._find_shared_keys(bucket_batches)
    ).to_pylist():
        unshared_counts[row["doc_id"]] += (
            -1 if row["unshared"] is None else row["unshared"]
        )
    doc_freq = Counter(np.concatenate(sets))
    assert unshared_counts == {
        i: sum(doc_freq[shingle] == 1 for shingle in shingles)
        for i, shingles in enumerate(sets)
    }


def test_count_tree_returns_points_within_bound_including_all_similar_pairs():
    texts = generate_near_duplicates(300)
    similarity = SimilarityConfig()
    points = build_count_vectors(similarity.shingle_sets(pa.array(texts)))
    tree = CountTree(points)
    candidates = [set(tree.search(point, similarity).tolist()) for point in points]
    for point, indices in zip(points, candidates):
        within_bound = similarity.links(
            np.minimum(points, point).sum(axis=1), point.sum(), points.sum(axis=1)
        )
        assert indices == set(np.flatnonzero(within_bound).tolist())
    assert all(
        b in candidates[a]
        for a, b, *_ in brute_force_similar_pairs(
            [build_shingles(text, 5) for text in texts], 80
        )
    )
    assert sum(map(len, candidates)) < 0.15 * len(texts) ** 2


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(200, leaf) for leaf in range(100, 120)]
        + [(-1, -2), (-2, -1)]
    )
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (300, 300), (None, 301)])
    )
    assert_rows_equal(components_df, labels.items())
