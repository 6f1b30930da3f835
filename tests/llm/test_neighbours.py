"""Tests for nearest neighbour search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartilha.llm import queries
from cartilha.llm.neighbours import search
from cartilha.llm.neighbours.codes import Quantizer
from cartilha.llm.neighbours.search import CONFIDENCE, BitIndex
from tests.comparison import assert_rows_equal


def create_vector_df(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "code": pa.string()}
    )
    records = [
        {"vec_id": vec_id, "embedding": vector, "code": "mine"}
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@pytest.fixture(params=[1_000, 3], ids=["one_pass", "several_passes"])
def any_passes(request, monkeypatch):
    monkeypatch.setattr(search, "PASS_GROWTH", request.param)


def compute_recall(results, ids, vectors, query_ids):
    """Check the reported distances and ranks, then return recall@10."""
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[ids.index(query_id)], axis=1))
        )
        del distances[query_id]
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(distances[row.vec_id] for row in rows), rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(sorted(distances, key=distances.get)[:10])
        )
    return hits / (10 * len(query_ids))


def test_recall_on_sample_queries(spark, sample_archives):
    table = pq.read_table(sample_archives / "sf0.1/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    results = queries.nearest_neighbours(
        spark, str(sample_archives / "sf0.1")
    ).collect()
    assert (
        compute_recall(
            results, ids, vectors, [vec_id for vec_id in ids if vec_id % 100 == 0]
        )
        >= 0.99
    )


def test_recall_on_clusters_far_from_origin_across_many_blocks(spark, any_passes):
    rng = np.random.default_rng(0)
    vectors = (
        50
        + 3 * rng.normal(size=(6, 24))[np.arange(900) % 6]
        + rng.normal(size=(900, 24))
    )
    df = create_vector_df(spark, enumerate(vectors.tolist()))
    results = (
        BitIndex.build(df, sample_rows=100)
        .search(df.filter("vec_id < 300"), 10, block_values=4_000)
        .collect()
    )
    assert compute_recall(results, list(range(900)), vectors, range(300)) >= 0.99


def test_distance_estimates_are_unbiased_within_bounds_and_prune_most_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 64))
    query_vectors = rng.normal(size=(20, 64))
    quantizer = Quantizer(vectors.mean(axis=0), seed=0)
    codes = quantizer.encode(vectors)
    estimates, errors = quantizer.estimate(codes, query_vectors)
    exact = np.square(query_vectors[:, None] - vectors).sum(axis=2)
    assert codes.bits.shape == (3_000, 32)
    assert abs(((estimates - exact) / errors).mean()) < 0.02
    assert (np.abs(estimates - exact) <= CONFIDENCE * errors).mean() > 0.995
    assert (estimates - CONFIDENCE * errors <= np.sort(exact)[:, [9]]).mean() < 0.1


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(
    spark, any_passes
):
    valid_rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (3, [1, 2]),
        (2, [2, 1]),
        (2, [9, 9]),
        (1, [4, 5]),
        (20, [1, 1, 1]),
        (21, [1, 1, 3]),
    ]
    invalid_rows = [
        (4, None),
        (5, [0, 0]),
        (6, [1, None]),
        (7, [1, math.nan]),
        (8, [math.inf, 1]),
        (9, []),
        (None, [1, 1]),
    ]
    df = create_vector_df(spark, valid_rows + invalid_rows)
    result_df = BitIndex.build(df).search(df.filter("vec_id IN (0, 5, 7, 20)"), 10)
    assert_rows_equal(
        result_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 5.0), (20, 1, 21, 2.0)]
    )


def test_search_returns_smallest_ids_among_duplicates_of_query(spark, any_passes):
    other_vectors = np.random.default_rng(2).normal(size=(600, 3)).tolist()
    df = create_vector_df(
        spark,
        [
            (vec_id, [0.1, 0.2, 0.7] if vec_id % 2 else other_vectors[vec_id])
            for vec_id in range(600)
        ],
    )
    result_df = BitIndex.build(df).search(df.filter("vec_id = 3"), 3, block_values=700)
    assert_rows_equal(result_df, [(3, 1, 1, 0.0), (3, 2, 5, 0.0), (3, 3, 7, 0.0)])


def test_large_block_merges_top_k_across_chunks(spark):
    vectors = np.random.default_rng(3).normal(
        size=(5_000 * spark.sparkContext.defaultParallelism, 8)
    )
    df = create_vector_df(spark, enumerate(vectors.tolist()))
    results = BitIndex.build(df).search(df.filter("vec_id < 10"), 10).collect()
    assert (
        compute_recall(results, list(range(len(vectors))), vectors, range(10)) >= 0.99
    )


def test_block_search_respects_per_query_radius(spark):
    index = BitIndex.build(
        create_vector_df(spark, [(vec_id, [vec_id, 1]) for vec_id in range(1, 50)])
    )
    query_table = pa.table(
        {
            "vec_id": [-1, -2, -3],
            "embedding": [[0.0, 1.0]] * 3,
            "reach": [0.5, 2.0, None],
        }
    )
    results = search._search_block(
        index.rows.toArrow(), query_table, index._space, 3, CONFIDENCE
    )
    assert results["query_id"].to_pylist() == [-2, -2, -3, -3, -3]
    assert (
        results["vec_id"].to_pylist() == results["score"].to_pylist() == [1, 2, 1, 2, 3]
    )


def test_empty_index_or_empty_queries_return_no_rows(spark):
    assert (
        BitIndex.build(create_vector_df(spark, [(0, [1.0])]))
        .search(create_vector_df(spark, []), 10)
        .collect()
        == []
    )
    assert (
        BitIndex.build(create_vector_df(spark, []))
        .search(create_vector_df(spark, [(0, [1.0])]), 10)
        .collect()
        == []
    )
