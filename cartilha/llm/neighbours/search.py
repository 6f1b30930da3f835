"""Euclidean k-nearest-neighbour search: prune with quantized estimates and error bounds, then rerank exactly.

The index and the queries are partitioned into blocks of bounded size, and each task handles one pair of blocks. A
task returns only each query's top k, so the vector pairs are never materialized as rows.

The index is searched in passes over an increasing number of blocks. Each pass returns only results within a query's
``reach``, its k-th smallest distance so far, so the rows per query grow logarithmically with the block count.

Vector tables have ``vec_id`` and ``embedding`` columns. A row is skipped if its id is null, or its vector is null,
zero, or has a null or non-finite component. Only vectors of equal dimensionality are compared. Rows that share an id
are treated as one item, which takes their minimum distance and is never its own neighbour. Other columns are
ignored, and an empty index or query table produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.batches import prepare_workers
from cartilha.llm.columns import passes_hash_prefilter
from cartilha.llm.neighbours.codes import Codes, Quantizer
from cartilha.operators.joins import lookup_join
from cartilha.operators.ranking import POSITION, top_n_per_group
from cartilha.runtime.scratch import materialize

CENTRE_SAMPLE_ROWS = 2_048

# Approximate number of vector components per block. Each side is shuffled once per block of the other side.
BLOCK_VALUES = 1 << 22

# The first pass covers this many blocks, and each later pass grows the searched part of the index by this factor.
PASS_GROWTH = 16

# A vector is pruned only if its estimate exceeds the k-th nearest distance by this many standard errors.
CONFIDENCE = 3.0

_QUERY_BATCH_SIZE = 256
_CODE_BATCH_SIZE = 4_096

# Widens a distance threshold just enough that floating-point rounding does not drop exact ties.
_MARGIN = 1 + 1e-9

_COGROUP_KEYS = ("dimensions", "index_block", "query_block")

# Row indices within a block, nearest first, and their distances.
_Neighbours = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _QuantizerParams:
    """Parameters for building identical quantizers in every task.

    A dimensionality missing from the sample uses the origin as its centroid.
    """

    centres: dict[int, np.ndarray]
    seed: int

    def quantizer(self, dimensions: int) -> Quantizer:
        return Quantizer(self.centres.get(dimensions, np.zeros(dimensions)), self.seed)


@dataclass(frozen=True)
class BitIndex:
    """A quantized index. ``rows`` holds every valid vector with its packed ``code``, ``radius`` and ``alignment``."""

    rows: DataFrame
    _space: _QuantizerParams

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_rows: int = CENTRE_SAMPLE_ROWS, seed: int = 0
    ) -> "BitIndex":
        """Index all valid vectors. Only the centroid is fitted, as the mean of at most ``sample_rows`` vectors."""
        prepare_workers(vectors.sparkSession)
        valid_vectors = _filter_valid_vectors(vectors)
        sample_hash = F.xxhash64("vec_id", "embedding")
        # Without the prefilter, every task would send ``sample_rows`` rows to the task that applies the global limit.
        prefiltered = valid_vectors.filter(
            passes_hash_prefilter(sample_hash, sample_rows, vectors.count())
        )
        sample = prefiltered.orderBy(sample_hash).limit(sample_rows).toArrow()
        params = _QuantizerParams(
            {
                dimensions: _to_matrix(rows).mean(axis=0)
                for dimensions, rows in _group_by_dimensions(sample)
            },
            seed,
        )
        schema = f"{valid_vectors.schema.toDDL()}, code binary, radius double, alignment double"
        return cls(
            materialize(
                valid_vectors.mapInArrow(
                    lambda batches: _encode(batches, params), schema
                )
            ),
            params,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = CONFIDENCE,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the exact distance, and ties are broken by the smaller id. A query with fewer than ``k``
        candidates returns all of them.
        """
        valid_queries = materialize(_filter_valid_vectors(queries))
        num_index_blocks = max(
            _compute_block_count(self.rows, block_values),
            queries.sparkSession.sparkContext.defaultParallelism,
        )
        num_query_blocks = _compute_block_count(valid_queries, block_values)
        blocked_index = self.rows.select(
            "*", _assign_block(num_index_blocks, "index_block")
        )
        params = self._space
        blocked_queries = valid_queries.select(
            "*", _assign_block(num_query_blocks, "query_block")
        )

        def search_blocks(blocks: range, bounded_queries: DataFrame) -> DataFrame:
            index_rows = blocked_index.filter(
                F.col("index_block").between(blocks[0], blocks[-1])
            )
            sides = _replicate_to_blocks(
                index_rows, range(num_query_blocks), "query_block"
            ), _replicate_to_blocks(bounded_queries, blocks, "index_block")
            # Repartition explicitly: Spark would size tasks by their rows, but the cost depends on the pair count.
            num_partitions = len(blocks) * num_query_blocks
            grouped_index, grouped_queries = (
                side.repartition(num_partitions, *_COGROUP_KEYS).groupBy(*_COGROUP_KEYS)
                for side in sides
            )
            return grouped_index.cogroup(grouped_queries).applyInArrow(
                lambda block, block_queries: _search_block(
                    block, block_queries, params, k, confidence
                ),
                "query_id long, vec_id long, score double",
            )

        first_pass, *later_passes = _iter_pass_ranges(num_index_blocks)
        top_k = _rank_top_k(
            search_blocks(
                first_pass,
                blocked_queries.withColumn("reach", F.lit(None).cast("double")),
            ),
            k,
        )
        for blocks in later_passes:
            top_k = materialize(top_k)
            max_distances = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS reach"
            )
            top_k = _rank_top_k(
                top_k.drop("rank").union(
                    search_blocks(
                        blocks, lookup_join(blocked_queries, max_distances, ["vec_id"])
                    )
                ),
                k,
            )
        return top_k


def _iter_pass_ranges(num_blocks: int) -> Iterator[range]:
    start, end = 0, PASS_GROWTH
    while start < num_blocks:
        yield range(start, min(end, num_blocks))
        start, end = end, end * PASS_GROWTH


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    min_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_n_per_group(min_scores, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", F.col(POSITION).alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return vectors.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    ).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _compute_block_count(rows: DataFrame, block_values: int) -> int:
    return (rows.select(F.sum("dimensions")).first()[0] or 0) // block_values + 1


def _assign_block(num_blocks: int, column_name: str) -> Column:
    """Assign a block by hashing each row's file position, which spreads duplicates and is stable across retries."""
    return (
        F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), num_blocks)
        .cast("int")
        .alias(column_name)
    )


def _replicate_to_blocks(rows: DataFrame, blocks: range, column_name: str) -> DataFrame:
    return rows.withColumn(
        column_name, F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))
    )


def _group_by_dimensions(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for dimensions in pc.unique(rows["dimensions"]).to_pylist():
        yield dimensions, rows.filter(pc.equal(rows["dimensions"], dimensions))


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )


def _encode(
    batches: Iterator[pa.RecordBatch], params: _QuantizerParams
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimensions, rows in _group_by_dimensions(pa.table(batch)):
            codes = params.quantizer(dimensions).encode(_to_matrix(rows))
            packed = [bits.tobytes() for bits in codes.bits]
            code_columns = {
                "code": packed,
                "radius": codes.radii,
                "alignment": codes.alignments,
            }
            yield from pa.table(
                dict(zip(rows.column_names, rows.columns)) | code_columns
            ).to_batches()


def _search_block(
    rows: pa.Table,
    queries: pa.Table,
    params: _QuantizerParams,
    k: int,
    confidence: float,
) -> pa.Table:
    results = []
    if len(rows) and len(queries):
        block = _IndexBlock(rows, params, k, confidence)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            results += block.search(
                queries.slice(start, _QUERY_BATCH_SIZE)
            ).to_batches()
    return pa.Table.from_batches(
        results, pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})
    )


class _IndexBlock:
    """The vectors and codes searched by a single task."""

    def __init__(
        self, rows: pa.Table, params: _QuantizerParams, k: int, confidence: float
    ):
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows)
        self._k = k
        self._confidence = confidence
        bits = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(
            len(rows), -1
        )
        self._codes = Codes(
            bits, rows["radius"].to_numpy(), rows["alignment"].to_numpy()
        )
        self._quantizer = params.quantizer(self._vectors.shape[1])

    def search(self, queries: pa.Table) -> pa.Table:
        """Scan the codes in batches, maintaining a running top k for each query."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries)
        max_distances = queries["reach"].fill_null(np.inf).to_numpy() * _MARGIN
        top_k = [(np.empty(0, int), np.empty(0))] * len(queries)
        for start in range(0, len(self._ids), _CODE_BATCH_SIZE):
            code_slice = slice(start, start + _CODE_BATCH_SIZE)
            estimates, errors = self._quantizer.estimate(
                self._codes[code_slice], query_vectors
            )
            lower_bounds = estimates - self._confidence * errors
            is_candidate = (lower_bounds <= np.square(max_distances)[:, None]) & (
                self._ids[code_slice] != query_ids[:, None]
            )
            for query in np.flatnonzero(is_candidate.any(axis=1)):
                candidates = np.flatnonzero(is_candidate[query])
                rows, scores = self._rerank(
                    query_vectors[query],
                    top_k[query][0],
                    start + candidates,
                    lower_bounds[query, candidates],
                )
                if len(rows) == self._k:
                    max_distances[query] = min(
                        max_distances[query], scores[-1] * _MARGIN
                    )
                top_k[query] = (
                    rows[scores <= max_distances[query]],
                    scores[scores <= max_distances[query]],
                )
        rows, distances = zip(*top_k)
        return pa.table(
            {
                "query_id": np.repeat(
                    query_ids, [len(neighbours) for neighbours in rows]
                ),
                "vec_id": self._ids[np.concatenate(rows)],
                "score": np.concatenate(distances),
            }
        )

    def _rerank(
        self,
        query_vector: np.ndarray,
        top_k: np.ndarray,
        rows: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> _Neighbours:
        """Rerank by exact distance: first the k rows with the lowest bounds, then all within the k-th distance."""
        shortlist = (
            rows
            if len(rows) <= self._k
            else rows[np.argpartition(lower_bounds, self._k)[: self._k]]
        )
        top_k, distances = self._nearest(
            query_vector, np.concatenate([top_k, shortlist])
        )
        threshold = distances[-1] ** 2 * _MARGIN if len(top_k) == self._k else np.inf
        return self._nearest(
            query_vector, np.concatenate([top_k, rows[lower_bounds <= threshold]])
        )

    def _nearest(self, query_vector: np.ndarray, rows: np.ndarray) -> _Neighbours:
        distances = np.sqrt(np.square(self._vectors[rows] - query_vector).sum(axis=1))
        order = np.lexsort((self._ids[rows], distances))
        nearest_per_id = order[
            np.sort(np.unique(self._ids[rows[order]], return_index=True)[1])[: self._k]
        ]
        return rows[nearest_per_id], distances[nearest_per_id]
