"""Count vectors for shingle sets, and an R-tree for finding candidates that may meet the similarity threshold.

Shingles are hashed into buckets, and a set's vector holds its shingle count per bucket. Within a bucket, two sets
share at most the smaller count, so the sum of the element-wise minima is an upper bound on their overlap. The same
sum against the upper corner of a bounding box bounds the overlap with every set in that box.
"""

from collections.abc import Sequence

import numpy as np

from cartilha.llm.jaccard.shingles import SimilarityConfig

FANOUT = 8

# The bound is tight when buckets hold few shingles, so the bucket count scales with set size up to this limit.
MAX_GROUPS = 4_096


def build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of bucket counts for each set of hashes."""
    num_buckets = min(max(map(len, sets)) // 2 + 8, MAX_GROUPS)
    return np.array(
        [np.bincount(hashes % num_buckets, minlength=num_buckets) for hashes in sets],
        np.int32,
    )


class CountTree:
    """A bulk-loaded R-tree. Nodes store only what the overlap bound needs: the upper corner and minimum set size."""

    def __init__(self, points: np.ndarray):
        self._rows = _compute_bulk_load_order(points, np.arange(len(points)))
        corners = points[self._rows]
        min_sizes = corners.sum(axis=1)
        self._levels = [(corners, min_sizes)]
        while len(corners) > FANOUT:
            starts = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, (corners, min_sizes))

    def search(self, point: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
        """Return the rows that may meet the similarity threshold with ``point``, highest overlap bound first."""
        size, nodes = point.sum(), np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            children = (FANOUT * nodes[:, None] + np.arange(FANOUT)).ravel()
            children = children[children < len(corners)]
            overlap_bounds = np.minimum(corners[children], point).sum(axis=1)
            is_candidate = similarity.links(
                overlap_bounds, size, np.maximum(min_sizes[children], overlap_bounds)
            )
            nodes = children[is_candidate]
            overlap_bounds = overlap_bounds[is_candidate]
        return self._rows[nodes[np.argsort(-overlap_bounds, kind="stable")]]


def _compute_bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order the rows by recursively bisecting along the widest dimension, always at a subtree boundary."""
    if len(rows) <= FANOUT:
        return rows
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(rows):
        subtree_size *= FANOUT
    split_index = -(-len(rows) // subtree_size) // 2 * subtree_size
    split_dim = np.ptp(points[rows], axis=0).argmax()
    sorted_rows = rows[np.argsort(points[rows, split_dim], kind="stable")]
    return np.concatenate(
        [
            _compute_bulk_load_order(points, sorted_rows[:split_index]),
            _compute_bulk_load_order(points, sorted_rows[split_index:]),
        ]
    )
