"""Byte-pair encoding (BPE) merges, ordered by a segment tree over the ranks of adjacent pairs.

A word of n symbols has a tree of n leaves. Leaf i stores the rank and position of the pair starting at symbol i,
and each internal node stores the minimum of its children, so the root identifies the leftmost lowest-rank pair.
A merge updates three leaves and their paths to the root, giving O(n log n) time for a word of any length.

Trees for words of similar length are stored as rows of one array and updated with vectorized operations, unless
there are so few that sequential processing is faster.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from cartilha.llm.batches import lengths_to_offsets

NO_SYMBOL = -1

# One vectorized step costs about as much as this many single-tree steps.
MIN_VECTORIZED_TREES = 16


class MergeTable:
    """Lookup table of BPE merge rules. A merge's rank is its list index; ``no_rank`` exceeds every valid rank."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left_ids, right_ids, self.results = np.array(ids, np.int64).reshape(-1, 3).T
        self.no_rank = len(merges)
        pairs = np.append(_encode_pair(left_ids, right_ids), np.iinfo(np.int64).min)
        self._ranks = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._ranks]
        self._rank_of_pair = {pair: rank for rank, pair in enumerate(pairs.tolist())}

    def rank(self, left_id: int, right_id: int) -> int:
        """Return the rank of a symbol pair. Duplicate pairs use the rank of their last occurrence."""
        return self._rank_of_pair.get(_encode_pair(left_id, right_id), self.no_rank)

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorized version of ``rank``."""
        pairs = _encode_pair(left_ids, right_ids)
        indices = np.searchsorted(self._pairs, pairs, side="right") - 1
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self.no_rank
        )


class SegmentTrees:
    """A min segment tree per row of ``leaves``, whose width must be a power of two. Node k has children 2k, 2k + 1."""

    def __init__(self, leaves: np.ndarray):
        self._width = leaves.shape[1]
        self._heights = np.arange(self._width.bit_length())[:, None]
        levels = [leaves]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, 0::2], levels[-1][:, 1::2]))
        self._nodes = np.hstack([levels[-1], *reversed(levels)]).ravel()

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each selected tree."""
        return self._nodes[2 * self._width * tree_indices + 1]

    def update(
        self, tree_indices: np.ndarray, leaf_indices: np.ndarray, values: np.ndarray
    ) -> None:
        """Set one leaf per tree. Each ancestor becomes the minimum of that leaf and the siblings along the path."""
        paths = 2 * self._width * tree_indices + (
            (self._width + leaf_indices) >> self._heights
        )
        self._nodes[paths] = np.minimum.accumulate(
            np.concatenate([values[None], self._nodes[paths[:-1] ^ 1]])
        )

    def nodes(self, tree_index: int) -> memoryview:
        """Return a view of one tree's nodes for fast scalar access."""
        return memoryview(self._nodes.reshape(-1, 2 * self._width)[tree_index])


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges to each word ``symbols[offsets[i]:offsets[i + 1]]``. Return the new symbols and offsets."""
    merged = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    # Pad to a power of two strictly greater than the length, so every word ends with a padding slot.
    widths = 1 << np.frexp(lengths)[1]
    for width in np.unique(widths[lengths > 1]).tolist():
        word_indices = np.flatnonzero(widths == width)
        is_symbol = np.arange(width) < lengths[word_indices, None]
        positions = (offsets[word_indices, None] + np.arange(width))[is_symbol]
        padded = np.full(is_symbol.shape, NO_SYMBOL)
        padded[is_symbol] = merged[positions]
        _merge_rows(padded, table)
        merged[positions] = padded[is_symbol]
    keep_mask = merged != NO_SYMBOL
    return merged[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _merge_rows(symbols: np.ndarray, table: MergeTable) -> None:
    """Apply merges in place. Each row is a circular linked list whose trailing padding prevents wraparound merges."""
    num_rows, width = symbols.shape
    positions = np.arange(width)
    next_pos, prev_pos = (
        np.tile(np.roll(positions, shift), (num_rows, 1)) for shift in (-1, 1)
    )
    trees = SegmentTrees(
        table.ranks(symbols, np.roll(symbols, -1, axis=1)) * width + positions
    )
    rows = np.arange(num_rows)
    while len(rows) >= MIN_VECTORIZED_TREES:
        rank, left = np.divmod(trees.roots(rows), width)
        can_merge = rank < table.no_rank
        rows = rows[can_merge]
        rank = rank[can_merge]
        left = left[can_merge]
        right = next_pos[rows, left]
        before = prev_pos[rows, left]
        after = next_pos[rows, right]
        merged_ids = table.results[rank]
        symbols[rows, left], symbols[rows, right] = merged_ids, NO_SYMBOL
        next_pos[rows, left], prev_pos[rows, after] = after, left
        trees.update(rows, right, table.no_rank * width + right)
        trees.update(
            rows, left, table.ranks(merged_ids, symbols[rows, after]) * width + left
        )
        trees.update(
            rows,
            before,
            table.ranks(symbols[rows, before], merged_ids) * width + before,
        )
    for row in rows:
        _merge_single_row(
            *(memoryview(array[row]) for array in (symbols, next_pos, prev_pos)),
            trees.nodes(row),
            table
        )


def _merge_single_row(
    symbols: memoryview,
    next_pos: memoryview,
    prev_pos: memoryview,
    nodes: memoryview,
    table: MergeTable,
) -> None:
    """Scalar version of ``_merge_rows`` for a single row."""
    width = len(symbols)

    def update_leaf(leaf: int, rank: int) -> None:
        node, value = width + leaf, rank * width + leaf
        while node and nodes[node] != value:
            nodes[node] = value
            node, value = node >> 1, min(value, nodes[node ^ 1])

    while nodes[1] < table.no_rank * width:
        rank, left = divmod(nodes[1], width)
        right, before = next_pos[left], prev_pos[left]
        after = next_pos[right]
        symbols[left], symbols[right] = table.results[rank], NO_SYMBOL
        next_pos[left], prev_pos[after] = after, left
        update_leaf(right, table.no_rank)
        update_leaf(left, table.rank(symbols[left], symbols[after]))
        update_leaf(before, table.rank(symbols[before], symbols[left]))


def _encode_pair(
    left_ids: np.ndarray | int, right_ids: np.ndarray | int
) -> np.ndarray | int:
    """Pack two symbol IDs into one integer key, which is negative if either is ``NO_SYMBOL``."""
    return left_ids << 32 | right_ids
