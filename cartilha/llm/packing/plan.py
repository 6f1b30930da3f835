"""Bin packing on a histogram of sizes: Martello-Toth reduction followed by best-fit decreasing.

Items of equal size are interchangeable, so the cost depends on the bin capacity rather than the number of
items. Bins with identical contents are planned as a group.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import islice
from operator import attrgetter


@dataclass(frozen=True)
class BinGroup:
    """``count`` identical bins, each with ``free`` remaining capacity and ``runs`` of (item size, item count)."""

    count: int
    free: int
    runs: tuple[tuple[int, int], ...] = ()


def plan_bins(size_counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Return a packing plan that holds exactly ``size_counts[s]`` items of each size s."""
    if any(not 0 < size <= capacity for size in size_counts):
        raise ValueError(f"every size must lie between 1 and {capacity}")
    fixed_bins, remaining = reduce_by_dominance(size_counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    size_counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins of up to three items that belong to some optimal packing, along with the remaining items.

    Of two bins that share an item, A dominates B if B's items can be partitioned into subsets that each fit within
    a distinct item of A. Swapping them then never adds a bin. Removing items only eliminates alternatives, so a
    dominant bin is fixed as many times as the remaining items allow.
    """
    remaining = _RemainingItems(size_counts)
    fixed_bins = []
    while True:
        num_fixed_before = len(fixed_bins)
        for size in remaining.sizes[::-1]:
            while remaining.counts[size]:
                with remaining.without(size):
                    dominant_items = _find_dominant_items(remaining, capacity - size)
                if dominant_items is None:
                    break
                contents = Counter([size, *dominant_items])
                num_bins = min(
                    remaining.counts[item_size] // item_count
                    for item_size, item_count in contents.items()
                )
                for item_size, item_count in contents.items():
                    remaining.add(item_size, -num_bins * item_count)
                fixed_bins.append(
                    BinGroup(
                        num_bins,
                        capacity - size - sum(dominant_items),
                        tuple(contents.items()),
                    )
                )
        if len(fixed_bins) == num_fixed_before:
            return fixed_bins, dict(+remaining.counts)


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Place each item, largest first, into the fullest bin that can hold it.

    A bin that just received an item stays the best fit for that size, so it is given as many as fit in one step.
    """
    by_free_space = attrgetter("free")
    groups = [BinGroup(sum(size_counts.values()), capacity)]
    for size, num_unpacked in sorted(size_counts.items(), reverse=True):
        while num_unpacked:
            group = groups.pop(bisect_left(groups, size, key=by_free_space))
            items_per_bin = min(group.free // size, num_unpacked)
            num_bins = min(group.count, num_unpacked // items_per_bin)
            insort(
                groups,
                BinGroup(
                    num_bins,
                    group.free - items_per_bin * size,
                    (*group.runs, (size, items_per_bin)),
                ),
                key=by_free_space,
            )
            if num_bins < group.count:
                insort(
                    groups,
                    replace(group, count=group.count - num_bins),
                    key=by_free_space,
                )
            num_unpacked -= num_bins * items_per_bin
    return [group for group in groups if group.runs]


class _RemainingItems:
    """A sorted multiset of the items not yet assigned to a bin."""

    def __init__(self, size_counts: Mapping[int, int]):
        self.counts = +Counter(size_counts)
        self.sizes = sorted(self.counts)

    def add(self, size: int, delta: int) -> None:
        if not self.counts[size]:
            insort(self.sizes, size)
        self.counts[size] += delta
        if not self.counts[size]:
            del self.sizes[bisect_left(self.sizes, size)]

    @contextmanager
    def without(self, size: int) -> Iterator[None]:
        """Remove one item of this size for the duration of the ``with`` block."""
        self.add(size, -1)
        yield
        self.add(size, 1)

    def largest_within(self, free_space: int, besides: int = 0) -> int:
        """Return the largest item size that fits, excluding one item of size ``besides``, or 0 if none fits."""
        index = bisect_right(self.sizes, free_space) - 1
        if index >= 0 and self.sizes[index] == besides and self.counts[besides] == 1:
            index -= 1
        return self.sizes[index] if index >= 0 else 0

    def three_fit_within(self, free_space: int) -> bool:
        smallest = list(
            islice((size for size in self.sizes for _ in range(self.counts[size])), 3)
        )
        return len(smallest) == 3 and sum(smallest) <= free_space


def _find_dominant_items(
    remaining: _RemainingItems, free_space: int
) -> list[int] | None:
    """Return up to two items that dominate every other way to fill ``free_space``, or None if not provable."""
    first = remaining.largest_within(free_space)
    if not first:
        return []
    if first == free_space:
        return [first]
    if remaining.three_fit_within(free_space):
        return None
    second = remaining.largest_within(free_space - first, besides=first)
    # Another pair is dominated if its smaller item is at most ``second``, or its total size is at most ``first``.
    for smaller in remaining.sizes[
        bisect_right(remaining.sizes, second) : bisect_right(
            remaining.sizes, free_space // 2
        )
    ]:
        larger = remaining.largest_within(free_space - smaller, besides=smaller)
        if larger >= smaller and smaller + larger > first:
            return None
    return [first, second] if second else [first]
