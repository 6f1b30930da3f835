"""Tests for packing: plans are checked against exhaustive search, and sequences against their source token IDs."""

import zlib
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings, strategies

from cartilha.llm import queries
from cartilha.llm.packing.plan import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from cartilha.llm.packing.sequences import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_to_sequences,
)
from cartilha.llm.settings import BYTE_TOKENIZER
from cartilha.llm.tokens.encoding import resolve_tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    pack_uint32,
    create_corpus_df,
    load_reference_tokenizer,
    needs_tokenizers,
    prose,
    read_document_texts,
)

pytestmark = needs_tokenizers


def count_bins(plan):
    return sum(bins.count for bins in plan)


def find_optimal_bin_count(sizes, capacity):
    @cache
    def search(num_placed, loads):
        if num_placed == len(sizes):
            return len(loads)
        size = sizes[num_placed]
        options = [
            (*loads[:i], load + size, *loads[i + 1 :])
            for i, load in enumerate(loads)
            if load + size <= capacity
        ]
        return min(
            search(num_placed + 1, tuple(sorted(option)))
            for option in [*options, (*loads, size)]
        )

    return search(0, ())


def get_sequence_lengths(assigned_rows):
    """Check that the chunks in each sequence are contiguous, then return the sequence lengths."""
    lengths = Counter()
    for row in sorted(assigned_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(strategies.lists(strategies.integers(5, 22), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), 30)
    assert count_bins(fixed) + find_optimal_bin_count(
        list(Counter(remaining).elements()), 30
    ) == find_optimal_bin_count(sizes, 30)
    packed_counts = Counter(
        size
        for bins in fixed
        for size, count in bins.runs
        for _ in range(count * bins.count)
    )
    assert packed_counts + Counter(remaining) == Counter(sizes) and all(
        bins.free >= 0 for bins in fixed
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(strategies.lists(strategies.integers(1, 20), max_size=60))
def test_best_fit_on_counts_matches_per_item_best_fit(sizes):
    free_space = []
    for size in sorted(sizes, reverse=True):
        best_fit = min((space for space in free_space if space >= size), default=20)
        if best_fit < 20:
            free_space.remove(best_fit)
        free_space.append(best_fit - size)
    plan = best_fit_decreasing(Counter(sizes), 20)
    assert sorted(bins.free for bins in plan for _ in range(bins.count)) == sorted(
        free_space
    )


def test_dominance_reduction_packs_singles_pairs_and_triples_and_skips_ambiguous_items():
    fixed, remaining = reduce_by_dominance(
        {99: 1, 70: 1, 30: 1, 40: 1, 29: 1, 28: 1}, 100
    )
    assert [[size for size, _ in bins.runs] for bins in fixed] == [
        [99],
        [70, 30],
        [40, 29, 28],
    ] and not remaining
    assert reduce_by_dominance({50: 1, 10: 6}, 100) == ([], {50: 1, 10: 6})


def test_plan_for_trillions_of_items_is_compact_and_near_optimal():
    size_counts = {size: 10**12 // size for size in range(1, 2049)}
    plan = plan_bins(size_counts, 2048)
    assert len(plan) < 4 * 2048
    assert count_bins(plan) * 2048 < 1.0001 * sum(
        size * count for size, count in size_counts.items()
    )


def test_each_chunk_is_assigned_once_with_near_optimal_sequence_count(spark, data_dir):
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    expected = []
    for doc_id, text in read_document_texts(data_dir):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(sorted(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(pack_uint32(token_ids[start:end])),
                )
            )
    assigned_rows = queries.packed_pieces(spark, data_dir).collect()
    assert_rows_equal([row[:5] for row in assigned_rows], expected)
    lengths = get_sequence_lengths(assigned_rows)
    assert (
        max(lengths, default=0) <= 2048
        and len(lengths) <= 1.01 * sum(lengths) / 2048 + 1
    )


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark, any_size):
    documents_df = create_corpus_df(
        spark, [(doc_id, prose(doc_id, doc_id % 13)) for doc_id in range(80)]
    ).repartition(3)
    assigned_df = assign_to_sequences(
        tokenize_and_chunk(
            documents_df, resolve_tokenizer_path(BYTE_TOKENIZER), 16, end_id=0
        ),
        16,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    for row in assigned_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.token_ids[row.offset : row.offset + row.length] == row.token_ids
        assert (
            sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
            and len(sequence.token_ids) <= 16
        )


def test_duplicate_rows_get_distinct_positions_and_keep_their_columns(spark):
    assigned_df = assign_to_sequences(
        spark.range(1_000, numPartitions=4).selectExpr(
            "3 AS length", "'mine' AS row", "-1 AS offset"
        ),
        10,
    )
    assert assigned_df.columns == ["length", "row", "sequence_id", "offset"]
    assert sorted(get_sequence_lengths(assigned_df.collect())) == [3] + [9] * 333


@pytest.mark.parametrize("length", ["11", "int(NULL)"])
def test_rejects_oversized_or_null_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        assign_to_sequences(spark.range(1).selectExpr(f"{length} AS length"), 10)
