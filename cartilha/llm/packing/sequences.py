"""Split documents into chunks and pack the chunks into as few sequences as possible.

The whole corpus is a single bin packing problem. Only the histogram of chunk lengths is collected to plan the
sequences. Each chunk is then mapped to its slot in the plan by its rank among chunks of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.batches import (
    to_list_array,
    iter_bounded_slices,
    lengths_to_offsets,
    prepare_workers,
)
from cartilha.llm.corpus import select_id_and_text
from cartilha.llm.packing.plan import BinGroup, plan_bins
from cartilha.llm.tokens.encoding import DocumentEncoder, crc32_per_segment
from cartilha.operators.joins import lookup_join
from cartilha.runtime.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each row's text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Every chunk after the first is full. Each has its ``doc_id`` (nulls and duplicates are preserved), its index
    ``piece``, its ``start`` and ``length`` in the document, the checksum ``ids_crc32``, and ``token_ids`` if
    ``with_ids`` is true. A null or empty text produces one chunk of length 1.
    """
    prepare_workers(documents.sparkSession)
    encode = DocumentEncoder(documents.sparkSession, tokenizer_file, end_id)

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"]):
                chunks = _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    *encode(batch["text"][row_slice]),
                    capacity
                )
                yield chunks if with_ids else chunks.drop_columns("token_ids")

    return select_id_and_text(documents).mapInArrow(
        chunk_documents, _CHUNK_SCHEMA + (", token_ids array<int>" if with_ids else "")
    )


def assign_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add each row's ``sequence_id`` and its ``offset`` within that sequence.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Raises ``ValueError`` unless every
    ``length`` is between 1 and ``capacity``.
    """
    # Sorting within partitions gives equal-length chunks consecutive row ids, so they are ranked without a shuffle.
    sorted_chunks = materialize(
        chunks.select(
            F.coalesce("length", F.lit(0)).cast("long").alias("length"),
            F.struct("*").alias("piece"),
        )
        .sortWithinPartitions("length")
        .withColumns(
            {"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    partition_offset = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("pieces")
    rank_offsets = materialize(
        sorted_chunks.groupBy("length", "task")
        .agg(F.count("*").alias("pieces"), F.min("row").alias("first_row"))
        .select(
            "length",
            "task",
            "pieces",
            (partition_offset - F.col("first_row")).alias("row_to_rank"),
        )
    )
    # There are only ``capacity`` valid lengths, so collecting one extra row is enough to detect an invalid one.
    histogram = dict(
        rank_offsets.groupBy("length").sum("pieces").limit(capacity + 1).collect()
    )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity))
    )

    ranked = lookup_join(sorted_chunks, rank_offsets, ["length", "task"]).withColumn(
        "rank", F.expr("row + row_to_rank")
    )
    assigned_chunks = ranked.join(
        F.broadcast(slots),
        F.expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    return assigned_chunks.select(
        F.col("piece").dropFields("sequence_id", "offset").alias("piece"),
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id"),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length AS offset"),
    ).select("piece.*", "sequence_id", "offset")


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, their ``offsets`` for attention masks, and ``token_ids``."""
    ordered_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(ordered_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "flatten(parts.token_ids) AS token_ids",
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(doc_offsets)
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    chunk_offsets = lengths_to_offsets(ends - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": crc32_per_segment(token_ids, chunk_offsets),
            "token_ids": to_list_array(token_ids, chunk_offsets),
        }
    )


def _build_slot_table(plan: list[BinGroup]) -> pa.Table:
    """Map each run in the plan to the range of chunk ranks that fill it. The capacity alone bounds the row count."""
    slots, next_rank, sequence_id = [], {}, 0
    for group in plan:
        offset = 0
        for length, per_sequence in group.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + group.count * per_sequence
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * per_sequence
        sequence_id += group.count
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )
