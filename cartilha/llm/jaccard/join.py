"""Jaccard similarity self-join: find similar document pairs, cluster them, and deduplicate a corpus.

Rows with no words or a null id never match. Rows that share a ``doc_id`` are treated as one document, which
inherits the matches of all its texts. The threshold is inclusive. Texts are never truncated, and shingles are
compared by their 64-bit hashes. Other columns are ignored, and an empty table produces no groups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    make_sliced_udf,
)
from cartilha.llm.components import connected_components, relabel
from cartilha.llm.corpus import select_id_and_text, filter_by_ids, exclude_ids
from cartilha.llm.jaccard.count_tree import CountTree, build_count_vectors
from cartilha.llm.jaccard.neighbourhoods import (
    SETS_PER_CHUNK,
    assign_covering_cells,
    assign_primary_cells,
    assign_neighbourhoods,
)
from cartilha.llm.jaccard.shingles import SimilarityConfig
from cartilha.llm.jaccard.sieve import prefilter_candidates
from cartilha.operators.joins import lookup_join
from cartilha.runtime.scratch import materialize

_EDGE_COLUMNS = ("left_id", "right_id", "intersection", "union")


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a Jaccard similarity self-join.

    Documents with identical shingle sets are represented by the smallest of their ids. ``copies`` maps each
    duplicate's ``doc_id`` to that ``representative_id``. Only the representatives are compared.
    """

    copies: DataFrame
    _sizes: DataFrame
    _sets: DataFrame
    _members: DataFrame
    _similarity: SimilarityConfig
    _chunk_sets: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        chunk_sets: int = SETS_PER_CHUNK,
    ) -> "JaccardJoin":
        """Prepare ``documents`` for the join. ``chunk_sets`` controls the task size.

        The corpus is scanned twice, so it should be a materialized table.
        """
        texts = select_id_and_text(documents)
        doc_stats = prefilter_candidates(texts, similarity)
        candidates = doc_stats.dropna(subset="fingerprint")
        representatives = materialize(
            candidates.groupBy("fingerprint").agg(
                F.min("doc_id").alias("representative_id")
            )
        )
        duplicates = lookup_join(candidates, representatives, ["fingerprint"]).filter(
            "doc_id != representative_id"
        )

        def compute_shingles(text_batch: pa.Array) -> pa.ListArray:
            batch_sets = similarity.shingle_sets(text_batch)
            return to_list_array(
                np.concatenate(batch_sets),
                lengths_to_offsets([len(hashes) for hashes in batch_sets]),
            )

        shingles_udf = make_sliced_udf(
            documents.sparkSession, compute_shingles, "array<long>"
        )
        representative_texts = filter_by_ids(
            texts, representatives.selectExpr("representative_id AS doc_id").distinct()
        )
        shingle_sets = materialize(
            representative_texts.select(
                F.monotonically_increasing_id().alias("set_id"),
                "doc_id",
                shingles_udf("text").alias("shingles"),
            )
        )
        sizes = doc_stats.select("doc_id", "n_shingles")
        members = assign_neighbourhoods(shingle_sets, similarity)
        return cls(
            duplicates.select("doc_id", "representative_id"),
            sizes,
            shingle_sets,
            members,
            similarity,
            chunk_sets,
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives: ``left_id`` < ``right_id``, ``intersection`` and ``union``.

        A cluster of n near-duplicates produces O(n^2) pairs. ``groups`` avoids enumerating them.
        """
        cells = assign_covering_cells(
            self._members.withColumn("label", F.col("doc_id")), self._chunk_sets
        )
        return self._links(cells, spanning=False).distinct()

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the row's connected component. A linear first pass connects most of
        each component. A second pass checks all candidate pairs that are not yet connected.
        """
        initial_edges = self._links(
            assign_primary_cells(self._members, self._chunk_sets), spanning=True
        )
        initial_components = connected_components(
            initial_edges.select("left_id", "right_id").union(self.copies)
        )
        labelled = relabel(
            self._members.withColumn("label", F.col("doc_id")),
            "label",
            initial_components,
        )
        remaining_edges = self._links(
            assign_covering_cells(labelled, self._chunk_sets), spanning=True
        )
        merged_components = connected_components(
            remaining_edges.select("left_id", "right_id")
        )
        rows = self._sizes.withColumn("component_id", F.col("doc_id"))
        return relabel(
            relabel(rows, "component_id", initial_components),
            "component_id",
            merged_components,
        )

    def _links(self, cells: DataFrame, spanning: bool) -> DataFrame:
        similarity = self._similarity
        schema = ", ".join(f"`{name}` long" for name in _EDGE_COLUMNS)
        return (
            cells.join(self._sets.select("set_id", "shingles").hint("merge"), "set_id")
            .groupBy("neighbourhood", "chunk", "other_chunk")
            .applyInArrow(
                lambda cell: find_edges_in_cell(cell, similarity, spanning), schema
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each cluster and rows with a null id, preserving all columns."""
    groups = JaccardJoin.of(documents, similarity).groups()
    return exclude_ids(
        documents,
        materialize(
            groups.filter("doc_id != component_id").select("doc_id").distinct()
        ),
    )


def find_edges_in_cell(
    cell: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Query the cell's R-tree for each probe, verify the candidates, and return edges between ``label`` values.

    If ``spanning`` is true, already connected sets are skipped, so there are fewer edges than sets.
    """
    # Sort for determinism: a retried task must emit the same edges, as its earlier output may be partly consumed.
    cell = cell.sort_by("set_id")
    shingles, offsets = flatten_list_array(cell["shingles"].combine_chunks())
    shingle_sets = np.split(shingles, offsets[1:-1])
    labels = cell["label"].to_numpy()
    count_vectors = build_count_vectors(shingle_sets)
    tree = CountTree(count_vectors)
    components = labels.copy()
    is_probed = np.zeros(len(shingle_sets), bool)
    edges = []
    for probe in np.flatnonzero(cell["is_probe"].to_numpy()):
        is_probed[probe] = True
        candidates = tree.search(count_vectors[probe], similarity)
        for candidate in candidates[
            ~is_probed[candidates] & (components[candidates] != components[probe])
        ]:
            if components[candidate] == components[probe]:
                continue
            probe_set = shingle_sets[probe]
            candidate_set = shingle_sets[candidate]
            overlap = np.count_nonzero(
                candidate_set.take(
                    np.searchsorted(candidate_set, probe_set), mode="clip"
                )
                == probe_set
            )
            if similarity.links(overlap, len(probe_set), len(candidate_set)):
                edges.append(
                    (
                        *sorted(labels[[probe, candidate]]),
                        overlap,
                        len(probe_set) + len(candidate_set) - overlap,
                    )
                )
                if spanning:
                    components[components == components[candidate]] = components[probe]
    return pa.table(
        dict(
            zip(
                _EDGE_COLUMNS,
                np.array(edges, np.int64).reshape(-1, len(_EDGE_COLUMNS)).T,
            )
        )
    )
