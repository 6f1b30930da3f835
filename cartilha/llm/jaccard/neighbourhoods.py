"""Assign shingle sets to cells of bounded size so that every matching pair shares at least one cell.

This uses prefix filtering. With shingles ordered from rare to common, the first shingle shared by two matching sets
must be followed by enough shingles in both to reach the required overlap, so it is among the rarest of each.
Boilerplate shingles are common, so they only generate candidates for documents that contain little else.

A *neighbourhood* groups the sets containing any of the rare shingles that have the same minimum ``set_id``. A
cluster of near-duplicates is therefore compared in a few neighbourhoods rather than once per shingle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.jaccard.shingles import SimilarityConfig
from cartilha.operators.joins import lookup_join
from cartilha.runtime.scratch import materialize

# A cell consists of one or two chunks. A chunk holds about this many sets, or fewer if they are unusually large.
SETS_PER_CHUNK = 64
TYPICAL_SHINGLE_COUNT = 4_096

# A neighbourhood's chunks form a tree with this fan-out. One set in this many is replicated to its parent chunk.
_BRIDGE_SAMPLING_FACTOR = 16


def assign_neighbourhoods(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``set_id`` and ``neighbourhood``, with the set's ``doc_id`` and its ``load`` on a cell.

    ``is_core`` is true if one of the set's shingles in that neighbourhood is rare enough to allow a match with a
    set at least as large. Every matching pair includes a core set. ``total_load`` is summed per neighbourhood.
    """
    postings = shingle_sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("neighbourhood"))
        .filter("holders > 1")
        # Any shingle order is correct. Coarse frequency buckets keep a passage's shingles together in one row per set.
        .select(
            "shingle",
            "neighbourhood",
            F.log2("holders").cast("int").alias("commonness"),
        )
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("commonness"), F.desc("neighbourhood")
    )
    size = F.col("size").cast("long")
    suffix_size = F.col("rest")
    members = materialize(
        lookup_join(postings, materialize(shared_shingles), ["shingle"], "inner")
        .groupBy("set_id", "commonness", "neighbourhood")
        .count()
        .join(
            shingle_sets.select(
                "set_id", "doc_id", F.size("shingles").alias("size")
            ).hint("merge"),
            "set_id",
        )
        .withColumn("rest", F.sum("count").over(frequency_window))
        .filter(similarity.links(suffix_size, size, suffix_size))
        .groupBy(
            "set_id",
            "doc_id",
            "neighbourhood",
            F.ceil(size / TYPICAL_SHINGLE_COUNT).alias("load"),
        )
        .agg(F.bool_or(similarity.links(suffix_size, size, size)).alias("is_core"))
    )
    candidate_neighbourhoods = (
        members.groupBy("neighbourhood")
        .agg(
            F.sum("load").alias("total_load"),
            ((F.count("*") > 1) & F.bool_or("is_core")).alias("may_link"),
        )
        .filter("may_link")
    )
    return materialize(
        lookup_join(
            members,
            candidate_neighbourhoods.drop("may_link"),
            ["neighbourhood"],
            "inner",
        )
    )


def assign_primary_cells(members: DataFrame, chunk_sets: int) -> DataFrame:
    """Assign each set to one chunk of its largest neighbourhood, replicating a sample to parent chunks as bridges.

    This takes linear work and is enough to connect a cluster of near-duplicates of any size.
    """
    largest_neighbourhood = F.max_by(
        F.struct("neighbourhood", "total_load"), F.struct("total_load", "neighbourhood")
    )
    chunk = _chunk_id(F.ceil(F.col("home.total_load") / chunk_sets))
    is_bridge = F.pmod(F.hash("set_id"), _BRIDGE_SAMPLING_FACTOR) == 0
    chunks = F.array_distinct(
        F.array(
            chunk,
            F.when(is_bridge, F.floor(chunk / _BRIDGE_SAMPLING_FACTOR)).otherwise(
                chunk
            ),
        )
    )
    return (
        members.groupBy("set_id", "doc_id")
        .agg(largest_neighbourhood.alias("home"))
        .select(
            "set_id", "doc_id", "home.neighbourhood", F.explode(chunks).alias("chunk")
        )
        .selectExpr(
            "set_id",
            "doc_id AS label",
            "true AS is_probe",
            "neighbourhood",
            "chunk",
            "chunk AS other_chunk",
        )
    )


def assign_covering_cells(members: DataFrame, chunk_sets: int) -> DataFrame:
    """Assign cells that cover every candidate pair in a neighbourhood whose ``label`` values differ.

    Each such pair includes a set outside the dominant label and a core set. The smaller of these two categories
    is used as the *probes*. Each probe chunk shares a cell with every other chunk, while non-probe chunks need
    not be compared with each other.
    """
    label_loads = members.groupBy("neighbourhood", "total_load", "label").agg(
        F.sum("load").alias("load"),
        F.sum(F.when(F.col("is_core"), F.col("load"))).alias("core_load"),
    )
    probe_load = F.least("core_load", "minority_load")
    unresolved_neighbourhoods = (
        label_loads.groupBy("neighbourhood", "total_load")
        .agg(
            F.max_by("label", "load").alias("commonest"),
            (F.col("total_load") - F.max("load")).alias("minority_load"),
            F.sum("core_load").alias("core_load"),
        )
        .filter("minority_load > 0")
        .select(
            "neighbourhood",
            "commonest",
            F.expr("core_load < minority_load AS core_probes"),
            F.ceil(probe_load / chunk_sets).alias("probe_chunks"),
            F.ceil((F.col("total_load") - probe_load) / chunk_sets).alias(
                "other_chunks"
            ),
        )
    )
    is_probe = F.col("is_probe")
    probe_chunks = F.col("probe_chunks")
    other_chunks = F.col("other_chunks")
    partner_chunks = F.sequence(
        F.lit(0),
        F.when(is_probe, probe_chunks + other_chunks).otherwise(probe_chunks) - 1,
    )
    return (
        lookup_join(
            members, materialize(unresolved_neighbourhoods), ["neighbourhood"], "inner"
        )
        .withColumn("is_probe", F.expr("IF(core_probes, is_core, label != commonest)"))
        .withColumn(
            "own",
            F.when(is_probe, _chunk_id(probe_chunks)).otherwise(
                probe_chunks + _chunk_id(other_chunks)
            ),
        )
        .withColumn("partner", F.explode(partner_chunks))
        .filter("own != partner")
        .withColumns(
            {
                "chunk": F.least("own", "partner"),
                "other_chunk": F.greatest("own", "partner"),
            }
        )
        .select("set_id", "label", "is_probe", "neighbourhood", "chunk", "other_chunk")
    )


def _chunk_id(num_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), num_chunks)
