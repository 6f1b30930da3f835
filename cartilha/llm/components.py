"""Connected components for graphs of any size, using iterative contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import lookup_join
from cartilha.runtime.scratch import materialize

# Merging into the smallest neighbour collapses stars and cliques immediately, but shortens a sorted chain by only
# one node. Later passes each use a new random order, which shrinks any graph by a constant fraction.
_PASSES_BY_ID = 3


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another in ``pairs``, with the smallest node of its component as ``label``.

    ``pairs`` is a two-column edge list. Each pass merges every node into whichever of itself and its neighbours
    sorts first, then materializes the remaining edges for the next pass. Edges with a null endpoint are ignored.
    """
    edges = _materialize_edges(pairs.toDF("left", "right"))
    mappings = []
    while not edges.isEmpty():
        min_endpoint = F.least(
            *(
                F.struct(_node_sort_key(side, len(mappings)), F.col(side).alias("id"))
                for side in ("left", "right")
            )
        )
        endpoints = edges.select(
            F.explode(F.array("left", "right")).alias("node"),
            min_endpoint.alias("first"),
        )
        mappings.append(
            materialize(
                endpoints.groupBy("node").agg(
                    F.min_by("first.id", "first.order").alias("label")
                )
            )
        )
        edges = _materialize_edges(
            relabel(relabel(edges, "left", mappings[-1]), "right", mappings[-1])
        )
    if not mappings:
        return edges.toDF("node", "label")

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = materialize(relabel(mapping, "label", labels))
    if len(mappings) <= _PASSES_BY_ID:
        return labels
    min_nodes = labels.groupBy("label").agg(F.min("node")).toDF("node", "label")
    return materialize(relabel(labels, "label", min_nodes))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label. Nodes missing from ``labels`` are left unchanged."""
    labelled = lookup_join(
        df, labels.select("node", "label").toDF(column, "_label"), [column]
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _node_sort_key(column: str, pass_index: int) -> Column:
    return (
        F.col(column)
        if pass_index < _PASSES_BY_ID
        else F.xxhash64(F.lit(pass_index), column)
    ).alias("order")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("left != right").selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    return materialize(ordered.distinct())
