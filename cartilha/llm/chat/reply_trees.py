"""Extract root-to-leaf paths from reply trees using pointer doubling (binary lifting) with self-joins.

Level k maps each message to its ancestor 2 ** k hops up and the total score along that path. A self-join of
each level produces the next, so scoring all branches of a tree of depth d takes log d joins. Traversing the levels
in reverse reconstructs the selected branches. These joins carry only numeric columns; text is joined once, at the end.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.columns import null_safe_key, text_or_empty
from cartilha.operators.joins import lookup_join
from cartilha.operators.ranking import POSITION, top_n_per_group
from cartilha.runtime.scratch import materialize


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) into single-branch reply trees.

    Each row replies to the previous one and no rows are dropped. Null turns sort last; ties break by role, then text.
    """
    turn_window = Window.partitionBy("tree_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    return (
        turns.select(
            F.col("conv_id").alias("tree_id"),
            "turn",
            "role",
            text_or_empty().alias("text"),
        )
        .withColumn("message_id", F.row_number().over(turn_window))
        .selectExpr(
            "tree_id",
            "message_id",
            "message_id - 1 AS parent_id",
            "role",
            "text",
            "0D AS score",
        )
    )


def select_top_branches(messages: DataFrame, top_n: int = 1) -> DataFrame:
    """Return the ``top_n`` branches of each tree as ``tree_id``, ``rank``, ``leaf_id``, ``score`` and ``turns``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Branches are ranked
    by mean message score; ties go to the longer branch, then to the smaller leaf id. ``turns`` lists the role
    and text of each message from root to leaf.

    A null role or text is treated as empty, a null or NaN score as 0, and null tree ids as one tree. A message with
    a null or missing parent is a root. Message ids are deduplicated within each tree, keeping the highest score.
    Messages in a cycle and their descendants have no root and are excluded from all branches.
    """
    nodes = materialize(_assign_node_ids(messages))
    levels = _build_ancestor_levels(nodes)
    parents = levels[0].select(F.col("up").alias("node")).dropna().distinct()
    leaves = lookup_join(_get_rooted_paths(levels), parents, ["node"], "left_anti")
    branches = leaves.join(
        nodes.select("node", "tree_id", "message_id"), "node"
    ).selectExpr(
        "node AS leaf",
        "tree_id",
        "message_id AS leaf_id",
        "total / length AS score",
        "length",
    )
    top_branches = materialize(
        top_n_per_group(
            branches, ["tree_id"], [F.desc("score"), F.desc("length"), "leaf_id"], top_n
        )
    )

    branch_turns = lookup_join(
        _expand_paths(top_branches, levels),
        nodes.select("node", "turn"),
        ["node"],
        "inner",
    )
    paths = branch_turns.groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct("depth", "turn")))["turn"].alias("turns")
    )
    return paths.join(top_branches, "leaf").select(
        "tree_id", F.col(POSITION).alias("rank"), "leaf_id", "score", "turns"
    )


def _assign_node_ids(messages: DataFrame) -> DataFrame:
    turn = F.struct(text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    return (
        messages.groupBy("tree_id", "message_id")
        .agg(
            F.max(
                F.struct(score.alias("score"), "parent_id", turn.alias("turn"))
            ).alias("best")
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "tree_id",
            "message_id",
            "best.*",
        )
    )


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build the levels mapping each ``node`` to its ancestor ``up``, path ``length`` and score ``total``.

    The path excludes ``up``. Once a path reaches its root, ``up`` is null and the node is omitted from later levels.
    """
    tree_key = null_safe_key("tree_id").alias("tree")
    parents = nodes.select(
        tree_key, F.col("message_id").alias("parent_id"), F.col("node").alias("up")
    )
    edges = lookup_join(
        nodes.select(tree_key, "parent_id", "node", "score"),
        parents,
        ["tree", "parent_id"],
    )
    levels = [
        materialize(edges.selectExpr("node", "up", "1L AS length", "score AS total"))
    ]
    while True:
        rooted_count, pending_count = (
            levels[-1].selectExpr("count_if(up IS NULL)", "count(up)").first()
        )
        # While acyclic paths remain, at least one reaches its root per level. If none does, the rest are cyclic.
        if not rooted_count or not pending_count:
            return levels
        ancestor_paths = (
            levels[-1]
            .filter("up IS NOT NULL")
            .union(_get_rooted_paths(levels))
            .toDF("up", "next", "more", "more_total")
        )
        next_level = lookup_join(
            levels[-1].filter("up IS NOT NULL"), ancestor_paths, ["up"], "inner"
        ).selectExpr(
            "node",
            "next AS up",
            "length + more AS length",
            "total + more_total AS total",
        )
        levels.append(materialize(next_level))


def _get_rooted_paths(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("up IS NULL")


def _expand_paths(branches: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Pair each ``leaf`` with every ``node`` on its path. Each node has a unique jump sequence, so none is duplicated."""
    path_nodes = branches.selectExpr("leaf", "leaf AS node", "length AS depth")
    for level in reversed(levels[:-1]):
        jumps = level.filter("up IS NOT NULL").select("node", "up", "length")
        ancestors = lookup_join(path_nodes, jumps, ["node"], "inner")
        path_nodes = path_nodes.union(
            materialize(
                ancestors.selectExpr("leaf", "up AS node", "depth - length AS depth")
            )
        )
    return path_nodes
