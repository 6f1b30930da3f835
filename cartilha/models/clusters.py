"""Clustering of municipalities into educational vulnerability profiles."""

import itertools
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.errors import LakeError
from cartilha.models.features import SCALED_FEATURES, standardize_features
from cartilha.operators.joins import lookup_join
from cartilha.operators.reshape import create_literal_df
from cartilha.runtime.scratch import materialize, materialized
from cartilha.tables import DEFICIT, MUNICIPALITY, PARTICIPATION, RATE, YEAR

log = logging.getLogger(__name__)

FEATURES = (RATE, DEFICIT, PARTICIPATION, "gap_rede")

MAX_ITERATIONS = 300
SEEDS_TO_TRY = 10

# Convergence threshold: stop when no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-3

# Number of small k-means clusters used as leaves of the hierarchy. They don't need to converge.
HIERARCHY_LEAVES = 64
LEAF_ITERATIONS = 5


class Clustering(NamedTuple):
    """Each municipality's ``grupo`` and centroid distance (``distancia``), and each group's size and feature means."""

    members: DataFrame
    profiles: DataFrame


@dataclass(frozen=True, eq=False)
class _Group:
    """Statistics for one or more merged k-means clusters. ``scatter`` is the sum of squared distances from ``mean``."""

    clusters: tuple[int, ...]
    size: int
    mean: np.ndarray
    scatter: float

    def merge_cost(self, other: "_Group") -> float:
        """Return the increase in within-cluster sum of squares caused by merging (Ward's criterion)."""
        return (
            self.size
            * other.size
            / (self.size + other.size)
            * float(np.sum((self.mean - other.mean) ** 2))
        )

    def merged(self, other: "_Group") -> "_Group":
        size = self.size + other.size
        mean = (self.size * self.mean + other.size * other.mean) / size
        return _Group(
            self.clusters + other.clusters,
            size,
            mean,
            self.scatter + other.scatter + self.merge_cost(other),
        )


def cluster_by_vulnerability(scorecards_df: DataFrame, year: int, k: int) -> Clustering:
    """Cluster municipalities with a non-null deficit in ``year`` into ``k`` groups using k-means.

    Group 1 is the furthest behind target. Fewer groups are returned only if there are fewer than ``k`` distinct points.
    """
    assignments_df, groups = _run_kmeans(
        _prepare_features(scorecards_df, year), k, k, MAX_ITERATIONS
    )
    lookup_rows = [
        (group.clusters[0], rank, group.mean.tolist())
        for rank, group in _rank_groups(groups)
    ]
    lookup_df = create_literal_df(
        scorecards_df.sparkSession,
        lookup_rows,
        "cluster int, grupo int, centre array<double>",
    )
    members_df = lookup_join(assignments_df, lookup_df, ["cluster"])
    squared_distance = " + ".join(
        f"pow({SCALED_FEATURES}[{i}] - centre[{i}], 2)" for i in range(len(FEATURES))
    )
    feature_means = (F.avg(name).alias(name) for name in FEATURES)
    profiles_df = members_df.groupBy("grupo").agg(
        F.count("*").alias("municipios"), *feature_means
    )
    for profile in sorted(profiles_df.collect()):
        log.info("vulnerability profile: %s", profile.asDict())
    return Clustering(
        members_df.selectExpr(
            MUNICIPALITY, "grupo", f"sqrt({squared_distance}) AS distancia"
        ),
        profiles_df,
    )


def build_vulnerability_hierarchy(
    scorecards_df: DataFrame, year: int, max_k: int
) -> DataFrame:
    """Build nested clusterings for ``k`` = 1 to ``max_k``, each with its inertia (``inercia``) for choosing ``k``.

    Spark first reduces the municipalities to a fixed number of small clusters. Ward's method then merges them
    pairwise using only their sizes, means and sums of squares, which also give each level's exact inertia.
    """
    assignments_df, groups = _run_kmeans(
        _prepare_features(scorecards_df, year),
        max(HIERARCHY_LEAVES, max_k),
        max_k,
        LEAF_ITERATIONS,
    )
    paths: dict[int, list[int]] = {group.clusters[0]: [] for group in groups}
    inertias: list[float] = []
    for level in _iter_merge_levels(groups):
        if len(level) <= max_k:
            inertias.insert(0, sum(group.scatter for group in level))
            for rank, group in _rank_groups(level):
                for cluster in group.clusters:
                    paths[cluster].insert(0, rank)
    lookup_df = create_literal_df(
        scorecards_df.sparkSession, paths.items(), "cluster int, path array<int>"
    )
    inertia = F.get(F.lit(inertias).cast("array<double>"), "level")
    return (
        lookup_join(assignments_df, lookup_df, ["cluster"])
        .select(MUNICIPALITY, F.posexplode("path").alias("level", "grupo"))
        .select(
            MUNICIPALITY,
            (F.col("level") + 1).alias("k"),
            "grupo",
            inertia.alias("inercia"),
        )
    )


def _prepare_features(scorecards_df: DataFrame, year: int) -> DataFrame:
    features_df = scorecards_df.filter(
        (F.col(YEAR) == year) & F.isnotnull(DEFICIT)
    ).select(MUNICIPALITY, *FEATURES)
    return standardize_features(materialize(features_df), FEATURES)


def _run_kmeans(
    scaled_df: DataFrame, k: int, min_clusters: int, max_iter: int
) -> tuple[DataFrame, list[_Group]]:
    """Assign each row a ``cluster`` and summarize the non-empty clusters.

    Duplicate points are collapsed into one weighted point so they can't be picked as multiple initial
    centroids. A fit that yields fewer than ``min_clusters`` clusters is retried with a different seed.
    """
    with materialized(
        scaled_df.groupBy(SCALED_FEATURES).agg(F.count("*").alias("weight"))
    ) as distinct_df:
        num_distinct = distinct_df.count()
        if min(k, num_distinct) < 2:
            assignments_df = scaled_df.withColumn("cluster", F.lit(0))
            return assignments_df, _summarize_clusters(assignments_df)
        for seed in range(SEEDS_TO_TRY):
            model = _fit_kmeans(
                _with_feature_vector(distinct_df),
                min(k, num_distinct),
                num_distinct,
                max_iter,
                seed,
            )
            assignments_df = model.transform(_with_feature_vector(scaled_df))
            groups = _summarize_clusters(assignments_df)
            if len(groups) >= min(min_clusters, num_distinct):
                return assignments_df, groups
    raise LakeError(
        f"k-means found fewer than {min_clusters} groups from {SEEDS_TO_TRY} starts"
    )


def _fit_kmeans(
    distinct_df: DataFrame, k: int, num_distinct: int, max_iter: int, seed: int
) -> KMeansModel:
    # When every point must be a centroid, random sampling without replacement is guaranteed to select them all.
    init_mode = "random" if num_distinct == k else "k-means||"
    kmeans = KMeans(k=k, initMode=init_mode, maxIter=max_iter, tol=TOLERANCE, seed=seed)
    return kmeans.setWeightCol("weight").setPredictionCol("cluster").fit(distinct_df)


def _summarize_clusters(assignments_df: DataFrame) -> list[_Group]:
    feature_exprs = [f"{SCALED_FEATURES}[{i}]" for i in range(len(FEATURES))]
    moments_df = assignments_df.groupBy("cluster").agg(
        F.count("*"),
        F.array(*(F.expr(f"avg({feature})") for feature in feature_exprs)),
        F.expr(" + ".join(f"var_pop({feature})" for feature in feature_exprs)),
    )
    return [
        _Group((cluster,), size, np.array(mean), size * variance)
        for cluster, size, mean, variance in sorted(moments_df.collect())
    ]


def _iter_merge_levels(groups: Sequence[_Group]) -> Iterator[Sequence[_Group]]:
    """Yield the initial groups, then the groups after each lowest-cost merge, until only one remains."""
    while len(groups) > 1:
        yield groups
        first, second = min(
            itertools.combinations(groups, 2),
            key=lambda pair: pair[0].merge_cost(pair[1]),
        )
        groups = [
            *(group for group in groups if group not in (first, second)),
            first.merged(second),
        ]
    yield groups


def _rank_groups(groups: Sequence[_Group]) -> Iterator[tuple[int, _Group]]:
    return enumerate(
        sorted(groups, key=lambda group: group.mean[FEATURES.index(DEFICIT)]), start=1
    )


def _with_feature_vector(scaled_df: DataFrame) -> DataFrame:
    return scaled_df.withColumn("features", array_to_vector(F.col(SCALED_FEATURES)))
