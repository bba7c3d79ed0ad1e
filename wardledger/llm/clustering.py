"""Exact integer k-means with assignments pruned by a LAESA pivot table (Micó, Oncina and Vidal, 1994).

Each vector's distances to a few fixed pivots are materialized once. By the triangle inequality, the difference between
a vector's and a centroid's distances to any pivot is a lower bound on the distance between them. Each iteration
therefore only needs the centroid-to-pivot distances to prune centroids. The vectors are never shuffled: each task
emits one partial sum per centroid.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, posexplode, sha2

from wardledger.llm.frames import stored
from wardledger.llm.lattice import (
    as_lists,
    as_matrix,
    is_finite,
    compute_point_stats,
    quantize,
)
from wardledger.sources.literals import create_literal_df
from wardledger.storage import release

# Approximate number of (vector, centroid) lower bounds a task holds in memory at a time.
_BOUNDS_BATCH_SIZE = 1 << 17
# Bounds are lowered by this fraction of the underlying distances, which far exceeds their rounding error.
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KMeansConfig:
    """K-means parameters. Components are multiplied by `scale` and rounded down. `pivots` only affects performance."""

    clusters: int = 40
    iterations: int = 5
    dimensions: int = 64
    scale: int = 256
    pivots: int = 12
    seed: int = 2


class ClusteringResult(NamedTuple):
    """Cluster assignments and centroids from a k-means run.

    `members` has each vector's `vec_id`, `cluster` and squared `distance` to its centroid.
    `centroids` has one row per `cluster`, with its `centroid`, `size` and `inertia`, the sum of those distances.
    """

    members: DataFrame
    centroids: DataFrame


class Assignment(NamedTuple):
    """Each point's nearest centroid and squared distance, plus the number of exact distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: int


def cluster_vectors(
    vectors_df: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run k-means on a DataFrame with `vec_id` and `embedding` columns.

    The initial centroids are the vectors with the smallest SHA-256 of "<seed>:<vec_id>", in that order; null ids sort
    last, and ties are broken by vector. Each iteration assigns every vector to its nearest centroid (lowest index on
    ties) and updates each centroid to the mean of its members, rounded down. An empty cluster keeps its centroid.

    Vectors that are null, have the wrong number of dimensions, or contain a null or non-finite component are dropped.
    Duplicate rows are all counted and returned. With fewer vectors than clusters there is one centroid per vector, so
    empty input produces two empty DataFrames. Other columns are ignored.
    """
    points_df = _quantize_vectors(vectors_df, config)
    centroids = _init_centroids(points_df, config)
    pivots = choose_pivots(centroids, config.pivots)
    pivot_table_df = _build_pivot_table(points_df, pivots)
    for _ in range(config.iterations):
        previous_centroids = centroids
        centroids = _update_centroids(centroids, pivot_table_df, pivots)
        if np.array_equal(previous_centroids, centroids):
            break
    members_df = _assign_members(centroids, pivot_table_df, pivots)
    release(pivot_table_df)

    stats_df = members_df.groupBy("cluster").agg(
        count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    centroids_df = create_literal_df(
        vectors_df.sparkSession,
        enumerate(centroids.tolist()),
        "cluster int, centroid array<long>",
    )
    return ClusteringResult(
        members_df, stored(centroids_df.join(stats_df, "cluster", "left").fillna(0))
    )


def assign_vectors(
    vectors_df: DataFrame,
    centroids_df: DataFrame,
    config: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Assign new vectors to existing centroids and return rows in the `members` schema.

    The centroids must come from a clustering with the same config and are not updated. Vectors are filtered as in
    `cluster_vectors`, and empty input produces no rows. Raises ValueError if `centroids_df` is empty or incompatible
    with `config`.
    """
    points_df = _quantize_vectors(vectors_df, config)
    centroid_rows = (
        centroids_df.select("cluster", "centroid")
        .orderBy("cluster")
        .take(config.clusters + 1)
    )
    expected_shapes = [
        (index, config.dimensions)
        for index in range(min(len(centroid_rows), config.clusters))
    ]
    if (
        not centroid_rows
        or [(index, len(centroid or ())) for index, centroid in centroid_rows]
        != expected_shapes
    ):
        raise ValueError(
            f"expected 1 to {config.clusters} centroids of {config.dimensions} dimensions, from 0 on"
        )
    compute_point_stats(
        points_df.select("point").union(centroids_df.select("centroid"))
    )
    centroids = np.array([centroid for _, centroid in centroid_rows], np.int64)
    pivots = choose_pivots(centroids, config.pivots)
    pivot_table_df = _build_pivot_table(points_df, pivots)
    members_df = _assign_members(centroids, pivot_table_df, pivots)
    release(pivot_table_df)
    return members_df


def choose_pivots(candidates: np.ndarray, num_pivots: int) -> np.ndarray:
    """Greedily select up to `num_pivots` candidates, each maximizing the sum of distances to those already selected."""
    selected = []
    distance_sums = np.zeros(len(candidates))
    while len(selected) < min(num_pivots, len(candidates)):
        selected.append(distance_sums.argmax())
        distance_sums += pivot_distances(candidates, candidates[selected[-1:]])[:, 0]
        distance_sums[selected[-1]] = -np.inf
    return candidates[selected]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    squared_distances = np.empty((len(points), len(pivots)))
    for index, pivot in enumerate(pivots):
        squared_distances[:, index] = _squared_norms(points - pivot)
    return np.sqrt(squared_distances)


def nearest_centroids(
    points: np.ndarray,
    points_to_pivots: np.ndarray,
    centroids: np.ndarray,
    centroids_to_pivots: np.ndarray,
) -> Assignment:
    """Find each point's nearest centroid, pruning candidates by their distance lower bounds.

    Centroids are evaluated in ascending order of their bounds until a bound exceeds the best distance so far.
    A centroid whose bound equals that distance is still evaluated, since it could win the tie-break.
    """
    lower_bounds = np.zeros((len(points), len(centroids)))
    for point_distances, centroid_distances in zip(
        points_to_pivots.T, centroids_to_pivots.T
    ):
        np.maximum(
            lower_bounds,
            np.abs(point_distances[:, None] - centroid_distances),
            out=lower_bounds,
        )
    lower_bounds -= _FLOAT_TOLERANCE * (
        points_to_pivots.max() + centroids_to_pivots.max()
    )

    cluster = np.zeros(len(points), np.int32)
    distance = np.full(len(points), np.iinfo(np.int64).max)
    active = np.arange(len(points))
    num_evaluations = 0
    for candidates in lower_bounds.argsort(axis=1).T:
        active = active[
            lower_bounds[active, candidates[active]] <= np.sqrt(distance[active])
        ]
        if not len(active):
            break
        centroid_ids = candidates[active]
        best_distance = distance[active]
        new_distance = _squared_norms(points[active] - centroids[centroid_ids])
        is_better = (new_distance < best_distance) | (new_distance == best_distance) & (
            centroid_ids < cluster[active]
        )
        cluster[active[is_better]], distance[active[is_better]] = (
            centroid_ids[is_better],
            new_distance[is_better],
        )
        num_evaluations += len(active)
    return Assignment(cluster, distance, num_evaluations)


def _quantize_vectors(vectors_df: DataFrame, config: KMeansConfig) -> DataFrame:
    if min(config.clusters, config.pivots, config.dimensions) < 1:
        raise ValueError("clusters, pivots and dimensions must be positive")
    valid_df = vectors_df.where(
        (F.size("embedding") == config.dimensions) & is_finite("embedding")
    )
    return valid_df.select(
        col("vec_id").cast("long"), quantize("embedding", config.scale)
    ).toDF("vec_id", "point")


def _init_centroids(points_df: DataFrame, config: KMeansConfig) -> np.ndarray:
    """Select the points with the smallest seeded id hashes as the initial centroids.

    Only hashes below a cutoff are sorted, to avoid every partition contributing a full top-k of its own.
    """
    num_points, _, _ = compute_point_stats(points_df)
    id_hash = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    fraction, sampled_rows = (2 * config.clusters + 20) / max(num_points, 1), []
    while len(sampled_rows) < min(config.clusters, num_points):
        candidates_df = (
            points_df.where(id_hash < f"{int(fraction * 16**16):016x}")
            if fraction < 1
            else points_df
        )
        sampled_rows = candidates_df.orderBy(id_hash.asc_nulls_last(), "point").take(
            config.clusters
        )
        fraction *= 16
    return np.array([row.point for row in sampled_rows], np.int64).reshape(
        -1, config.dimensions
    )


def _build_pivot_table(points_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def append_pivot_distances(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(
                as_matrix(batch["point"], pivots.shape[1]), pivots
            )
            yield batch.append_column("to_pivots", as_lists(distances))

    return stored(
        points_df.mapInArrow(
            append_pivot_distances,
            f"{points_df.schema.toDDL()}, to_pivots array<double>",
        )
    )


def _update_centroids(
    centroids: np.ndarray, pivot_table_df: DataFrame, pivots: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration. Only one aggregate row per centroid and dimension is collected to the driver."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, points, assignment in _iter_assignments(batches, centroids, pivots):
            np.add.at(sums, assignment.cluster, points)
            sizes += np.bincount(assignment.cluster, minlength=len(sizes))
        non_empty = sizes.nonzero()[0]
        yield pa.record_batch(
            [non_empty, sizes[non_empty], as_lists(sums[non_empty])],
            ["cluster", "size", "sums"],
        )

    partial_sums_df = pivot_table_df.mapInArrow(
        compute_partial_sums, "cluster long, size long, sums array<long>"
    )
    components_df = partial_sums_df.select(
        "cluster", "size", posexplode("sums").alias("dimension", "part")
    )
    totals_df = components_df.groupBy("cluster", "dimension").agg(
        F.sum(col("part").cast("decimal(28)")).alias("total"),
        F.sum("size").alias("size"),
    )
    new_centroids = centroids.copy()
    for cluster, dimension, total, size in totals_df.collect():
        new_centroids[cluster, dimension] = int(total) // size
    return new_centroids


def _assign_members(
    centroids: np.ndarray, pivot_table_df: DataFrame, pivots: np.ndarray
) -> DataFrame:
    def assign_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, assignment in _iter_assignments(batches, centroids, pivots):
            yield pa.record_batch(
                [ids, assignment.cluster, assignment.distance],
                ["vec_id", "cluster", "distance"],
            )

    return stored(
        pivot_table_df.mapInArrow(
            assign_clusters, "vec_id long, cluster int, distance long"
        )
    )


def _iter_assignments(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, Assignment]]:
    """Yield the ids, points and nearest-centroid assignments for each chunk of the pivot table."""
    centroids_to_pivots = pivot_distances(centroids, pivots)
    chunk_size = _BOUNDS_BATCH_SIZE // max(len(centroids), 1) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            points = as_matrix(chunk["point"], pivots.shape[1])
            points_to_pivots = as_matrix(chunk["to_pivots"], len(pivots), float)
            yield chunk["vec_id"], points, nearest_centroids(
                points, points_to_pivots, centroids, centroids_to_pivots
            )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
