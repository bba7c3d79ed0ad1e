"""Tests for integer k-means, using brute-force Lloyd's algorithm as the reference."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from wardledger.llm.clustering import (
    KMeansConfig,
    assign_vectors,
    choose_pivots,
    cluster_vectors,
    nearest_centroids,
    pivot_distances,
)
from wardledger.llm.frames import read_table
from wardledger.llm.queries import vector_clusters
from wardledger.sources.literals import create_literal_df


def table(spark, rows):
    vectors_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return vectors_df.withColumns(
        {
            name: lit("mine")
            for name in ("cluster", "Distance", "point", "to_pivots", "a.b")
        }
    )


def brute_force_nearest_centroids(points, centroids):
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def reference_kmeans(rows, config: KMeansConfig):
    """Run Lloyd's algorithm and return the (id, cluster, distance) assignments and the centroids."""
    points = np.array(
        [[math.floor(config.scale * value) for value in vector] for _, vector in rows]
    )
    hashes = [
        (
            "none"
            if vec_id is None
            else sha256(f"{config.seed}:{vec_id}".encode()).hexdigest()
        )
        for vec_id, _ in rows
    ]
    centroids = np.array(
        [point for _, point in sorted(zip(hashes, points.tolist()))[: config.clusters]]
    )
    for _ in range(config.iterations):
        clusters, _ = brute_force_nearest_centroids(points, centroids)
        for cluster in set(clusters):
            centroids[cluster] = (
                points[clusters == cluster].sum(axis=0) // (clusters == cluster).sum()
            )
    clusters, distances = brute_force_nearest_centroids(points, centroids)
    return (
        list(
            zip([vec_id for vec_id, _ in rows], clusters.tolist(), distances.tolist())
        ),
        centroids.tolist(),
    )


def assert_matches_reference_kmeans(result, rows, config):
    members, centroids = reference_kmeans(rows, config)
    assert Counter(map(tuple, result.members.collect())) == Counter(members)
    cluster_distances = [
        [distance for _, cluster, distance in members if cluster == i]
        for i in range(len(centroids))
    ]
    expected = [
        (i, point, len(cluster_distances[i]), sum(cluster_distances[i]))
        for i, point in enumerate(centroids)
    ]
    assert sorted(result.centroids.collect()) == expected


def assign_with_pivots(points, centroids, num_pivots):
    pivots = choose_pivots(centroids, num_pivots)
    return nearest_centroids(
        points,
        pivot_distances(points, pivots),
        centroids,
        pivot_distances(centroids, pivots),
    )


@settings(deadline=None, max_examples=300)
@given(
    arrays(np.int64, (24, 2), elements=st.integers(-4, 4)),
    st.integers(1, 4),
    st.sampled_from([1, 3, 10**8]),
)
def test_pivot_pruning_matches_brute_force_including_ties(vectors, num_pivots, scale):
    points = vectors[8:] * scale
    centroids = vectors[:8] * scale
    assert np.array_equal(
        assign_with_pivots(points, centroids, num_pivots)[:2],
        brute_force_nearest_centroids(points, centroids),
    )


def test_pivot_pruning_skips_most_distance_computations_for_separated_clusters():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (40, 16))
    points = centroids[rng.integers(40, size=2000)] + rng.integers(-30, 30, (2000, 16))
    nearest = assign_with_pivots(points, centroids, 12)
    assert np.array_equal(nearest[:2], brute_force_nearest_centroids(points, centroids))
    assert nearest.measured < 2 * len(points)


def test_handles_duplicates_ties_null_ids_and_invalid_vectors(spark):
    vectors = np.random.default_rng(1).integers(-6, 6, (400, 3)) / 4
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        (7, [1.0, 1.0, -1.0]),
        (7, [1.0, 1.0, -1.0]),
        (None, [0.0, -0.0, -1e-9]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    config = KMeansConfig(clusters=9, dimensions=3, scale=4, pivots=2)
    result = cluster_vectors(
        table(spark, [*rows, *enumerate(invalid_vectors, 1000)]), config
    )
    assert_matches_reference_kmeans(result, rows, config)


def test_handles_fewer_vectors_than_clusters_and_an_empty_cluster(spark):
    rows = [(1, [0.5]), (2, [0.5]), (None, [-3.0])]
    config = KMeansConfig(dimensions=1)
    result = cluster_vectors(table(spark, rows), config)
    assert_matches_reference_kmeans(result, rows, config)
    assert [row.size for row in sorted(result.centroids.collect())] == [2, 0, 1]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [1.0])]], ids=["empty", "unusable"]
)
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_clusters(spark, str(tmp_path)).collect() == []


def test_raises_when_distances_would_overflow(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        cluster_vectors(
            table(spark, [(1, [1e30]), (2, [-1e30])]), KMeansConfig(dimensions=1)
        )


def test_assigns_new_vectors_to_nearest_stored_centroid(spark):
    vectors = np.random.default_rng(2).integers(-5, 5, (207, 3))
    config = KMeansConfig(dimensions=3, scale=1, pivots=2)
    points, centroids = vectors[7:], vectors[:7]
    centroids_df = create_literal_df(
        spark,
        [*enumerate(centroids.tolist())][::-1],
        "cluster int, centroid array<long>",
    )
    vectors_df = table(
        spark,
        [*enumerate(points.astype(float).tolist()), (900, None), (901, [math.nan] * 3)],
    )
    expected = list(
        zip(range(len(points)), *brute_force_nearest_centroids(points, centroids))
    )
    assert (
        sorted(assign_vectors(vectors_df, centroids_df, config).collect()) == expected
    )
    assert assign_vectors(table(spark, []), centroids_df, config).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(1, [4])], [(0, [4, 4])], [(0, None)], [(0, [1]), (1, [2]), (2, [3])]]
)
def test_rejects_centroids_incompatible_with_config(spark, rows):
    centroids_df = create_literal_df(spark, rows, "cluster int, centroid array<long>")
    with pytest.raises(ValueError, match="expected 1 to 2 centroids"):
        assign_vectors(
            table(spark, [(1, [1.0])]),
            centroids_df,
            KMeansConfig(clusters=2, dimensions=1),
        )


def test_vector_clusters_match_reference_on_sample_embeddings(spark, sf_dir):
    members, centroids = reference_kmeans(
        read_table(spark, sf_dir, "embeddings")["vec_id", "embedding"].collect(),
        KMeansConfig(),
    )
    inertias = Counter()
    for _, cluster, distance in members:
        inertias[cluster] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    report_df = vector_clusters(spark, sf_dir)
    assert report_df.schema.simpleString() == (
        "struct<vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,centroid_sha256:string>"
    )
    expected = [
        (*member, inertias[member[1]], inertias.total(), digests[member[1]])
        for member in members
    ]
    assert sorted(report_df.collect()) == sorted(expected)
