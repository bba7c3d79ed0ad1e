"""Tests for nearest neighbour search, using brute-force distances as the reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from wardledger.llm.bucket_search import generate_candidate_pairs, probe_buckets
from wardledger.llm.cross_polytope import build_random_hash, hadamard_transform
from wardledger.llm.frames import read_table
from wardledger.llm.lattice import as_lists
from wardledger.llm.neighbours import (
    SearchConfig,
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from wardledger.llm.queries import similar_vectors
from wardledger.sources.literals import create_literal_df


def table(spark, rows):
    vectors_df = create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        {name: lit("mine") for name in ("score", "rank", "buckets", "copy")}
    )


def brute_force_neighbours(
    vectors: np.ndarray, query_id: int
) -> list[tuple[float, int]]:
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return sorted(
        (distance, vec_id)
        for vec_id, distance in enumerate(distances)
        if vec_id != query_id
    )[:10]


def validate_and_compute_recall(
    result_df, vectors: np.ndarray, query_ids: range
) -> float:
    """Return recall@10 after asserting that each query has ten neighbours with correct distances and ranking."""
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]), rel=1e-12
        )
        neighbours[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(neighbours[row.query_id])
    assert list(neighbours) == list(query_ids) and all(
        len(rows) == 10 and rows == sorted(rows) for rows in neighbours.values()
    )
    id_sets = [
        (
            {i for _, i in neighbours[query_id]},
            {i for _, i in brute_force_neighbours(vectors, query_id)},
        )
        for query_id in query_ids
    ]
    return np.mean([len(actual & expected) for actual, expected in id_sets]) / 10


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / np.sqrt(8)
    )


def test_probing_starts_at_query_bucket_and_can_cover_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    lsh = build_random_hash(vectors, tables=3, bits=7, seed=0)
    assert (lsh.probes(vectors, 1) == lsh.buckets(vectors)).all()
    assert (np.sort(lsh.probes(vectors, 128)) == np.arange(3 * 128)).all()


@pytest.mark.parametrize(
    ("bits", "probes", "cell_bits"), [(9, 6, 7), (3, 2, 4), (2, 4, 1)]
)
def test_reranks_each_candidate_exactly_once_across_cells(bits, probes, cell_bits):
    vectors = np.random.default_rng(2).normal(size=(600, 6))
    query_vectors = vectors[:40]
    lsh = build_random_hash(vectors, tables=5, bits=bits, seed=0)
    item_buckets = lsh.buckets(vectors)
    probed_buckets = lsh.probes(query_vectors, probes)
    queries = pa.table(
        {
            "embedding": as_lists(query_vectors),
            "limits": as_lists(lsh.limits(query_vectors, probes)),
        }
    )

    def add_cell_buckets(rows: pa.Table, buckets: np.ndarray, cell: int) -> pa.Table:
        return rows.append_column(
            "buckets", pa.array([ids[ids >> cell_bits == cell] for ids in buckets])
        )

    reranked = []
    for cell in np.unique(probed_buckets >> cell_bits):
        block = add_cell_buckets(queries, probed_buckets, cell), add_cell_buckets(
            pa.table({"homes": as_lists(item_buckets)}), item_buckets, cell
        )
        reranked += [
            pair
            for batch in generate_candidate_pairs(*block, 6, lsh)
            for pair in zip(*batch)
        ]
    collision_counts = np.array(
        [
            np.isin(item_buckets, query_buckets).sum(axis=1)
            for query_buckets in probed_buckets
        ]
    )
    assert (
        sorted(reranked) == list(zip(*collision_counts.nonzero()))
        and collision_counts.max() == 5
    )


def test_probe_returns_only_matching_bucket_items_regardless_of_cell_size():
    buckets = pa.chunked_array([as_lists(np.array([5] * 300_000 + [7, 9, 7])[:, None])])
    [(query, item, bucket)] = probe_buckets(
        pa.chunked_array([pa.array([[7, 8], [], [9]])]), buckets
    )
    assert list(zip(query, item - 300_000, bucket)) == [(0, 0, 7), (0, 2, 7), (2, 1, 9)]


def test_recall_on_clustered_vectors_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.2, (3000, 12)
    )
    vectors = vectors * rng.uniform(0.2, 5, (3000, 1)) + 40
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries = vectors_df.where(col("vec_id") % 20 == 0)
    config = SearchConfig(bucket_rows=8, block_rows=100)
    approx_df = nearest_neighbours(vectors_df, queries, config)
    exact_df = exact_neighbours(vectors_df, queries, config)
    assert validate_and_compute_recall(exact_df, vectors, range(0, 3000, 20)) == 1
    assert (
        0.9
        <= validate_and_compute_recall(approx_df, vectors, range(0, 3000, 20))
        == pytest.approx(measure_recall(approx_df, exact_df))
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (4, [-4.0]),
        (4, [9.0, 9.0]),
    ]
    vectors_df = table(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id = 1 OR vec_id >= 10"),
        SearchConfig(bucket_rows=1, tables=1),
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    result_df = nearest_neighbours(table(spark, rows), table(spark, rows))
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, source_dir, "embeddings").collect())
        ]
    )
    assert (
        validate_and_compute_recall(
            similar_vectors(spark, source_dir), vectors, range(0, len(vectors), 100)
        )
        >= 0.9
    )
