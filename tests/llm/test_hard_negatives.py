"""Tests for hard negative mining and its threshold joins, using brute-force scoring as the reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from wardledger.llm.frames import read_table
from wardledger.llm.hard_negatives import MiningConfig, mine_hard_negatives
from wardledger.llm.prefix_index import PrefixIndex, min_threshold_ratio
from wardledger.llm.queries import build_training_triples
from wardledger.sources.literals import create_literal_df


def table(spark, rows):
    vectors_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    return vectors_df.withColumns(
        {
            name: lit("mine")
            for name in ("score", "Rank", "point", "row", "window", "a.b")
        }
    )


def brute_force_triples(
    rows, every: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    points = {
        vec_id: [math.floor(config.scale * value) for value in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triples = []
    for anchor in (vec_id for vec_id in points if vec_id % every == 0):
        scores = {
            other: sum(a * b for a, b in zip(points[anchor], point))
            for other, point in points.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        negatives = [other for other in ranked_ids if labels[other] != labels[anchor]]
        for positive in [
            other for other in ranked_ids if labels[other] == labels[anchor]
        ][: config.positives]:
            lower_bound, upper_bound = (
                config.least_percent * scores[positive],
                config.most_percent * scores[positive],
            )
            hard_negatives = [
                other
                for other in negatives
                if lower_bound <= 100 * scores[other] <= upper_bound
            ]
            for rank, negative in enumerate(hard_negatives[: config.negatives], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


def search_index_pairs(vectors, queries, min_scores, max_scores) -> list[tuple]:
    index = PrefixIndex(vectors, min_threshold_ratio(queries, min_scores))
    return sorted(
        pair
        for pairs in index.search(queries, min_scores, max_scores)
        for pair in zip(*pairs)
    )


def brute_force_range_search(vectors, queries, min_scores, max_scores) -> list[tuple]:
    scores = queries @ vectors.T
    query_idx, row_idx = (
        (min_scores[:, None] <= scores) & (scores <= max_scores[:, None])
    ).nonzero()
    return list(zip(query_idx, row_idx, scores[query_idx, row_idx]))


@settings(deadline=None, max_examples=300)
@given(
    arrays(np.int64, (20, 11), elements=st.integers(-3, 3)),
    arrays(np.int64, 4, elements=st.integers(0, 40)),
    st.sampled_from([1, 10**8 + 1]),
)
def test_index_range_search_matches_brute_force(vectors, min_scores, scale):
    search_args = (
        vectors[4:] * scale,
        vectors[:4] * scale,
        min_scores * scale**2,
        (min_scores + 9) * scale**2,
    )
    assert search_index_pairs(*search_args) == brute_force_range_search(*search_args)


def test_high_threshold_prunes_most_index_entries_and_candidate_pairs():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 32)) * rng.permutation(0.85 ** np.arange(32))
    vectors = (1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    search_args = vectors[:50], np.full(50, 800_000), np.full(50, 10**6)
    assert search_index_pairs(vectors, *search_args) == brute_force_range_search(
        vectors, *search_args
    )

    index = PrefixIndex(vectors, min_threshold_ratio(*search_args[:2]))
    assert sum(segment.postings.size for segment in index.segments) < vectors.size / 8
    assert (
        sum(len(pairs.row) for pairs, _ in index.candidates(*search_args[:2]))
        < 50 * len(vectors) / 4
    )


def test_handles_tied_scores_and_duplicate_vectors_across_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 5)).astype(float)
    vectors[::3], vectors[10] = vectors[0], 0
    rows = list(
        zip(
            range(-100, 200),
            vectors.tolist(),
            rng.choice([0, 0, 0, 1, 2], 300).tolist(),
        )
    )
    config = MiningConfig(
        positives=3,
        negatives=4,
        least_percent=70,
        most_percent=110,
        scale=1,
        steps=3,
        block_rows=16,
    )
    result_df = mine_hard_negatives(table(spark, rows), col("vec_id") % 5 == 0, config)
    assert sorted(result_df.collect()) == brute_force_triples(rows, 5, config)


def test_handles_few_negatives_inclusive_score_bounds_and_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0], 1),
        (1, [10.0, 3.0], 1),
        (2, [], 1),
        (3, [-5.0], 1),
        (100, [1.0, 1.0], 9),
    ]
    rows += [
        (4, [8.0], 2),
        (5, [7.9, 0.0, 4.0], 2),
        (6, [10.0], 3),
        (7, [11.0], 3),
        (8, [0.0, 2.0], 2),
        (9, [-5.0], 2),
    ]
    invalid_vectors = [None, [9.0, None], [math.nan], [9.0, math.inf]]
    invalid_rows = [(20 + i, vector, 2) for i, vector in enumerate(invalid_vectors)] + [
        (30, [9.0], None),
        (None, [9.0], 2),
    ]
    vectors_df = table(spark, [*rows, *invalid_rows, rows[5], (6, [9.0], 4)])
    result_df = mine_hard_negatives(
        vectors_df, col("vec_id") % 100 == 0, MiningConfig(scale=1, steps=2)
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 6, 10, 10),
        (0, 1, 2, 4, 10, 8),
        (0, 2, 1, 8, 0, 0),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], 1)], [(0, [], 1)]],
    ids=["empty", "no anchor", "only an anchor"],
)
def test_returns_empty_result_with_schema_when_no_triples_exist(spark, rows):
    result_df = mine_hard_negatives(
        table(spark, rows), col("vec_id") == 0, MiningConfig(steps=1)
    )
    assert result_df.collect() == [] and result_df.schema.simpleString() == (
        "struct<anchor_id:bigint,positive_id:bigint,rank:int,negative_id:bigint,"
        "positive_score:bigint,negative_score:bigint>"
    )


def test_triples_match_brute_force_on_sample_embeddings(spark, sf_dir):
    vectors_df = read_table(spark, sf_dir, "embeddings")
    expected = brute_force_triples(
        vectors_df["vec_id", "embedding", "label"].collect(), every=100
    )
    assert expected and sorted(build_training_triples(vectors_df).collect()) == expected
