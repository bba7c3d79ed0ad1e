"""Tests for gradient-boosted trees and quality scoring, evaluated on held-out rows."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_checked_results,
)
from wardledger.llm.boosting import BoostingConfig, fit_forest
from wardledger.llm.frames import read_table
from wardledger.llm.quality_classifier import (
    classify_quality,
    held_out,
    train_classifier,
)
from wardledger.llm.queries import quality_scores, train_and_score_quality
from wardledger.llm.text_statistics import BYTE_CLASSES, text_statistics
from wardledger.sources.literals import create_literal_df

LABELS_SCHEMA = "doc_id long, quality int"


def reference_text_statistics(text: bytes) -> list[float]:
    def duplicate_ratio(items: list) -> float:
        return 1 - len(set(items)) / len(items) if items else 0.0

    byte_freqs = {byte: count / len(text) for byte, count in Counter(text).items()}
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        *(
            sum(byte_freqs.get(byte, 0) for byte in byte_class)
            for byte_class in BYTE_CLASSES
        ),
        -sum(freq * np.log2(freq) for freq in byte_freqs.values()),
        *np.log1p(
            [
                len(words),
                len(text) / max(len(words), 1),
                len(words) / max(len(lines), 1),
            ]
        ),
        len(set(words)) / max(len(words), 1),
        max(Counter(words).values(), default=0) / max(len(words), 1),
        duplicate_ratio(list(zip(words, words[1:], words[2:]))),
        duplicate_ratio(lines),
    ]


def reference_forest_prediction(forest, row) -> float:
    margin = forest.prior
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def reference_tree_margins(
    features, gradient, hessian, depth: int, config: BoostingConfig
) -> np.ndarray:
    """Return one tree's margin update for each row, using an exhaustive split search at each node."""

    def score_node(mask) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + config.shrinkage)

    updates = np.full(
        len(features),
        -config.learning_rate * gradient.sum() / (hessian.sum() + config.shrinkage),
    )
    splits = (
        [
            values <= threshold
            for values in features.T
            for threshold in np.unique(values)
        ]
        if depth
        else []
    )
    valid_splits = [
        left
        for left in splits
        if min(left.sum(), (~left).sum()) >= config.min_leaf_rows
    ]
    best = max(
        valid_splits,
        key=lambda left: score_node(left) + score_node(~left),
        default=None,
    )
    if (
        best is not None
        and score_node(best) + score_node(~best) - score_node(best | ~best)
        > config.min_gain
    ):
        for mask in (best, ~best):
            updates[mask] = reference_tree_margins(
                features[mask], gradient[mask], hessian[mask], depth - 1, config
            )
    return updates


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 0] > 0.3) != (features[:, 2] > -0.4)
    forest = fit_forest(features[:3000], labels[:3000])
    assert np.mean((forest.predict(features[3000:]) > 0.5) == labels[3000:]) > 0.95
    assert forest.predict(features[3000:]) == pytest.approx(
        [reference_forest_prediction(forest, row) for row in features[3000:]]
    )


def test_trees_match_exhaustive_split_search():
    rng = np.random.default_rng(1)
    config = BoostingConfig(trees=5, depth=3)
    features = rng.integers(20, size=(500, 3)).astype(float)
    labels = (features[:, 0] * features[:, 1] + rng.normal(0, 40, 500) > 80).astype(
        float
    )
    margins = np.full(500, np.log((labels.sum() + 1) / (501 - labels.sum())))
    for _ in range(config.trees):
        probs = 1 / (1 + np.exp(-margins))
        margins += reference_tree_margins(
            features, probs - labels, probs * (1 - probs), config.depth, config
        )
    assert fit_forest(features, labels, config).predict(features) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aab  \n\n\t\rÉ7#.", max_size=30).map(str.encode),
        min_size=2,
        max_size=8,
    )
)
def test_batch_statistics_match_per_text_reference(texts):
    actual = text_statistics(pa.array(texts, pa.binary())[1:])
    assert actual == pytest.approx(
        np.array([reference_text_statistics(text) for text in texts[1:]])
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (i, generate_text(50, i).upper() if i % 3 == 0 else generate_text(50, i))
        for i in range(120)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(90)]
    labels += [(None, 1), (1, None), (2, 7), (4, 0), (5, 1), (1001, 0), (5000, 1)]
    docs = documents(
        spark, rows + make_edge_case_rows(), "score", "Predicted", "quality"
    )
    forest = train_classifier(
        docs, create_literal_df(spark, labels, LABELS_SCHEMA), max_rows=80
    )
    scored = collect_checked_results(
        classify_quality(docs, forest), "doc_id", "text", "score", "predicted"
    )
    assert len(scored) == len(rows + make_edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored
    )
    assert all(
        predicted == (doc_id % 3 > 0)
        for doc_id, _, _, predicted in scored
        if doc_id in range(90, 120)
    )
    assert len({score for _, text, score, _ in scored if not text}) == 1


def test_handles_empty_documents_and_labels(spark):
    forest = train_classifier(
        documents(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert classify_quality(documents(spark, []), forest).collect() == []
    assert set(
        collect_checked_results(
            classify_quality(documents(spark, make_edge_case_rows()), forest), "score"
        )
    ) == {(0.5,)}


def test_predicts_held_out_labels_without_leakage(spark, sf_dir):
    labels_df = read_table(spark, sf_dir, "labels")
    quality_by_id = dict(labels_df.select("doc_id", "quality").collect())
    report = quality_scores(spark, sf_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in report
    )
    held_out_rows = [
        row for row in report if row.held_out and row.doc_id in quality_by_id
    ]
    assert (
        np.mean([row.predicted == quality_by_id[row.doc_id] for row in held_out_rows])
        > 0.92
    )

    flipped_df = labels_df.withColumn(
        "quality", when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    rescored_df = train_and_score_quality(
        read_table(spark, sf_dir, "documents").repartition(5), flipped_df
    )
    assert dict(rescored_df.select("doc_id", "score").collect()) == {
        row.doc_id: row.score for row in report
    }


def test_report_matches_per_document_reference(spark, sf_dir):
    texts = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    features_by_id = {
        doc_id: reference_text_statistics(text.encode()) for doc_id, text in texts
    }
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").collect()
    train_labels = {
        doc_id: quality for doc_id, quality in labels if crc32(str(doc_id).encode()) % 5
    }
    forest = fit_forest(
        np.array([features_by_id[doc_id] for doc_id in train_labels]),
        np.array(list(train_labels.values())),
    )
    scores = dict(quality_scores(spark, sf_dir).select("doc_id", "score").collect())
    assert scores == pytest.approx(
        {
            doc_id: reference_forest_prediction(forest, row)
            for doc_id, row in features_by_id.items()
        }
    )
