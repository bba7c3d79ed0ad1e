"""Tests for source mixing: token budgets against hand-computed values, and sampling against a sequential epoch scan."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, count, pairwise

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import documents, make_edge_case_rows, collect_checked_results
from wardledger.llm.frames import read_table
from wardledger.llm.mixing import MixConfig, Weights, allocate_budgets, mix_sources
from wardledger.llm.queries import TRAINING_MIX, training_mix

ORIGIN_SCHEMA = "lang string, source string"


def words(num_words: int) -> str:
    return "word " * num_words


def reference_leaf_budgets(
    budget: int, tokens: dict[tuple, int], config: MixConfig, depth: int = 0
) -> dict[tuple, int]:
    """Compute leaf budgets recursively: allocate by weight, cap each child at capacity, and redistribute the excess."""
    if depth == 3:
        return dict.fromkeys(tokens, budget)
    children = defaultdict(dict)
    level_weights = (config.domains, config.languages, config.sources)[depth]
    for leaf, size in tokens.items():
        children[leaf[depth]][leaf] = size
    weight = {
        name: level_weights.named.get(name, level_weights.others) for name in children
    }
    capacity = {
        name: sum(leaves.values()) * config.max_epochs
        for name, leaves in children.items()
    }
    order = sorted(children, key=lambda name: (capacity[name] / weight[name], name))
    allocations = []
    for i, name in enumerate(order):
        allocations.append(
            min(
                capacity[name],
                (budget - sum(allocations))
                * weight[name]
                / sum(map(weight.get, order[i:])),
            )
        )
    budgets = {}
    for name, (start, end) in zip(
        order, pairwise(int(total + 0.5) for total in accumulate([0, *allocations]))
    ):
        budgets |= reference_leaf_budgets(
            end - start, children[name], config, depth + 1
        )
    return budgets


def reference_sample_hash(seed: int, epoch: int, doc_id: int, text: str) -> int:
    state = 42
    for value, num_bytes in (
        (seed, 4),
        (epoch, 8),
        (doc_id, 8),
        (xxh64_intdigest(text.encode(), 42), 8),
    ):
        state = xxh64_intdigest(value.to_bytes(num_bytes, "little"), state)
    return state >> 1


def test_reallocates_unused_budget_to_sibling_nodes_first(spark):
    sizes = {
        ("en", "a"): 10,
        ("en", "b"): 1000,
        ("de", "a"): 20,
        ("de", "b"): 5,
        ("en", "c"): 1000,
        ("xx", "c"): 50,
    }
    docs = documents(
        spark,
        [(1, words(size), *leaf) for leaf, size in sizes.items()],
        more=ORIGIN_SCHEMA,
    )
    config = MixConfig(
        {"a": "web", "b": "web"},
        Weights({"web": 3}),
        Weights({"xx": 0}),
        tokens=800,
        max_epochs=2,
    )

    def collect_budgets(total_tokens: int) -> dict:
        leaves = allocate_budgets(docs, replace(config, tokens=total_tokens)).collect()
        return {(leaf.lang, leaf.source): leaf.budget for leaf in leaves}

    assert collect_budgets(800) == {
        ("en", "a"): 20,
        ("en", "b"): 530,
        ("de", "a"): 40,
        ("de", "b"): 10,
        ("en", "c"): 200,
    }
    assert collect_budgets(4000) == {
        ("en", "a"): 20,
        ("en", "b"): 2000,
        ("de", "a"): 40,
        ("de", "b"): 10,
        ("en", "c"): 1930,
    }
    assert sum(collect_budgets(7).values()) == 7


@pytest.mark.usefixtures("as_if_large")
def test_samples_shortest_epoch_prefix_that_meets_each_leaf_budget(spark):
    rows = [
        (i, words(i % 9), "en" if i % 5 else "de", "abbbbbbc"[i % 8])
        for i in range(9000)
    ]
    docs = documents(
        spark, rows, "epoch", "Domain", "draw", "tokens", more=ORIGIN_SCHEMA
    )
    config = MixConfig(sources=Weights({"c": 0.3}), max_epochs=3, seed=5)
    columns = "lang", "source", "epoch", "draw", "doc_id", "n_tokens"
    all_rows = sorted(
        collect_checked_results(
            mix_sources(docs, replace(config, tokens=10**12)), *columns
        )
    )
    assert Counter(row[4] for row in all_rows) == {
        doc_id: 3 for doc_id, text, _, _ in rows if text
    }

    budgets = {
        (row.lang, row.source): row.budget
        for row in allocate_budgets(docs, config).collect()
    }
    assert sum(budgets.values()) == sum(i % 9 for i in range(9000))
    expected = []
    for row in all_rows:
        if budgets[row[:2]] > 0:
            budgets[row[:2]] -= row[-1]
            expected.append(row)
    assert (
        sorted(
            collect_checked_results(mix_sources(docs.repartition(7), config), *columns)
        )
        == expected
    )

    doc_ids_by_epoch = defaultdict(list)
    for row in all_rows:
        doc_ids_by_epoch[row[2]].append(row[4])
    assert doc_ids_by_epoch[0] != doc_ids_by_epoch[1]


def test_single_epoch_samples_each_non_blank_edge_case_row_once(spark):
    rows = [
        (*row, [None, "en"][i % 2], [None, "", "a"][i % 3])
        for i, row in enumerate(make_edge_case_rows())
    ]
    mixed_df = mix_sources(
        documents(spark, rows + rows[4:6], more=ORIGIN_SCHEMA), MixConfig(max_epochs=1)
    )
    non_blank_rows = [row for row in rows + rows[4:6] if (row[1] or "").strip()]
    assert Counter(
        collect_checked_results(mixed_df, "doc_id", "text", "lang", "source")
    ) == Counter(non_blank_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(documents(spark, [], more=ORIGIN_SCHEMA), MixConfig()).collect()
        == []
    )


def test_rejects_invalid_configs():
    for factory in (
        lambda: Weights({"a": -1}),
        lambda: Weights(others=float("nan")),
        lambda: MixConfig(max_epochs=0),
    ):
        with pytest.raises(ValueError):
            factory()


def test_training_mix_matches_reference_on_sample_documents(spark, sf_dir):
    docs_by_leaf, expected = defaultdict(list), []
    for row in read_table(spark, sf_dir, "documents").collect():
        docs_by_leaf[TRAINING_MIX.domain_of[row.source], row.lang, row.source].append(
            (row.doc_id, row.text)
        )
    tokens = {
        leaf: sum(len(text.encode().split()) for _, text in docs)
        for leaf, docs in docs_by_leaf.items()
    }
    for leaf, budget in reference_leaf_budgets(
        sum(tokens.values()), tokens, TRAINING_MIX
    ).items():
        epochs = (
            sorted(
                (epoch, reference_sample_hash(0, epoch, *doc), *doc)
                for doc in docs_by_leaf[leaf]
            )
            for epoch in count()
        )
        doc_iter = (doc for epoch in epochs for doc in epoch)
        while budget > 0:
            epoch, sample_hash, doc_id, text = next(doc_iter)
            expected.append(
                (doc_id, *leaf, epoch, len(text.encode().split()), sample_hash)
            )
            budget -= expected[-1][-2]
    assert sorted(training_mix(spark, sf_dir).collect()) == sorted(expected)
