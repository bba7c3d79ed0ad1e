"""Test the distributed operators against brute-force implementations in plain Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, permutations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from tests.sessions import session_settings
from wardledger.operators.baskets import mine_association_rules
from wardledger.operators.graphs import connected_components, page_rank, find_roots
from wardledger.operators.joins import lookup_strict
from wardledger.operators.ordered import (
    earliest_after,
    latest_at_or_before,
    number_rows,
)
from wardledger.operators.quantiles import exact_quantiles
from wardledger.operators.sessions import merge_spans, aggregate_time_spans
from wardledger.operators.similarity import find_one_edit_pairs
from wardledger.sources.literals import create_literal_df

NOON = datetime(2025, 3, 1, 12)


@pytest.fixture
def rng():
    return random.Random(1)


def test_rows_are_numbered_across_partitions(spark, rng):
    values = [rng.choice([None, *range(50)]) for _ in range(500)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = number_rows(
            create_literal_df(spark, zip(values), "value int"),
            [desc_nulls_last("value")],
            "number",
        )
    expected = sorted(values, key=lambda value: 1 if value is None else -value)
    assert sorted((row.number, row.value) for row in numbered.collect()) == list(
        enumerate(expected, start=1)
    )


def test_asof_joins_match_brute_force(spark, rng):
    def make_keyed_timestamps(count):
        return [
            (rng.randrange(4), NOON + timedelta(minutes=20 * rng.randrange(60)))
            for _ in range(count)
        ]

    probes = set(make_keyed_timestamps(150))
    events = [(*row, rng.randrange(9)) for row in make_keyed_timestamps(70)]
    schema = "key int, at timestamp_ntz"
    dfs = create_literal_df(spark, probes, schema), create_literal_df(
        spark, events, f"{schema}, id int"
    )
    before = {
        (key, ts): max(
            (e[1:] for e in events if e[0] == key and e[1] <= ts), default=None
        )
        for key, ts in probes
    }
    after = {
        (key, ts): min(
            (e[1:] for e in events if e[0] == key and e[1] > ts), default=None
        )
        for key, ts in probes
    }
    for asof_join, expected in ((latest_at_or_before, before), (earliest_after, after)):
        assert {
            (key, ts): event
            for key, ts, event in asof_join(*dfs, ["key"], "at", "event").collect()
        } == expected


def test_quantiles_are_exact_within_and_across_buckets(spark, rng):
    groups = {
        "one": [5],
        "even": [1, 2, 3, 4],
        "copies": [7] * 90 + list(range(10)),
        "narrow": [10**9 + rng.randrange(99) for _ in range(101)],
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(300)],
    }
    quantiles = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    df = create_literal_df(
        spark,
        ((key, value) for key, values in groups.items() for value in values),
        "key string, value long",
    )
    expected = {
        key: [sorted(v)[math.ceil(q * len(v)) - 1] for q in quantiles.values()]
        for key, v in groups.items()
    }
    assert {
        key: actual
        for key, *actual in exact_quantiles(df, ["key"], "value", quantiles).collect()
    } == expected


def test_gap_equal_to_threshold_continues_session(spark):
    gap = timedelta(minutes=10)
    times = [
        NOON,
        NOON,
        NOON + gap,
        NOON + 2 * gap,
        NOON + 3 * gap + timedelta(microseconds=1),
    ]
    spans = aggregate_time_spans(
        create_literal_df(spark, product([1], times), "key int, at timestamp_ntz"),
        ["key"],
        "at",
        gap,
        {"n": F.count("*")},
    )
    assert sorted(merge_spans(spans, ["key"], gap).collect()) == [
        (1, NOON, times[3], 4),
        (1, times[4], times[4], 1),
    ]


def test_connected_components_of_long_chain_star_and_pairs(spark, rng):
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(201, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        create_literal_df(spark, edges, "node long, other long")
    ).collect():
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(150)),
        list(range(200, 400)),
        [500, 501],
    ]


def test_find_roots_handles_deep_forest(spark, rng):
    parents = {node: node - rng.choice([1, 1, 2]) for node in range(2, 120)} | {
        501: 500
    }

    def get_root_and_depth(node, depth=0):
        return (
            get_root_and_depth(parents[node], depth + 1)
            if node in parents
            else (node, depth)
        )

    roots_df = find_roots(
        create_literal_df(spark, parents.items(), "node long, parent long")
    )
    assert sorted(roots_df.collect()) == [
        (node, *get_root_and_depth(node)) for node in parents
    ]


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 3), (1, 3, 1), (2, 3, 1), (4, 1, 2), (0, 5, 1)],
        [(1, 2, 1), (2, 1, 5), (3, 1, 1)],
    ],
)
def test_page_rank_with_and_without_dangling_nodes(spark, edges):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weight = {node: sum(w for src, _, w in edges if src == node) for node in nodes}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        dangling_share = sum(
            scores[node] for node in nodes if not out_weight[node]
        ) / len(nodes)
        contribs = {
            node: sum(
                scores[src] * w / out_weight[src]
                for src, dst, w in edges
                if dst == node
            )
            for node in nodes
        }
        scores = {
            node: 0.15 / len(nodes) + 0.85 * (contribs[node] + dangling_share)
            for node in nodes
        }
    ranked = page_rank(
        create_literal_df(spark, edges, "sender long, receiver long, weight long"), 4
    )
    assert {row.node: row.score for row in ranked.collect()} == pytest.approx(scores)


@pytest.mark.parametrize("small_basket", [0, 4, 100])
def test_association_rules_are_complete_for_any_basket_size_threshold(
    spark, rng, small_basket
):
    baskets = [
        set(rng.sample(range(12), rng.choice([1, 2, 2, 2, 3, 3, 4])))
        for _ in range(150)
    ]
    baskets += [{*rng.sample(range(12), 7), 50, 51} for _ in range(6)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = {
        pair: count
        for pair, count in pair_counts.items()
        if count >= 3 and 5 * count >= item_counts[pair[0]]
    }

    df = create_literal_df(
        spark,
        ((key, item) for key, basket in enumerate(baskets) for item in basket),
        "key int, item int",
    )
    rules = mine_association_rules(
        df.union(df), ["key"], "item", 3, Fraction(1, 5), small_basket
    ).collect()
    assert {(row.item, row.companion): row.pair_baskets for row in rules} == expected


def test_find_one_edit_pairs_returns_each_pair_exactly_once(spark):
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
        )

    texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("aê😀", repeat=size)
    ]
    df = create_literal_df(
        spark, [*product([1], texts), (2, "aaaa")], "block int, text string"
    )
    actual = sorted(
        sorted(row[1:])
        for row in find_one_edit_pairs(df, ["block"], "text", "other").collect()
    )
    assert actual == sorted(
        sorted(pair) for pair in combinations(texts, 2) if levenshtein(*pair) == 1
    )


def test_lookup_strict_raises_only_when_duplicate_key_is_matched(spark):
    lookup_df = create_literal_df(
        spark, [(1, "a"), (2, "b"), (2, "b")], "id long, name string"
    )
    assert sorted(lookup_strict(spark.range(2), lookup_df, "id").collect()) == [
        (0, None),
        (1, "a"),
    ]
    with pytest.raises(Exception, match="more than one row matches id 2"):
        lookup_strict(spark.range(3), lookup_df, "id").count()
