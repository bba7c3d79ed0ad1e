"""Tests for SimHash near-duplicate clustering against a brute-force pairwise reference."""

from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.compare import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_checked_results,
)
from wardledger.llm.frames import read_table, stored
from wardledger.llm.queries import simhash_components
from wardledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from wardledger.sources.literals import create_literal_df

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def find_connected_components(nodes, links) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in links:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_clusters(rows) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    component_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        component_ids.setdefault(components[fingerprint], doc_id)
    return Counter(
        (doc_id, fingerprint, component_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.fixture
def rows():
    original = generate_text(1500, 0)
    near_duplicates = [(i, f"{original} {generate_text(i, i)}") for i in range(25)]
    return [
        *near_duplicates,
        (30, "One  Two"),
        (31, "one\ttwo"),
        (32, "É"),
        (33, "é"),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_links_yield_same_components_as_pairwise_comparison(spark, distance):
    rng = Random(distance)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(150):
        bits_to_flip = rng.sample(
            [0, 1, 2, 7, 19, 31, 32, 33, 40, 50, 61, 62], rng.randint(1, 5)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    links = link_fingerprints(
        create_literal_df(spark, zip(set(fingerprints)), "fingerprint long"), distance
    ).collect()
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_clusters_match_reference_on_near_duplicates_and_edge_cases(spark, rows):
    actual = near_duplicate_groups(
        documents(spark, rows, "fingerprint", "component")
    ).collect()
    assert Counter(
        (doc_id, fingerprint & ALL_BITS, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == brute_force_clusters(rows)


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    deduped_ids = collect_checked_results(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    )
    # Two different texts share doc_id 1007, so two clusters have that component ID.
    assert Counter(deduped_ids) == Counter(
        [
            *{(component_id,) for _, _, component_id in brute_force_clusters(rows)},
            (1007,),
        ]
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_shuffles_text_column_once(spark, rows):
    plan = get_physical_plan(drop_near_duplicates(stored(documents(spark, rows[-5:]))))
    assert (
        sum(
            "Exchange\nInput" in node and "text#" in node for node in plan.split("\n\n")
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_duplicate_cluster_is_salted_and_keeps_one_component_id(spark):
    rows = [(i, generate_text(20, i if i % 3 else 0)) for i in range(90)]
    clusters_df = near_duplicate_groups(documents(spark, rows))
    assert "_salt" in get_physical_plan(clusters_df)
    assert sorted(clusters_df.select("doc_id", "component_id").collect()) == [
        (i, i if i % 3 else 0) for i in range(90)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sf_dir):
    expected = brute_force_clusters(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    actual = simhash_components(spark, sf_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
