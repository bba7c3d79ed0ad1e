"""Tests for repeated substring removal against a brute-force sliding window reference."""

import os
from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_checked_results,
)
from wardledger.llm import repeats
from wardledger.llm.bwt import compute_lcp_array, build_suffix_array
from wardledger.llm.frames import read_table
from wardledger.llm.queries import repeated_strings
from wardledger.llm.repeats import remove_repeated_substrings


def brute_force_repeats(rows, length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(
                range(len(text)), repeat_mask.tolist().__getitem__
            )
            if is_repeat
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        expected[doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes] += 1
    return expected


def run_repeats_operator(spark, rows, length: int, **options) -> Counter:
    cleaned_df = remove_repeated_substrings(
        documents(spark, rows, "removed", "Kept_Bytes"), length, **options
    )
    actual = collect_checked_results(cleaned_df, "doc_id", "removed", "kept_bytes")
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in actual
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=120), st.integers(1, 70))
def test_lcp_array_is_exact_up_to_limit(letters, limit):
    text = [*letters, 0]
    symbols = np.array(text, np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [text[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert compute_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


def test_handles_boundaries_overlaps_and_edge_cases(spark):
    passage = "".join(Random(1).choices("abcdefgh", k=400))
    cross_doc_text = "".join(Random(2).choices("stuvw", k=300))
    rows = [
        (1, f"1{passage[:200]}1"),
        (2, f"2{passage[:200]}2"),
        (3, f"3{passage[201:]}3"),
        (4, f"4{passage[201:]}4"),
        (5, "z" * 201),
        (6, "y" * 200),
        (7, cross_doc_text[:150]),
        (8, cross_doc_text[150:]),
        (9, cross_doc_text),
        (10, "é" + "q\x00" * 100 + "é"),
        (11, "©" + "q\x00" * 100 + "è"),
        (12, generate_text(15_000, 1005)[55_000:60_000]),
        (13, "ab " * 30_000),
        *make_edge_case_rows(),
    ]
    assert run_repeats_operator(spark, rows, 200) == brute_force_repeats(rows, 200)


def test_splits_oversized_buckets_without_missing_repeats(spark, monkeypatch):
    original_search = repeats._search_block

    def search_with_size_limit(block, window):
        bucket_sizes = Counter()
        for bucket, passage in zip(
            block["home"].to_pylist(), block["bytes"].to_pylist()
        ):
            bucket_sizes[bucket] += len(passage)
        if max(bucket_sizes.values()) > 100:
            raise MemoryError("a home was not split")
        return original_search(block, window)

    monkeypatch.setattr(repeats, "_search_block", search_with_size_limit)
    shared_text = generate_text(12, 0)
    rows = [
        (i, f"{generate_text(4, i)}{shared_text[i % 7 :]}{generate_text(4, -i - 999)}")
        for i in range(90)
    ]
    rows += [(100 + i, f"{i}{'-' * (24 + i)}") for i in range(20)]
    assert run_repeats_operator(spark, rows, 24, home_bytes=100) == brute_force_repeats(
        rows, 24
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_repeats_operator(spark, [], 200)


def test_rejects_invalid_length(spark):
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), 1)


def test_report_matches_reference_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = []
    for doc_id, spans, kept_bytes in brute_force_repeats(rows, 200):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(map(tuple, repeated_strings(spark, sample_dir).collect())) == sorted(
        expected
    )
    assert any(n_removed for _, _, n_removed, _, _ in expected)
