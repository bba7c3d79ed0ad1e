"""Tests for line deduplication, using a brute-force comparison of each line with all earlier lines as the reference."""

import os
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import asc_nulls_last, xxhash64

from tests.compare import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_checked_results,
)
from wardledger.llm.frames import read_table
from wardledger.llm.line_dedup import deduplicate_lines
from wardledger.llm.queries import distinct_lines


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 0), (0, 1), (1, 1))
    )


def apply_random_edit(line: str, rng: Random) -> str:
    position = rng.choice(
        [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
    )
    return (
        line[:position]
        + rng.choice(["", "a", "😀"])
        + line[position + rng.randint(0, 1) :]
    )


def assert_dedup_matches_reference(spark, rows, max_edits: int) -> None:
    docs = documents(spark, rows, "n_kept_lines", "place", "number")
    sorted_df = (
        docs.select("doc_id", "text")
        .distinct()
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    )
    seen, expected_by_doc = set(), {}
    for doc_id, text in sorted_df.collect():
        kept_lines, counts = [], Counter()
        for line in (text or "").split("\n"):
            is_duplicate = False
            if line.encode().strip():
                is_duplicate = any(
                    is_within_edit_distance(line, seen_line, max_edits)
                    for seen_line in seen
                )
                counts[is_duplicate] += 1
                seen.add(line)
            kept_lines += [] if is_duplicate else [line]
        expected_by_doc[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            counts[False],
            counts[True],
        )

    deduped_df = deduplicate_lines(docs, max_edits)
    actual = collect_checked_results(
        deduped_df, "doc_id", "text", "n_kept_lines", "n_removed_lines"
    )
    assert Counter(actual) == Counter(expected_by_doc[row] for row in rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduped_df))


def make_near_duplicate_docs(length_limit: int) -> list[tuple[int, str]]:
    """Generate documents from random lines of every length below `length_limit`, plus variants a few edits away."""
    rng, lines = Random(0), ["", " ", "", " "]
    for length in range(1, length_limit):
        variants = ["".join(rng.choices("aab é", k=length))]
        for _ in range(5):
            variants.append(apply_random_edit(rng.choice(variants), rng))
        lines += variants
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]


def test_single_edit_dedup_handles_any_line_length_and_edge_case_rows(spark):
    long_line = generate_text(40_000, 1)
    one_edit_line = long_line[:40_000] + long_line[40_001:]
    two_edit_line = f"!{long_line}!"
    assert_dedup_matches_reference(
        spark,
        [
            *make_near_duplicate_docs(140),
            *make_edge_case_rows(),
            (2000, f"{long_line}\n{one_edit_line}\n\n{two_edit_line}\n"),
        ],
        1,
    )


@pytest.mark.parametrize("edits", [0, 2])
def test_supports_other_edit_distance_thresholds(spark, edits):
    assert_dedup_matches_reference(spark, make_near_duplicate_docs(16), edits)


def test_handles_many_lines_sharing_one_deletion_variant(spark):
    assert_dedup_matches_reference(
        spark,
        [(doc_id, f"item {chr(0x4E00 + doc_id)} of the list") for doc_id in range(500)],
        1,
    )


def test_empty_input_returns_no_rows(spark):
    assert_dedup_matches_reference(spark, [], 1)


def test_distinct_lines_match_reference_on_sample_documents(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    seen_by_length = defaultdict(set)
    expected = []
    for doc_id, text in sorted(
        read_table(spark, source_dir, "documents").select("doc_id", "text").collect()
    ):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            candidates = (
                other
                for delta in (-1, 0, 1)
                for other in seen_by_length[len(line) + delta]
            )
            if not line.strip() or not any(
                is_within_edit_distance(line, other, 1) for other in candidates
            ):
                kept_lines.append(line)
            seen_by_length[len(line)] |= {line} if line.strip() else set()
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                sum(bool(line.strip()) for line in kept_lines),
                len(lines) - len(kept_lines),
            )
        )
    assert sorted(distinct_lines(spark, source_dir).collect()) == expected and any(
        row[3] for row in expected
    )
