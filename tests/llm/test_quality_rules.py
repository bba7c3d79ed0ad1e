"""Tests for the quality rule cascade: counts against a Python reference, rule ordering and short-circuiting."""

import re
import unicodedata
from collections import Counter
from random import Random

from pyspark.sql.functions import raise_error, when

from tests.compare import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_checked_results,
)
from wardledger.llm import quality_rules
from wardledger.llm.frames import read_table
from wardledger.llm.quality_rules import (
    BASE_RULES,
    Rule,
    apply_rules,
    order_by_rejections_per_cost,
    order_rules,
)
from wardledger.llm.queries import rule_verdicts

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text: str | None) -> tuple[int, ...]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().strip()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def passes_every_rule(text: str) -> bool:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = counted(text)
    category_counts = Counter(
        unicodedata.category(char) for char in b"".join(text.encode().split()).decode()
    )
    return (
        n_words >= 10
        and 5 * n_repeat_words <= n_words
        and 10 * n_symbols <= n_words
        and 2 * n_dup_lines
        <= sum(bool(line.strip()) for line in text.encode().split(b"\n"))
        and 2 * n_words <= word_chars <= 20 * n_words
        and 2 * category_counts["Lu"] <= word_chars
        and 2
        * sum(
            count
            for category, count in category_counts.items()
            if category[0] not in "LM"
        )
        <= word_chars
    )


def test_counts_match_reference_on_repetitive_and_edge_case_rows(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "#| ", "\r", "é\t"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 60))) for i in range(300)
    ] + make_edge_case_rows()
    result_df = apply_rules(
        documents(spark, rows, "kept", "N_Words", "words"), report=COUNT_COLUMNS
    )
    assert Counter(
        collect_checked_results(result_df, "doc_id", *COUNT_COLUMNS)
    ) == Counter((doc_id, *counted(text)) for doc_id, text in rows)


def test_each_rule_rejects_text_that_violates_it(spark):
    clean_text = generate_text(80, 1)
    text_by_rule = {
        None: clean_text,
        "too_short": generate_text(9, 2),
        "repeated_phrases": f"{clean_text} {clean_text[:200]}",
        "symbols": clean_text.replace(" ", "# ", 9),
        "repeated_lines": "\nhome\nback\n".join(
            generate_text(12, seed) for seed in range(9)
        ),
        "word_length": " ".join(
            generate_text(9, seed).replace(" ", "") for seed in range(12)
        ),
        "capitals": clean_text.upper(),
        "few_letters": " ".join(map(str, range(100, 150))),
    }
    actual = collect_checked_results(
        apply_rules(documents(spark, enumerate(text_by_rule.values()))),
        "rejected_by",
        "text",
        "kept",
    )
    assert {rule: text for rule, text, _ in actual} == text_by_rule
    assert [text for _, text, kept in actual if kept] == [clean_text]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = [
        ([True, True, False], 50),
        ([False, True, False], 1),
        ([False, False, True], 10),
    ]
    assert order_by_rejections_per_cost([1, 2, 1], outcomes) == [0, 2, 1]
    assert order_by_rejections_per_cost([9, 2, 0.1], outcomes) == [2, 1, 0]
    assert order_by_rejections_per_cost([3, 1, 2], []) == [1, 2, 0]
    assert order_by_rejections_per_cost([0.001, 0, 0], outcomes) == [1, 2, 0]


def test_equally_selective_rules_run_cheapest_first_unless_costly_signal_is_reported(
    spark,
):
    docs = documents(
        spark, [(i, generate_text(1500, i) * (1 + i % 2)) for i in range(60)]
    )
    costly = Rule("costly", lambda signals: signals["n_repeat_words"] > 1000)
    cheap = Rule("cheap", lambda signals: signals["n_words"] > 2000)
    assert [order_rules(docs, [costly, cheap]) for _ in range(3)] == [
        [cheap, costly]
    ] * 3
    assert order_rules(docs, [cheap, costly], report=["n_repeat_words"]) == [
        costly,
        cheap,
    ]


def test_rule_with_no_rejections_in_sample_runs_last(spark):
    noop_rule = Rule("idle", lambda signals: signals["n_repeat_words"] < 0)
    assert order_rules(
        documents(spark, make_edge_case_rows()), [noop_rule, BASE_RULES[0]]
    ) == [BASE_RULES[0], noop_rule]


def test_rules_short_circuit_after_first_rejection(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "order_rules", lambda docs, rules, *_: rules)
    raising_rule = Rule(
        "trap",
        lambda signals: when(signals["n_words"] < 10, raise_error("reached")).otherwise(
            False
        ),
    )
    assert len(
        apply_rules(
            documents(spark, make_edge_case_rows()), [BASE_RULES[0], raising_rule]
        ).collect()
    ) == len(make_edge_case_rows())


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(documents(spark, [])).collect() == []


def test_report_keeps_high_quality_documents_without_python_udfs_or_shuffle(
    spark, sf_dir
):
    report_df = rule_verdicts(spark, sf_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report_df))
    texts = dict(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    quality_by_id = dict(
        read_table(spark, sf_dir, "labels").select("doc_id", "quality").collect()
    )
    outcomes = Counter()
    for row in report_df.collect():
        assert row[1:6] == counted(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept) and row.kept == passes_every_rule(
            texts[row.doc_id]
        )
        outcomes[quality_by_id.get(row.doc_id), row.base_failed, row.kept] += 1
    assert (
        outcomes[1, False, False] < 0.02 * outcomes[1, False, True]
        and outcomes[0, False, False] > 0
    )
