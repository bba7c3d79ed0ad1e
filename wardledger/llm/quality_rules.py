"""Heuristic quality rules, applied as a cascade that short-circuits on the first rule to reject a document.

The rules are modelled on those in Rae et al. (2021). They use only built-in DataFrame functions and are
evaluated per row, without a shuffle.
"""

import math
from bisect import insort
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardledger.llm.frames import (
    WORD_PATTERN,
    bounded_sample,
    let,
    stored,
    unique_column_name,
    text_or_empty,
)
from wardledger.storage import release

_WINDOW_WORDS = 5
# Timings below this are noise and would make a rule look arbitrarily cheap.
_MIN_SECONDS = 0.005
# Benchmark a rule until its two fastest runs are within this relative tolerance, up to this many runs.
_AGREEMENT, _MOST_TIMINGS = 0.1, 6


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects` builds a predicate from the `build_signals` columns. Null is treated as false."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda signals: signals["n_words"] < 10),
    Rule(
        "repeated_phrases",
        lambda signals: 100 * signals["n_repeat_words"] > 20 * signals["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    Rule(
        "symbols", lambda signals: 100 * signals["n_symbols"] > 10 * signals["n_words"]
    ),
    Rule(
        "repeated_lines",
        lambda signals: 2 * signals["n_dup_lines"] > signals["n_lines"],
    ),
    Rule(
        "word_length",
        lambda signals: ~signals["word_chars"].between(
            2 * signals["n_words"], 20 * signals["n_words"]
        ),
    ),
    Rule("capitals", lambda signals: 2 * signals["n_capitals"] > signals["word_chars"]),
    Rule(
        "few_letters",
        lambda signals: 2 * signals["n_non_letters"] > signals["word_chars"],
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first rule to reject, or null) and the signals named in `report`.

    Rules run in the order chosen by `order_rules`. Signals not in `report` are computed only for documents that
    reach a rule using them. The order can vary between runs, which may change `rejected_by` but never `kept`.
    Null text is treated as empty. Each row is evaluated independently on its full text, regardless of id or length.
    Existing columns are preserved unless an output column has the same name. Empty input yields empty output.
    """
    ordered_rules = order_rules(docs, rules, report, sample_rows, seed)
    words_col = unique_column_name(docs, "words")
    signal_exprs = build_signals(text_or_empty(), col(words_col))
    signals_df = docs.withColumn(words_col, _words()).withColumns(
        {name: signal_exprs[name] for name in report}
    )
    signals = signal_exprs | {name: col(name) for name in report}
    rejected_by = coalesce(
        *(when(rule.rejects(signals), rule.name) for rule in ordered_rules),
        lit(None).cast("string"),
    )
    return (
        signals_df.withColumn("rejected_by", rejected_by)
        .withColumn("kept", isnull("rejected_by"))
        .drop(words_col)
    )


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = 1000,
    seed: int = 0,
) -> list[Rule]:
    """Profile the rules on at most `sample_rows` documents and sort them with `order_by_rejections_per_cost`.

    Signals in `report` are always computed, so a rule that reads only those has zero cost. Timings are rounded to
    powers of two to keep the order of similarly priced rules stable between runs.
    """
    texts = bounded_sample(
        docs, sample_rows, struct("doc_id", octet_length("text")), seed
    ).select("text")
    signal_exprs = build_signals(text_or_empty(), col("words"))
    sample_df = stored(
        texts.withColumn("words", _words()).withColumns(
            {name: signal_exprs[name] for name in report}
        )
    )
    trackers = [
        _SignalTracker(signal_exprs | {name: col(name) for name in report})
        for _ in rules
    ]
    conditions = [
        coalesce(rule.rejects(tracker), lit(False))
        for rule, tracker in zip(rules, trackers)
    ]
    outcome_counts = sample_df.groupBy(array(*conditions)).count().collect()
    overhead = _benchmark_condition(sample_df, lit(False))

    def estimate_cost(condition: Column) -> float:
        return 2.0 ** round(
            math.log2(
                max(_benchmark_condition(sample_df, condition) - overhead, _MIN_SECONDS)
            )
        )

    costs = [
        0 if tracker.read <= set(report) else estimate_cost(condition)
        for tracker, condition in zip(trackers, conditions)
    ]
    release(sample_df)
    return [
        rules[index] for index in order_by_rejections_per_cost(costs, outcome_counts)
    ]


class _SignalTracker(dict):
    """A mapping of signal names to columns that records accessed names in `read`."""

    def __init__(self, columns: Mapping[str, Column]):
        super().__init__(columns)
        self.read = set()

    def __getitem__(self, name: str) -> Column:
        self.read.add(name)
        return super().__getitem__(name)


def _benchmark_condition(sample_df: DataFrame, condition: Column) -> float:
    """Return the fastest time, in seconds, for a single task to scan the sample and evaluate `condition`.

    The minimum is used because compilation and concurrent jobs can only slow a run down.
    """
    writer = (
        sample_df.coalesce(1).select("*", condition).write.format("noop").mode("append")
    )
    timings = []
    while len(timings) < 2 or (
        len(timings) < _MOST_TIMINGS and timings[1] > (1 + _AGREEMENT) * timings[0]
    ):
        start = perf_counter()
        writer.save()
        insort(timings, perf_counter() - start)
    return timings[0]


def order_by_rejections_per_cost(
    costs: Sequence[float], outcome_counts: Sequence[tuple[Sequence[bool], int]]
) -> list[int]:
    """Greedily order rule indices by rejections per unit cost, counting only documents that pass earlier rules.

    `outcome_counts` holds the document count for each combination of rejection flags. Ties go to the cheaper rule.
    Zero-cost rules come first, in their original order.
    """
    order, remaining = [], list(range(len(costs)))
    while remaining:
        rejections = {
            rule: sum(count for flags, count in outcome_counts if flags[rule])
            for rule in remaining
        }
        best = max(
            remaining,
            key=lambda rule: (
                rejections[rule] / costs[rule] if costs[rule] else math.inf,
                -costs[rule],
            ),
        )
        order.append(best)
        remaining.remove(best)
        outcome_counts = [
            (flags, count) for flags, count in outcome_counts if not flags[best]
        ]
    return order


def build_signals(text: Column, words: Column) -> dict[str, Column]:
    """Build the columns available to rules: `text`, `words`, and counts of words, code points and non-blank lines."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_characters(text, r"[#*$%&|<>]"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_non_letters": _count_characters(text, r"[^\p{L}\p{M}\s]"),
        "n_lines": size(lines),
        "n_dup_lines": let(
            lines,
            lambda line_array: size(line_array) - size(array_distinct(line_array)),
        ),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    return {"text": text, "words": words} | {
        name: count.cast("long") for name, count in counts.items()
    }


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def _count_characters(text: Column, character_class: str) -> Column:
    return length(
        array_join(regexp_extract_all(text, lit(f"{character_class}+"), 0), "")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate 5-gram. Most texts have no duplicates and skip the sort."""
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    ngrams_expr = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + i] for i in range(_WINDOW_WORDS))),
    )

    def count_if_duplicated(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("phrase"), start.alias("at")),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates, let(sort_array(indexed_ngrams), _count_covered_words)
        ).otherwise(0)

    return when(
        size(words) >= _WINDOW_WORDS, let(ngrams_expr, count_if_duplicated)
    ).otherwise(0)


def _count_covered_words(by_phrase: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["phrase"].isin(
            get(by_phrase, index - 1)["phrase"], get(by_phrase, index + 1)["phrase"]
        )

    def count_newly_covered(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(_WINDOW_WORDS)
            ),
        )

    increments = let(
        sort_array(F.filter(by_phrase, is_duplicate)["at"]), count_newly_covered
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
