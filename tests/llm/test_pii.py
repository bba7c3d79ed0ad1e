"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from itertools import product
from zlib import crc32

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
from wardledger.llm import queries
from wardledger.llm.frames import read_table
from wardledger.llm.pii import (
    find_pii,
    mask_pii,
    sample_windows,
    predict_spans,
    train_pii_tagger,
)
from wardledger.llm.pii_examples import (
    Example,
    generate_labelled_examples,
    split_labelled_passages,
)
from wardledger.llm.pii_patterns import find_pattern_spans
from wardledger.llm.pii_spellings import VALUE_FORMATS
from wardledger.llm.tagger import init_tagger, viterbi

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    "_",
    "+",
    " ",
    "(",
    ")",
    "1",
    "25",
    "256",
    "0",
    "1.2.",
    "4111",
    "1111",
    "é",
    "٣",
]
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "4111 1111-1111 1111", "x@y.z"]), max_size=25
).map("".join)


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return re.findall("[0-9]", value)

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sf_dir):
    return train_pii_tagger(read_table(spark, sf_dir, "documents"))


@settings(deadline=None, max_examples=1000)
@given(TEXTS)
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_patterns_avoid_catastrophic_backtracking_on_long_runs():
    assert (
        find_pattern_spans(
            "a" * 500_000 + " @ " + "1" * 500_000 + " " + "9" * 5000 + ".1.1.1"
        )
        == []
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = init_tagger(np.arange(6), 3, rng)
    model = model._make(weights.astype(float) for weights in model)
    symbols = rng.integers(6, size=(9, 4))
    tags = rng.integers(3, size=(9, 4))
    loss, gradients = model.loss_and_gradient(symbols, tags)
    for weights, gradient in zip(model, gradients):
        delta = rng.normal(0, 1e-7, weights.shape)
        weights += delta
        assert model.loss_and_gradient(symbols, tags)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weights -= delta


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 40))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0, :10] += 5

    def score_path(path, window):
        return (
            scores[range(5), path, window].sum()
            + transitions[path[:-1], path[1:]].sum()
        )

    best_paths = [
        max(product(range(3), repeat=5), key=lambda path: score_path(path, window))
        for window in range(40)
    ]
    assert viterbi(scores, transitions).T.tolist() == list(map(list, best_paths))


def recall_and_precision(tagger, formats) -> tuple[float, float]:
    """Return recall and precision on unseen values and texts. Spans must match on kind, start and end."""
    examples = generate_labelled_examples(
        [Example(generate_text(40, seed), []) for seed in range(50)],
        1000,
        300,
        99,
        formats,
    )
    predictions = predict_spans([example.text for example in examples], tagger)
    true_positives = sum(
        len(set(example.spans) & set(spans))
        for example, spans in zip(examples, predictions)
    )
    return true_positives / sum(
        len(example.spans) for example in examples
    ), true_positives / sum(map(len, predictions))


def test_tagger_detects_held_out_spans(tagger):
    assert min(recall_and_precision(tagger, VALUE_FORMATS)) >= 0.95


def test_tagger_generalizes_to_unseen_formats(spark, sf_dir):
    held_out_formats = [
        fmt
        for fmt in VALUE_FORMATS
        if fmt.kind and crc32(fmt.template.encode()) % 5 == 0
    ]
    train_formats = [fmt for fmt in VALUE_FORMATS if fmt not in held_out_formats]
    model = train_pii_tagger(
        read_table(spark, sf_dir, "documents"), spellings=train_formats
    )
    assert len({fmt.kind for fmt in held_out_formats}) == 4
    assert (
        min(
            recall_and_precision(
                model, held_out_formats + [fmt for fmt in train_formats if not fmt.kind]
            )
        )
        >= 0.9
    )


def test_tagger_uses_characters_and_preceding_context(tagger):
    pairs = [
        ("jane at example dot com", "jane an example lot com"),
        ("phone: 2025550143", "order: 2025550143"),
    ]
    predictions = predict_spans(
        [f"some plain words {text} and then more" for pair in pairs for text in pair],
        tagger,
    )
    assert predictions == [[("email", 17, 40)], [], [("phone", 24, 34)], []]


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 30))
def test_passage_splitting_preserves_text_and_labels(text, max_length):
    def get_char_labels(example: Example) -> list[set]:
        return [
            {kind for kind, start, end in example.spans if start <= i < end}
            for i in range(len(example.text))
        ]

    passages = split_labelled_passages(text, max_length)
    assert "".join(passage.text for passage in passages) == text and all(
        len(chunk) <= max_length for chunk, _ in passages
    )
    assert [
        label for passage in passages for label in get_char_labels(passage)
    ] == get_char_labels(Example(text, find_pattern_spans(text)))


def test_training_includes_spans_near_end_of_long_documents(spark):
    phones = [f"+44 20 7946 0{suffix}" for suffix in range(100, 140)]
    rows = [
        (i, f"1. {generate_text(2000, i)} {phone} {generate_text(20, i)}")
        for i, phone in enumerate(phones)
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    windows = sample_windows(docs, sample_rows=100, max_windows=60, seed=0)
    assert (
        len(windows) == 60
        and sorted(
            text[start:end] for text, spans in windows for _, start, end in spans
        )
        == phones
    )
    model = train_pii_tagger(docs, max_windows=60, steps=100, spellings=[])
    assert predict_spans(
        [f"hafi la +44 20 7946 0999 {generate_text(9, 0)}"], model
    ) == [[("phone", 8, 24)]]


def test_detects_full_span_across_window_boundaries(tagger):
    address = "jane.doe(at)example.org"
    filler = "some plain words " * 30
    texts = [f"{filler[:offset]} {address} {filler}" for offset in range(285, 330)]
    assert predict_spans(texts, tagger) == [
        [("email", offset + 1, offset + 1 + len(address))] for offset in range(285, 330)
    ]


def test_masks_only_pii_in_standard_and_nonstandard_formats(spark, tagger):
    cases = {
        "😀 write to ann@example.org or bob [at] example [dot] com today": "😀 write to <EMAIL> or <EMAIL> today",
        "call +1 (202) 555-0143 or else (202) 555-0199 soon": "call <PHONE> or else <PHONE> soon",
        "paid by 4111 1111 1111 1111 and 3782 822463 10005 from 192.0.2.7": "paid by <CARD> and <CARD> from <IP>",
        "order 4111111111111112 of 2024-05-06 at 999.1.1.1 in version 4.0.": None,
        "10.0.0.1@example.org": "<EMAIL>",
    }
    rows = [*enumerate(cases), *make_edge_case_rows()]
    masked = collect_checked_results(
        mask_pii(documents(spark, rows, "Spans", "masked"), tagger), "text", "masked"
    )
    assert len(masked) == len(rows)
    assert dict(masked) == {text: cases.get(text) or text or "" for _, text in rows}


def test_training_and_detection_handle_empty_input(spark):
    empty_df = documents(spark, [])
    assert find_pii(empty_df, train_pii_tagger(empty_df, steps=2)).collect() == []


def test_report_matches_reference_on_sample_data(spark, sf_dir, tagger, monkeypatch):
    monkeypatch.setattr(queries, "train_pii_tagger", lambda docs: tagger)
    texts = dict(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    report = queries.personal_data(spark, sf_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            serialized_spans
        ) == bool(row.spans)


def test_report_includes_spans_detected_only_by_tagger(
    spark, tagger, monkeypatch, tmp_path
):
    kind_by_value = {
        "202.555.0143": "phone",
        "202 555 0143": "phone",
        "0171 2345678": "phone",
        "jane at example dot com": "email",
        "JANE(AT)EXAMPLE.COM": "email",
        "4111.1111.1111.1111": "card",
        "192[.]0[.]2[.]44": "ip",
    }
    rows = [
        (i, f"plain words {value} {generate_text(12, i)}")
        for i, value in enumerate(kind_by_value)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "train_pii_tagger", lambda docs: tagger)
    report = sorted(queries.personal_data(spark, str(tmp_path)).collect())
    assert [row.spans for row in report] == [
        f"{kind}:12:{12 + len(value)}" for value, kind in kind_by_value.items()
    ]
    assert {row[1:6] for row in report} == {(0, 0, 0, 0, sha256().hexdigest())}
