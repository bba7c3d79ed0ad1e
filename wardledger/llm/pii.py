"""PII detection and masking, using regexes for standard formats and a trained tagger for non-standard ones."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, size, xxhash64

from wardledger.llm.batches import map_texts, sizes_to_offsets, find_run_starts
from wardledger.llm.frames import bounded_sample, document_key
from wardledger.llm.pii_examples import (
    Example,
    generate_labelled_examples,
    split_labelled_passages,
)
from wardledger.llm.pii_patterns import (
    PII_KINDS,
    Span,
    is_plausible,
    infer_number_kind,
    find_pattern_spans,
)
from wardledger.llm.pii_spellings import VALUE_FORMATS, ValueFormat
from wardledger.llm.tagger import Tagger, fit_tagger, init_tagger
from wardledger.llm.windows import tag_texts

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, learned: boolean>>"
)
_WINDOWS_SCHEMA = "windows array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"

# Each printable ASCII character gets a case-insensitive symbol id, starting at 2. Id 0 is padding, 1 is any control
# character, and U+0080 represents all non-ASCII characters. Symbols in the same group are initialised alike.
_CHARACTER_GROUPS = (
    string.ascii_lowercase + "\x80",
    string.digits,
    " ",
    "\t\n\v\f\r",
    "([{<",
    ")]}>",
    "\"'`",
    "-_/",
    ",;",
    "#$%&*^|~\\",
    "!?",
    *"@.+:=",
)
_ALPHABET = "".join(_CHARACTER_GROUPS)
_SYMBOL_GROUP_IDS = np.repeat(
    np.arange(len(_CHARACTER_GROUPS) + 2), [1, 1, *map(len, _CHARACTER_GROUPS)]
)
_SYMBOL_TABLE = np.array(
    [_ALPHABET.find(chr(code_point).lower()) + 2 for code_point in range(0x81)],
    np.uint8,
)

# PII tags (0 is non-PII). Numeric kinds are inferred from the digits later, as a small network cannot count them.
_ADDRESS, _NUMBER = 1, 2
_TRAINING_WINDOW = 80


def train_pii_tagger(
    docs: DataFrame,
    labelled_examples: Sequence[Example] = (),
    sample_rows: int = 2000,
    max_windows: int = 6000,
    steps: int = 1500,
    seed: int = 0,
    spellings: Sequence[ValueFormat] = VALUE_FORMATS,
) -> Tagger:
    """Train a PII tagger on sampled windows, synthetic examples and hand-annotated `labelled_examples`.

    Synthetic examples inject values in the `spellings` formats into the output of `sample_windows`. `sample_rows`
    limits the documents labelled, and `max_windows` limits the windows collected. Training is deterministic for
    the same documents and seed. With no documents, training examples are generated from the formats alone.
    """
    windows = sample_windows(docs, sample_rows, max_windows, seed)
    synthetic_examples = generate_labelled_examples(
        windows, 16 * steps, _TRAINING_WINDOW - 4, seed, spellings
    )
    return train_span_tagger(
        [*windows, *synthetic_examples, *labelled_examples], steps, seed
    )


def sample_windows(
    docs: DataFrame, sample_rows: int, max_windows: int, seed: int
) -> list[Example]:
    """Sample up to `max_windows` labelled training windows from any position in up to `sample_rows` documents.

    Executors label each full text with the regexes before splitting it. Windows containing a span come first.
    """

    def label_batch(texts: pa.BinaryArray) -> list[list]:
        return [
            [
                split_labelled_passages(text, _TRAINING_WINDOW - 1)
                for text in _decode_texts(texts)
            ]
        ]

    sample = bounded_sample(docs, sample_rows, document_key(), seed).select("text")
    windows = (
        map_texts(sample, _WINDOWS_SCHEMA, label_batch)
        .select(inline("windows"))
        .distinct()
    )
    rows = windows.orderBy(
        size("spans") == 0, xxhash64(lit(seed), "text", "spans")
    ).take(max_windows)
    return [Example(text, list(map(Span._make, spans))) for text, spans in rows]


def train_span_tagger(examples: Sequence[Example], steps: int, seed: int) -> Tagger:
    """Fit a new tagger on labelled texts, each randomly padded to a multiple of the training window length."""
    rng = np.random.default_rng(seed)
    lengths = np.array([len(example.text) for example in examples])
    padded_lengths = (lengths // _TRAINING_WINDOW + 1) * _TRAINING_WINDOW
    offsets = sizes_to_offsets(padded_lengths)[:-1] + rng.integers(
        padded_lengths - lengths + 1
    )
    symbols, tags = np.zeros((2, padded_lengths.sum()), np.uint8)
    for offset, example in zip(offsets, examples):
        symbols[offset : offset + len(example.text)] = _encode_symbols(example.text)
        for kind, start, end in example.spans:
            tags[offset + start : offset + end] = (
                _ADDRESS if kind == "email" else _NUMBER
            )
    tagger = init_tagger(_SYMBOL_GROUP_IDS, _NUMBER + 1, rng)
    fit_tagger(
        tagger,
        symbols.reshape(-1, _TRAINING_WINDOW).T,
        tags.reshape(-1, _TRAINING_WINDOW).T,
        steps,
        rng,
    )
    return tagger


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `spans` with the `kind`, `start` and `end` (code points, end exclusive) of each PII value in `text`.

    Spans include all regex matches plus tagger predictions that overlap none of them, flagged as `learned`. They
    are sorted by kind in `PII_KINDS` order, then by start. The tagger sees every character but cannot do arithmetic,
    so its predictions must also pass `is_plausible`. Rows are processed independently, regardless of id or text
    length. Null or empty text has no spans. An existing `spans` column is overwritten and other columns are
    preserved. Empty input produces empty output.
    """
    return map_texts(
        docs, _SPANS_SCHEMA, lambda texts: [_detect_spans(_decode_texts(texts), tagger)]
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `spans` as in `find_pii`, and `masked`: the text with spans replaced by placeholders such as <EMAIL>.

    Null text produces an empty `masked` string.
    """

    def mask_batch(encoded_texts: pa.BinaryArray) -> list[list]:
        texts = _decode_texts(encoded_texts)
        spans = _detect_spans(texts, tagger)
        return [spans, list(map(_mask_spans, texts, spans))]

    return map_texts(docs, f"{_SPANS_SCHEMA}, masked string", mask_batch)


def predict_spans(texts: Sequence[str], tagger: Tagger) -> list[list[Span]]:
    """Predict the spans in each text. A span is a run of the same tag and may cross any number of merged windows."""
    tags, offsets = tag_texts(list(map(_encode_symbols, texts)), tagger.decode)
    spans = [[] for _ in texts]
    run_starts = find_run_starts(tags)
    for run in tags[run_starts].nonzero()[0]:
        row = np.searchsorted(offsets, run_starts[run], "right") - 1
        start, end = (run_starts[run : run + 2] - offsets[row]).tolist()
        kind = (
            "email"
            if tags[run_starts[run]] == _ADDRESS
            else infer_number_kind(texts[row][start:end])
        )
        spans[row].append(Span(kind, start, end))
    return spans


def _detect_spans(texts: Sequence[str], tagger: Tagger) -> list[list[tuple]]:
    return [
        _merge_with_pattern_spans(text, predictions)
        for text, predictions in zip(texts, predict_spans(texts, tagger))
    ]


def _merge_with_pattern_spans(text: str, predictions: Sequence[Span]) -> list[tuple]:
    pattern_spans = find_pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        covered[start:end] = True
    valid_predictions = [
        span
        for span in predictions
        if not covered[span.start : span.end].any() and is_plausible(text, span)
    ]
    spans = [(*span, False) for span in pattern_spans] + [
        (*span, True) for span in valid_predictions
    ]
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _mask_spans(text: str, spans: Sequence[tuple]) -> str:
    """Replace each span with a placeholder. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _decode_texts(texts: pa.BinaryArray) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _encode_symbols(text: str) -> np.ndarray:
    """Encode text as symbol ids. Non-ASCII characters map to U+0080, which is treated as a lowercase letter."""
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
