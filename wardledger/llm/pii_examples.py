"""Training data generation for the PII tagger, without manual annotation.

Corpus passages are weakly labelled with regexes. Synthetic values are then injected between words: PII, including
formats that the regexes miss, and similar-looking numbers and codes that serve as hard negatives.
"""

from collections import deque
from collections.abc import Sequence
from itertools import takewhile
from random import Random
from typing import NamedTuple

from wardledger.llm.pii_patterns import Span, find_pattern_spans
from wardledger.llm.pii_spellings import CUES, VALUE_FORMATS, ValueFormat, fill_template

_INJECTED_KINDS = (
    "email",
    "email",
    "email",
    "ip",
    "card",
    "phone",
    "phone",
    None,
    None,
    None,
    None,
)
_CUE_PROBABILITY = 0.3


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


def split_labelled_passages(text: str, max_length: int) -> list[Example]:
    """Label the full text with the regexes, then split it into passages of at most `max_length` characters.

    Passages end at a space outside any span where possible. A span too long for one passage continues in the next.
    """
    pending_spans, passages, start = (
        deque(sorted(find_pattern_spans(text), key=lambda span: span.start)),
        [],
        0,
    )
    while start < len(text):
        end = min(start + max_length, len(text))
        overlapping = list(takewhile(lambda span: span.start < end, pending_spans))
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        for span in reversed(overlapping):
            end = span.start if start < span.start < end < span.end else end
        clipped = (
            Span(kind, max(span_start, start), min(span_end, end)).shifted(-start)
            for kind, span_start, span_end in overlapping
        )
        passages.append(
            Example(
                text[start:end], [span for span in clipped if span.start < span.end]
            )
        )
        while pending_spans and pending_spans[0].end <= end:
            pending_spans.popleft()
        start = end
    return passages


def generate_labelled_examples(
    passages: Sequence[Example],
    num_examples: int,
    max_length: int,
    seed: int,
    formats: Sequence[ValueFormat] = VALUE_FORMATS,
) -> list[Example]:
    """Generate labelled texts of up to about `max_length` characters by injecting values in `formats` into passages."""
    rng, passages = Random(seed), passages or [Example("", [])]
    vocabulary = sorted(
        {
            word
            for text, _ in passages
            for word in text.split()
            if word.isalpha() and 2 < len(word) < 12
        }
    )
    formats_by_kind = {
        kind: [fmt for fmt in formats if fmt.kind == kind] for kind in _INJECTED_KINDS
    }
    kinds = [kind for kind in _INJECTED_KINDS if formats_by_kind[kind]]
    examples = []
    for _ in range(num_examples):
        sampled_kinds = rng.choices(kinds, k=rng.randint(1, 2)) if kinds else []
        values = [
            _generate_labelled_value(rng.choice(formats_by_kind[kind]), rng, vocabulary)
            for kind in sampled_kinds
        ]
        if sum(len(value.text) + 1 for value in values) > 0.75 * max_length:
            del values[1:]
        remaining = max(max_length - sum(len(value.text) + 2 for value in values), 0)
        example = _random_excerpt(
            rng.choice(passages),
            remaining if rng.random() < 0.8 else rng.randint(0, remaining),
            rng,
        )
        for value in values:
            example = _inject_value(example, value, rng)
        examples.append(example)
    return examples


def _generate_labelled_value(
    fmt: ValueFormat, rng: Random, vocabulary: list[str]
) -> Example:
    cue = (
        rng.choice(CUES[fmt.kind])
        if fmt.needs_cue or rng.random() < _CUE_PROBABILITY
        else ""
    )
    text = cue + fill_template(fmt.template, rng, vocabulary)
    return Example(text, [Span(fmt.kind, len(cue), len(text))] if fmt.kind else [])


def _random_excerpt(example: Example, max_length: int, rng: Random) -> Example:
    """Return a random excerpt, trimmed to avoid splitting a word or span."""
    text, spans = example
    offsets = _insertion_offsets(example)
    start = rng.choice(
        [offset for offset in offsets if offset <= max(len(text) - max_length // 2, 0)]
    )
    end = max(
        offset for offset in [*offsets, len(text)] if offset <= start + max_length
    )
    return Example(
        text[start:end].rstrip(),
        [span.shifted(-start) for span in spans if start < span.end <= end],
    )


def _inject_value(example: Example, value: Example, rng: Random) -> Example:
    text = f"{example.text} "
    offset = rng.choice(_insertion_offsets(Example(text, example.spans)))
    inserted = value.text + rng.choice([" "] * 5 + [". ", ", ", "\n"])
    spans = [
        span.shifted(len(inserted)) if span.start >= offset else span
        for span in example.spans
    ]
    return Example(
        (text[:offset] + inserted + text[offset:])[:-1],
        spans + [span.shifted(offset) for span in value.spans],
    )


def _insertion_offsets(example: Example) -> list[int]:
    """Return offset 0 and every offset that follows whitespace and is not inside a span."""
    span_offsets = {i for _, start, end in example.spans for i in range(start + 1, end)}
    return [
        0,
        *(
            i
            for i, character in enumerate(example.text, 1)
            if character.isspace() and i not in span_offsets
        ),
    ]
