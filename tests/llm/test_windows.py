"""Tests that windowed decoding, after reconciling overlaps, produces the same tags as full-text decoding."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wardledger.llm.windows import tag_texts

PLAIN, OPEN, CLOSE = 1, 2, 3


def bracketed(symbols: np.ndarray) -> np.ndarray:
    """Tag every position from an OPEN symbol up to the next CLOSE. This requires unbounded context."""
    positions = np.arange(1, len(symbols) + 1)[:, None]
    last_open, last_close = (
        np.maximum.accumulate(positions * (symbols == symbol))
        for symbol in (OPEN, CLOSE)
    )
    return (last_open > last_close).astype(np.uint8)


def backwards(symbols: np.ndarray) -> np.ndarray:
    return bracketed(symbols[::-1])[::-1]


def text_of(stretches: list[tuple[int, int]]) -> np.ndarray:
    return np.array(
        [
            symbol
            for marker, length in stretches
            for symbol in (marker, *[PLAIN] * length)
        ],
        np.uint8,
    )


TEXTS = st.lists(
    st.tuples(st.sampled_from([OPEN, CLOSE]), st.integers(0, 1500)), max_size=6
).map(text_of)


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4), st.sampled_from([bracketed, backwards]))
def test_long_range_context_propagates_across_windows(texts, decode):
    tags, offsets = tag_texts(texts, decode)
    expected = [decode(text[:, None])[:, 0].tolist() for text in texts]
    assert [
        tags[start : start + len(text)].tolist() for start, text in zip(offsets, texts)
    ] == expected
    assert tags.sum() == sum(map(sum, expected))


def test_window_conflict_resolution_is_linear_in_text_length():
    text = text_of([(OPEN, 1_000_000)])
    decoded_sizes = []

    def decode_and_count(symbols: np.ndarray) -> np.ndarray:
        decoded_sizes.append(symbols.size)
        return bracketed(symbols)

    assert tag_texts([text], decode_and_count)[0].sum() == len(text)
    assert sum(decoded_sizes) < 5 * len(text)
