"""Vectorized text statistics, computed on one flat byte array to avoid allocating an object per word or line."""

import string

import numpy as np
import pyarrow as pa

from wardledger.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets

# Each class yields one statistic: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&",
    b"|<>{}[]=/\\_",
    bytes(range(128, 256)),
)
NUM_STATISTICS = len(BYTE_CLASSES) + 8


def text_statistics(texts: pa.BinaryArray) -> np.ndarray:
    """Return one row per text with its byte distribution, length statistics, and word, trigram and line repetition."""
    data, offsets = flatten_bytes(texts)
    text_count, sizes = len(texts), np.diff(offsets)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_starts, word_text_ids, words = _find_byte_runs(data, offsets, in_word)
    line_starts, line_text_ids, lines = _find_byte_runs(
        data, offsets, data != ord("\n")
    )
    has_word = np.diff(word_starts.searchsorted(line_starts), append=len(words)) > 0
    line_text_ids = line_text_ids[has_word]
    lines = lines[has_word]

    per_text_words = _factorize_pairs(word_text_ids, words)
    in_same_text = word_text_ids[:-2] == word_text_ids[2:]
    trigrams = _factorize_pairs(
        _factorize_pairs(per_text_words[:-2], words[1:-1])[in_same_text],
        words[2:][in_same_text],
    )
    word_count, distinct_words, top_word_count = _count_items_per_text(
        word_text_ids, per_text_words, text_count
    )
    trigram_count, distinct_trigrams, _ = _count_items_per_text(
        word_text_ids[2:][in_same_text], trigrams, text_count
    )
    line_count, distinct_lines, _ = _count_items_per_text(
        line_text_ids, _factorize_pairs(line_text_ids, lines), text_count
    )
    return np.column_stack(
        [
            *_byte_statistics(data, sizes),
            np.log1p(word_count),
            np.log1p(_safe_divide(sizes, word_count)),
            np.log1p(_safe_divide(word_count, line_count)),
            _safe_divide(distinct_words, word_count),
            _safe_divide(top_word_count, word_count),
            _safe_divide(trigram_count - distinct_trigrams, trigram_count),
            _safe_divide(line_count - distinct_lines, line_count),
        ]
    )


def _byte_statistics(data: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return each text's fraction of bytes in each of the `BYTE_CLASSES`, and its byte entropy."""
    bin_indices = (256 * np.arange(len(sizes))).repeat(sizes)
    bin_indices += data
    histogram = np.bincount(bin_indices, minlength=256 * len(sizes)).reshape(-1, 256)
    frequencies = _safe_divide(histogram, sizes[:, None])
    entropy = -(
        frequencies
        * np.log2(frequencies, where=histogram > 0, out=np.zeros_like(frequencies))
    ).sum(axis=1)
    return [
        *(
            _safe_divide(histogram[:, list(byte_class)].sum(axis=1), sizes)
            for byte_class in BYTE_CLASSES
        ),
        entropy,
    ]


def _find_byte_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the byte runs selected by `mask` within each text. Return their starts, text ids and factorized contents."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = (mask & ~continues_run[:-1]).nonzero()[0]
    ends = (mask & ~continues_run[1:]).nonzero()[0] + 1
    text_ids = np.arange(len(offsets) - 1).repeat(np.diff(starts.searchsorted(offsets)))
    return (
        starts,
        text_ids,
        _factorize(to_binary_array(data[mask], sizes_to_offsets(ends - starts))),
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(first.astype(np.int64) << 32 | second))


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as consecutive integer codes starting at 0. Equal values share a code."""
    return values.dictionary_encode().indices.to_numpy()


def _count_items_per_text(
    text_ids: np.ndarray, item_ids: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's item count, distinct count and highest item frequency. Texts must not share item ids."""
    item_counts = np.bincount(item_ids)
    max_counts = np.zeros(text_count, np.int64)
    item_to_text = np.empty(len(item_counts), np.int64)
    item_to_text[item_ids] = text_ids
    np.maximum.at(max_counts, item_to_text, item_counts)
    return (
        np.bincount(text_ids, minlength=text_count),
        np.bincount(item_to_text, minlength=text_count),
        max_counts,
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
