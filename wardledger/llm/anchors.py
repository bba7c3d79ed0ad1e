"""Minimizers (Roberts et al., 2004), used to give identical windows from different texts the same shuffle key.

A window's anchor (its minimizer) is the minimum hash over its substrings of a fixed, shorter length. It depends
only on the window's bytes, and adjacent windows usually share it, so each text has few anchors.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardledger.llm.batches import (
    flatten_bytes,
    concat_ranges,
    find_run_starts,
    slice_batches,
)

# Long texts are split into sections of this many windows. Spans never cross a section boundary.
SECTION_SIZE = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15
_SCAN_BATCH_SIZE = 1 << 14


def build_anchor_spans(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Group the consecutive windows of each text (`key`, `bytes`, `copies`) into spans that share an `anchor`.

    A span covers the windows starting at offsets `first` through `last`. It inherits `copies` from the text, unless
    the anchor may repeat within the span, in which case `copies` is 2.
    """

    def generate_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _AnchorScanner(window, anchor_length)
        for batch in slice_batches(batches, "bytes"):
            data, offsets = flatten_bytes(batch["bytes"].cast(pa.binary()))
            if len(data) < window:
                continue
            starts, anchors, may_repeat = scanner.stretches(data)
            row_idx, span_idx, first, last = _clip_spans_to_sections(
                starts, offsets, window
            )
            copies = np.where(
                may_repeat[span_idx], 2, batch["copies"].to_numpy()[row_idx]
            )
            columns = [
                batch["key"].take(row_idx),
                first,
                last,
                anchors[span_idx],
                copies,
            ]
            yield pa.record_batch(columns, ["key", "first", "last", "anchor", "copies"])

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        generate_spans, f"key {key_type}, first int, last int, anchor long, copies int"
    )


def _clip_spans_to_sections(
    starts: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Clip spans over concatenated texts to each text's sections. Return row, span, first and last window indices."""
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    section_counts = -(-window_counts // SECTION_SIZE)
    section_rows = np.repeat(np.arange(len(window_counts)), section_counts)
    section_starts = offsets[section_rows] + SECTION_SIZE * concat_ranges(
        np.zeros_like(section_counts), section_counts
    )
    section_ends = np.minimum(
        section_starts + SECTION_SIZE,
        offsets[section_rows] + window_counts[section_rows],
    )

    first_spans = np.searchsorted(starts, section_starts, "right") - 1
    counts = np.searchsorted(starts, section_ends) - first_spans
    span_idx = concat_ranges(first_spans, counts)
    section_idx = np.repeat(np.arange(len(section_rows)), counts)
    first = np.maximum(starts[span_idx], section_starts[section_idx])
    last = (
        np.minimum(
            np.append(starts, offsets[-1])[span_idx + 1], section_ends[section_idx]
        )
        - 1
    )
    row_idx = section_rows[section_idx]
    return (
        row_idx,
        span_idx,
        (first - offsets[row_idx]).astype(np.int32),
        (last - offsets[row_idx]).astype(np.int32),
    )


class _AnchorScanner:
    def __init__(self, window: int, anchor_length: int):
        self.window = window
        self.anchor_length = anchor_length
        size = _SCAN_BATCH_SIZE + window - 1
        self.positions = np.arange(size, dtype=np.uint64)
        self.position_mask = np.uint64((1 << size.bit_length()) - 1)
        self.powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(size + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )[1:]

    def stretches(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each span's start offset, its anchor, and whether that anchor occurs at multiple positions in it."""
        changes = (
            self._moves(data, start)
            for start in range(0, len(data) - self.window + 1, _SCAN_BATCH_SIZE)
        )
        window_starts, anchor_positions, anchors = map(np.concatenate, zip(*changes))
        first = find_run_starts(anchors)
        last = np.append(first[1:], len(anchors)) - 1
        return (
            window_starts[first],
            anchors[first],
            anchor_positions[first] != anchor_positions[last],
        )

    def _moves(self, data: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
        """Scan one batch from `start`. Return the windows where the minimizer changes, with its position and hash."""
        hashes = self._hashes(data[start : start + len(self.positions)])
        packed_hashes = hashes & ~self.position_mask | self.positions[: len(hashes)]
        minimizers = _sliding_minimum(
            packed_hashes, self.window - self.anchor_length + 1
        )
        window_starts = find_run_starts(minimizers)
        anchor_positions = (minimizers[window_starts] & self.position_mask).view(
            np.int64
        )
        return (
            window_starts + start,
            anchor_positions + start,
            hashes[anchor_positions].view(np.int64),
        )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of every substring of `anchor_length` bytes using prefix sums."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.inverse_powers[: len(data)], out=prefix_sums[1:])
        substring_sums = (
            prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        )
        return substring_sums * self.powers[: len(substring_sums)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
