"""Tag texts of any length using overlapping windows that are reconciled across the whole text.

Each window tags its core and reads a margin on each side for context. If adjacent windows predict different
tags around their shared boundary, one of them lacked context that the other had. They are then merged and
decoded again as one window, until no boundary conflicts remain.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from wardledger.llm.batches import sizes_to_offsets, concat_ranges

_CORE, _MARGIN = 320, 32
# Adjacent windows must predict the same tags for this many characters on each side of their boundary.
_AGREED = 4
_CORES_PER_BATCH = 1024


def tag_texts(
    texts: Sequence[np.ndarray], decode: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tags of all texts in one array, zero-padded around each text, and each text's start offset.

    Each text is an array of positive symbols. `decode` tags a batch of windows (one per column), in which symbol 0
    is padding. A text's tags are independent of the other texts in the batch.
    """
    core_counts = np.array([-(-len(text) // _CORE) for text in texts], np.int64)
    starts = sizes_to_offsets(core_counts * _CORE + _MARGIN) + _MARGIN
    symbols, tags = np.zeros((2, starts[-1]), np.uint8)
    for start, text in zip(starts, texts):
        symbols[start : start + len(text)] = text

    text_ids = np.repeat(np.arange(len(texts)), core_counts)
    index_in_text = concat_ranges(np.zeros_like(core_counts), core_counts)
    core_offsets = starts[text_ids] + _CORE * index_in_text
    head_tags, tail_tags = np.zeros((2, len(core_offsets), 2 * _AGREED), np.uint8)
    is_window_start, changed = np.ones((2, len(core_offsets)), bool)
    merge_radius = 0
    while changed.any():
        for first_cores, size in _batch_changed_windows(is_window_start, changed):
            positions = (
                np.arange(-_MARGIN, size * _CORE + _MARGIN)[:, None]
                + core_offsets[first_cores]
            )
            decoded = decode(symbols[positions])
            tags[positions[_MARGIN:-_MARGIN]] = decoded[_MARGIN:-_MARGIN]
            head_tags[first_cores] = decoded[_MARGIN - _AGREED : _MARGIN + _AGREED].T
            tail_tags[first_cores + size - 1] = decoded[
                -_MARGIN - _AGREED : -_MARGIN + _AGREED
            ].T
        is_boundary = is_window_start & (index_in_text > 0)
        conflicts = (
            is_boundary & (head_tags != np.roll(tail_tags, 1, axis=0)).any(axis=1)
        ).nonzero()[0]
        # Conflicts can propagate across boundaries, so grow the merge radius exponentially to limit the iterations.
        changed = is_boundary & _mark_nearby_cores(conflicts, merge_radius, text_ids)
        is_window_start &= ~changed
        merge_radius = 2 * merge_radius + 1
    tags[symbols == 0] = 0
    return tags, starts[:-1]


def _batch_changed_windows(
    is_window_start: np.ndarray, changed: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield batches of equal-length windows that contain a changed core, as (first core indices, cores per window)."""
    first_cores = is_window_start.nonzero()[0]
    sizes = np.diff(first_cores, append=len(is_window_start))
    needs_decode = np.logical_or.reduceat(changed, first_cores)
    for size in np.unique(sizes[needs_decode]).tolist():
        bucket = first_cores[needs_decode & (sizes == size)]
        batch_size = max(_CORES_PER_BATCH // size, 1)
        for start in range(0, len(bucket), batch_size):
            yield bucket[start : start + batch_size], size


def _mark_nearby_cores(
    core_indices: np.ndarray, radius: int, text_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the cores within `radius` of any of `core_indices`, without crossing text boundaries."""
    starts = np.maximum(
        core_indices - radius, np.searchsorted(text_ids, text_ids[core_indices])
    )
    ends = np.minimum(
        core_indices + radius + 1,
        np.searchsorted(text_ids, text_ids[core_indices], "right"),
    )
    mask = np.zeros(len(text_ids), bool)
    mask[concat_ranges(starts, ends - starts)] = True
    return mask
