"""Find repeated windows in a block of bytes using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed breadth first, as in Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013), but capped at a threshold.
"""

import numpy as np

from wardledger.llm.batches import sizes_to_offsets, concat_ranges, find_run_starts

# Two ranks and a position must fit into one 64-bit sort key.
MAX_BLOCK_SIZE = 2**21 - 2


def mark_repeated_windows(
    data: np.ndarray, weights: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a boolean mask of the positions whose next `window_size` bytes occur more than once.

    `weights` gives the number of occurrences each position's window represents. A window with weight 0, such as
    one near the boundary between two texts, is neither matched nor marked.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols, window_size)
    lcp = compute_lcp_array(symbols[suffix_array - 1], window_size)
    group_ids = np.cumsum(lcp < window_size)
    suffix_weights = np.append(weights, np.int8(0))[suffix_array]
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = (np.bincount(group_ids, suffix_weights) > 1)[
        group_ids
    ] & (suffix_weights > 0)
    return is_repeated[:-1]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling. `symbols` must end in a unique 0 sentinel.

    Suffixes that share their first `depth` symbols may appear in any order. This does not affect backward search
    for patterns of up to that length.
    """
    size = len(symbols)
    if size > MAX_BLOCK_SIZE + 1:
        raise ValueError(f"a block may hold at most {MAX_BLOCK_SIZE} bytes")
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = np.cumsum(np.bincount(symbols) > 0, dtype=np.uint64)[symbols] - 1
    sorted_depth = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(sorted_depth, sorted_depth * ranks_per_key, sorted_depth):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        keys = np.sort(keys << position_bits | positions)
        suffix_array = (keys & (1 << position_bits) - 1).view(np.int64)
        keys >>= position_bits
        new_ranks = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth or new_ranks.max(initial=0) == size - 1:
            return suffix_array
        ranks[suffix_array[1:]] = new_ranks


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Step n takes intervals of suffixes that share n symbols and extends each by every symbol that precedes it.
    If a new interval ends at an unvisited boundary, the LCP at that boundary is n. Only those intervals advance
    to the next step, so at most one interval per suffix is processed in total.
    """
    run_length_bwt = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    left, right = np.array([0]), np.array([len(bwt)])
    for prefix_length in range(max_lcp):
        left, right = run_length_bwt.extend_backward(left, right)
        unvisited = lcp[right] == max_lcp
        left, right = left[unvisited], right[unvisited]
        if not len(left):
            break
        lcp[right] = prefix_length
    return lcp[:-1]


class _RunLengthBWT:
    """A run-length encoded BWT. Repetitive text produces few runs."""

    def __init__(self, bwt: np.ndarray):
        self.start = find_run_starts(bwt)
        self.end = np.append(self.start[1:], len(bwt))
        run_lengths = self.end - self.start
        symbols = bwt[self.start]
        num_runs = len(self.start)
        self.run_at = np.repeat(np.arange(num_runs), run_lengths)

        symbol_order = np.argsort(symbols, kind="stable")
        # The last-to-first (LF) mapping shifts all positions in a run by the same offset.
        self.shift = np.empty(num_runs, np.int64)
        self.shift[symbol_order] = (
            sizes_to_offsets(run_lengths[symbol_order])[:-1] - self.start[symbol_order]
        )

        same_symbol = symbols[symbol_order[1:]] == symbols[symbol_order[:-1]]
        previous_runs = symbol_order[:-1][same_symbol]
        next_runs = symbol_order[1:][same_symbol]
        self.previous_alike = np.full(num_runs, -1)
        self.next_alike = np.full(num_runs, num_runs)
        self.previous_alike[next_runs], self.next_alike[previous_runs] = (
            previous_runs,
            next_runs,
        )

    def extend_backward(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given disjoint suffix array intervals, return the intervals of all their one-symbol left extensions."""
        first_run = self.run_at[left]
        last_run = self.run_at[right - 1]
        run_counts = last_run - first_run + 1
        run_ids = concat_ranges(first_run, run_counts)
        interval_ids = np.repeat(np.arange(len(left)), run_counts)
        first_indices = (
            self.previous_alike[run_ids] < first_run[interval_ids]
        ).nonzero()[0]
        last_indices = (self.next_alike[run_ids] > last_run[interval_ids]).nonzero()[0]
        left_runs = run_ids[first_indices]
        right_runs = run_ids[last_indices]
        new_left = (
            np.maximum(self.start[left_runs], left[interval_ids[first_indices]])
            + self.shift[left_runs]
        )
        new_right = (
            np.minimum(self.end[right_runs], right[interval_ids[last_indices]])
            + self.shift[right_runs]
        )
        # The new intervals are also disjoint, so sorting the endpoints separately pairs them correctly.
        return np.sort(new_left), np.sort(new_right)
