"""Threshold-based inner product search within a block, following L2AP (Anastasiu and Karypis, 2014).

A vector's suffix is omitted from the inverted index if its norm is too small to reach any query's threshold.
Partial scores are accumulated over the posting lists. By the Cauchy-Schwarz inequality, the product of the two
suffix norms bounds the remaining score, so only pairs that can still reach the threshold are fully scored.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_PAIR_BATCH_SIZE = 1 << 18
# Candidates are scored this many dimensions at a time and pruned against their bounds between steps.
_DIMENSIONS_PER_STEP = 8
# Norms are scaled up by this factor, which comfortably covers their rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9


class Segment(NamedTuple):
    """The `rows` with the same indexed prefix length. Row j of `postings` is their posting list for dimension j."""

    rows: np.ndarray
    postings: np.ndarray


class Pairs(NamedTuple):
    query: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def where(self, mask: np.ndarray) -> "Pairs":
        return Pairs(*(values[mask] for values in self))


class PrefixIndex:
    """An index of integer `vectors` for queries whose threshold is at least `min_ratio` times their norm."""

    def __init__(self, vectors: np.ndarray, min_ratio: float):
        # Sort dimensions by descending sum of squares to minimize the suffix norms.
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._vectors = vectors[:, self._order]
        self._remaining = suffix_norms(self._vectors)
        prefix_lengths = (self._remaining[:, :-1] >= min_ratio).sum(axis=1)
        can_match = self._remaining[:, 0] >= min_ratio
        self.segments = []
        for prefix_length in np.unique(prefix_lengths[can_match]):
            rows = (can_match & (prefix_lengths == prefix_length)).nonzero()[0]
            self.segments.append(Segment(rows, self._vectors[rows, :prefix_length].T))

    def search(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        is_eligible: Callable[[Pairs], np.ndarray] | None = None,
    ) -> Iterator[Pairs]:
        """Yield all pairs whose exact score is within the query's [`min_scores`, `max_scores`], in bounded batches.

        Candidates that fail `is_eligible` are dropped before their full scores are computed.
        """
        candidates = self.candidates(queries, min_scores)
        queries = queries[:, self._order]
        query_norms = suffix_norms(queries)
        for pairs, n_dims in candidates:
            pairs = pairs.where(is_eligible(pairs)) if is_eligible else pairs
            while True:
                margin = np.ceil(
                    query_norms[pairs.query, n_dims]
                    * self._remaining[pairs.row, n_dims]
                ).astype(np.int64)
                can_reach_min = pairs.score + margin >= min_scores[pairs.query]
                pairs = pairs.where(
                    can_reach_min & (pairs.score - margin <= max_scores[pairs.query])
                )
                if n_dims == queries.shape[1] or not len(pairs.row):
                    break
                dim_slice = slice(
                    n_dims, min(n_dims + _DIMENSIONS_PER_STEP, queries.shape[1])
                )
                increment = np.einsum(
                    "ij,ij->i",
                    queries[pairs.query, dim_slice],
                    self._vectors[pairs.row, dim_slice],
                )
                pairs = pairs._replace(score=pairs.score + increment)
                n_dims = dim_slice.stop
            yield pairs

    def candidates(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[Pairs, int]]:
        """Yield pairs that may reach the threshold, with their partial scores and the number of dimensions scored.

        Each segment's posting lists are accumulated with one matrix product. This is much faster in float64, which
        is used whenever it can represent every possible sum exactly.
        """
        queries = queries[:, self._order]
        query_norms = suffix_norms(queries)
        score_bound = query_norms.max(initial=0) * self._remaining.max(initial=0)
        dtype = float if score_bound < 2**52 else np.int64
        for rows, postings in self.segments:
            n_dims = len(postings)
            posting_lists = postings.astype(dtype)
            batch_size = _PAIR_BATCH_SIZE // len(rows) + 1
            for start in range(0, len(queries), batch_size):
                batch = slice(start, start + batch_size)
                partial_scores = queries[batch, :n_dims].astype(dtype) @ posting_lists
                margin = np.ceil(
                    np.outer(query_norms[batch, n_dims], self._remaining[rows, n_dims])
                ).astype(dtype, copy=False)
                query, row = (
                    partial_scores + margin >= min_scores[batch, None]
                ).nonzero()
                yield Pairs(
                    query + start,
                    rows[row],
                    partial_scores[query, row].astype(np.int64),
                ), n_dims


def min_threshold_ratio(queries: np.ndarray, min_scores: np.ndarray) -> float:
    """Return the minimum norm that a vector or subvector needs to reach at least one query's threshold."""
    return float(
        (min_scores / np.maximum(suffix_norms(queries)[:, 0], 1)).min(initial=np.inf)
    )


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return an upper bound on the norm of every suffix of each vector, ending with zero for the empty suffix."""
    squared_norms = np.zeros((len(vectors), vectors.shape[1] + 1))
    squared_norms[:, 1:] = np.square(vectors[:, ::-1], dtype=float).cumsum(axis=1)
    return np.sqrt(squared_norms[:, ::-1]) * _TOLERANCE_FACTOR
