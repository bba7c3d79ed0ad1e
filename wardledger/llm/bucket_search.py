"""Answering queries from one block of hash buckets, with work in proportion to their candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wardledger.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    ranks_in_runs,
    find_run_starts,
)
from wardledger.llm.cross_polytope import CrossPolytopeHash
from wardledger.llm.lattice import as_matrix

_QUERY_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 14


def find_nearest_in_block(
    block: pa.Table, width: int, neighbours: int, hashing: CrossPolytopeHash | None
) -> pa.Table:
    """Each query's nearest candidates in a block, whose rows are queries or items as `is_query` says."""
    queries = block.filter(block["is_query"])
    items = block.filter(~block["is_query"].to_numpy())
    query_ids = queries["vec_id"].to_numpy()
    item_ids = items["vec_id"].to_numpy()
    asked = as_matrix(queries["embedding"], width, float)
    held = as_matrix(items["embedding"], width, float)

    def nearest(
        query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> list[np.ndarray]:
        order = np.lexsort((vec_id, score, query_id))
        order = order[query_id[order] != vec_id[order]]
        return [
            values[order[ranks_in_runs(query_id[order]) < neighbours]]
            for values in (query_id, vec_id, score)
        ]

    found = [[query_ids[:0], item_ids[:0], np.empty(0)]]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        for query, item in generate_candidate_pairs(
            queries.slice(start, _QUERY_BATCH_SIZE), items, width, hashing
        ):
            distances = np.sqrt(
                np.square(held[item] - asked[start + query]).sum(axis=1)
            )
            found.append(nearest(query_ids[start + query], item_ids[item], distances))
    return pa.table(
        nearest(*map(np.concatenate, zip(*found))), ["query_id", "vec_id", "score"]
    )


def generate_candidate_pairs(
    queries: pa.Table, items: pa.Table, width: int, hashing: CrossPolytopeHash | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of the row numbers of queries and items that share one of their `buckets`, and none in an earlier table.

    So of all tasks, only one reranks a pair. It needs no list of the query's other probes to know: those are the
    buckets that cost it less than its `limits`, and an item brings its bucket of every table along, as its `homes`.
    """
    if hashing is None:
        yield from (
            (query, item)
            for query, item, _ in probe_buckets(queries["buckets"], items["buckets"])
        )
        return
    asked = as_matrix(queries["embedding"], width, float)
    tables = len(hashing.signs)
    detours = {}
    limits = as_matrix(queries["limits"], tables, float)
    homes = as_matrix(items["homes"], tables)
    for query, item, bucket in probe_buckets(queries["buckets"], items["buckets"]):
        table = bucket >> hashing.bits
        for earlier in range(table.max(initial=0)):
            if earlier not in detours:
                detours[earlier] = hashing.detours(asked, earlier)
            missed = (
                hashing.costs(detours[earlier], query, homes[item, earlier])
                >= limits[query, earlier]
            )
            first = missed | (table <= earlier)
            query, item, table = query[first], item[first], table[first]
        yield query, item


def probe_buckets(
    probes: pa.ChunkedArray, buckets: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find each probe among the items' sorted buckets by binary search. Yields batches of query, item and bucket."""
    (askers, wanted), (owners, held) = _flatten_lists(probes), _flatten_lists(buckets)
    order = held.argsort(kind="stable")
    owners, held = owners[order], held[order]
    firsts = held.searchsorted(wanted)
    sizes = held.searchsorted(wanted, "right") - firsts
    for some in np.split(
        np.arange(len(wanted)),
        find_run_starts(sizes_to_offsets(sizes)[:-1] // _PAIR_BATCH_SIZE)[1:],
    ):
        found = owners[concat_ranges(firsts[some], sizes[some])]
        yield askers[some].repeat(sizes[some]), found, wanted[some].repeat(sizes[some])


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row number of every element, and its value."""
    lists = lists.combine_chunks()
    return (
        np.arange(len(lists)).repeat(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )
