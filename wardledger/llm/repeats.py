"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

The suffix array of a whole corpus does not fit in one task, so it is built in blocks, partitioned so that
identical windows always land in the same block:

1. Assign an anchor to every window. A window with a unique anchor cannot be a duplicate.
2. Assign a partition key (`home`) to each remaining anchor. Anchors from the same section share a key, so
   copied passages are shuffled intact.
3. Count and deduplicate the passages in each partition, then index them together.
4. Split partitions too large for a block by recursing on their passages with longer anchors. At the last
   level, the anchor is the whole window and each partition holds a single passage.

Anchors only determine partitioning; windows are compared byte for byte in `bwt`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from wardledger.llm.anchors import SECTION_SIZE, build_anchor_spans
from wardledger.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from wardledger.llm.bwt import MAX_BLOCK_SIZE, mark_repeated_windows
from wardledger.llm.frames import (
    join_as_struct,
    document_key,
    let,
    stored,
    text_or_empty,
)
from wardledger.storage import release

# Small partitions are indexed together. Blocks under 64 KiB fit in the CPU cache and sort in fewer steps.
_BLOCK_BYTES = 56 << 10


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, home_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that occurs more than once.

    Adds `removed`, the maximal removed spans as byte offsets (`start`, `end` exclusive), and `kept_bytes`, the
    remaining bytes. A span boundary can split a multi-byte character. All occurrences are removed, including those
    that overlap or appear in the same document or in duplicate rows. Matches never cross documents.

    `home_bytes` limits task memory to about 100 times its value and does not affect the result. Null text is
    treated as empty, ids may be null or duplicated, and texts are never truncated. Existing columns are preserved
    unless an output column has the same name. Empty input yields empty output.
    """
    if min_length < 2 or not min_length <= home_bytes <= MAX_BLOCK_SIZE - _BLOCK_BYTES:
        raise ValueError(
            f"expected 2 <= min_length <= home_bytes <= {MAX_BLOCK_SIZE - _BLOCK_BYTES}"
        )
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(
        document_key().alias("key"), text_bytes.alias("bytes"), lit(1).alias("copies")
    )
    anchor_lengths = [
        max(min_length // 3, 1),
        min_length // 2,
        min_length * 7 // 8,
        min_length,
    ]
    section_hash = xxhash64("key", floor(col("first") / SECTION_SIZE))
    repeats = _find_repeats(texts, min_length, anchor_lengths, section_hash, home_bytes)

    def to_byte_span(window_range: Column) -> Column:
        return struct(
            window_range["first"].alias("start"),
            (window_range["last"] + min_length).alias("end"),
        )

    joined_df, repeats_col = join_as_struct(docs, repeats, "key", document_key())
    ranges = _merge(
        col(repeats_col)["stretches"],
        lambda left, right: right["first"] <= left["last"] + min_length,
    )
    spans_df = joined_df.withColumn(
        "removed", coalesce(transform(ranges, to_byte_span), array())
    ).drop(repeats_col)
    return spans_df.withColumn(
        "kept_bytes", let(text_bytes, lambda data: _remove_spans(data, col("removed")))
    )


def _find_repeats(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    partition_key: Column,
    home_bytes: int,
) -> DataFrame:
    """Return a materialized DataFrame with the sorted ranges (`stretches`) of repeated windows for each text `key`."""
    anchor_length, *remaining_lengths = anchor_lengths
    passages = _extract_candidate_passages(texts, window, anchor_length, partition_key)
    capped_copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    distinct_passages = stored(
        passages.groupBy(col("passage").alias("key"), "home", "bytes").agg(
            capped_copies
        )
    )
    partition_sizes = distinct_passages.groupBy("home").agg(
        F.sum(length("bytes")).alias("size")
    )
    oversized_keys = stored(
        partition_sizes.where(
            (col("size") > home_bytes) & lit(bool(remaining_lengths))
        ).select("home")
    )

    repeats = _find_repeats_in_passages(
        distinct_passages.join(oversized_keys, "home", "left_anti"), window
    )
    recursive_results = []
    if not oversized_keys.isEmpty():
        overflow_passages = distinct_passages.join(
            oversized_keys, "home", "left_semi"
        ).drop("home")
        recursive_results.append(
            _find_repeats(
                overflow_passages, window, remaining_lengths, col("anchor"), home_bytes
            )
        )
        repeats = repeats.unionByName(
            recursive_results[0].select("key", inline("stretches"))
        )
    repeats = stored(repeats.withColumnRenamed("key", "passage"))

    absolute_range = struct(
        *((col(bound) + col("offset")).alias(bound) for bound in ("first", "last"))
    )
    result = _collect_ranges(passages.join(repeats, "passage"), absolute_range)
    release(passages, distinct_passages, oversized_keys, repeats, *recursive_results)
    return result


def _extract_candidate_passages(
    texts: DataFrame, window: int, anchor_length: int, partition_key: Column
) -> DataFrame:
    """Extract the windows whose anchor repeats. An anchor's `home` is the minimum `partition_key` over its ranges."""
    anchors = stored(build_anchor_spans(texts, window, anchor_length))
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum("copies").alias("copies"), F.min(partition_key).alias("home")
    )
    repeated_anchors = stored(anchor_stats.where(col("copies") > 1).drop("copies"))
    candidate_ranges = _collect_ranges(
        anchors.join(repeated_anchors, "anchor"), struct("first", "last", "home")
    )

    def can_merge(left: Column, right: Column) -> Column:
        is_adjacent = (right["first"] == left["last"] + 1) & (
            right["first"] % SECTION_SIZE != 0
        )
        return is_adjacent & (right["home"] == left["home"])

    def extract_passage(data: Column, window_range: Column) -> Column:
        content = substring(
            data,
            window_range["first"] + 1,
            window_range["last"] - window_range["first"] + window,
        )
        return struct(
            window_range["first"].alias("offset"),
            window_range["home"].alias("home"),
            content.alias("bytes"),
        )

    ranges = (
        _merge(col("stretches"), can_merge)
        if anchor_length < window
        else _split_into_windows(col("stretches"))
    )
    passage_array = let(
        col("bytes"), lambda data: transform(ranges, lambda r: extract_passage(data, r))
    )
    passage_key = struct(
        xxhash64("home", "bytes").alias("id"), xxhash64("bytes", "home").alias("digest")
    )
    passages = texts.join(candidate_ranges, "key").select(
        "key", "copies", inline(passage_array)
    )
    passages = stored(passages.withColumn("passage", passage_key))
    release(anchors, repeated_anchors, candidate_ranges)
    return passages


def _collect_ranges(rows: DataFrame, window_range: Column) -> DataFrame:
    """Collect the sorted, distinct ranges into one row per text and materialize the result.

    Deduplicating bounds the array size by the text length, regardless of how many duplicate rows the text has.
    """
    return stored(
        rows.groupBy("key").agg(
            sort_array(collect_set(window_range)).alias("stretches")
        )
    )


def _merge(ranges: Column, can_merge: Callable[[Column, Column], Column]) -> Column:
    """Merge consecutive ranges in a sorted array wherever `can_merge` is true."""
    last_index = size(ranges) - 1
    heads = F.filter(
        ranges, lambda current, i: (i == 0) | ~can_merge(get(ranges, i - 1), current)
    )
    tails = F.filter(
        ranges,
        lambda current, i: (i == last_index) | ~can_merge(current, get(ranges, i + 1)),
    )
    return zip_with(
        heads, tails, lambda head, tail: head.withField("last", tail["last"])
    )


def _split_into_windows(ranges: Column) -> Column:
    """Split ranges into single windows, so that runs of one repeated byte don't yield a distinct passage per length."""

    def split_range(window_range: Column) -> Column:
        starts = sequence(window_range["first"], window_range["last"])
        return transform(
            starts,
            lambda start: window_range.withField("first", start).withField(
                "last", start
            ),
        )

    return flatten(transform(ranges, split_range))


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    # These casts preserve the raw bytes, even if they are not valid UTF-8.
    return array_join(segments, "").cast("binary")


def _find_repeats_in_passages(passages: DataFrame, window: int) -> DataFrame:
    """Return the ranges (`first`, `last`) of repeated windows in each passage (`key`)."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield _search_block(block, window)

    key_type = passages.schema["key"].dataType.simpleString()
    partitioned_df = passages.repartition("home").sortWithinPartitions("home")
    return partitioned_df.mapInArrow(
        search_partition, f"key {key_type}, first int, last int"
    )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `home` into blocks, keeping rows with the same `home` together."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_starts = find_run_starts(batch["home"].to_numpy())
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())[
            group_starts
        ]
        block_starts = group_starts[find_run_starts(byte_offsets // _BLOCK_BYTES)]
        for start, end in zip(block_starts, block_starts[1:]):
            yield batch.slice(start, end - start)
        pending = [batch.slice(block_starts[-1])]
    yield from pending


def _search_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(block["bytes"].cast(pa.binary()))
    window_counts = np.diff(offsets) - window + 1
    copies = np.zeros(len(data), np.int8)
    copies[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        block["copies"].to_numpy(), window_counts
    )
    edges = (
        np.diff(
            mark_repeated_windows(data, copies, window), prepend=False, append=False
        )
        .nonzero()[0]
        .astype(np.int32)
    )
    rows = np.searchsorted(offsets, edges[::2], "right") - 1
    first = edges[::2] - offsets[rows]
    last = edges[1::2] - 1 - offsets[rows]
    return pa.record_batch(
        {"key": block["key"].take(rows), "first": first, "last": last}
    )
