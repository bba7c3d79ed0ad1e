"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and meet-in-the-middle Hamming ball hashing."""

import string
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardledger.llm.batches import sizes_to_offsets, slice_batches
from wardledger.llm.frames import (
    WORD_PATTERN,
    join_as_struct,
    document_key,
    let,
    stored,
    unique_column_name,
    text_or_empty,
)
from wardledger.operators.graphs import connected_components
from wardledger.operators.skew import skew_aware_join
from wardledger.storage import release, short_lived_shuffles

_BITS = 64
_PACKED_LOW_BITS_MASK = 1 << _BITS // 2 | 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and the `component_id` of every row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Each connected component
    is identified by its smallest id, or null if all its ids are null. Texts that are null or contain no words get
    fingerprint 0 and therefore share a component. Texts are never truncated, and duplicate rows are preserved.
    Other columns are ignored regardless of their names. Empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, col("doc_id"), shingle_words)
    nodes = _find_components(fingerprints, max_distance)
    component_ids = stored(
        nodes.groupBy("component").agg(F.min("member").alias("component_id"))
    )
    component_lookup = stored(
        skew_aware_join(nodes, component_ids, "component", "inner").select(
            "fingerprint", "component_id"
        )
    )
    release(nodes, component_ids)
    grouped = skew_aware_join(fingerprints, component_lookup, "fingerprint", "inner")
    return grouped.select(col("member").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component: the one with the smallest id, nulls last.

    Ties are broken by text hash, then by row hash. All columns are preserved. Empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, document_key(), shingle_words)
    nodes = _find_components(fingerprints, max_distance)
    canonical_keys = stored(
        nodes.groupBy("component").agg(F.min("member").alias("key")).drop("component")
    )
    release(fingerprints, nodes)

    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    # Spark prunes duplicate rows before the shuffle. The join reuses that shuffle if the key types match exactly.
    keyed = docs.withColumn(
        key_col, document_key().cast(canonical_keys.schema["key"].dataType)
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(xxhash64(struct("*").cast("string")))
    )
    deduplicated = keyed.withColumn(row_number_col, row_number).where(
        col(row_number_col) == 1
    )
    canonical_docs, struct_col = join_as_struct(
        deduplicated, canonical_keys, "key", col(key_col), "inner"
    )
    return canonical_docs.drop(key_col, row_number_col, struct_col)


def shingle_hashes(shingle_words: int) -> Column:
    """Return the XXH64 of each shingle of ASCII-lowercased `text`. Text with too few words forms one shorter shingle."""

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *(get(words, start + offset) for offset in range(shingle_words))
                )
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return let(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0), hash_shingles)


def majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Return the bits set in over half of each list's hashes. Each sum packs two bit counts, one per 32-bit half."""
    values = hashes.flatten().to_numpy()
    counts = hashes.value_lengths().to_numpy()
    non_empty = counts > 0
    fingerprints = np.zeros(len(counts), np.int64)
    starts = sizes_to_offsets(counts)[:-1][non_empty]
    threshold = counts[non_empty] // 2
    for bit in range(_BITS // 2):
        high, low = np.divmod(
            np.add.reduceat((values >> bit) & _PACKED_LOW_BITS_MASK, starts),
            1 << _BITS // 2,
        )
        fingerprints[non_empty] |= (
            (high > threshold).astype(np.int64) << _BITS // 2 | (low > threshold)
        ) << bit
    return fingerprints


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Given distinct `fingerprint`s, return edges (`node`, `other`) connecting those within `max_distance` bits.

    Two close fingerprints share a variant halfway between them, so each emits all variants within half the
    Hamming distance. The size of a variant's bucket is bounded by the number of variants per fingerprint. Each
    fingerprint in a bucket is linked to a hub close to all of them, giving the same components as pairwise edges.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "max_distance must be 0 to 4; beyond that a fingerprint has over 40,000 variants"
        )
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(_BITS), count)
    ]
    fingerprint = col("fingerprint")
    hamming_balls = fingerprints.select(
        fingerprint,
        explode(lit(np.array(flip_masks, np.uint64).view(np.int64))).alias("flip"),
    )
    variants = hamming_balls.select(
        fingerprint.bitwiseXOR(col("flip")).alias("variant"), "flip"
    )

    node = col("variant").bitwiseXOR(col("flip"))
    hub = F.min(when(bit_count("flip") <= inner_radius, node)).over(
        Window.partitionBy("variant")
    )
    edges = (
        variants.select(node.alias("node"), hub.alias("other"))
        .where(col("node") != col("other"))
        .distinct()
    )
    return edges.where(bit_count(col("node").bitwiseXOR(col("other"))) <= max_distance)


def _compute_fingerprints(
    docs: DataFrame, member: Column, shingle_words: int
) -> DataFrame:
    """Compute and materialize each row's `fingerprint`, with `member` as the row identifier."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "hashes"):
            yield pa.record_batch(
                [batch["member"], majority_bits(batch["hashes"])],
                ["member", "fingerprint"],
            )

    hashed = docs.select(
        member.alias("member"), shingle_hashes(shingle_words).alias("hashes")
    )
    return stored(
        hashed.mapInArrow(
            fingerprint_batches,
            StructType([hashed.schema["member"]]).add("fingerprint", "long"),
        )
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `member` and its `component`. Duplicates share one node."""
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    with short_lived_shuffles(fingerprints.sparkSession):
        labels = connected_components(link_fingerprints(nodes, max_distance)).toDF(
            "fingerprint", "component"
        )
    labelled = nodes.join(labels, "fingerprint", "left")
    components = stored(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    release(nodes)
    return components
