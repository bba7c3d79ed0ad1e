"""Partitioning of a corpus into size-bounded shards with extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose id hashes share a bit prefix, and splits on the next bit only if it exceeds
the size limit. A shard's name therefore identifies the ids it holds, and when the corpus grows, only documents
in overflowing shards are reassigned. This module uses only built-in DataFrame functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardledger.llm.frames import (
    join_as_struct,
    stored,
    unique_column_name,
    text_or_empty,
)
from wardledger.storage import materialize, release

SHARD_BYTES = 64 << 20

_HASH_BITS = 63
_BITS_PER_PASS = 12


def write_shards(
    docs: DataFrame, path: str | None = None, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard (see `assign_shards`) under `shard=<name>`, and read the files back.

    `path` must not already exist. If omitted, the files go to the shared directory and last for the lifetime of the
    application. Each shard is sorted and written by its own task, regardless of the number of shards.
    """
    sharded_df, writer_col, n_writers = _assign_shards_and_writers(docs, max_bytes)
    sorted_df = (
        sharded_df.repartitionById(n_writers, writer_col)
        .drop(writer_col)
        .sortWithinPartitions("shard", _doc_id_hash())
    )
    if path is None:
        return materialize(sorted_df, partition_by="shard")
    sorted_df.write.parquet(path, partitionBy="shard")
    return docs.sparkSession.read.schema(sorted_df.schema).parquet(path)


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add `shard` ("s" followed by the bucket's bit prefix), limiting each shard to `max_bytes` of UTF-8 text.

    Rows with the same id, or with null ids, cannot be split by hash. If they alone exceed the limit, they are
    distributed across overflow shards with suffixed names. A shard exceeds the limit only if it consists of a
    single oversized text. Null texts count as zero bytes. Existing columns other than `shard` are preserved,
    and empty input yields no shards.
    """
    sharded_df, writer_col, _ = _assign_shards_and_writers(docs, max_bytes)
    return sharded_df.drop(writer_col)


def _assign_shards_and_writers(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, str, int]:
    """Return the rows with `shard` and writer id columns, the writer id column's name, and the number of writers.

    Each bucket has one writer unless it overflows, in which case it gets writers in proportion to its size and its
    shards are hashed across them.
    """
    buckets = find_buckets(docs, max_bytes)
    writers_per_bucket = greatest(ceil(col("bytes") / max_bytes), lit(1))
    n_buckets, n_writers = buckets.agg(
        count("*"), coalesce(F.sum(writers_per_bucket), lit(0))
    ).first()
    first_writer = (
        F.sum(writers_per_bucket).over(Window.orderBy("depth", "prefix"))
        - writers_per_bucket
    )
    global_depth = lit(n_buckets.bit_length())
    directory = stored(
        _build_bucket_directory(
            buckets.withColumns(
                {"writers": writers_per_bucket, "first_writer": first_writer}
            ),
            global_depth,
        )
    )
    release(buckets)

    joined_df, routing_col = join_as_struct(
        docs, directory, "slot", _hash_prefix(_doc_id_hash(), global_depth), "inner"
    )
    matches = F.filter(
        col(routing_col)["buckets"],
        lambda entry: entry["prefix"] == _hash_prefix(_doc_id_hash(), entry["depth"]),
    )
    bucketed_df = joined_df.withColumn(routing_col, matches[0])
    bucket = col(routing_col)
    shard_name = concat(lit("s"), lpad(F.bin(bucket["prefix"]), bucket["depth"], "0"))
    single_shard_cols = {
        "shard": shard_name,
        routing_col: bucket["first_writer"].cast("int"),
    }
    if n_writers == n_buckets:
        return (
            bucketed_df.withColumns(single_shard_cols),
            routing_col,
            max(n_writers, 1),
        )

    # Assign overflow pages per input partition, so that no single task has to number all rows of a hot key.
    partition_col = unique_column_name(bucketed_df, "part")
    overflow_df = bucketed_df.where(bucket["bytes"] > max_bytes).withColumn(
        partition_col, spark_partition_id()
    )
    row_index = (
        row_number().over(
            Window.partitionBy(_doc_id_hash(), partition_col).orderBy(xxhash64("text"))
        )
        - 1
    )
    page = floor(row_index / greatest(floor(max_bytes / bucket["largest"]), lit(1)))
    writer_id = (
        bucket["first_writer"] + pmod(xxhash64("shard"), bucket["writers"])
    ).cast("int")
    paged_df = (
        overflow_df.withColumn("shard", concat_ws("-", shard_name, partition_col, page))
        .withColumn(routing_col, writer_id)
        .drop(partition_col)
    )
    return (
        bucketed_df.where(bucket["bytes"] <= max_bytes)
        .withColumns(single_shard_cols)
        .union(paged_df),
        routing_col,
        n_writers,
    )


def find_buckets(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return the non-empty buckets with their `depth` in bits, `prefix`, total `bytes` and `largest` text size.

    Each pass aggregates sizes twelve bits deeper than the buckets that are still oversized, resolving twelve levels
    of splits at once. Only the first pass reads the texts.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")

    def needs_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash != max_hash)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    must_split = needs_split(col("bytes"), col("lowest"), col("highest"))
    parent_split = needs_split(
        *(
            agg.over(sibling_window)
            for agg in (F.sum("bytes"), F.min("lowest"), F.max("highest"))
        )
    )

    doc_sizes = stored(
        docs.select(
            _doc_id_hash().alias("lowest"), octet_length(text_or_empty()).alias("bytes")
        )
    )
    doc_stats = doc_sizes.withColumns(
        {"highest": col("lowest"), "largest": col("bytes")}
    )
    pending_df, pass_results = doc_stats, []
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = lit(min(min_depth + _BITS_PER_PASS, _HASH_BITS))
        leaves = _totals(pending_df.withColumn("depth", max_depth))
        nodes = _totals(
            leaves.withColumn("depth", explode(sequence(lit(min_depth), max_depth)))
        )
        pass_results.append(
            stored(
                nodes.withColumn("exists", parent_split | (col("depth") == 0)).where(
                    col("exists")
                )
            )
        )
        oversized_buckets = (
            pass_results[-1]
            .where(must_split & (col("depth") == max_depth))
            .select("prefix")
        )
        if oversized_buckets.isEmpty():
            break
        pending_df = doc_stats.join(
            oversized_buckets,
            _hash_prefix(col("lowest"), max_depth) == col("prefix"),
            "left_semi",
        )
    buckets = stored(
        reduce(DataFrame.union, pass_results)
        .where(~must_split)
        .select("depth", "prefix", "bytes", "largest")
    )
    release(doc_sizes, *pass_results)
    return buckets


def _totals(df: DataFrame) -> DataFrame:
    return df.groupBy(
        "depth", _hash_prefix(col("lowest"), col("depth")).alias("prefix")
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.max("largest").alias("largest"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def _build_bucket_directory(buckets: DataFrame, global_depth: Column) -> DataFrame:
    """Build the directory that maps each `slot` (a hash prefix of `global_depth` bits) to its `buckets`.

    A bucket with a smaller local depth spans several slots. Deeper buckets share a slot, so that a few of them
    cannot force the directory to double repeatedly.
    """
    missing_bits = greatest(global_depth - col("depth"), lit(0))
    excess_bits = greatest(col("depth") - global_depth, lit(0))
    prefix = call_function("shiftright", col("prefix"), excess_bits)
    slots = sequence(
        call_function("shiftleft", prefix, missing_bits),
        call_function("shiftleft", prefix + 1, missing_bits) - 1,
    )
    entries = buckets.select(struct("*").alias("bucket"), explode(slots).alias("slot"))
    return entries.groupBy("slot").agg(collect_list("bucket").alias("buckets"))


def _doc_id_hash() -> Column:
    return shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 64 - _HASH_BITS)


def _hash_prefix(hash_value: Column, depth: Column) -> Column:
    return call_function("shiftright", hash_value, _HASH_BITS - depth)
