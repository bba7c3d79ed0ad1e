"""Skew-aware joins that salt hot keys.

Hospital data is inherently skewed: standing accounts, id 0 for retail sales, null invoice ids.
Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle, which
is not the case for an aggregated or already joined input. Hot keys are therefore detected and salted here.
"""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    element_at,
    explode,
    greatest,
    grouping,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from wardledger.functions.columns import ColumnOrName, as_column
from wardledger.storage import materialize

# Config key for the minimum row count of a hot key. Smaller keys cannot overload a task.
HOT_KEY_ROWS = "spark.wardledger.skew.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
# Salts can hash to the same partition, so each gets only a fraction of a partition's target row count.
_SALTS_PER_SHARE = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100
_COPIES_PER_BLOCK = 4096
_SALT_COLUMN = "_salt"

_key_stats_cache: WeakKeyDictionary[DataFrame, dict[str, tuple[float, dict]]] = (
    WeakKeyDictionary()
)


def source_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the sources of `rows`. A source of unknown size counts as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total source size of `rows` is within the session's broadcast threshold.

    Source size is an upper bound as long as the plan outputs no more rows than it reads, which holds for
    filters, aggregates and many-to-one joins. Spark's own estimate multiplies the sizes of joined
    tables, so it would shuffle the large side before detecting that this side is small.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return source_bytes(rows) <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return broadcast(rows) if fits_broadcast(rows) else rows


def materialize_for_join(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table, so joins are planned on its size rather than its source's."""
    return (
        aggregated_df if fits_broadcast(aggregated_df) else materialize(aggregated_df)
    )


def find_hot_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Map each hot value of `key`, including null, to the number of salts it needs.

    A hot key has at least an average partition's rows, so the shuffle partition count bounds the number
    of hot keys. They affect only partitioning, never the join result.
    """
    total_rows, counts = _estimate_heavy_key_counts(rows, key)
    threshold = max(
        total_rows / shuffle_partitions(rows.sparkSession),
        hot_key_rows(rows.sparkSession),
    )
    return {
        value: math.ceil(_SALTS_PER_SHARE * count / threshold)
        for value, count in counts.items()
        if count >= threshold
    }


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Return whether any non-null key is estimated to reach `HOT_KEY_ROWS` rows, regardless of table size."""
    _, counts = _estimate_heavy_key_counts(rows, key)
    return any(
        value is not None and count >= hot_key_rows(rows.sparkSession)
        for value, count in counts.items()
    )


def _estimate_heavy_key_counts(rows: DataFrame, key: str) -> tuple[float, dict]:
    """Estimate the total row count and the row counts of the most frequent keys.

    Results are cached, so each DataFrame is sampled only once per key column.
    """
    cached_stats = _key_stats_cache.setdefault(rows, {})
    if key not in cached_stats:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows(rows.sparkSession))
        agg_exprs = (F.count("*") / fraction).alias("_rows"), grouping(key).alias(
            "_is_total"
        )
        counts = rows.select(key).sample(fraction, seed=0).rollup(key).agg(*agg_exprs)
        top_counts = counts.orderBy(desc("_rows")).take(
            shuffle_partitions(rows.sparkSession) + 2
        )
        total_rows = max((count for _, count, _ in top_counts), default=0)
        cached_stats[key] = total_rows, {
            value: count for value, count, is_total in top_counts if not is_total
        }
    return cached_stats[key]


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key, avoiding skewed partitions.

    `how` is `left`, `inner`, `left_semi` or `left_anti`, and `condition` is an optional extra join predicate.
    A small lookup table is broadcast. Otherwise rows with a hot value in the first join key are salted,
    and only the lookup rows for those values are replicated. Hot keys are sampled from `keys_from` if
    given: pass the base table of `rows` to avoid recomputing upstream joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be spread")
    if fits_broadcast(lookup_df):
        return _join(rows, broadcast(lookup_df), keys, how, condition)
    hot_keys = find_hot_keys(rows if keys_from is None else keys_from, keys[0])
    if not hot_keys:
        return _join(rows, lookup_df, keys, how, condition)

    key = col(keys[0])
    num_salts = _salt_count(key, hot_keys)
    salted_df = rows.withColumn(
        _SALT_COLUMN,
        _deterministic_salt(
            rows, when(key.isNull(), hot_keys.get(None, 1)).otherwise(num_salts)
        ),
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return _join(salted_df, replicated_df, [*keys, _SALT_COLUMN], how, condition).drop(
        _SALT_COLUMN
    )


def repeat_rows(
    rows: DataFrame, times: ColumnOrName, index_col: str, *, spread: bool
) -> DataFrame:
    """Repeat each row `times` times (at least once), numbering the copies from 1 in `index_col`.

    Set `spread` if a count can be very large: such rows are split into blocks and repartitioned across
    executors before being exploded. Other rows are not shuffled.
    """
    times = greatest(as_column(times).cast("long"), lit(1))
    copy_index = explode(sequence(lit(1), times))
    if not spread:
        return rows.withColumn(index_col, copy_index)
    exceeds_block_size = times > _COPIES_PER_BLOCK
    blocks = rows.where(exceeds_block_size).withColumn(
        index_col, explode(sequence(lit(1), times, lit(_COPIES_PER_BLOCK)))
    )
    block_end = least(col(index_col) + (_COPIES_PER_BLOCK - 1), times)
    repartitioned_df = blocks.repartition(shuffle_partitions(rows.sparkSession))
    unshuffled_df = rows.where(~exceeds_block_size).withColumn(index_col, copy_index)
    return unshuffled_df.union(
        repartitioned_df.withColumn(index_col, explode(sequence(index_col, block_end)))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def _salt_count(key: Column, hot_keys: dict[object, int]) -> Column:
    entries = [
        lit(item)
        for value, num_salts in hot_keys.items()
        if value is not None
        for item in (value, num_salts)
    ]
    if not entries:
        return lit(1)
    # Map lookups are linear scans, so rule out non-hot keys with a set membership test first.
    return when(
        key.isin(entries[::2]), element_at(create_map(*entries), key)
    ).otherwise(1)


def _deterministic_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Return a salt that, unlike a random value, is stable across task retries.

    The input partition id distributes even exact duplicates, and one timestamp, date or decimal column
    distributes the rows within a partition. Hashing more columns would prevent column pruning.
    """
    candidate_cols = [
        name
        for prefix in ("timestamp", "date", "decimal")
        for name, dtype in rows.dtypes
        if dtype.startswith(prefix)
    ]
    return pmod(F.hash(spark_partition_id(), *candidate_cols[:1]), num_salts)


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return rows.join(lookup_df, keys, how)
    key_aliases = {key: f"_parent_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    ).drop(*key_aliases.values())
