"""Range partitioning with precomputed bounds.

Spark's built-in range partitioning evaluates its input twice, once just to sample it. If the keys are available
before the joins that widen the rows, sampling only the stored key columns works equally well.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    sequence,
    transform,
    when,
)

from wardledger.operators.skew import hot_key_rows, shuffle_partitions

RANGE_COLUMN = "_range"

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLE_SIZE = 1_000_000
# A range justifies its own task once its row count reaches the hot key threshold divided by this value.
_RANGES_PER_HOT_KEY = 4
# Approximate number of wide rows that a task can sort without spilling.
_MAX_ROWS_PER_RANGE = 400_000

# The inclusive lower bound of every range except the first. Each key is an array of non-null integers.
Bounds = list[list[int]]


def compute_range_bounds(
    spark: SparkSession, row_count: int, sample_keys: Callable[[float], DataFrame]
) -> Bounds:
    """Compute bounds that split `row_count` rows evenly. `sample_keys` returns the given fraction of their keys.

    The number of ranges is capped at the shuffle partition count, unless they would be too large to sort in memory.
    """
    num_ranges = min(
        shuffle_partitions(spark),
        1 + math.ceil(_RANGES_PER_HOT_KEY * row_count / hot_key_rows(spark)),
    )
    num_ranges = max(num_ranges, math.ceil(row_count / _MAX_ROWS_PER_RANGE))
    if num_ranges < 2:
        return []
    fraction = (
        min(_SAMPLES_PER_RANGE * num_ranges, _MAX_SAMPLE_SIZE, row_count) / row_count
    )
    keys = sorted(key for (key,) in sample_keys(fraction).collect())
    return [
        keys[len(keys) * range_id // num_ranges]
        for range_id in range(1, num_ranges)
        if keys
    ]


def repartition_by_bounds(rows: DataFrame, key: Column, bounds: Bounds) -> DataFrame:
    """Repartition into one partition per range, in key order. The bounds affect only balance, not correctness."""
    return rows.repartitionById(len(bounds) + 1, get_range_id(key, bounds))


def repartition_by_range_id(rows: DataFrame, bounds: Bounds) -> DataFrame:
    """Like `repartition_by_bounds`, for rows that already have the result of `get_range_id` in `RANGE_COLUMN`."""
    return rows.repartitionById(len(bounds) + 1, col(RANGE_COLUMN))


def join_in_ranges(
    rows: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    span: tuple[Column, Column],
    bounds: Bounds,
) -> DataFrame:
    """Left join `parent`, preserving the partitioning from `repartition_by_range_id`. `bounds` must be non-empty.

    Each parent row is replicated to every range in `span`, the minimum and maximum range key its matches can have.
    """
    replicated = parent.withColumn(
        RANGE_COLUMN, explode(sequence(*(get_range_id(end, bounds) for end in span)))
    )
    return rows.join(
        repartition_by_range_id(replicated, bounds).hint("merge"),
        [keys[0], RANGE_COLUMN, *keys[1:]],
        "left",
    )


def get_range_id(key: Column, bounds: Bounds) -> Column:
    """Return the 0-based index of the range that contains `key`."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<array<bigint>>")
    steps = array(
        *(lit(1 << bit) for bit in reversed(range(len(bounds).bit_length() or 1)))
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds_array, index + step - 1) <= target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return transform(array(key), binary_search)[0]
