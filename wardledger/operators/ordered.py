"""Skew-resistant running totals, row numbering and as-of joins.

A plain window processes an entire group in one task. These operators split each group into consecutive
slices and run a window within each. A second window over per-slice aggregates supplies each slice's offset.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from wardledger.functions.columns import ColumnOrName, as_column
from wardledger.functions.dates import time_bucket
from wardledger.storage import materialize

SLICE = "_slice"

_BANDS_PER_LOG_UNIT = 256
_ASOF_SLICE = timedelta(hours=1)


class Aggregator(NamedTuple):
    """An aggregate function over `value`, with a function that combines two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def sum_aggregator(value: ColumnOrName) -> Aggregator:
    return Aggregator(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def max_aggregator(value: ColumnOrName) -> Aggregator:
    return Aggregator(value, F.max, greatest)


def min_aggregator(value: ColumnOrName) -> Aggregator:
    return Aggregator(value, F.min, least)


def magnitude_band(value: ColumnOrName) -> Column:
    """Map a number to an order-preserving logarithmic bucket, about 0.4% wide, for use as a slice id."""
    value = as_column(value).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)


def with_range_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a `SLICE` column by range partitioning on `order_by`, giving slices of roughly equal size.

    The boundaries are sampled, so the result is materialized to keep slice ids stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())
    )


def aggregate_preceding(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggs: Mapping[str, Aggregator],
) -> DataFrame:
    """Add one column per aggregator, computed over the preceding rows in the group, excluding the current row.

    The keys must be non-null, and `SLICE` must be non-decreasing in each group's sort order.
    """
    frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy(*keys, SLICE).orderBy(*order_by).rowsBetween(*frame)
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(*frame)

    slice_aggs = (agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    summaries = sliced.groupBy(*keys, SLICE).agg(*slice_aggs)
    offset_cols = {name: f"_carried_{name}" for name in aggs}
    offsets = summaries.select(
        *keys,
        SLICE,
        *(
            agg.aggregate(name).over(group_window).alias(offset_cols[name])
            for name, agg in aggs.items()
        ),
    )
    # Most groups have a single slice, which needs no offset.
    offsets = offsets.dropna(how="all", subset=list(offset_cols.values()))
    results = {
        name: agg.combine(
            agg.aggregate(agg.value).over(slice_window), col(offset_cols[name])
        )
        for name, agg in aggs.items()
    }
    return (
        sliced.join(offsets, [*keys, SLICE], "left")
        .withColumns(results)
        .select(*sliced.columns, *aggs)
    )


def number_in_slices(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. The input must have a `SLICE` column."""
    with_counts = aggregate_preceding(
        sliced, keys, order_by, {name: sum_aggregator(lit(1))}
    )
    return with_counts.withColumn(name, col(name) + 1).drop(SLICE)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global 1-based row number."""
    return number_in_slices(with_range_slices(df, order_by), [], order_by, name)


def repartition_in_runs(
    source: DataFrame, key: str, rows_per_partition: int
) -> DataFrame:
    """Range partition a stored table on a unique `key`. All but the last partition have `rows_per_partition` rows.

    Only the keys are sorted to find the partition boundaries, so the other columns are read and shuffled once.
    """
    position_cols = {
        SLICE: spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    keys = materialize(source.select(key).orderBy(key).withColumns(position_cols))
    start_ids, row_offset = [], 0
    for _, first_id, count in sorted(
        keys.groupBy(SLICE).agg(F.min("_place"), F.count("*")).collect()
    ):
        start_ids += range(
            first_id + -row_offset % rows_per_partition,
            first_id + count,
            rows_per_partition,
        )
        row_offset += count
    bounds = materialize(
        keys.where(col("_place").isin(start_ids)).agg(
            sort_array(collect_list(key)).alias(key)
        )
    )

    df = source.withColumn("_run", lit(0))
    partition_id = col("_run")
    for step in (1 << bit for bit in reversed(range(len(start_ids).bit_length()))):
        at_or_above_bound = get(bounds.scalar(), partition_id + step) <= col(key)
        df = df.withColumn(
            "_run", when(at_or_above_bound, partition_id + step).otherwise(partition_id)
        )
    return df.repartitionById(max(len(start_ids), 1), partition_id).drop("_run")


def latest_at_or_before(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """As-of join each probe to the latest event with the same keys at or before its time. See `earliest_after`."""
    return _asof_join(probes, events, keys, time, name, forward=False)


def earliest_after(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """As-of join each probe to the first strictly later event with the same keys, added as the struct `name`.

    Both inputs must have non-null `keys` and `time` columns. The struct contains the event time followed
    by the event's other columns, which act as tie-breakers. Deduplicate the probes before calling.
    """
    return _asof_join(probes, events, keys, time, name, forward=True)


def _asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    name: str,
    forward: bool,
) -> DataFrame:
    """Union probes with events and find the nearest event with a running aggregate, avoiding a range join."""
    agg = min_aggregator("_event") if forward else max_aggregator("_event")
    event = struct(
        time, *(column for column in events.columns if column not in (*keys, time))
    )
    deduplicated_events = events.groupBy(*keys, time).agg(
        agg.aggregate(event).alias("_event")
    )
    combined = probes.unionByName(deduplicated_events, allowMissingColumns=True)

    is_probe = isnull("_event")
    bucket = time_bucket(time, _ASOF_SLICE)
    order_by = [desc(time), is_probe.desc()] if forward else [time, is_probe]
    matched = aggregate_preceding(
        combined.withColumn(SLICE, -bucket if forward else bucket),
        keys,
        order_by,
        {name: agg},
    )
    return matched.where(is_probe).drop("_event", SLICE)
