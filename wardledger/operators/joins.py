"""Join patterns that reports use to combine large tables, built on `skew_aware_join`."""

import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    isnotnull,
    lit,
    map_from_entries,
    raise_error,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wardledger.functions.columns import ColumnOrName
from wardledger.functions.dates import date_literal, to_day
from wardledger.functions.money import coalesce_zero
from wardledger.operators.calendar import filter_date_window
from wardledger.operators.groups import first_per_group
from wardledger.operators.skew import skew_aware_join, materialize_for_join
from wardledger.periods import Period
from wardledger.sources.ranges import compute_covering_ranges, in_ranges

LeftJoin = Callable[[DataFrame, DataFrame], DataFrame]


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys exist in `other`."""
    return skew_aware_join(
        df, materialize_for_join(other.select(*keys).distinct()), keys, "left_semi"
    )


def filter_by_keys(source: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a stored table to rows matching `keys`. A leading bigint key is pushed down for file skipping."""
    key, dtype = keys.dtypes[0]
    pruned = (
        source.where(in_ranges(compute_covering_ranges(keys.select(key))[key]))
        if dtype == "bigint"
        else source
    )
    return semi_join(pruned, keys, keys.columns).select(*source.columns)


def join_via_distinct_keys(
    df: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute `enrich(df)` for joins that read only `keys`, shuffling wide rows once instead of once per join.

    The joins run on the distinct key combinations, including nulls, in `source`, the stored table `df` derives from.
    """
    composite_key = {"_digest": xxhash64(*keys), "_combination": struct(*keys)}
    enriched = (
        enrich(source.select(*keys).distinct()).withColumns(composite_key).drop(*keys)
    )
    df = df.withColumns(composite_key)
    source = source.withColumns(composite_key)
    return skew_aware_join(
        df, enriched, list(composite_key), "inner", keys_from=source
    ).drop(*composite_key)


def anti_join_window(
    df: DataFrame, events: DataFrame, key: str, time_col: str, period: Period
) -> DataFrame:
    """Return the rows with no matching event in the period. Expects one row per key in `df`."""
    return df.join(
        filter_date_window(events, time_col, period).select(key).distinct(),
        key,
        "left_anti",
    )


def with_exists_flags(
    df: DataFrame,
    other: DataFrame,
    key: str,
    flags: Mapping[str, Column],
    keys_from: DataFrame | None = None,
    join_fn: LeftJoin | None = None,
) -> DataFrame:
    """Add a boolean column per predicate in `flags`, true if any row of `other` with the same key satisfies it.

    All predicates share one scan, which filters out rows that satisfy none. If `df` is already partitioned and
    must not be reshuffled, pass a custom `join_fn` that joins on the key.
    """
    filtered = other.where(reduce(operator.or_, flags.values()))
    flags_by_key = filtered.groupBy(key).agg(
        *(bool_or(predicate).alias(flag) for flag, predicate in flags.items())
    )
    joined = (
        join_fn(df, flags_by_key)
        if join_fn
        else skew_aware_join(df, flags_by_key, key, keys_from=keys_from)
    )
    return joined.withColumns({flag: coalesce(flag, lit(False)) for flag in flags})


def lookup_first(
    df: DataFrame,
    candidates: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join the first candidate per key according to `order_by`, preserving the row count."""
    first_matches = first_per_group(candidates.where(isnotnull(key)), [key], order_by)
    return skew_aware_join(df, first_matches, key, keys_from=keys_from)


def lookup_strict(
    df: DataFrame, parent: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join `parent` on `key`, failing the job if a row has more than one match.

    Matches are counted on the join key alone, so the parent's other columns are never aggregated.
    """
    keys_from = df if keys_from is None else keys_from
    duplicate_keys = (
        parent.groupBy(key).agg(count("*").alias("_matches")).where(col("_matches") > 1)
    )
    error = raise_error(format_string(f"more than one row matches {key} %s", key))
    with_counts = skew_aware_join(
        df, materialize_for_join(duplicate_keys), key, keys_from=keys_from
    )
    validated = with_counts.where(
        when(col("_matches") > 1, error).otherwise(True)
    ).drop("_matches")
    return skew_aware_join(validated, parent, key, keys_from=keys_from)


def daily_counts(
    events: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Return one row per key with a map from date to event count. The map size is bounded by the date range.

    The map can be included in another join on the same key, which avoids a shuffle by key and date.
    """
    daily = (
        events.dropna(subset=[key, time_col])
        .groupBy(key, to_day(time_col).alias("day"))
        .count()
    )
    return daily.groupBy(key).agg(
        map_from_entries(collect_list(struct("day", "count"))).alias(output_col)
    )


def count_on_day(counts: ColumnOrName, time_col: ColumnOrName) -> Column:
    """Look up the date of `time_col` in a `daily_counts` map, defaulting to zero."""
    return coalesce_zero(try_element_at(counts, to_day(time_col)))


def join_same_day(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    output_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col` with the number of events that share the row's key and calendar date."""
    daily = events.groupBy(key, to_day(event_time_col).alias("_day")).agg(
        count("*").alias(output_col)
    )
    joined = skew_aware_join(
        df.withColumn("_day", to_day(time_col)),
        daily,
        [key, "_day"],
        keys_from=keys_from,
    )
    return joined.withColumn(output_col, coalesce_zero(output_col)).drop("_day")


def is_valid_on(date_col: str, open_end: date | None = None) -> Column:
    """Return whether `date_col` is between `valid_from` and `valid_to`, inclusive.

    A null `valid_from` never matches. A null `valid_to` defaults to `open_end`, or is unbounded if that is None.
    """
    end_date = coalesce("valid_to", date_literal(open_end) if open_end else date_col)
    return col(date_col).between(col("valid_from"), end_date)


def join_effective_dated(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    open_end: date | None = None,
) -> DataFrame:
    """Left join every version valid on the row's date. Overlapping versions produce one output row each."""
    return skew_aware_join(
        df, versions, keys, condition=is_valid_on(date_col, open_end)
    ).drop("valid_from", "valid_to")
