"""Period filters, date batching and gap filling for daily time series."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    when,
)

from wardledger.functions.dates import date_literal, in_period, to_day
from wardledger.functions.money import coalesce_zero
from wardledger.periods import BATCH_DAYS, Period, validate_batch_days, resolve_period


def filter_date_window(
    df: DataFrame, time_col: str, period: Period | None
) -> DataFrame:
    """Filter to rows dated within `period`. If it is None, return all rows, including those with a null date."""
    return df if period is None else df.where(in_period(time_col, period))


def filter_period(
    df: DataFrame, time_col: str, strategy: str | None, run_date: date
) -> DataFrame:
    """Filter to rows in the period that `strategy` resolves to on `run_date`."""
    return filter_date_window(df, time_col, resolve_period(strategy, run_date))


def filter_window_or_pending(
    df: DataFrame, time_col: str, period: Period | None
) -> DataFrame:
    """Filter to rows in `period` and pending (null date) rows of any age. Return all rows if `period` is None."""
    return (
        df
        if period is None
        else df.where(in_period(time_col, period) | isnull(time_col))
    )


def calendar_days(spark: SparkSession, period: Period, date_col: str) -> DataFrame:
    """Return a date spine with one row per day of the period."""
    offsets = spark.range(0, period.days, 1, numPartitions=1)
    return offsets.select(
        date_add(date_literal(period.start), col("id").cast("int")).alias(date_col)
    )


def pad_with_calendar_days(df: DataFrame, period: Period, date_col: str) -> DataFrame:
    """Append one row per day of the period, null except for the date, so that grouping by day leaves no gaps."""
    return df.unionByName(
        calendar_days(df.sparkSession, period, date_col), allowMissingColumns=True
    )


def assign_date_batch(
    df: DataFrame, time_col: str, period: Period, batch_days: int = BATCH_DAYS
) -> DataFrame:
    """Filter to rows in the period and add `batch_start` and `batch_end`, both inclusive."""
    validate_batch_days(batch_days)
    day = to_day(time_col)
    batch_start = date_sub(
        day, pmod(datediff(day, date_literal(period.start)), lit(batch_days))
    )
    batch_end = least(date_add(batch_start, batch_days - 1), date_literal(period.end))
    return filter_date_window(df, time_col, period).withColumns(
        {"batch_start": batch_start, "batch_end": batch_end}
    )


def batch_row_counts(
    sources: Mapping[str, tuple[DataFrame, str]],
    period: Period,
    batch_days: int = BATCH_DAYS,
) -> DataFrame:
    """Count rows per batch, including empty batches. `sources` maps output columns to (DataFrame, time column)."""
    days = reduce(
        DataFrame.unionByName,
        (
            filter_date_window(df, time_col, period).select(
                to_day(time_col).alias("day"), lit(name).alias("counted")
            )
            for name, (df, time_col) in sources.items()
        ),
    )
    counts = (
        assign_date_batch(
            pad_with_calendar_days(days, period, "day"), "day", period, batch_days
        )
        .groupBy("batch_start", "batch_end")
        .agg(*(count_if(col("counted") == name).alias(name) for name in sources))
    )
    batch_no = (
        datediff("batch_start", date_literal(period.start)) / batch_days + 1
    ).cast("int")
    return counts.select(batch_no.alias("batch_no"), "*")


def fill_gaps(series: DataFrame, key: str, step_col: str, steps: Column) -> DataFrame:
    """Return one row per key and element of `steps` (e.g. the days of a period), filling gaps with zeros.

    `series` must have at most one row per key and step, so each key's collected map is bounded by the date range.
    """
    measures = [field for field in series.schema if field.name not in (key, step_col)]
    entry = struct(step_col, struct(*(field.name for field in measures)))
    maps_by_key = series.groupBy(key).agg(
        map_from_entries(collect_list(entry)).alias("_known")
    )
    step_values = try_element_at("_known", step_col)
    filled_cols = (
        coalesce_zero(step_values[field.name], field.dataType).alias(field.name)
        for field in measures
    )
    return maps_by_key.withColumn(step_col, explode(steps)).select(
        key, step_col, *filled_cols
    )


class Span(NamedTuple):
    """A date interval [`opens`, `closes`) during which a row contributes `weight`. A null `closes` is open-ended."""

    opens: Column
    closes: Column
    weight: Column


def sum_open_spans_by_day(
    df: DataFrame, period: Period, date_col: str, spans: Mapping[str, Span]
) -> DataFrame:
    """Return one row per day of the period, keyed by `date_col`, with the total open weight for each of `spans`.

    Rows are aggregated to daily deltas instead of being joined to every day they cover, so the
    final running sum processes one row per day regardless of input size.
    """
    zeros = {name: span.weight * 0 for name, span in spans.items()}

    def build_delta(day: Column, name: str, amount: Column) -> Column:
        amounts = {**zeros, name: amount}
        return struct(
            day.alias(date_col),
            *(value.alias(column) for column, value in amounts.items())
        )

    deltas = []
    for name, (start, end, weight) in spans.items():
        is_valid = start.isNotNull() & (end.isNull() | (end > start))
        deltas += [
            build_delta(when(is_valid, start), name, weight),
            build_delta(when(is_valid, end), name, -weight),
        ]

    # Deltas from before the period are moved to its first day to form the opening balance.
    delta_df = df.select(inline(array(*deltas))).dropna(subset=date_col)
    delta_df = filter_date_window(
        delta_df.withColumn(date_col, greatest(date_col, date_literal(period.start))),
        date_col,
        period,
    )
    daily = (
        pad_with_calendar_days(delta_df, period, date_col)
        .groupBy(date_col)
        .agg(*(F.sum(name).alias(name) for name in spans))
    )
    window = Window.orderBy(date_col)
    totals = (
        coalesce_zero(F.sum(name).over(window), daily.schema[name].dataType).alias(name)
        for name in spans
    )
    return daily.select(date_col, *totals)
