"""Date and local timestamp expressions, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, isnotnull, lit, trunc, when

from wardledger.functions.columns import ColumnOrName, as_column
from wardledger.periods import Period
from wardledger.rules import SENTINEL_DAYS, UNSET_DAY


def date_literal(day: date) -> Column:
    """Return a date literal. Avoids `lit`, which uses the JVM's legacy calendar and mishandles year 1."""
    return expr(f"DATE '{day.isoformat()}'")


def midnight_literal(day: date) -> Column:
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def interval_literal(span: timedelta) -> Column:
    return expr(f"INTERVAL {span // timedelta(microseconds=1)} MICROSECONDS")


def to_day(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def format_day(time: ColumnOrName) -> Column:
    """Format the date as a YYYY-MM-DD string."""
    return to_day(time).cast("string")


def month_start(time: ColumnOrName) -> Column:
    return trunc(to_day(time), "month")


def in_period(time: ColumnOrName, period: Period) -> Column:
    """Check whether the timestamp's date is in the period. Spark pushes this down as a timestamp range filter."""
    return to_day(time).between(date_literal(period.start), date_literal(period.end))


def null_sentinels(value: ColumnOrName, sentinels: Iterable[date | int]) -> Column:
    """Replace sentinel values, such as placeholder dates or ID 0, with null."""
    literals = [
        date_literal(sentinel) if isinstance(sentinel, date) else lit(sentinel)
        for sentinel in sentinels
    ]
    value = as_column(value)
    return when(~value.isin(literals), value)


def real_day(time: ColumnOrName) -> Column:
    """Return the timestamp's date, or null for a sentinel date."""
    return null_sentinels(to_day(time), SENTINEL_DAYS)


def is_placeholder(time: ColumnOrName) -> Column:
    return to_day(time).isin([date_literal(day) for day in SENTINEL_DAYS])


def is_real(time: ColumnOrName) -> Column:
    """Check that the timestamp is neither null nor a sentinel. Never returns null."""
    return isnotnull(time) & ~is_placeholder(time)


def is_unset_day(time: ColumnOrName) -> Column:
    return to_day(time) == date_literal(UNSET_DAY)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference in seconds, truncating fractional seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the timestamp's bucket index, which increases with time. `width` is truncated to whole seconds."""
    return floor(
        seconds_between(midnight_literal(UNSET_DAY), time) / int(width.total_seconds())
    )
