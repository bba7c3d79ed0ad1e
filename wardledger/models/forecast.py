"""Daily service revenue forecasting."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofweek,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from wardledger.defaults import REPORTING_YEAR
from wardledger.functions.dates import date_literal, to_day
from wardledger.functions.money import is_charged, line_net, safe_divide, sum_or_zero
from wardledger.operators.calendar import filter_date_window, pad_with_calendar_days
from wardledger.periods import Period
from wardledger.sources.tables import Source, open_tables


def forecast_daily_revenue(
    spark: SparkSession,
    source: Source,
    history: Period = REPORTING_YEAR,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual net revenue for the `horizon_days` days after `history`.

    The model is a linear trend with multiplicative weekday seasonality: each weekday's factor is the ratio of
    its revenue to the trend. Service lines are aggregated first, so the model is fitted on one row per day.
    """
    full_period = Period(history.start, history.end + timedelta(days=horizon_days))
    lines = filter_date_window(
        open_tables(spark, source).service_lines.where(is_charged()),
        "performed_at",
        full_period,
    )
    padded_lines = pad_with_calendar_days(
        lines.withColumn("service_day", to_day("performed_at")),
        full_period,
        "service_day",
    )
    daily = padded_lines.groupBy("service_day").agg(
        sum_or_zero(line_net()).alias("actual_net")
    )
    days_ahead = datediff("service_day", date_literal(history.end))
    historical_net = when(days_ahead <= 0, col("actual_net").cast("double"))
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    global_window = Window.orderBy("service_day").rowsBetween(*unbounded_frame)
    weekday_window = global_window.partitionBy(dayofweek("service_day"))

    intercept, slope = (
        fit(historical_net, days_ahead).over(global_window)
        for fit in (regr_intercept, regr_slope)
    )
    historical_trend = when(days_ahead <= 0, col("trend"))
    seasonal_factor = safe_divide(
        F.sum(historical_net).over(weekday_window),
        F.sum(historical_trend).over(weekday_window),
    )
    with_trend = daily.withColumn("trend", intercept + slope * days_ahead)
    forecast = with_trend.withColumn(
        "forecast_net", greatest(col("trend") * seasonal_factor, lit(0.0))
    )
    return forecast.where(days_ahead > 0).drop("trend")
