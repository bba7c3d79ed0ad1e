"""Gap-based sessionization of timestamped rows."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from wardledger.functions.dates import interval_literal, time_bucket


def aggregate_time_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate rows into one span per key and time bucket. The aggregates in `aggs` must be additive.

    Each bucket is `gap` long, so its rows always belong to the same session. The number of spans
    per key is bounded by the time range, regardless of row count.
    """
    spans = df.groupBy(*keys, time_bucket(time_col, gap).alias("_cell")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return spans.drop("_cell")


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart into sessions, summing the other columns."""
    measures = [
        field
        for field in spans.schema
        if field.name not in (*keys, "started_at", "ended_at")
    ]
    window = Window.partitionBy(*keys).orderBy("started_at")
    session_expiry = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval_literal(gap)
    sessions = (
        spans.withColumn("_opens", col("started_at") > session_expiry)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            ),
        )
    )
    return sessions.drop("_session")
