"""Streaming jobs for check-ins, service sessions and department workload. See `start_table_stream` for `every`."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from wardledger import rules
from wardledger.functions.dates import real_day
from wardledger.functions.money import sum_or_zero
from wardledger.operators.sessions import merge_spans, aggregate_time_spans
from wardledger.plans.services import delivered_lines
from wardledger.sinks.keyed import KeyedTable
from wardledger.sinks.target import LoadId, TargetTable
from wardledger.storage import materialize
from wardledger.streaming.micro_batches import (
    LiveTable,
    extend,
    start_table_stream,
    read_rows_matching_keys,
)


def keep_daily_checkins(
    receptions: DataFrame, path: str, every: str | None = None
) -> LiveTable:
    """Append check-ins deduplicated by encounter and date, so that joining them cannot double-count revenue.

    The target table serves as the state: each micro-batch appends only the distinct pairs not already stored.
    """
    table = TargetTable(receptions.sparkSession, path)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        keys = materialize(batch_df.distinct())
        extend(
            table,
            keys.join(
                read_rows_matching_keys(table, keys, like=keys),
                keys.columns,
                "left_anti",
            ),
            load_id,
        )

    checkins = receptions.select(
        "encounter_id", real_day("received_at").alias("checkin_day")
    ).dropna()
    return start_table_stream(checkins, table, process_batch, every)


def keep_service_sessions(
    service_lines: DataFrame,
    path: str,
    every: str | None = None,
    gap: timedelta = timedelta(hours=1),
) -> LiveTable:
    """Sessionize each encounter's services, starting a new session after inactivity longer than `gap`.

    Spark's session windows emit only sessions closed by a watermark. Here the stored sessions serve as the
    state, so open sessions are visible, and an arbitrarily late line can extend a session or merge two.
    """
    table = KeyedTable(service_lines.sparkSession, path, ["encounter_id", "started_at"])
    keys = ["encounter_id"]
    aggregations = {"line_count": count("*"), "total_amount": sum_or_zero("total")}

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        spans = aggregate_time_spans(batch_df, keys, "performed_at", gap, aggregations)
        table.absorb(spans, keys, lambda df: merge_spans(df, keys, gap), load_id)

    lines = (
        delivered_lines(service_lines)
        .dropna(subset=keys)
        .select(*keys, "performed_at", "total")
    )
    return start_table_stream(lines, table, process_batch, every)


def keep_department_load(
    service_lines: DataFrame,
    path: str,
    every: str | None = None,
    length: str = "60 minutes",
    slide: str = "30 minutes",
) -> LiveTable:
    """Maintain total and insured service counts per department over sliding windows in local time."""
    windowed_counts = (
        delivered_lines(service_lines)
        .dropna(subset="performing_department_id")
        .groupBy(
            "performing_department_id",
            window("performed_at", length, slide)["start"].alias("window_start"),
        )
        .agg(
            count("*").alias("line_count"),
            count_if(col("payer_code") == rules.INSURED_LINE_CODE).alias(
                "insured_line_count"
            ),
        )
    )
    table = KeyedTable(
        service_lines.sparkSession, path, ["performing_department_id", "window_start"]
    )
    return start_table_stream(windowed_counts, table, table.merge, every, "update")
