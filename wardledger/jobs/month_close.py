"""Resumable load of the previous month's data in date batches."""

import logging
from datetime import date, timedelta

from pyspark.sql.functions import col, lit

from wardledger.functions.dates import date_literal
from wardledger.jobs.runner import ReportBuilder
from wardledger.operators.calendar import assign_date_batch
from wardledger.periods import BATCH_DAYS, PREVIOUS_MONTH, Period, resolve_period
from wardledger.plans.revenue import revenue_rows
from wardledger.sinks.target import LoadId, TargetTable
from wardledger.sources.tables import Tables
from wardledger.storage import materialize

_BATCH_PREFIX = "batch through "

_log = logging.getLogger(__name__)


def close_month(
    tables: Tables,
    target: TargetTable,
    run_day: date,
    batch_days: int = BATCH_DAYS,
    build_report: ReportBuilder = revenue_rows,
) -> list[Period]:
    """Append the missing batches for the month before `run_day` to the target and return their periods.

    Rows are tagged with `batch_start` and `load_run`, the number of the run that loaded them. Each batch
    is committed atomically with its load record and row count, so an interruption cannot lose or duplicate
    data. All remaining days are materialized at once to avoid rescanning the full history for specialties
    and first treatments in every batch.
    """
    month = resolve_period(PREVIOUS_MONTH, run_day)
    completed_batches = _get_completed_batches(target, month)
    remaining_period = Period(
        (
            max(completed_batches) + timedelta(days=1)
            if completed_batches
            else month.start
        ),
        month.end,
    )
    batches = remaining_period.batches(batch_days)
    if not batches:
        return []

    load_run = max(completed_batches.values(), default=0) + 1
    report_df = assign_date_batch(
        build_report(tables, remaining_period),
        "admission_day",
        remaining_period,
        batch_days,
    ).drop("batch_end")
    staged_df = materialize(report_df, partition_by="batch_start").withColumn(
        "load_run", lit(load_run)
    )
    for batch in batches:
        batch_df = staged_df.where(col("batch_start") == date_literal(batch.start))
        row_count = target.append(
            batch_df, LoadId(f"{_BATCH_PREFIX}{batch.end}", load_run)
        )
        _log.info("month close: loaded %d rows for %s", row_count, batch)
    return batches


def _get_completed_batches(target: TargetTable, month: Period) -> dict[date, int]:
    """Map the end date of each committed batch in `month` to the number of the run that loaded it."""
    runs_by_end_date = {
        date.fromisoformat(load_id.name.removeprefix(_BATCH_PREFIX)): load_id.number
        for load_id, _ in target.loads()
        if load_id and load_id.name.startswith(_BATCH_PREFIX)
    }
    return {
        end_date: run
        for end_date, run in runs_by_end_date.items()
        if month.start <= end_date <= month.end
    }
