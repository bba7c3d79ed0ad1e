"""Daily jobs that publish reports to user-facing tables, and control totals for those tables."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardledger.jobs.runner import APPEND, ReportJob, RunOutcome, build_default_jobs
from wardledger.periods import TODAY_ONLY
from wardledger.plans.custom import VISITS_BY_ROOM, sql_file_report
from wardledger.sinks.published import (
    PublishedFolder,
    PublishedRelation,
    PublishedTable,
    PublishedTotals,
)
from wardledger.sinks.target import TargetTable
from wardledger.sources.database import Database
from wardledger.sources.literals import create_literal_df

_DELIVERY_SCHEMA = "report string, status string, rows_delivered long, row_count long, note_count long, revenue double"


def build_publishing_jobs(
    folder: str, database: Database | None = None
) -> list[ReportJob]:
    """Build jobs for `run_reports` that append daily revenue and visits and refresh month-to-date payments and calls.

    Targets are stored at `<folder>/<report>`. Each is published to a table of the same name in `database`, or to
    `<folder>/<report>_published` if no database is given.
    """

    def build_destination(job: ReportJob) -> PublishedTable:
        return (
            PublishedRelation(database, job.name)
            if database
            else PublishedFolder(f"{job.target}_published")
        )

    revenue_job, *monthly_jobs = build_default_jobs(folder)
    build_visits_by_room = partial(sql_file_report, sql_file=VISITS_BY_ROOM)
    visits_job = ReportJob(
        "custom_sql_report", build_visits_by_room, f"{folder}/custom_sql_report"
    )
    daily_jobs = (
        replace(job, period_strategy=TODAY_ONLY, load_strategy=APPEND)
        for job in (revenue_job, visits_job)
    )
    return [
        replace(job, copy_to=build_destination(job))
        for job in (*daily_jobs, *monthly_jobs)
    ]


def describe_deliveries(
    spark: SparkSession, outcomes: Sequence[RunOutcome]
) -> DataFrame:
    """Return one row per publishing job outcome, with the published table's current control totals.

    `note_count` is the number of rows with a value in any column that is not in the job's target table.
    """
    rows = (
        (
            outcome.job.name,
            outcome.status,
            outcome.rows_delivered,
            *_get_published_totals(spark, outcome.job),
        )
        for outcome in outcomes
        if outcome.job.copy_to
    )
    return create_literal_df(spark, rows, _DELIVERY_SCHEMA)


def _get_published_totals(spark: SparkSession, job: ReportJob) -> PublishedTotals:
    if not job.copy_to.received(spark):
        return PublishedTotals()
    totals = job.copy_to.totals(spark, TargetTable(spark, job.target).read().columns)
    return (
        totals
        if totals.revenue is None
        else totals._replace(revenue=float(totals.revenue))
    )
