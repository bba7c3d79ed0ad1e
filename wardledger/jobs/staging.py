"""Scheduled runs that stage only the source data required for their period and build the reports from it."""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardledger.defaults import SCHEDULED_RUN_DAY
from wardledger.jobs.runner import (
    ReportJob,
    build_default_jobs,
    raise_failures,
    run_reports,
)
from wardledger.periods import BATCH_DAYS
from wardledger.plans.needs import REPORT_REQUIREMENTS
from wardledger.plans.staging import Staging
from wardledger.sinks.target import TargetTable
from wardledger.sources.tables import Source
from wardledger.storage import resolve_output_path


def period_source_extract(
    spark: SparkSession,
    source: Source,
    run_day: date = SCHEDULED_RUN_DAY,
    period_strategy: str | None = None,
    batch_days: int = BATCH_DAYS,
    root: str | None = None,
) -> DataFrame:
    """Load the three default reports from extracts limited to their period, and return staged and report row counts.

    Targets are written to `<root>/<report>` and extracts to `<root>/<report>_staged`. A failed report leaves its
    target unchanged; its error is raised after the other reports have run.
    """
    jobs = []
    for job in build_default_jobs(resolve_output_path(spark, "staged_reports", root)):
        staging = Staging(
            REPORT_REQUIREMENTS[job.name], f"{job.target}_staged", batch_days
        )
        jobs.append(replace(job, period_strategy=period_strategy, stage=staging))
    raise_failures(run_reports(spark, source, jobs, run_day))
    return reduce(DataFrame.union, (_get_row_counts(spark, job) for job in jobs))


def _get_row_counts(spark: SparkSession, job: ReportJob) -> DataFrame:
    report_rows = lit(TargetTable(spark, job.target).read().count()).cast("long")
    return job.stage.row_counts(spark).select(
        lit(job.name).alias("report"), "*", report_rows.alias("report_rows")
    )
