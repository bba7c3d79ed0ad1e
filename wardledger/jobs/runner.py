"""Run report jobs and load their target tables, each with its own period and load strategy."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from wardledger.background import run_concurrently
from wardledger.defaults import DAILY_RUN_DAYS, REPORTING_YEAR, SCHEDULED_RUN_DAY
from wardledger.periods import TODAY_ONLY, Period, resolve_period
from wardledger.plans.followup import EXAMPLE_LINKS, ResultLinks, followup_report
from wardledger.plans.needs import REPORT_REQUIREMENTS
from wardledger.plans.payment import payment_report
from wardledger.plans.revenue import BY_TREATING_DOCTOR, revenue_report
from wardledger.plans.staging import Staging
from wardledger.sinks.handover import sync_handover
from wardledger.sinks.loads import load_append, load_clear_columns, load_overwrite
from wardledger.sinks.published import PublishedTable, deliver
from wardledger.sinks.spreadsheet import BATCH_ROWS
from wardledger.sinks.target import TargetTable
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import Source, Tables, open_tables
from wardledger.storage import intermediate_scope, resolve_output_path

OVERWRITE = "overwrite"
APPEND = "append"
CLEAR_COLUMNS = "clear_columns"

DEFAULT_REPORTS = ("revenue_detail", "payment_approval", "patient_followup")

ReportBuilder = Callable[[Tables, Period], DataFrame]

_RUN_LOG_SCHEMA = (
    "position int, report string, period_start date, period_end date, "
    "status string, rows_loaded long, target_rows long, error string"
)
_CONTROL_TOTALS_SCHEMA = "position int, row_count long, column_count int, encounter_count long, revenue double"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportJob:
    """Configuration for one report: its period, load strategy and delivery destinations.

    `clear_from` and `clear_to` limit the range of columns that `CLEAR_COLUMNS` clears. An unknown load
    strategy falls back to `OVERWRITE`. If `stage` is set, the report is built from the tables it returns
    for the period instead of from the source.

    After the load, the CSV export in the `export_to` folder is appended to or overwritten to match the target.
    Each run's rows are sorted by the `export_order` columns and written with `batch_rows` rows per file. The
    published table `copy_to` receives any loads it is missing.
    """

    name: str
    build: ReportBuilder
    target: str
    period_strategy: str | None = None
    load_strategy: str = OVERWRITE
    clear_from: str | None = None
    clear_to: str | None = None
    export_to: str | None = None
    copy_to: PublishedTable | None = None
    batch_rows: int = BATCH_ROWS
    export_order: Sequence[str] = ()
    stage: Callable[[Tables, Period], Tables] | None = None


@dataclass(frozen=True)
class RunOutcome:
    job: ReportJob
    period: Period
    rows_loaded: int = 0
    target_rows: int = 0
    error: Exception | None = None
    rows_delivered: int = 0

    @property
    def status(self) -> str:
        return "ok" if self.error is None else "failed"


def built_in_reports(
    links: ResultLinks = EXAMPLE_LINKS, open_end: date | None = None
) -> dict[str, ReportBuilder]:
    return {
        "revenue_detail": revenue_report,
        "revenue_by_treating_doctor": partial(
            revenue_report, options=BY_TREATING_DOCTOR
        ),
        "payment_approval": partial(payment_report, open_end=open_end),
        "patient_followup": partial(followup_report, links=links),
    }


def build_default_jobs(folder: str) -> list[ReportJob]:
    """Build the month-to-date revenue, payment and follow-up jobs, each overwriting `<folder>/<name>`.

    Database sources are queried only for the rows and columns required for the period.
    """
    reports = built_in_reports(open_end=REPORTING_YEAR.end)
    stages = {name: Staging(REPORT_REQUIREMENTS[name]) for name in DEFAULT_REPORTS}
    return [
        ReportJob(name, reports[name], f"{folder}/{name}", stage=stage)
        for name, stage in stages.items()
    ]


def run_report(tables: Tables, job: ReportJob, run_day: date) -> int:
    """Build, load and deliver one report, and return the number of rows loaded. The load is atomic."""
    target = TargetTable(tables.spark, job.target)
    rows_loaded = _load(
        tables, job, resolve_period(job.period_strategy, run_day), target
    )
    _deliver_report(job, target, run_day)
    return rows_loaded


def _load(tables: Tables, job: ReportJob, period: Period, target: TargetTable) -> int:
    with intermediate_scope(), (
        job.stage(tables, period) if job.stage else tables
    ).frozen() as input_tables:
        rows_loaded = _get_loader(job)(job.build(input_tables, period), target)
    _log.info("%s: loaded %d rows for %s", job.name, rows_loaded, period)
    return rows_loaded


def _deliver_report(
    job: ReportJob, target: TargetTable, run_day: date, resend: bool = False
) -> int:
    """Sync the CSV export and published table, if configured, and return the number of rows sent to the table."""
    if job.export_to:
        folder = sync_handover(
            target, job.export_to, run_day, job.export_order, job.batch_rows
        )
        _log.info("%s: exported to %s", job.name, folder)
    if not job.copy_to:
        return 0
    rows_delivered = deliver(target, job.copy_to, resend)
    _log.info("%s: delivered %d rows", job.name, rows_delivered)
    return rows_delivered


def _get_loader(job: ReportJob) -> Callable[[DataFrame, TargetTable], int]:
    loaders = {
        OVERWRITE: load_overwrite,
        APPEND: load_append,
        CLEAR_COLUMNS: partial(
            load_clear_columns, first_column=job.clear_from, last_column=job.clear_to
        ),
    }
    strategy = job.load_strategy.lower()
    if strategy not in loaders:
        _log.warning(
            "%s: there is no load strategy %r, so the target is overwritten",
            job.name,
            strategy,
        )
    return loaders.get(strategy, load_overwrite)


def run_reports(
    spark: SparkSession,
    source: Source,
    jobs: Sequence[ReportJob],
    run_day: date,
    names: Sequence[str] | None = None,
) -> list[RunOutcome]:
    """Run the jobs in `names` in the given order, or all jobs by default. A failed job does not stop the rest.

    A name listed twice runs twice, and unknown names are skipped.
    """
    load = partial(_load, open_tables(spark, source))
    return [
        _try_run_job(spark, job, run_day, load) for job in _select_jobs(jobs, names)
    ]


def run_reports_concurrently(
    spark: SparkSession, source: Source, jobs: Sequence[ReportJob], run_day: date
) -> list[RunOutcome]:
    """Like `run_reports`, but run all jobs concurrently so a report's many small stages do not leave cores idle.

    The jobs must be independent. A database source has to handle queries from all of them at the same time.
    """
    sinks = [
        sink
        for job in jobs
        for sink in (job.target, job.export_to, job.copy_to)
        if sink
    ]
    if any(sinks.count(sink) > 1 for sink in sinks):
        raise ValueError("reports that write to the same place cannot run together")
    load = partial(_load, open_tables(spark, source))
    return (
        run_concurrently(
            spark, *(partial(_try_run_job, spark, job, run_day, load) for job in jobs)
        )
        if jobs
        else []
    )


def deliver_reports(
    spark: SparkSession,
    jobs: Sequence[ReportJob],
    run_day: date,
    names: Sequence[str] | None = None,
    resend: bool = False,
) -> list[RunOutcome]:
    """Like `run_reports`, but only deliver the targets' existing data. Unlike an append, this is idempotent.

    With `resend`, a published table is overwritten from its target even if its ledger shows it is up to date.
    """
    return [
        _try_run_job(spark, job, run_day, lambda *_: 0, resend)
        for job in _select_jobs(jobs, names)
    ]


def raise_failures(outcomes: Sequence[RunOutcome]) -> None:
    if errors := [outcome.error for outcome in outcomes if outcome.error]:
        raise ExceptionGroup("some reports were not refreshed", errors)


def _select_jobs(
    jobs: Sequence[ReportJob], names: Sequence[str] | None
) -> Sequence[ReportJob]:
    if names is None:
        return jobs
    jobs_by_name = {job.name: job for job in jobs}
    for unknown_name in sorted(set(names) - set(jobs_by_name)):
        _log.warning("there is no report %r", unknown_name)
    return [jobs_by_name[name] for name in names if name in jobs_by_name]


def _try_run_job(
    spark: SparkSession,
    job: ReportJob,
    run_day: date,
    load: Callable[[ReportJob, Period, TargetTable], int],
    resend: bool = False,
) -> RunOutcome:
    outcome = RunOutcome(job, resolve_period(job.period_strategy, run_day))
    try:
        target = TargetTable(spark, job.target)
        outcome = replace(outcome, target_rows=target.row_count())
        outcome = replace(
            outcome,
            rows_loaded=load(job, outcome.period, target),
            target_rows=target.row_count(),
        )
        return replace(
            outcome,
            rows_delivered=(
                _deliver_report(job, target, run_day, resend) if target.exists() else 0
            ),
        )
    except Exception as error:
        _log.exception(
            "%s: failed for %s with %d rows loaded",
            job.name,
            outcome.period,
            outcome.rows_loaded,
        )
        return replace(outcome, error=error)


def build_run_log(spark: SparkSession, outcomes: Sequence[RunOutcome]) -> DataFrame:
    """Return the run outcomes as a DataFrame, with `position` starting at 1."""
    rows = (
        (
            position,
            outcome.job.name,
            outcome.period.start,
            outcome.period.end,
            outcome.status,
            outcome.rows_loaded,
            outcome.target_rows,
            outcome.error and str(outcome.error),
        )
        for position, outcome in enumerate(outcomes, start=1)
    )
    return create_literal_df(spark, rows, _RUN_LOG_SCHEMA)


def describe_targets(spark: SparkSession, outcomes: Sequence[RunOutcome]) -> DataFrame:
    """Return one row per outcome, with control totals for the current contents of its target."""
    totals_df = create_literal_df(spark, [], _CONTROL_TOTALS_SCHEMA)
    for position, outcome in enumerate(outcomes, start=1):
        totals_df = totals_df.unionByName(
            _compute_control_totals(TargetTable(spark, outcome.job.target), position)
        )
    return (
        build_run_log(spark, outcomes)
        .drop("rows_loaded", "target_rows", "error")
        .join(totals_df, "position")
    )


def _compute_control_totals(target: TargetTable, position: int) -> DataFrame:
    if not target.exists():
        return create_literal_df(
            target.spark, [(position, 0, 0, 0, None)], _CONTROL_TOTALS_SCHEMA
        )
    target_df = target.read()
    encounter, revenue = (
        name if name in target_df.columns else lit(None)
        for name in ("encounter_id", "revenue")
    )
    return target_df.agg(
        lit(position).alias("position"),
        count("*").alias("row_count"),
        lit(len(target_df.columns)).alias("column_count"),
        count_distinct(encounter).alias("encounter_count"),
        F.sum(revenue).cast("double").alias("revenue"),
    )


def run_default_reports(
    spark: SparkSession,
    source: Source,
    run_day: date = SCHEDULED_RUN_DAY,
    jobs: Sequence[ReportJob] | None = None,
) -> DataFrame:
    """Refresh the revenue, payment and follow-up targets for the month to date, and summarize the run.

    Pass `jobs` to configure each report's period, load strategy and target. By default, the targets
    are new tables in the shared folder.
    """
    if jobs is None:
        jobs = build_default_jobs(resolve_output_path(spark, "reports"))
    return describe_targets(spark, run_reports(spark, source, jobs, run_day))


def revenue_daily_append(
    spark: SparkSession,
    source: Source,
    run_days: Sequence[date] = DAILY_RUN_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Append each run day's revenue to `target` as a separate load, and return the target's contents.

    Appends do not deduplicate, so rerunning a day duplicates its rows.
    """
    tables = open_tables(spark, source)
    path = resolve_output_path(spark, "daily_revenue", target)
    staging = Staging(REPORT_REQUIREMENTS["revenue_detail"])
    job = ReportJob(
        "revenue_detail", revenue_report, path, TODAY_ONLY, APPEND, stage=staging
    )
    for run_day in run_days:
        run_report(tables, job, run_day)
    return TargetTable(spark, job.target).read()
