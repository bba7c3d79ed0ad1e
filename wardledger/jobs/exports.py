"""Export reports as CSV files for spreadsheet users."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardledger.defaults import HANDOVER_RUN_DAYS, REPORTING_YEAR
from wardledger.jobs.runner import (
    APPEND,
    ReportJob,
    build_default_jobs,
    raise_failures,
    run_reports_concurrently,
)
from wardledger.operators.skew import skew_aware_join
from wardledger.periods import PREVIOUS_MONTH, Period
from wardledger.plans.followup import (
    EXAMPLE_LINKS,
    ResultLinks,
    call_list_sort_order,
    build_followup_rows,
)
from wardledger.sinks.editions import get_latest_edition
from wardledger.sinks.handover import read_handover
from wardledger.sinks.spreadsheet import (
    BATCH_ROWS,
    dates_to_text,
    describe_chunks,
    export_chunked,
    export_csv,
    read_csv,
)
from wardledger.sinks.target import TargetTable
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import resolve_output_path

_SHEET_COLUMNS = (
    "encounter_id",
    "patient_code",
    "patient_name",
    "birth_year",
    "phone",
    "admitted_at",
    "discharged_at",
    "approved_at",
    "cost_updated_at",
    "advice",
    "lab_summary",
)
_EXPORT_SORT_KEYS = {
    "revenue_detail": ("encounter_id", "service_day"),
    "payment_approval": ("encounter_id", "service_day"),
    "patient_followup": ("visit_day", "encounter_id"),
}
_CHUNK_SCHEMA = (
    "report string, chunk_no long, run_day date, row_count long, column_count int, "
    "first_encounter_id long, first_day string, last_encounter_id long, last_day string"
)


def followup_chunked_export(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_YEAR,
    links: ResultLinks = EXAMPLE_LINKS,
    batch_rows: int = BATCH_ROWS,
    root: str | None = None,
) -> DataFrame:
    """Export the call list as sorted CSV chunks under `root` and return a summary of each written file."""
    call_list = build_followup_rows(open_tables(spark, source), period, links)
    export_path = export_chunked(
        call_list,
        resolve_output_path(spark, "call_list", root),
        call_list_sort_order(),
        batch_rows,
    )
    return describe_chunks(
        read_csv(spark, export_path, dates_to_text(call_list).schema),
        ["visit_day", "encounter_id"],
    )


def sheet_text_round_trip(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Export encounters and their chart notes as CSV under `root`, then read the files back."""
    tables = open_tables(spark, source)
    chart_notes = tables.charts.withColumnRenamed("chart_id", "exam_chart_id")
    export_df = skew_aware_join(tables.encounters, chart_notes, "exam_chart_id").select(
        *_SHEET_COLUMNS
    )
    return read_csv(
        spark,
        export_csv(export_df, resolve_output_path(spark, "encounter_sheet", root)),
        dates_to_text(export_df).schema,
    )


def report_sheet_handover(
    spark: SparkSession,
    source: Source,
    run_days: Sequence[date] = HANDOVER_RUN_DAYS,
    batch_rows: int = BATCH_ROWS,
    root: str | None = None,
) -> DataFrame:
    """Load and export the three reports as CSV chunks for each run day, then return a summary of each chunk.

    Each run appends the previous month's revenue and overwrites payments and the call list with month-to-date data.
    Targets are stored at `<root>/<report>` and exports at `<root>/<report>_sheets`. A failed report keeps its existing
    chunks; its error is raised after all runs finish.
    """
    revenue_job, *other_jobs = (
        replace(
            job,
            export_to=f"{job.target}_sheets",
            export_order=_EXPORT_SORT_KEYS[job.name],
            batch_rows=batch_rows,
        )
        for job in build_default_jobs(
            resolve_output_path(spark, "handed_over_reports", root)
        )
    )
    jobs = [
        replace(revenue_job, period_strategy=PREVIOUS_MONTH, load_strategy=APPEND),
        *other_jobs,
    ]
    tables = open_tables(spark, source)
    raise_failures(
        [
            outcome
            for run_day in run_days
            for outcome in run_reports_concurrently(spark, tables, jobs, run_day)
        ]
    )

    chunk_stats = create_literal_df(spark, [], _CHUNK_SCHEMA)
    for job in jobs:
        if get_latest_edition(spark, job.export_to):
            chunk_stats = chunk_stats.union(
                _describe_exported_chunks(spark, job).select(*chunk_stats.columns)
            )
    return chunk_stats


def _describe_exported_chunks(spark: SparkSession, job: ReportJob) -> DataFrame:
    export_df = read_handover(TargetTable(spark, job.target), job.export_to)
    [date_column] = set(job.export_order) - {"encounter_id"}
    return describe_chunks(
        export_df.withColumn("day", col(date_column)),
        ["run_day", "encounter_id", "day"],
    ).withColumns(
        {
            "report": lit(job.name),
            "run_day": col("first_run_day"),
            "column_count": lit(len(export_df.drop("run_day").columns)),
        }
    )
