"""Standalone reads and loads for testing a new source or target before reports depend on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardledger import rules
from wardledger.defaults import RECORDED_HISTORY
from wardledger.operators.calendar import assign_date_batch, batch_row_counts
from wardledger.periods import Period
from wardledger.plans.custom import VISITS_BY_ROOM, sql_file_report
from wardledger.plans.pharmacy import is_retail
from wardledger.sinks.loads import load_append, load_clear_columns, publish
from wardledger.sinks.spreadsheet import (
    dates_to_text,
    describe_chunks,
    export_chunked,
    read_csv,
)
from wardledger.sinks.target import TargetTable
from wardledger.sources.schemas import conform_columns
from wardledger.sources.tables import Source, open_tables, scan_date_batched, scan_table
from wardledger.storage import resolve_output_path

_SALE_COLUMNS = "item_class string, medicine_code string, price double, quantity double, discount_reason string"


def declared_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Read the encounters table with its declared schema, as the reports do."""
    return scan_table(spark, source, "encounters")


def conformed_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Conform pharmacy lines to the sales schema, filling missing columns with constants."""
    constants = {"item_class": rules.DRUG, "discount_reason": None}
    return conform_columns(
        open_tables(spark, source).pharmacy_lines,
        StructType.fromDDL(_SALE_COLUMNS),
        constants,
    )


def batched_receptions(
    spark: SparkSession, source: Source, period: Period = RECORDED_HISTORY
) -> DataFrame:
    """Read the period's receptions from the source one date batch at a time."""
    return scan_date_batched(spark, source, "receptions", "received_at", period)


def admission_batches(
    spark: SparkSession, source: Source, period: Period = RECORDED_HISTORY
) -> DataFrame:
    """Assign each admission in the period to the date batch that loads it."""
    batched_encounters = assign_date_batch(
        open_tables(spark, source).encounters, "admitted_at", period
    )
    return batched_encounters.select("encounter_id", "batch_start", "batch_end")


def bookings_per_batch(
    spark: SparkSession, source: Source, period: Period = RECORDED_HISTORY
) -> DataFrame:
    """Count the appointments created in each date batch of the period."""
    return batch_row_counts(
        {"booking_count": (open_tables(spark, source).appointments, "created_at")},
        period,
    )


def visits_by_room(
    spark: SparkSession, source: Source, period: Period = RECORDED_HISTORY
) -> DataFrame:
    """Preview the bundled SQL report without writing to a target."""
    return sql_file_report(open_tables(spark, source), period, VISITS_BY_ROOM)


def stored_invoices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite `target` with the invoices and return its contents."""
    return publish(open_tables(spark, source).invoices, "invoices", target)


def appended_bills(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append retail bills and then prescription bills to `target`, and return its contents."""
    bills = open_tables(spark, source).pharmacy_bills
    table = TargetTable(spark, resolve_output_path(spark, "bills", target))
    for channel_filter in (is_retail(), ~is_retail()):
        load_append(bills.where(channel_filter), table)
    return table.read()


def refreshed_appointments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Refresh the appointments in `target`, preserving data in any extra columns, and return its contents."""
    table = TargetTable(spark, resolve_output_path(spark, "appointments", target))
    load_clear_columns(open_tables(spark, source).appointments, table)
    return table.read()


def bills_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return pharmacy bills with timestamps formatted as strings for spreadsheet export."""
    return dates_to_text(open_tables(spark, source).pharmacy_bills)


def patient_ids_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each encounter's patient ID to the string passed to a link encoder."""
    encounters = open_tables(spark, source).encounters
    return encounters.select("encounter_id", encounters.patient_id.cast("string"))


def invoice_chunks(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Export the invoices under `root` as CSV files ordered by ID, and return a summary of each file."""
    invoices = open_tables(spark, source).invoices
    folder = export_chunked(
        invoices, resolve_output_path(spark, "invoice_chunks", root), ["invoice_id"]
    )
    return describe_chunks(read_csv(spark, folder, invoices.schema), ["invoice_id"])
