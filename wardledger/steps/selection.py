"""Row filters used by the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.defaults import REPORTING_YEAR, SCHEDULED_RUN_DAY
from wardledger.functions.dates import real_day
from wardledger.operators.calendar import (
    filter_date_window,
    filter_period,
    filter_window_or_pending,
)
from wardledger.operators.joins import anti_join_window, semi_join
from wardledger.operators.lookups import join_referrer
from wardledger.periods import Period
from wardledger.plans.encounters import exclude_test_patients
from wardledger.plans.followup import (
    exclude_health_checks,
    filter_contactable,
    with_diagnosis_labels,
)
from wardledger.plans.pharmacy import filter_cashed_bills
from wardledger.plans.services import get_billable_lines, is_valid_invoice
from wardledger.sources.tables import Source, open_tables


def admissions_of_run(
    spark: SparkSession,
    source: Source,
    strategy: str | None = None,
    run_day: date = SCHEDULED_RUN_DAY,
) -> DataFrame:
    """Return admissions in the period that `strategy` selects for `run_day`."""
    encounters = open_tables(spark, source).encounters
    return filter_period(encounters, "admitted_at", strategy, run_day).select(
        "encounter_id", "admitted_at"
    )


def bookings_of_period(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return appointments whose creation date falls within the period."""
    return filter_date_window(
        open_tables(spark, source).appointments, "created_at", period
    )


def approved_or_pending(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the payment report's encounters: those approved in the period or still pending approval."""
    encounters = open_tables(spark, source).encounters
    approvals = encounters.select(
        "encounter_id", real_day("approved_at").alias("approval_day")
    )
    return filter_window_or_pending(approvals, "approval_day", period)


def valid_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices whose discounts are applied in the revenue report."""
    return open_tables(spark, source).invoices.where(is_valid_invoice())


def billable_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billable service lines included in the revenue and payment reports."""
    lines = get_billable_lines(open_tables(spark, source))
    return lines.select("encounter_id", "chart_id", "service_id", "quantity", "total")


def real_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return encounters, excluding those of test patients."""
    return exclude_test_patients(open_tables(spark, source).encounters).select(
        "encounter_id", "patient_name"
    )


def paid_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cashed pharmacy bills included in the reports."""
    return filter_cashed_bills(open_tables(spark, source).pharmacy_bills)


def lines_of_paid_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unmodified pharmacy lines that belong to cashed bills."""
    tables = open_tables(spark, source)
    return semi_join(
        tables.pharmacy_lines, filter_cashed_bills(tables.pharmacy_bills), ["bill_id"]
    )


def reachable_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Return encounters with a non-blank phone number."""
    return filter_contactable(open_tables(spark, source).encounters).select(
        "encounter_id", "phone"
    )


def treatment_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Return encounters that are known not to be routine health checks."""
    tables = open_tables(spark, source)
    enriched_encounters = join_referrer(
        with_diagnosis_labels(tables.encounters), tables.lookups
    )
    return exclude_health_checks(enriched_encounters).select(
        "encounter_id", "referrer_group", "main_diagnosis"
    )


def encounters_without_booking(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return encounters with no appointment created in the period."""
    tables = open_tables(spark, source)
    encounters = tables.encounters.select("encounter_id")
    return anti_join_window(
        encounters, tables.appointments, "encounter_id", "created_at", period
    )


def distinct_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments with exact duplicates removed."""
    return open_tables(spark, source).appointments.distinct()
