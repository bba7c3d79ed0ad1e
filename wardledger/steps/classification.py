"""Dates and labels that the reports derive from codes, flags and sentinel values."""

from pyspark.sql import DataFrame, SparkSession

from wardledger import rules
from wardledger.functions import labels
from wardledger.functions.dates import null_sentinels, real_day, to_day
from wardledger.plans.attribution import count_checkins
from wardledger.plans.encounters import (
    PAYMENT_PRIORITY,
    SERVICE_PRIORITY,
    age_band,
    classify_specialty,
    add_specialty_flags,
    settlement_date,
)
from wardledger.plans.payment import pharmacy_dates
from wardledger.plans.pharmacy import cashed_bills_with_encounters, is_retail
from wardledger.plans.treatments import with_ordering_location
from wardledger.rules import SPECIALTY_RULES
from wardledger.sources.tables import Source, open_tables


def checkin_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reception with its check-in date."""
    return open_tables(spark, source).receptions.withColumn(
        "checkin_day", to_day("received_at")
    )


def known_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each encounter's referrer, discharge date and approval date, replacing sentinel values with null."""
    return open_tables(spark, source).encounters.select(
        "encounter_id",
        null_sentinels("referrer_id", [rules.NO_ID]).alias("referrer_id"),
        real_day("discharged_at").alias("discharge_day"),
        real_day("approved_at").alias("approval_day"),
    )


def settlement_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the settlement date of each encounter's account."""
    return open_tables(spark, source).encounters.select(
        "encounter_id", settlement_date().alias("settlement_day")
    )


def bill_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the admission, discharge and approval dates that the payment report uses for each cashed bill."""
    bills = cashed_bills_with_encounters(open_tables(spark, source)).withColumns(
        pharmacy_dates()
    )
    return bills.select("bill_id", "admission_day", "discharge_day", "approval_day")


def encounter_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Map each encounter's codes to the labels used in the ledgers and the call list."""
    return open_tables(spark, source).encounters.select(
        "encounter_id",
        labels.care_type().alias("care_type"),
        labels.patient_payer().alias("patient_payer"),
        labels.ledger_gender().alias("ledger_gender"),
        labels.recorded_gender().alias("recorded_gender"),
    )


def age_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return each encounter's age band, or null if the birth year is missing or invalid."""
    return open_tables(spark, source).encounters.select(
        "encounter_id", age_band().alias("age_band")
    )


def paid_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the service, pharmacy and bill payment statuses.

    The revenue report derives the service and pharmacy statuses from two encounter flags.
    Accounting derives each pharmacy bill's status from its cashier timestamp; those rows have a `bill_id`.
    """
    tables = open_tables(spark, source)
    encounters = tables.encounters.select(
        "encounter_id",
        labels.paid_status("paid_flag").alias("service_status"),
        labels.paid_status("approved_flag").alias("pharmacy_status"),
    )
    bills = tables.pharmacy_bills.select(
        "encounter_id", "bill_id", labels.cashed_status().alias("bill_status")
    )
    return encounters.unionByName(bills, allowMissingColumns=True)


def bill_visit_kinds(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each pharmacy bill as retail, or as paid on a day with or without a check-in."""
    tables = open_tables(spark, source)
    bills = count_checkins(
        tables.pharmacy_bills, tables, "cashed_at", keys_from=tables.pharmacy_bills
    )
    return bills.select(
        "bill_id", labels.classify_visit("checkins", is_retail()).alias("visit_kind")
    )


def ordering_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ordering room and department attributed to each treatment."""
    treatments = with_ordering_location(open_tables(spark, source).treatments)
    return treatments.select(
        "treatment_id", "ordering_room_id", "ordering_department_id"
    )


def specialty_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Flag which of the services used for specialty classification each encounter had."""
    tables = open_tables(spark, source)
    return add_specialty_flags(
        tables.encounters.select("encounter_id"), tables.service_lines, SPECIALTY_RULES
    )


def specialty_by_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the specialties that the revenue and payment reports assign to each encounter's services."""
    tables = open_tables(spark, source)
    return add_specialty_flags(
        tables.encounters, tables.service_lines, SPECIALTY_RULES
    ).select(
        "encounter_id",
        classify_specialty(SERVICE_PRIORITY, SPECIALTY_RULES).alias(
            "revenue_specialty"
        ),
        classify_specialty(PAYMENT_PRIORITY, SPECIALTY_RULES).alias(
            "payment_specialty"
        ),
    )
