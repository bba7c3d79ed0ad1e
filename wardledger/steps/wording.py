"""Formatted text fields used by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, trim

from wardledger import rules
from wardledger.defaults import REPORTING_YEAR
from wardledger.functions import text
from wardledger.functions.dates import format_day
from wardledger.operators.groups import concat_distinct
from wardledger.periods import Period
from wardledger.plans.attribution import with_referrer
from wardledger.plans.clinical import prescribed_drugs, prescription_lines
from wardledger.plans.followup import (
    EXAMPLE_LINKS,
    ResultLinks,
    followup_report,
    build_followup_rows,
    with_diagnosis_labels,
)
from wardledger.sources.tables import Source, open_tables

_ADDRESS_COLUMNS = ("ward_name", "district_name", "province_name")


def request_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the length of each treatment's exam request, the tiebreaker when choosing the first treatment."""
    return open_tables(spark, source).treatments.select(
        "treatment_id", length("exam_request").alias("characters")
    )


def trimmed_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Trim leading and trailing spaces from each encounter's phone number."""
    return open_tables(spark, source).encounters.select(
        "encounter_id", trim("phone").alias("phone")
    )


def compact_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Format each encounter's address, omitting missing components."""
    address = text.format_compact_address(*_ADDRESS_COLUMNS)
    return open_tables(spark, source).encounters.select(
        "encounter_id", address.alias("address")
    )


def positional_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Format each encounter's address, keeping a position for every component even if it is missing."""
    address = text.format_positional_address(*_ADDRESS_COLUMNS)
    return open_tables(spark, source).encounters.select(
        "encounter_id", address.alias("address")
    )


def diagnosis_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each encounter's diagnoses prefixed with their codes."""
    encounters = with_diagnosis_labels(open_tables(spark, source).encounters)
    return encounters.select("encounter_id", "main_diagnosis", "other_diagnosis")


def referrer_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each encounter's referrer name and group, using walk-in labels for patients with no referrer."""
    tables = open_tables(spark, source)
    encounters = with_referrer(
        tables.encounters, tables, rules.WALK_IN, rules.WALK_IN_UPPERCASE
    )
    return encounters.select("encounter_id", "referrer_name", "referrer_group")


def appointment_days(spark: SparkSession, source: Source) -> DataFrame:
    """Format each appointment's due date for the call list."""
    return open_tables(spark, source).appointments.select(
        "encounter_id", format_day("due_at").alias("appointment_day")
    )


def dosages(spark: SparkSession, source: Source) -> DataFrame:
    """Format each prescribed drug's dosage using the name on its service line, even if directions are incomplete."""
    dosage = text.format_dosage(
        "service_name", "drug_quantity", "drug_usage", "drug_route"
    )
    return prescribed_drugs(open_tables(spark, source).service_lines).select(
        "encounter_id", dosage.alias("dosage")
    )


def prescription_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines used to build the call list's prescriptions."""
    return prescription_lines(open_tables(spark, source))


def medicine_names(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate the distinct names each medicine was sold under. Multiple names cause repeats in a prescription."""
    return concat_distinct(
        open_tables(spark, source).pharmacy_lines,
        ["medicine_id"],
        "medicine_name",
        "; ",
    )


def result_links(
    spark: SparkSession, source: Source, links: ResultLinks = EXAMPLE_LINKS
) -> DataFrame:
    """Build the link to the patient's results for each encounter."""
    link = text.result_link("patient_id", links.prefix, links.encoder)
    return open_tables(spark, source).encounters.select(
        "encounter_id", link.alias("result_link")
    )


def unordered_calls(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the unsorted union of the period's reminders and outreach calls."""
    return build_followup_rows(open_tables(spark, source), period)


def ordered_calls(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Preview the call list in calling order without writing to a target."""
    return followup_report(open_tables(spark, source), period)
