"""Encounter attributes used by the ledgers: patient details, dates and specialty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    struct,
    try_subtract,
    when,
    year,
)

from wardledger import rules
from wardledger.functions import labels
from wardledger.functions.dates import date_literal, is_real, is_unset_day, to_day
from wardledger.functions.text import format_compact_address
from wardledger.operators.joins import LeftJoin, with_exists_flags
from wardledger.rules import SPECIALTY_RULES, SpecialtyRules
from wardledger.sources.tables import Source, open_tables

# Specialty precedence for each ledger. The differences follow the hospital's business rules.
SERVICE_PRIORITY = (
    rules.SURGERY,
    rules.SURGICAL_UNIT,
    rules.INPATIENT,
    rules.DIGESTIVE,
)
PHARMACY_PRIORITY = (
    rules.INPATIENT,
    rules.SURGERY,
    rules.SURGICAL_UNIT,
    rules.DIGESTIVE,
)
PAYMENT_PRIORITY = (rules.INPATIENT, rules.DIGESTIVE)

_MAX_AGE = 119


def visits(encounters: DataFrame) -> DataFrame:
    """Return the encounters that count toward patient history: those with a patient id and a valid admission time."""
    return encounters.where(isnotnull("patient_id") & is_real("admitted_at"))


def visit_sort_struct(*columns: str) -> Column:
    """Build a struct that sorts in visit order, so `min` and `max` give the columns of the first and last visit."""
    return struct("admitted_at", "encounter_id", *columns)


def age_band() -> Column:
    """Return the patient's age in the admission year, rounded down to a multiple of ten; null if out of range."""
    age = try_subtract(year(to_day("admitted_at")), "birth_year")
    return when(age.between(0, _MAX_AGE), age - age % 10)


def is_test_patient() -> Column:
    """Return whether the patient name contains the upper-case test marker. The match is case-sensitive."""
    return col("patient_name").contains(rules.TEST_PATIENT_MARKER)


def exclude_test_patients(df: DataFrame) -> DataFrame:
    """Drop test patients and rows with a null patient name."""
    return df.where(~is_test_patient())


def settlement_date() -> Column:
    """Return the date an encounter's account was settled; null if it is known to be unpaid.

    This is normally the approval date. A paid encounter awaiting approval falls back to its discharge
    date or, if that is also unset, to the date of its last cost update.
    """
    is_paid = col("paid_flag") == rules.YES
    fallback_time = when(
        is_unset_day("discharged_at"), col("cost_updated_at")
    ).otherwise(col("discharged_at"))
    settled_at = when(is_paid & is_unset_day("approved_at"), fallback_time).otherwise(
        col("approved_at")
    )
    return when(is_paid | isnull("paid_flag"), to_day(settled_at))


def patient_columns() -> list[Column | str]:
    """Return the revenue report's patient columns. Labels use their defaults for rows without an encounter."""
    return [
        labels.patient_payer().alias("patient_payer"),
        "patient_code",
        "patient_name",
        "birth_year",
        labels.ledger_gender().alias("gender"),
        "phone",
        format_compact_address("ward_name", "district_name", "province_name").alias(
            "address"
        ),
    ]


def profile_columns() -> list[Column | str]:
    return [
        "encounter_id",
        to_day("admitted_at").alias("admission_day"),
        settlement_date().alias("discharge_day"),
        labels.care_type().alias("care_type"),
        *patient_columns(),
        labels.paid_status("paid_flag").alias("paid_status"),
    ]


def flag_digestive_encounters(
    df: DataFrame,
    charges: DataFrame,
    specialty_rules: SpecialtyRules,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Flag encounters with any service line or bill that references a digestive unit room."""
    flags = {"has_digestive": _in_digestive_room(specialty_rules)}
    return with_exists_flags(df, charges, "encounter_id", flags, keys_from)


def add_specialty_flags(
    df: DataFrame,
    service_lines: DataFrame,
    specialty_rules: SpecialtyRules,
    keys_from: DataFrame | None = None,
    join: LeftJoin | None = None,
) -> DataFrame:
    """Add the flags used by `classify_specialty`. All service lines count, regardless of date or billable status."""
    flags = {
        "has_surgery": col("service_code").isin(*specialty_rules.surgery_codes),
        "has_surgical_unit": col("subgroup_id")
        == specialty_rules.surgical_unit_subgroup,
        "has_digestive": _in_digestive_room(specialty_rules),
    }
    return with_exists_flags(df, service_lines, "encounter_id", flags, keys_from, join)


def _in_digestive_room(specialty_rules: SpecialtyRules) -> Column:
    room_ids = list(specialty_rules.digestive_rooms)
    return col("room_id").isin(room_ids) | col("performing_room_id").isin(room_ids)


def classify_specialty(
    priority: Sequence[str], specialty_rules: SpecialtyRules
) -> Column:
    """Return the first specialty in `priority` that a flagged encounter matches, defaulting to `rules.GENERAL`."""
    is_unit_open = to_day("admitted_at") >= date_literal(
        specialty_rules.surgical_unit_opened
    )
    conditions = {
        rules.SURGERY: col("has_surgery"),
        rules.SURGICAL_UNIT: col("has_surgical_unit") & is_unit_open,
        rules.INPATIENT: col("encounter_type") == rules.INPATIENT_TYPE,
        rules.DIGESTIVE: col("has_digestive"),
    }
    return labels.first_matching_label(
        {specialty: conditions[specialty] for specialty in priority}, rules.GENERAL
    )


def encounter_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per encounter with the dates, labels and address shown in the revenue report."""
    return open_tables(spark, source).encounters.select(*profile_columns())


def encounter_specialty(
    spark: SparkSession,
    source: Source,
    specialty_rules: SpecialtyRules = SPECIALTY_RULES,
) -> DataFrame:
    """Return each encounter's reporting specialty for services and for pharmacy sales.

    Encounter ids found only in service lines are included, since pharmacy bills can reference them.
    """
    tables = open_tables(spark, source)
    charged_ids = tables.service_lines.select("encounter_id").dropna().distinct()
    all_encounters = tables.encounters.join(charged_ids, "encounter_id", "full")
    return add_specialty_flags(
        all_encounters,
        tables.service_lines,
        specialty_rules,
        keys_from=tables.encounters,
    ).select(
        "encounter_id",
        classify_specialty(SERVICE_PRIORITY, specialty_rules).alias(
            "service_specialty"
        ),
        classify_specialty(PHARMACY_PRIORITY, specialty_rules).alias(
            "pharmacy_specialty"
        ),
    )
