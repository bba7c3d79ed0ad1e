"""The customer care call list: appointment reminders and outreach to patients without a booking."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aes_encrypt, asc_nulls_last, col, lit, sha2, when

from wardledger import rules
from wardledger.defaults import REPORTING_YEAR
from wardledger.functions import labels, text
from wardledger.functions.dates import format_day, null_sentinels, to_day
from wardledger.operators.calendar import filter_date_window
from wardledger.operators.joins import anti_join_window, lookup_strict
from wardledger.operators.lookups import join_referrer, join_lookup_names
from wardledger.operators.skew import skew_aware_join
from wardledger.periods import Period
from wardledger.plans.clinical import with_clinical_summary, with_prescription
from wardledger.plans.encounters import settlement_date
from wardledger.plans.narrowing import narrow_for_followup
from wardledger.plans.staging import open_for_report
from wardledger.sinks.loads import publish
from wardledger.sources.tables import Source, Tables, open_tables

FOLLOWUP_COLUMNS = (
    "visit_day",
    "discharge_day",
    "room",
    "exam_doctor",
    "treatment_assistant",
    "encounter_id",
    "patient_code",
    "referrer_name",
    "referrer_group",
    "patient_name",
    "gender",
    "birth_year",
    "phone",
    "address",
    "other_diagnosis",
    "main_diagnosis",
    "segment_code",
    "segment_name",
    "appointment_day",
    "advice",
    "booker_id",
    "booker_name",
    "lab_summary",
    "prescription",
    "visit_reason",
    "result_link",
)
CONTACT_COLUMNS = (
    "encounter_id",
    "visit_day",
    "patient_code",
    "patient_name",
    "gender",
    "birth_year",
    "phone",
    "referrer_name",
    "referrer_group",
    "main_diagnosis",
    "other_diagnosis",
    "result_link",
)

_PATIENT_TABLES = ("encounters", "appointments", "lookups")
_CLINICAL_TABLES = ("charts", "exams", "treatments", "service_lines", "pharmacy_lines")
_ADDRESS_LOOKUPS = {
    level: (level, f"{level}_id") for level in ("ward", "district", "province")
}
_CONSULTATION_LOOKUPS = {
    "room": ("room", "room_id"),
    "exam_doctor": ("staff", "assistant_id"),
}


def sha256_token(patient_id: Column) -> Column:
    return sha2(patient_id, 256)


def aes_token(patient_id: Column, key: str) -> Column:
    """Encrypt the id into a token the portal can decrypt with `key`. Tokens are deterministic so links stay stable."""
    return F.hex(aes_encrypt(patient_id, lit(key), lit("ECB")))


@dataclass(frozen=True)
class ResultLinks:
    """Settings for patient result links: a URL prefix and an encoder for the patient id string.

    The defaults are placeholders. An unkeyed hash of a small id can be brute-forced, so pass the
    portal's real URL and a keyed encoder, such as `aes_token`, before distributing links.
    """

    prefix: str = "https://results.example/"
    encoder: Callable[[Column], Column] = sha256_token


EXAMPLE_LINKS = ResultLinks()


def filter_contactable(rows: DataFrame) -> DataFrame:
    return rows.where(text.is_non_blank("phone"))


def with_diagnosis_labels(encounters: DataFrame) -> DataFrame:
    """Prefix each diagnosis description with its ICD-10 code."""
    return encounters.withColumns(
        {
            f"{kind}_diagnosis": text.format_diagnosis(
                f"{kind}_icd10", f"{kind}_diagnosis"
            )
            for kind in ("main", "other")
        }
    )


def is_health_check() -> Column:
    """Return whether the referrer group or labelled diagnosis indicates a routine health check; null if unknown."""
    matches_group = text.contains_ignoring_case(
        "referrer_group", rules.HEALTH_CHECK_GROUP
    )
    matches_diagnosis = text.equals_ignoring_case(
        "main_diagnosis", rules.HEALTH_CHECK_DIAGNOSIS
    )
    return matches_group | matches_diagnosis


def exclude_health_checks(rows: DataFrame) -> DataFrame:
    """Drop routine health checks, and rows where a null referrer group or diagnosis means one cannot be ruled out."""
    return rows.where(~is_health_check())


def build_contacts(tables: Tables, links: ResultLinks = EXAMPLE_LINKS) -> DataFrame:
    """Return encounters eligible for a follow-up call, with their source columns and `CONTACT_COLUMNS`."""
    contactable_df = with_diagnosis_labels(filter_contactable(tables.encounters))
    return exclude_health_checks(
        join_referrer(contactable_df, tables.lookups)
    ).withColumns(
        {
            "visit_day": format_day("admitted_at"),
            "gender": labels.recorded_gender(),
            "result_link": text.result_link("patient_id", links.prefix, links.encoder),
        }
    )


def _select_chart_notes(tables: Tables) -> DataFrame:
    return tables.charts.select(
        "chart_id", "status", "assistant_id", "advice", "lab_summary"
    )


def _build_booked_cohort(
    tables: Tables, contacts: DataFrame, period: Period
) -> DataFrame:
    """Return one row per appointment created in the period, deduplicated on the reported values.

    All other columns depend only on the encounter, so deduplication runs before the encounter join widens
    the rows: first on ids, then on display values once the chart notes and lookup names are joined.
    """
    dedup_cols = ("encounter_id", "booker_id", "appointment_day")
    appointment_day = format_day("due_at")
    appointments = filter_date_window(
        tables.appointments, "created_at", period
    ).withColumn("appointment_day", appointment_day)
    bookings = appointments.select(*dedup_cols, "chart_id", "room_id").distinct()
    bookings = lookup_strict(
        bookings, _select_chart_notes(tables), "chart_id", keys_from=tables.appointments
    )
    bookings = join_lookup_names(bookings, tables.lookups, _CONSULTATION_LOOKUPS)
    bookings = bookings.select(
        *dedup_cols, *_CONSULTATION_LOOKUPS, "advice", "lab_summary"
    ).distinct()
    calls = skew_aware_join(
        bookings, contacts, "encounter_id", "inner", keys_from=tables.appointments
    )
    return calls.withColumns({"booked": lit(True), "discharge_day": settlement_date()})


def _build_unbooked_cohort(
    tables: Tables, contacts: DataFrame, period: Period
) -> DataFrame:
    """Return one row per encounter admitted in the period with no appointment created in that period."""
    admissions = filter_date_window(contacts, "admitted_at", period)
    calls = anti_join_window(
        admissions, tables.appointments, "encounter_id", "created_at", period
    ).withColumns(
        {
            "booked": lit(False),
            "discharge_day": null_sentinels(to_day("discharged_at"), [rules.UNSET_DAY]),
            "room_id": col("exam_room_id"),
            "appointment_day": lit(None).cast("string"),
            "booker_id": lit(None).cast("long"),
        }
    )
    exam_charts = _select_chart_notes(tables).withColumnRenamed(
        "chart_id", "exam_chart_id"
    )
    calls = skew_aware_join(
        calls, exam_charts, "exam_chart_id", keys_from=tables.encounters
    )
    calls = calls.where(~col("status").eqNullSafe(rules.EXCLUDED_CHART_STATUS))
    return join_lookup_names(calls, tables.lookups, _CONSULTATION_LOOKUPS)


def _with_clinical_details(calls: DataFrame, tables: Tables) -> DataFrame:
    """Add clinical details. Runs after the cohorts are unioned so the large tables are read only once."""

    def select_by_cohort(booked_value: Column, unbooked_value: Column) -> Column:
        return when(col("booked"), booked_value).otherwise(unbooked_value)

    calls = with_clinical_summary(
        with_prescription(calls, tables, tables.appointments),
        tables,
        tables.appointments,
    )
    calls = join_lookup_names(calls, tables.lookups, _ADDRESS_LOOKUPS).withColumns(
        {
            "address": select_by_cohort(
                text.format_positional_address(*_ADDRESS_LOOKUPS),
                text.format_compact_address(*_ADDRESS_LOOKUPS),
            ),
            "appointment_day": select_by_cohort(
                col("appointment_day"), col("first_appointment_day")
            ),
            "booker_id": select_by_cohort(col("booker_id"), col("first_booker_id")),
            **dict.fromkeys(("segment_code", "segment_name"), lit(None).cast("string")),
        }
    )
    return calls.select(*FOLLOWUP_COLUMNS)


def build_followup_rows(
    tables: Tables, period: Period, links: ResultLinks = EXAMPLE_LINKS
) -> DataFrame:
    """Return the unsorted union of the booked and unbooked cohorts. No encounter is in both."""
    tables.prefetch(*_PATIENT_TABLES, *_CLINICAL_TABLES)
    tables = narrow_for_followup(tables, period)
    contacts = build_contacts(tables, links)
    booked_df = _build_booked_cohort(tables, contacts, period)
    unbooked_df = _build_unbooked_cohort(tables, contacts, period)
    return _with_clinical_details(
        booked_df.unionByName(unbooked_df, allowMissingColumns=True), tables
    )


def call_list_sort_order() -> list[Column]:
    """Return sort keys led by visit day and encounter. The extra keys let a skewed encounter span several tasks."""
    return [
        asc_nulls_last(name)
        for name in (
            "visit_day",
            "encounter_id",
            "appointment_day",
            "booker_id",
            "room",
        )
    ]


def followup_report(
    tables: Tables, period: Period, links: ResultLinks = EXAMPLE_LINKS
) -> DataFrame:
    """Return the period's call list, sorted oldest visit first and ready to load."""
    return build_followup_rows(tables, period, links).orderBy(*call_list_sort_order())


def followup_contacts(
    spark: SparkSession, source: Source, links: ResultLinks = EXAMPLE_LINKS
) -> DataFrame:
    """Return every encounter that has a non-blank phone number and is known not to be a routine health check."""
    return build_contacts(open_tables(spark, source), links).select(*CONTACT_COLUMNS)


def followup_booked(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_YEAR,
    links: ResultLinks = EXAMPLE_LINKS,
) -> DataFrame:
    """Return the reminder cohort: follow-up appointments created in the period.

    `booker_id` comes from this appointment, but `booker_name` comes from the exam chart's first appointment.
    """
    tables = narrow_for_followup(open_tables(spark, source), period)
    return _with_clinical_details(
        _build_booked_cohort(tables, build_contacts(tables, links), period), tables
    )


def followup_unbooked(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_YEAR,
    links: ResultLinks = EXAMPLE_LINKS,
) -> DataFrame:
    """Return the outreach cohort: encounters admitted in the period with no appointment created in it."""
    tables = narrow_for_followup(open_tables(spark, source), period)
    return _with_clinical_details(
        _build_unbooked_cohort(tables, build_contacts(tables, links), period), tables
    )


def patient_followup(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_YEAR,
    links: ResultLinks = EXAMPLE_LINKS,
    target: str | None = None,
) -> DataFrame:
    """Overwrite `target` with the call list and return the stored rows.

    If an appointment matches multiple charts, the run fails and the existing list is left unchanged.
    """
    tables = open_for_report(spark, source, "patient_followup", period)
    return publish(followup_report(tables, period, links), "patient_followup", target)
