"""Joins and lookups used by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from wardledger import rules
from wardledger.functions.dates import to_day
from wardledger.operators.groups import max_per_key
from wardledger.operators.joins import lookup_first, lookup_strict
from wardledger.operators.lookups import join_referrer, join_lookup_names
from wardledger.operators.skew import skew_aware_join
from wardledger.plans.attribution import (
    count_checkins,
    repeat_per_checkin,
    with_referrer,
    with_sales_owner,
)
from wardledger.plans.treatments import (
    get_first_treatments,
    propagate_first_treatment_credits,
)
from wardledger.sources.tables import Source, Tables, open_tables


def line_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Join each service line to its encounter's patient and admission time, or nulls if the encounter is missing."""

    def join_patients(tables: Tables) -> DataFrame:
        joined_lines = skew_aware_join(
            tables.service_lines, tables.encounters, "encounter_id"
        )
        return joined_lines.select(
            "encounter_id", "service_id", "patient_id", "admitted_at"
        )

    return open_tables(spark, source).by_encounter(join_patients)


def line_referrers(spark: SparkSession, source: Source) -> DataFrame:
    """Join each service line to its own referrer and referrer group, without applying walk-in labels."""
    tables = open_tables(spark, source)
    return join_referrer(
        tables.service_lines.select("referrer_id", "encounter_id"), tables.lookups
    )


def lines_per_checkin(spark: SparkSession, source: Source) -> DataFrame:
    """Duplicate each service line according to its same-day `checkins` count, as the reports do."""
    tables = open_tables(spark, source)
    lines = count_checkins(
        tables.service_lines, tables, "performed_at", keys_from=tables.service_lines
    )
    return repeat_per_checkin(lines, tables).select(
        "encounter_id", "service_id", "performed_at", "checkins"
    )


def encounter_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Join each encounter to every sales owner of its referrer as of the admission date, or null if there is none."""
    tables = open_tables(spark, source)
    encounters = tables.encounters.withColumn("admission_day", to_day("admitted_at"))
    with_owners = with_sales_owner(
        with_referrer(encounters, tables, rules.WALK_IN, rules.WALK_IN_UPPERCASE),
        tables,
    )
    return with_owners.select("encounter_id", "sales_owner")


def treatment_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the performer, assistant and room names for each treatment."""
    tables = open_tables(spark, source)
    lookup_specs = {
        "performer": ("staff", "performer_id"),
        "assistant": ("staff", "assistant_id"),
        "room": ("room", "room_id"),
    }
    return join_lookup_names(tables.treatments, tables.lookups, lookup_specs).select(
        "treatment_id", *lookup_specs
    )


def opening_treatments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first treatment for each chart."""
    return get_first_treatments(open_tables(spark, source).treatments).select(
        "chart_id", "treatment_id"
    )


def treatment_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the locations and doctors credited for each treatment's prescriptions."""
    return propagate_first_treatment_credits(open_tables(spark, source).treatments)


def highest_assistants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum `assistant_id` per `encounter_id` in the treatments table."""
    return max_per_key(
        open_tables(spark, source).treatments, "encounter_id", "assistant_id"
    )


def encounter_assistants(spark: SparkSession, source: Source) -> DataFrame:
    """Join each encounter to the assistant shown in the call list."""
    tables = open_tables(spark, source)
    encounters = tables.encounters.select("encounter_id").join(
        highest_assistants(spark, tables), "encounter_id", "left"
    )
    return join_lookup_names(
        encounters, tables.lookups, {"assistant": ("staff", "assistant_id")}
    )


def chart_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the single visit reason shown in the call list for each chart, even if it has multiple exams."""
    tables = open_tables(spark, source)
    return lookup_first(
        tables.charts.select("chart_id"),
        tables.exams,
        "chart_id",
        [asc_nulls_last("visit_reason")],
    )


def exam_doctors(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each encounter's examining doctor using the `assistant_id` of its exam chart."""
    tables = open_tables(spark, source)
    exam_charts = tables.charts.withColumnRenamed("chart_id", "exam_chart_id")
    with_charts = skew_aware_join(tables.encounters, exam_charts, "exam_chart_id")
    with_doctors = join_lookup_names(
        with_charts, tables.lookups, {"exam_doctor": ("staff", "assistant_id")}
    )
    return with_doctors.select("encounter_id", "exam_doctor")


def appointment_advice(spark: SparkSession, source: Source) -> DataFrame:
    """Join each appointment to its chart's advice, failing if an appointment matches multiple charts."""
    tables = open_tables(spark, source)
    appointments = tables.appointments.select("chart_id", "encounter_id", "due_at")
    return lookup_strict(
        appointments, tables.charts.select("chart_id", "advice"), "chart_id"
    )
