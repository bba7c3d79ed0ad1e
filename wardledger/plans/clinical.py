"""Clinical details, each aggregated over the full history to one value per encounter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from wardledger.functions.dates import format_day
from wardledger.functions.text import format_dosage
from wardledger.operators.groups import concat_distinct, max_per_key
from wardledger.operators.joins import lookup_first
from wardledger.operators.lookups import join_lookup_names
from wardledger.operators.skew import skew_aware_join, materialize_for_join
from wardledger.sources.tables import Source, Tables, open_tables

SUMMARY_COLUMNS = (
    "treatment_assistant",
    "visit_reason",
    "first_appointment_day",
    "first_booker_id",
    "booker_name",
)


def prescribed_drugs(service_lines: DataFrame) -> DataFrame:
    """Return service lines that prescribe a medicine for an encounter, renaming `service_id` to `medicine_id`."""
    drugs = service_lines.dropna(
        subset=["encounter_id", "service_id", "drug_master_id"]
    )
    return drugs.where(col("drug_quantity") > 0).withColumnRenamed(
        "service_id", "medicine_id"
    )


def prescription_lines(tables: Tables) -> DataFrame:
    """Format each complete prescription as text, once per name under which the pharmacy sold the medicine.

    Pharmacy lines are deduplicated by medicine id and name first. Otherwise the join would be
    many-to-many, pairing every prescription of a common medicine with every sale of it.
    """
    medicine_names = materialize_for_join(
        tables.distinct("pharmacy_lines", "medicine_id", "medicine_name").dropna()
    )
    complete_df = prescribed_drugs(tables.service_lines).dropna(
        subset=["drug_usage", "drug_route"]
    )
    dosage_text = format_dosage(
        "medicine_name", "drug_quantity", "drug_usage", "drug_route"
    )
    return skew_aware_join(complete_df, medicine_names, "medicine_id", "inner").select(
        "encounter_id", dosage_text.alias("prescription")
    )


def with_prescription(df: DataFrame, tables: Tables, keys_from: DataFrame) -> DataFrame:
    """Add `prescription`: the encounter's distinct prescriptions concatenated, or null if it has none."""
    lines = prescription_lines(tables)
    prescriptions = concat_distinct(lines, ["encounter_id"], "prescription", "; ")
    return skew_aware_join(df, prescriptions, "encounter_id", keys_from=keys_from)


def with_clinical_summary(
    df: DataFrame, tables: Tables, keys_from: DataFrame
) -> DataFrame:
    """Add `SUMMARY_COLUMNS` to a DataFrame with `encounter_id` and `exam_chart_id` columns.

    Selects the assistant with the highest id (not the latest), the minimum visit reason,
    and the appointment that was booked first.
    """
    assistants = max_per_key(tables.treatments, "encounter_id", "assistant_id").toDF(
        "encounter_id", "_assistant_id"
    )
    df = skew_aware_join(df, assistants, "encounter_id", keys_from=keys_from)

    # A chart id is a hot key if many encounters share it, or if its encounter repeats for many appointments.
    chart_ids = tables.encounters.select("exam_chart_id").union(
        tables.appointments.select("chart_id")
    )
    reasons = (
        tables.exams.groupBy("chart_id")
        .agg(F.min("visit_reason"))
        .toDF("exam_chart_id", "visit_reason")
    )
    df = skew_aware_join(df, reasons, "exam_chart_id", keys_from=chart_ids)

    booking_cols = ("_booked_at", "_due_at", "first_booker_id")
    bookings = tables.appointments.select(
        "chart_id", "created_at", "due_at", "booker_id"
    )
    sort_order = [asc_nulls_last(name) for name in booking_cols]
    df = lookup_first(
        df,
        bookings.toDF("exam_chart_id", *booking_cols),
        "exam_chart_id",
        sort_order,
        chart_ids,
    )

    staff_lookups = {
        "treatment_assistant": ("staff", "_assistant_id"),
        "booker_name": ("staff", "first_booker_id"),
    }
    enriched_df = join_lookup_names(df, tables.lookups, staff_lookups).withColumn(
        "first_appointment_day", format_day("_due_at")
    )
    return enriched_df.drop("_assistant_id", "_booked_at", "_due_at")


def encounter_clinical_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per encounter with its treatment assistant, visit reason and first appointment."""
    tables = open_tables(spark, source)
    return with_clinical_summary(tables.encounters, tables, tables.encounters).select(
        "encounter_id", *SUMMARY_COLUMNS
    )


def encounter_prescriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per encounter with all its prescriptions, formatted for customer care calls."""
    tables = open_tables(spark, source)
    return with_prescription(
        tables.encounters.select("encounter_id"), tables, tables.encounters
    )
