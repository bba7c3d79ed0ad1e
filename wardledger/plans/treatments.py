"""Attribute each chart to the rooms, departments and doctors of its first treatment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, length, when

from wardledger.operators.groups import first_per_group
from wardledger.operators.lookups import join_lookup_names
from wardledger.operators.skew import skew_aware_join
from wardledger.sources.tables import Source, open_tables

# Maps each attribution name column in the report to its (lookup kind, id column).
CREDIT_LOOKUPS = {
    "ordering_department": ("department", "ordering_department_id"),
    "ordering_room": ("room", "ordering_room_id"),
    "ordering_doctor": ("staff", "ordering_doctor_id"),
    "performing_department": ("department", "performing_department_id"),
    "performing_room": ("room", "performing_room_id"),
    "performing_doctor": ("staff", "performing_doctor_id"),
}
CREDIT_IDS = tuple(id_column for _, id_column in CREDIT_LOOKUPS.values())
CREDIT_COLUMNS = (
    "ordering_department",
    "ordering_room",
    "performing_department",
    "performing_room",
    "ordering_doctor_id",
    "ordering_doctor",
    "performing_doctor_id",
    "performing_doctor",
)


def with_ordering_location(treatments: DataFrame) -> DataFrame:
    """Add the ordering room and department ids. Examination requests use their performing location."""
    is_exam_request = length("exam_request") > 0
    return treatments.withColumns(
        {
            f"ordering_{id_column}": when(
                is_exam_request, col(f"performing_{id_column}")
            ).otherwise(col(id_column))
            for id_column in ("room_id", "department_id")
        }
    )


def get_first_treatments(treatments: DataFrame) -> DataFrame:
    """Return one row per chart with the `treatment_id` and `CREDIT_IDS` of its earliest treatment.

    Ties are broken by null `exam_request` first, then the longest request, then the
    smallest id. The assistant is used as the ordering doctor.
    """
    sort_order = [
        asc_nulls_last("treated_at"),
        desc_nulls_first(length("exam_request")),
        "treatment_id",
    ]
    treatment_credits = with_ordering_location(
        treatments.dropna(subset="chart_id")
    ).withColumnsRenamed(
        {"assistant_id": "ordering_doctor_id", "performer_id": "performing_doctor_id"}
    )
    return first_per_group(treatment_credits, ["chart_id"], sort_order).select(
        "chart_id", "treatment_id", *CREDIT_IDS
    )


def propagate_first_treatment_credits(treatments: DataFrame) -> DataFrame:
    """Map each `treatment_id` to the `CREDIT_IDS` of its chart's first treatment."""
    first_treatments = get_first_treatments(treatments).drop("treatment_id")
    return skew_aware_join(
        treatments.select("treatment_id", "chart_id"), first_treatments, "chart_id"
    ).drop("chart_id")


def first_treatment_per_chart(spark: SparkSession, source: Source) -> DataFrame:
    """Return each chart's first treatment with the names of the credited departments, rooms and doctors."""
    tables = open_tables(spark, source)
    enriched_treatments = join_lookup_names(
        get_first_treatments(tables.treatments), tables.lookups, CREDIT_LOOKUPS
    )
    return enriched_treatments.select("chart_id", "treatment_id", *CREDIT_COLUMNS)
