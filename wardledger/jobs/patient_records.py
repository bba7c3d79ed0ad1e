"""Patient master and contact history tables, derived from the details entered at each visit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, first, sequence, struct, when

from wardledger.functions.text import is_non_blank
from wardledger.operators.ordered import (
    aggregate_preceding,
    max_aggregator,
    sum_aggregator,
    with_range_slices,
)
from wardledger.plans.encounters import visit_sort_struct, visits
from wardledger.sinks.keyed import KeyedTable
from wardledger.sinks.loads import publish
from wardledger.sources.tables import Source, open_tables

_IDENTITY_COLUMNS = ("patient_code", "patient_name", "birth_year")
_TRACKED_COLUMNS = ("phone", "ward_id", "payer_code")


class PatientMaster:
    """One current contact record per patient, stored at `path`.

    Each value is stored with the sort key of its source visit, so upserts are idempotent and
    order-independent, and older data never overwrites newer data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["patient_id"])

    def upsert(self, encounters: DataFrame) -> None:
        """Atomically merge a batch of encounters, writing only the records of patients in the batch."""
        records = visits(encounters).select(
            "patient_id",
            col("admitted_at").alias("first_admitted_at"),
            visit_sort_struct(*_IDENTITY_COLUMNS).alias("last_visit"),
            when(is_non_blank("phone"), visit_sort_struct("phone")).alias(
                "last_reachable"
            ),
        )
        self._table.absorb(records, ["patient_id"], _merge_patient_records)

    def read(self) -> DataFrame:
        """Return each patient's details from their latest visit, with their latest non-blank phone number."""
        return self._table.read().select(
            "patient_id",
            "first_admitted_at",
            col("last_visit.admitted_at").alias("last_admitted_at"),
            col("last_visit.encounter_id").alias("last_encounter_id"),
            *(f"last_visit.{name}" for name in _IDENTITY_COLUMNS),
            "last_reachable.phone",
        )


def _merge_patient_records(records: DataFrame) -> DataFrame:
    return records.groupBy("patient_id").agg(
        F.min("first_admitted_at").alias("first_admitted_at"),
        F.max("last_visit").alias("last_visit"),
        F.max("last_reachable").alias("last_reachable"),
    )


def build_contact_history(encounters: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new version whenever a patient's phone, ward or payer changes.

    A version is valid from its first visit (inclusive) to the next version's first visit (exclusive).
    """
    sort_keys = ["admitted_at", "encounter_id"]
    history = visits(encounters).select(
        "patient_id", *sort_keys, struct(*_TRACKED_COLUMNS).alias("contact")
    )
    history = with_range_slices(history, ["patient_id", *sort_keys])
    history = aggregate_preceding(
        history,
        ["patient_id"],
        sort_keys,
        {"previous": max_aggregator(visit_sort_struct("contact"))},
    )
    contact_changed = ~col("previous.contact").eqNullSafe(col("contact"))
    history = history.withColumn("opens", contact_changed.cast("int")).drop("previous")
    history = aggregate_preceding(
        history, ["patient_id"], sort_keys, {"opened": sum_aggregator("opens")}
    )

    # A visit that starts a version also ends the previous one, so explode it into a row for each.
    belongs_to_version = col("version_no") == col("opened") + col("opens")
    exploded = history.withColumn(
        "version_no", explode(sequence("opened", col("opened") + col("opens")))
    )
    versions = (
        exploded.where(col("version_no") > 0)
        .groupBy("patient_id", "version_no")
        .agg(
            first(when(belongs_to_version, col("contact")), ignorenulls=True).alias(
                "contact"
            ),
            F.min("admitted_at").alias("valid_from"),
            F.max(when(~belongs_to_version, col("admitted_at"))).alias("valid_to"),
            count_if(belongs_to_version).alias("encounter_count"),
        )
    )
    version_no = col("version_no").cast("int")
    return versions.select(
        "patient_id",
        version_no,
        "contact.*",
        "valid_from",
        "valid_to",
        "encounter_count",
    )


def patient_contact_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each patient's phone, ward and payer history to `target` and return the stored data."""
    return publish(
        build_contact_history(open_tables(spark, source).encounters),
        "patient_contact_history",
        target,
    )
