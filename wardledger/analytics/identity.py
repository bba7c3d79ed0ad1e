"""Patient record linkage and household grouping to avoid duplicate follow-up calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    left,
    length,
    lit,
    replace,
)

from wardledger.functions.text import canonical, digits
from wardledger.operators.graphs import connected_components
from wardledger.operators.groups import first_per_group
from wardledger.operators.similarity import find_one_edit_pairs
from wardledger.operators.skew import skew_aware_join
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import materialize

_BLOCKING_KEYS = ("birth_year", "gender_code", "ward_id")
_MIN_PHONE_DIGITS = 9


def duplicate_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """Find patient ID pairs with the same birth year, gender and ward, and names within edit distance 1.

    Uses the latest record for each patient. Names are deduplicated before comparison,
    and only matching names are joined back to patients.
    """
    encounters_df = open_tables(spark, source).encounters.dropna(subset="patient_id")
    latest_df = first_per_group(
        encounters_df, ["patient_id"], [desc("encounter_id")]
    ).dropna(subset=_BLOCKING_KEYS)
    normalized_name = canonical("patient_name")
    phone_digits = digits("phone")
    normalized_df = latest_df.select(
        "patient_id",
        *_BLOCKING_KEYS,
        normalized_name.alias("name"),
        phone_digits.alias("number")
    )
    patients_df = materialize(normalized_df).where(col("name") != "")

    name_counts_df = patients_df.groupBy(*_BLOCKING_KEYS, "name").count()
    exact_matches_df = name_counts_df.where(col("count") > 1).select(
        *_BLOCKING_KEYS, "name", col("name").alias("other_name")
    )
    name_matches_df = materialize(
        find_one_edit_pairs(
            name_counts_df, _BLOCKING_KEYS, "name", "other_name"
        ).unionByName(exact_matches_df)
    )

    other_patients_df = patients_df.withColumnsRenamed(
        {"patient_id": "other_id", "name": "other_name", "number": "other_number"}
    )
    pairs_df = skew_aware_join(
        patients_df, name_matches_df, ["name", *_BLOCKING_KEYS], "inner"
    )
    pairs_df = skew_aware_join(
        pairs_df,
        other_patients_df,
        ["other_name", *_BLOCKING_KEYS],
        "inner",
        keys_from=other_patients_df,
    )
    is_fuzzy_match = col("name") != col("other_name")
    has_same_phone = (col("number") != "") & (col("number") == col("other_number"))
    return pairs_df.where(
        is_fuzzy_match | (col("patient_id") < col("other_id"))
    ).select(
        least("patient_id", "other_id").alias("patient_id"),
        greatest("patient_id", "other_id").alias("other_patient_id"),
        is_fuzzy_match.cast("int").alias("name_distance"),
        has_same_phone.eqNullSafe(True).alias("same_phone"),
    )


def household_call_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group patients linked directly or transitively by phone number, keyed by their smallest patient ID.

    Numbers that are too short or repeat a single digit are ignored as placeholders. Linking each patient
    to one representative per number gives the same connected components as linking all pairs.
    """
    encounters_df = open_tables(spark, source).encounters.dropna(subset="patient_id")
    phone_digits = col("number")
    is_valid_phone = (length(phone_digits) >= _MIN_PHONE_DIGITS) & (
        replace(phone_digits, left(phone_digits, lit(1))) != ""
    )
    patient_phones_df = encounters_df.select(
        col("patient_id").alias("node"), digits("phone").alias("number")
    ).where(is_valid_phone)
    representatives_df = patient_phones_df.groupBy("number").agg(
        F.min("node").alias("other")
    )
    components_df = materialize(
        connected_components(
            skew_aware_join(patient_phones_df, representatives_df, "number", "inner")
        )
    )

    households_df = components_df.groupBy("component").agg(
        F.min("node").alias("household_id"), count("*").alias("size")
    )
    members_df = skew_aware_join(
        components_df, households_df, "component", "inner"
    ).withColumnRenamed("node", "patient_id")
    all_patients_df = (
        encounters_df.select("patient_id")
        .distinct()
        .join(members_df, "patient_id", "left")
    )
    return all_patients_df.select(
        "patient_id",
        coalesce("household_id", "patient_id").alias("household_id"),
        coalesce("size", lit(1)).alias("household_size"),
    )
