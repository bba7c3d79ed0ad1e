"""Patient reports: cohort retention, lapsed patient recall, lifetime value by referrer and top diagnoses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    months_between,
    sequence,
)

from wardledger import rules
from wardledger.defaults import LAST_CLOSED_DAY
from wardledger.functions import labels
from wardledger.functions.dates import (
    date_literal,
    is_real,
    month_start,
    null_sentinels,
    to_day,
)
from wardledger.functions.money import HIGH_PRECISION_MONEY, safe_divide, sum_or_zero
from wardledger.functions.text import is_non_blank
from wardledger.operators.calendar import fill_gaps
from wardledger.operators.groups import top_per_group
from wardledger.plans.encounters import age_band, visit_sort_struct, visits
from wardledger.plans.pharmacy import sum_bill_amounts, filter_cashed_bills
from wardledger.plans.services import sum_encounter_charges
from wardledger.sources.tables import Source, open_tables


def patient_cohort_retention(
    spark: SparkSession, source: Source, run_day: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Compute monthly patient retention through `run_day`, with cohorts defined by month of first visit."""
    as_of_day = date_literal(run_day)
    visits_df = visits(open_tables(spark, source).encounters).where(
        to_day("admitted_at") <= as_of_day
    )
    patients_df = visits_df.groupBy("patient_id").agg(
        collect_set(month_start("admitted_at")).alias("months")
    )
    activity_df = (
        patients_df.select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_patients"))
    )
    elapsed_months = months_between(month_start(as_of_day), "cohort_month").cast("int")
    padded_df = fill_gaps(
        activity_df, "cohort_month", "months_since", sequence(lit(0), elapsed_months)
    )
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_month"))
    cohorts_df = padded_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_patients",
    )
    return cohorts_df.withColumn(
        "retention", safe_divide("active_patients", "cohort_size")
    )


def lapsed_patient_recall(
    spark: SparkSession,
    source: Source,
    run_day: date = LAST_CLOSED_DAY,
    lapse_days: int = 90,
) -> DataFrame:
    """Return repeat patients with a phone number, no visit in over `lapse_days` and no upcoming appointment."""
    tables = open_tables(spark, source)
    as_of_day = date_literal(run_day)
    upcoming_df = tables.appointments.where(to_day("due_at") >= as_of_day)
    appointment_counts_df = upcoming_df.groupBy("encounter_id").agg(
        count("*").alias("booked")
    )
    patients_df = (
        visits(tables.encounters)
        .join(sum_encounter_charges(tables.service_lines), "encounter_id", "left")
        .join(appointment_counts_df, "encounter_id", "left")
        .groupBy("patient_id")
        .agg(
            F.max(visit_sort_struct("patient_name", "phone")).alias("last"),
            count("*").alias("visit_count"),
            count("booked").alias("booked"),
            sum_or_zero("net").alias("net"),
        )
    )
    last_visit_day = to_day("last.admitted_at")
    is_lapsed = (
        (col("visit_count") > 1)
        & (datediff(as_of_day, last_visit_day) > lapse_days)
        & (col("booked") == 0)
    )
    return patients_df.where(is_lapsed & is_non_blank("last.phone")).select(
        "patient_id",
        "last.patient_name",
        "last.phone",
        last_visit_day.alias("last_visit_day"),
        "visit_count",
        "net",
    )


def first_referrer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute patient lifetime value to the referrer of the first visit. A null referrer means walk-in."""
    tables = open_tables(spark, source)
    purchases_df = (
        filter_cashed_bills(tables.pharmacy_bills)
        .join(sum_bill_amounts(tables.pharmacy_lines), "bill_id")
        .groupBy("encounter_id")
        .agg(F.sum("amount").alias("amount"))
    )
    patients_df = (
        visits(tables.encounters)
        .join(sum_encounter_charges(tables.service_lines), "encounter_id", "left")
        .join(purchases_df, "encounter_id", "left")
        .groupBy("patient_id")
        .agg(
            F.min(visit_sort_struct("referrer_id")).alias("first"),
            count("*").alias("visit_count"),
            F.sum("net").alias("net"),
            F.sum("amount").alias("amount"),
        )
    )
    referrer_totals_df = patients_df.groupBy(
        null_sentinels("first.referrer_id", [rules.NO_ID]).alias("referrer_id")
    ).agg(
        count("*").alias("patient_count"),
        count_if(col("visit_count") > 1).alias("returning_count"),
        F.sum("visit_count").alias("visit_count"),
        sum_or_zero("net").alias("service_net"),
        sum_or_zero("amount", HIGH_PRECISION_MONEY).alias("pharmacy_amount"),
    )
    total_spend = col("service_net") + col("pharmacy_amount")
    return referrer_totals_df.withColumn(
        "value_per_patient", safe_divide(total_spend, "patient_count")
    )


def top_diagnoses_by_age(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the most frequent primary diagnoses per ten-year age band and gender, with their share of the group."""
    group_keys = ["age_band", "gender"]
    diagnosed_df = open_tables(spark, source).encounters.where(
        is_real("admitted_at") & (col("main_icd10") != "")
    )
    counts_df = (
        diagnosed_df.groupBy(
            age_band().alias("age_band"),
            labels.recorded_gender().alias("gender"),
            "main_icd10",
        ).agg(count("*").alias("encounter_count"))
        # Window partitions stay small: at most one row per ICD-10 code.
        .withColumn(
            "group_share",
            safe_divide(
                "encounter_count",
                F.sum("encounter_count").over(Window.partitionBy(*group_keys)),
            ),
        )
    )
    ranked_df = top_per_group(
        counts_df,
        group_keys,
        [desc("encounter_count"), "main_icd10"],
        limit,
        "diagnosis_rank",
    )
    return ranked_df.select(
        *group_keys, "diagnosis_rank", "main_icd10", "encounter_count", "group_share"
    )
