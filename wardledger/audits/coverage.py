"""Audits of which rows the reports exclude, and why. Several report filters drop rows solely for a missing value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from wardledger import rules
from wardledger.defaults import REPORTING_YEAR
from wardledger.functions.dates import in_period, is_real, month_start
from wardledger.functions.labels import first_matching_label
from wardledger.functions.money import is_charged, line_net, sum_or_zero
from wardledger.functions.text import is_non_blank
from wardledger.operators.joins import with_exists_flags
from wardledger.operators.lookups import join_referrer
from wardledger.operators.skew import skew_aware_join, materialize_for_join
from wardledger.periods import Period
from wardledger.plans.encounters import is_test_patient
from wardledger.plans.followup import is_health_check, with_diagnosis_labels
from wardledger.plans.services import get_excluded_charts
from wardledger.sources.tables import Source, open_tables


def unreported_charges(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Aggregate line counts and net amounts by service month and first reason for exclusion from the revenue report.

    Lines with no exclusion reason have `fate` set to `reported`: the period's service lines, counted once.
    The results therefore add up to the full table.
    """
    tables = open_tables(spark, source)
    service_lines = tables.service_lines
    monthly = service_lines.groupBy(
        "encounter_id",
        "chart_id",
        month_start("performed_at").alias("month_start"),
        is_charged().eqNullSafe(True).alias("charged"),
    ).agg(count("*").alias("lines"), F.sum(line_net()).alias("net"))
    encounters = tables.encounters.withColumn("has_encounter", lit(True))
    monthly = skew_aware_join(
        monthly, encounters, "encounter_id", keys_from=service_lines
    )
    monthly = skew_aware_join(
        monthly,
        materialize_for_join(get_excluded_charts(tables.charts)),
        "chart_id",
        keys_from=service_lines,
    )
    exclusion_reasons = {
        "voided": ~col("charged"),
        "no_encounter": isnull("has_encounter"),
        "no_patient_name": isnull("patient_name"),
        "test_patient": is_test_patient(),
        "excluded_chart": col("chart_excluded"),
        "no_admission_day": ~is_real("admitted_at"),
        "outside_period": ~in_period("admitted_at", period),
    }
    per_reason = monthly.groupBy(
        "month_start", first_matching_label(exclusion_reasons, "reported").alias("fate")
    )
    return per_reason.agg(
        F.sum("lines").alias("line_count"), sum_or_zero("net").alias("net")
    )


def call_list_exclusions(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count encounters and patients by admission month and first reason for exclusion from the call list.

    This shows how many patients customer care misses solely because a referrer or diagnosis
    was not entered. Encounters with no exclusion reason have `fate` set to `callable`: those on the
    period's call list that were also admitted during the period.
    """
    tables = open_tables(spark, source)
    enriched = join_referrer(with_diagnosis_labels(tables.encounters), tables.lookups)
    booking_flags = {"booked": in_period("created_at", period)}
    enriched = with_exists_flags(
        enriched, tables.appointments, "encounter_id", booking_flags, tables.encounters
    )
    exam_charts = tables.charts.withColumnRenamed("chart_id", "exam_chart_id")
    chart_flags = {"chart_excluded": col("status") == rules.EXCLUDED_CHART_STATUS}
    enriched = with_exists_flags(
        enriched, exam_charts, "exam_chart_id", chart_flags, tables.encounters
    )
    exclusion_reasons = {
        "outside_period": ~in_period("admitted_at", period).eqNullSafe(True),
        "no_phone": ~is_non_blank("phone").eqNullSafe(True),
        "health_check": is_health_check(),
        "no_referrer_group": isnull("referrer_group"),
        "no_diagnosis": isnull("main_diagnosis"),
        "excluded_chart": col("chart_excluded") & ~col("booked"),
    }
    reason = first_matching_label(exclusion_reasons, "callable")
    per_reason = enriched.groupBy(
        month_start("admitted_at").alias("month_start"), reason.alias("fate")
    )
    return per_reason.agg(
        count("*").alias("encounter_count"),
        count_distinct("patient_id").alias("patient_count"),
    )
