"""Audits that reconcile revenue report totals with source charges and the payment report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from wardledger import rules
from wardledger.defaults import REPORTING_YEAR
from wardledger.functions.dates import is_real, month_start, to_day
from wardledger.functions.money import line_net, sum_or_zero
from wardledger.operators.calendar import filter_date_window
from wardledger.periods import Period
from wardledger.plans.attribution import (
    OWNER_KEYS,
    count_checkins,
    weight_by_checkins,
    with_referrer,
    with_sales_owner,
)
from wardledger.plans.encounters import (
    PAYMENT_PRIORITY,
    SERVICE_PRIORITY,
    classify_specialty,
    add_specialty_flags,
)
from wardledger.plans.narrowing import narrow_to_admissions
from wardledger.plans.services import allocate_discount, get_billable_lines
from wardledger.rules import SPECIALTY_RULES, SpecialtyRules
from wardledger.sources.tables import Source, open_tables


def revenue_double_count_audit(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compare service revenue before and after the report's join fan-out, per admission month.

    The report repeats a line for every check-in on its service day and every matching sales assignment.
    """
    tables = narrow_to_admissions(
        open_tables(spark, source), period, "service_lines", "receptions"
    )
    admissions = filter_date_window(tables.encounters, "admitted_at", period)
    admissions = admissions.select(
        "encounter_id", "patient_name", to_day("admitted_at").alias("admission_day")
    )
    daily = (
        allocate_discount(get_billable_lines(tables, admissions), tables)
        .groupBy(
            "encounter_id",
            to_day("performed_at").alias("service_day"),
            "admission_day",
            "referrer_id",
        )
        .agg(count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    aggregated = (
        count_checkins(daily, tables, "service_day", keys_from=tables.service_lines)
        .groupBy("admission_day", "referrer_id", "checkins")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    with_owners = with_sales_owner(
        with_referrer(aggregated, tables, rules.WALK_IN, rules.WALK_IN_UPPERCASE),
        tables,
    )
    owner_counts = with_owners.groupBy(*aggregated.columns).agg(
        count("*").alias("owners")
    )

    line_count = col("lines")
    fan_out = greatest("checkins", lit(1)) * col("owners")
    return owner_counts.groupBy(month_start("admission_day").alias("month_start")).agg(
        F.sum(line_count).alias("line_count"),
        F.sum(line_count * fan_out).alias("reported_rows"),
        sum_or_zero(when(col("checkins") > 1, line_count), "long").alias(
            "multi_reception_lines"
        ),
        sum_or_zero(when(col("owners") > 1, line_count), "long").alias(
            "multi_owner_lines"
        ),
        sum_or_zero("revenue", "double").alias("revenue_once"),
        sum_or_zero(col("revenue") * fan_out, "double").alias("reported_revenue"),
    )


def sales_ownership_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find referred encounters with no sales owner or with multiple owners."""
    tables = open_tables(spark, source)
    admissions = tables.encounters.where(is_real("admitted_at")).withColumn(
        "admission_day", to_day("admitted_at")
    )
    referred = with_referrer(
        admissions, tables, rules.WALK_IN, rules.WALK_IN_UPPERCASE
    ).dropna(subset="referrer_code")
    keys = ["encounter_id", "admission_day", *OWNER_KEYS]
    owners = sort_array(collect_set("sales_owner"))
    with_owners = (
        with_sales_owner(referred, tables).groupBy(*keys).agg(owners.alias("owners"))
    )
    owner_count = size("owners").cast("long")
    return with_owners.where(owner_count != 1).select(
        *keys,
        when(owner_count == 0, "unowned").otherwise("contested").alias("finding"),
        owner_count.alias("owner_count"),
        when(owner_count > 0, array_join("owners", "; ")).alias("owners"),
    )


def revenue_payment_tie_out(
    spark: SparkSession,
    source: Source,
    specialty_rules: SpecialtyRules = SPECIALTY_RULES,
) -> DataFrame:
    """Reconcile service revenue between the revenue and payment reports by admission month and specialty pair.

    Both reports contain the same lines, so they are computed in one pass, with fan-out applied as a weight.
    `payment_revenue` minus `invoice_discounts` equals `report_revenue`.
    """
    tables = open_tables(spark, source)
    keys = ["month_start", "revenue_specialty", "payment_specialty"]
    encounters = add_specialty_flags(
        tables.encounters, tables.service_lines, specialty_rules
    ).select(
        "encounter_id",
        "patient_name",
        month_start("admitted_at").alias("month_start"),
        classify_specialty(SERVICE_PRIORITY, specialty_rules).alias(
            "revenue_specialty"
        ),
        classify_specialty(PAYMENT_PRIORITY, specialty_rules).alias(
            "payment_specialty"
        ),
    )
    daily = (
        allocate_discount(get_billable_lines(tables, encounters), tables)
        .groupBy("encounter_id", to_day("performed_at").alias("service_day"), *keys)
        .agg(
            count("*").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.sum(line_net()).alias("net"),
            F.sum(when(isnotnull("revenue"), col("share"))).alias("share"),
        )
    )
    daily = count_checkins(daily, tables, "service_day", keys_from=tables.service_lines)
    return (
        weight_by_checkins(daily, ["lines", "revenue", "net", "share"])
        .groupBy(*keys)
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("encounter_id").alias("encounter_count"),
            sum_or_zero("revenue", "double").alias("report_revenue"),
            sum_or_zero("net").alias("payment_revenue"),
            sum_or_zero("share", "double").alias("invoice_discounts"),
        )
    )
