"""Management summaries of the revenue report. Each computes only the report columns it needs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_distinct,
    count_if,
    grouping,
    inline,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from wardledger import rules
from wardledger.defaults import REPORTING_YEAR
from wardledger.functions.dates import date_literal, month_start
from wardledger.functions.money import sum_or_zero
from wardledger.operators.calendar import fill_gaps
from wardledger.operators.lookups import join_lookup_names
from wardledger.periods import Period
from wardledger.plans.revenue import revenue_for_totals
from wardledger.plans.services import allocate_discount, get_billable_lines
from wardledger.plans.treatments import get_first_treatments
from wardledger.sources.literals import create_literal_df
from wardledger.sources.tables import Source, open_tables


def _sum_amount(amount: str) -> Column:
    return sum_or_zero(amount, "double").alias(amount)


def _line_count() -> Column:
    return F.sum("line_count").alias("line_count")


def _encounter_count() -> Column:
    return count_distinct("encounter_id").alias("encounter_count")


def daily_revenue_by_specialty(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute daily and month-to-date revenue per admission day and specialty, including days with no activity."""
    keys = ["admission_day", "specialty"]
    revenue_df = revenue_for_totals(
        open_tables(spark, source), period, [*keys, "encounter_id", "revenue"]
    )
    daily = revenue_df.groupBy(*keys).agg(
        _line_count(), _encounter_count(), _sum_amount("revenue")
    )
    date_spine = sequence(date_literal(period.start), date_literal(period.end))
    gap_filled = fill_gaps(daily, "specialty", "admission_day", date_spine)
    mtd_window = Window.partitionBy("specialty", month_start("admission_day")).orderBy(
        "admission_day"
    )
    return gap_filled.select(
        *daily.columns, F.sum("revenue").over(mtd_window).alias("month_to_date_revenue")
    )


def department_revenue_rollup(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Roll up revenue by performing room, department and overall. `level` distinguishes subtotals from null names."""
    location_cols = ["performing_department", "performing_room"]
    amount_cols = ["revenue", "discount", "insurer_pay"]
    revenue_df = revenue_for_totals(
        open_tables(spark, source),
        period,
        [*location_cols, "encounter_id", *amount_cols],
    )
    per_encounter = revenue_df.groupBy(*location_cols, "encounter_id").agg(
        _line_count(), *map(_sum_amount, amount_cols)
    )
    level = (
        when(grouping(location_cols[0]) == 1, "all")
        .when(grouping(location_cols[1]) == 1, "department")
        .otherwise("room")
    )
    rollup_df = per_encounter.rollup(*location_cols).agg(
        level.alias("level"),
        _line_count(),
        _encounter_count(),
        *map(_sum_amount, amount_cols),
    )
    # Spark's rollup emits no grand total for empty input, so union in a placeholder row.
    with_total = rollup_df.unionByName(
        create_literal_df(spark, [("all",)], "level string"), allowMissingColumns=True
    )
    counts = (
        sum_or_zero(name, "long").alias(name)
        for name in ("line_count", "encounter_count")
    )
    return with_total.groupBy("level", *location_cols).agg(
        *counts, *map(_sum_amount, amount_cols)
    )


def doctor_revenue_ranking(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Rank doctors by monthly revenue, separately for services ordered and services performed."""
    tables = open_tables(spark, source)
    role_cols = {"ordering": "ordering_doctor_id", "performing": "performing_doctor_id"}
    role_structs = (
        struct(lit(role).alias("doctor_role"), col(id_col).alias("doctor_id"))
        for role, id_col in role_cols.items()
    )
    per_doctor = (
        revenue_for_totals(
            tables, period, ["admission_day", *role_cols.values(), "revenue"]
        )
        .select(
            "*",
            month_start("admission_day").alias("month_start"),
            inline(array(*role_structs)),
        )
        .where(col("doctor_id") != rules.NO_ID)
        .groupBy("month_start", "doctor_role", "doctor_id")
        .agg(_line_count(), _sum_amount("revenue"))
    )
    # Window partitions stay small: one row per staff member.
    rank_window = Window.partitionBy("month_start", "doctor_role").orderBy(
        F.round("revenue", 2).desc(), "doctor_id"
    )
    return join_lookup_names(
        per_doctor, tables.lookups, {"doctor": ("staff", "doctor_id")}
    ).select(
        "month_start",
        "doctor_role",
        "doctor_id",
        "doctor",
        "line_count",
        "revenue",
        row_number().over(rank_window).alias("revenue_rank"),
    )


def doctor_credit_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each doctor's gains and losses if services are attributed to the treating doctor, not the performer.

    A null `doctor_id` represents unattributed lines.
    """
    tables = open_tables(spark, source)
    first_treatments = get_first_treatments(tables.treatments)
    treating_doctors = first_treatments.select(
        "chart_id", col("performing_doctor_id").alias("treating_id")
    )
    per_doctor_pair = (
        allocate_discount(
            get_billable_lines(tables, chart_details=treating_doctors), tables
        )
        .groupBy("performer_id", "treating_id")
        .agg(
            _sum_amount("revenue"),
            count_if(~col("performer_id").eqNullSafe(col("treating_id"))).alias(
                "moved"
            ),
        )
    )
    exploded = per_doctor_pair.select(
        "*", posexplode(array("performer_id", "treating_id")).alias("end", "doctor_id")
    )
    is_performer = col("end") == 0
    return exploded.groupBy("doctor_id").agg(
        sum_or_zero(when(is_performer, col("revenue")), "double").alias("line_revenue"),
        sum_or_zero(when(~is_performer, col("revenue")), "double").alias(
            "treating_revenue"
        ),
        sum_or_zero(when(is_performer, col("moved")), "long").alias("lines_lost"),
        sum_or_zero(when(~is_performer, col("moved")), "long").alias("lines_gained"),
    )


def sales_owner_monthly_revenue(
    spark: SparkSession, source: Source, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute each sales owner's monthly revenue, paid revenue and month-over-month ratio."""
    columns = ["sales_owner", "admission_day", "encounter_id", "revenue", "paid_status"]
    paid_revenue = when(col("paid_status") == rules.PAID, col("revenue"))
    monthly = (
        revenue_for_totals(open_tables(spark, source), period, columns)
        .groupBy("sales_owner", month_start("admission_day").alias("month_start"))
        .agg(
            _encounter_count(),
            _sum_amount("revenue"),
            sum_or_zero(paid_revenue, "double").alias("paid_revenue"),
        )
    )
    owner_window = Window.partitionBy("sales_owner").orderBy("month_start")
    is_consecutive = lag("month_start").over(owner_window) == add_months(
        "month_start", -1
    )
    previous_revenue = col("previous_revenue")
    with_previous = monthly.withColumn(
        "previous_revenue", when(is_consecutive, lag("revenue").over(owner_window))
    )
    return with_previous.withColumn(
        "revenue_ratio", when(previous_revenue >= 1, col("revenue") / previous_revenue)
    )
