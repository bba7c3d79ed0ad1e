"""Hospital operations reports: bed occupancy, wait times and staff handovers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, hour, lit

from wardledger import rules
from wardledger.defaults import RECORDED_HISTORY
from wardledger.functions.dates import is_real, real_day, seconds_between, to_day
from wardledger.functions.money import safe_divide
from wardledger.operators.calendar import Span, sum_open_spans_by_day
from wardledger.operators.graphs import page_rank
from wardledger.operators.ordered import latest_at_or_before
from wardledger.periods import Period
from wardledger.plans.services import delivered_lines
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import materialize


def inpatient_daily_census(
    spark: SparkSession, source: Source, period: Period = RECORDED_HISTORY
) -> DataFrame:
    """Count daily admissions, discharges and end-of-day occupied beds, with a subtotal for stays never discharged.

    Stays with a discharge time before the admission time are excluded as invalid.
    """
    has_negative_duration = is_real("discharged_at") & (
        col("discharged_at") < col("admitted_at")
    )
    is_valid_stay = (
        (col("encounter_type") == rules.INPATIENT_TYPE)
        & is_real("admitted_at")
        & ~has_negative_duration
    )
    stays_df = open_tables(spark, source).encounters.where(is_valid_stay)
    intervals_df = stays_df.select(
        to_day("admitted_at").alias("came"), real_day("discharged_at").alias("left")
    )
    admission_day = col("came")
    discharge_day = col("left")
    one = lit(1)
    spans = {
        "admitted_count": Span(admission_day, date_add(admission_day, 1), one),
        "discharged_count": Span(discharge_day, date_add(discharge_day, 1), one),
        "occupied_count": Span(admission_day, discharge_day, one),
        "unclosed_count": Span(
            admission_day, discharge_day, discharge_day.isNull().cast("int")
        ),
    }
    return sum_open_spans_by_day(intervals_df, period, "census_day", spans)


def reception_to_service_wait(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize service wait times in seconds since the latest same-day check-in, by department and check-in hour."""
    tables = open_tables(spark, source)
    services_df = (
        delivered_lines(tables.service_lines)
        .dropna(subset="encounter_id")
        .groupBy(
            "encounter_id",
            col("performed_at").alias("time"),
            "performing_department_id",
        )
        .agg(count("*").alias("lines"))
    )
    checkins_df = tables.receptions.dropna().withColumnRenamed("received_at", "time")
    dated_dfs = (
        df.withColumn("day", to_day("time")) for df in (services_df, checkins_df)
    )
    matched_df = latest_at_or_before(
        *dated_dfs, ["encounter_id", "day"], "time", "checkin"
    ).dropna(subset="checkin")
    wait_seconds = seconds_between("checkin.time", "time")
    return matched_df.groupBy(
        "performing_department_id", hour("checkin.time").alias("checkin_hour")
    ).agg(
        F.sum("lines").alias("line_count"),
        safe_divide(F.sum(wait_seconds * col("lines")), F.sum("lines")).alias(
            "mean_wait_seconds"
        ),
        F.max(wait_seconds).alias("max_wait_seconds"),
    )


def doctor_handover_rank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Score staff by PageRank over handovers: services performed by someone other than the chart's doctor."""
    tables = open_tables(spark, source)
    performed_df = tables.service_lines.where(
        (col("quantity") > 0) & (col("performer_id") != rules.NO_ID)
    )
    handovers_df = (
        performed_df.groupBy("chart_id", "performer_id")
        .count()
        .join(tables.charts.where(col("doctor_id") != rules.NO_ID), "chart_id")
        .where(col("doctor_id") != col("performer_id"))
        .groupBy("doctor_id", "performer_id")
        .agg(F.sum("count"))
    )
    scores_df = page_rank(
        materialize(handovers_df.toDF("sender", "receiver", "weight")), iterations
    )
    return scores_df.toDF("staff_id", "sent_count", "received_count", "score")
