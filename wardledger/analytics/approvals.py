"""Accounting approval reports: aging, backlog, lag and audit sampling."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    datediff,
    least,
    lit,
    sha2,
)

from wardledger.defaults import LAST_CLOSED_DAY, RECORDED_HISTORY, REPORTING_YEAR
from wardledger.functions import labels
from wardledger.functions.dates import (
    date_literal,
    is_real,
    month_start,
    real_day,
    seconds_between,
)
from wardledger.functions.money import HIGH_PRECISION_MONEY, MONEY, sum_or_zero
from wardledger.operators.calendar import Span, sum_open_spans_by_day
from wardledger.operators.groups import top_per_group
from wardledger.operators.quantiles import MEDIAN, exact_quantiles
from wardledger.periods import Period
from wardledger.plans.payment import payment_report
from wardledger.plans.services import sum_encounter_charges
from wardledger.sources.tables import Source, open_tables

_EMPTY_PERIOD = Period(date.max, date.min)
_STRATUM_COLUMNS = ("month_start", "patient_payer")

# Inclusive upper bound of each aging band, in days.
_AGE_BANDS = {"0-30": 30, "31-90": 90, "91-180": 180}
_OLDEST_BAND = "181+"


def _build_stratum_columns(timestamp_column: str) -> list[Column]:
    return [
        month_start(timestamp_column).alias("month_start"),
        labels.patient_payer().alias("patient_payer"),
    ]


def pending_approval_aging(
    spark: SparkSession,
    source: Source,
    run_day: date = LAST_CLOSED_DAY,
    open_end: date | None = REPORTING_YEAR.end,
) -> DataFrame:
    """Bucket the payment report's pending revenue by days since discharge, falling back to admission."""
    pending_df = payment_report(open_tables(spark, source), _EMPTY_PERIOD, open_end)
    age_days = datediff(
        date_literal(run_day), real_day(coalesce("discharge_day", "admission_day"))
    )
    bands = {"undated": age_days.isNull()} | {
        band: age_days <= max_days for band, max_days in _AGE_BANDS.items()
    }
    return pending_df.groupBy(
        labels.first_matching_label(bands, _OLDEST_BAND).alias("age_band"), "care_type"
    ).agg(
        count_distinct("encounter_id").alias("encounter_count"),
        *(
            sum_or_zero(name, HIGH_PRECISION_MONEY).alias(name)
            for name in ("revenue", "insurer_pay")
        ),
    )


def daily_approval_backlog(
    spark: SparkSession,
    source: Source,
    period: Period = RECORDED_HISTORY,
    overdue_days: int = 30,
) -> DataFrame:
    """Return the end-of-day backlog of discharged encounters and insurer claims awaiting approval."""
    tables = open_tables(spark, source)
    claims_df = tables.encounters.join(
        sum_encounter_charges(tables.service_lines), "encounter_id", "left"
    )
    intervals_df = claims_df.withColumns(
        {"opens": real_day("discharged_at"), "closes": real_day("approved_at")}
    )
    discharge_day = col("opens")
    approval_day = col("closes")
    one = lit(1)
    spans = {
        "waiting_count": Span(discharge_day, approval_day, one),
        "waiting_claims": Span(discharge_day, approval_day, col("insurer_pay")),
        "overdue_count": Span(
            date_add(discharge_day, overdue_days + 1), approval_day, one
        ),
    }
    backlog_df = sum_open_spans_by_day(intervals_df, period, "backlog_day", spans)
    return backlog_df.withColumn("waiting_claims", col("waiting_claims").cast(MONEY))


def approval_lag_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize seconds from discharge to approval per discharge month and payer, with exact percentiles."""
    has_valid_lag = (
        is_real("discharged_at")
        & is_real("approved_at")
        & (col("approved_at") >= col("discharged_at"))
    )
    approved_df = open_tables(spark, source).encounters.where(has_valid_lag)
    lags_df = approved_df.select(
        *_build_stratum_columns("discharged_at"),
        seconds_between("discharged_at", "approved_at").alias("lag"),
    )
    summary_df = lags_df.groupBy(*_STRATUM_COLUMNS).agg(
        count("*").alias("encounter_count"),
        avg("lag").alias("mean_seconds"),
        F.max("lag").alias("max_seconds"),
    )
    quantiles = {"p50_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)}
    joined_df = summary_df.join(
        exact_quantiles(lags_df, _STRATUM_COLUMNS, "lag", quantiles),
        list(_STRATUM_COLUMNS),
    )
    return joined_df.select(
        *_STRATUM_COLUMNS, "encounter_count", "mean_seconds", *quantiles, "max_seconds"
    )


def approval_audit_sample(
    spark: SparkSession, source: Source, size: int = 25, salt: str = "audit:"
) -> DataFrame:
    """Return a stratified sample of up to `size` approved encounters per approval month and payer.

    Rows include sampling weights for extrapolating audit findings. The encounters with the smallest
    salted ID hashes are selected, so the sample is reproducible for a given salt.
    """
    sample_hash = sha2(concat(lit(salt), col("encounter_id").cast("string")), 256)
    approved_df = open_tables(spark, source).encounters.where(is_real("approved_at"))
    population_df = approved_df.select(
        "encounter_id",
        *_build_stratum_columns("approved_at"),
        sample_hash.alias("ticket"),
    )
    stratum_sizes_df = population_df.groupBy(*_STRATUM_COLUMNS).agg(
        count("*").alias("stratum_size")
    )
    sample_df = top_per_group(
        population_df, _STRATUM_COLUMNS, ["ticket"], size, "draw_no"
    ).join(stratum_sizes_df, list(_STRATUM_COLUMNS))
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return sample_df.select(
        "encounter_id",
        *_STRATUM_COLUMNS,
        "draw_no",
        "stratum_size",
        weight.alias("weight"),
    )
