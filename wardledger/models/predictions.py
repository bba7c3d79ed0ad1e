"""Appointment- and encounter-level predictions. Each model trains on data before a cutoff and scores the rest."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, datediff, floor, greatest, lit, log2

from wardledger.analytics.returns import MISSED, compute_attendance
from wardledger.defaults import LAST_CLOSED_DAY, TRAINING_CUTOFF
from wardledger.functions.dates import date_literal, is_real, real_day, to_day
from wardledger.functions.money import coalesce_zero
from wardledger.models.linear import (
    categorical_features,
    predict_amount,
    predict_probability,
)
from wardledger.operators.skew import skew_aware_join
from wardledger.plans.encounters import age_band, visits
from wardledger.plans.services import sum_encounter_charges
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import materialize

_MIDDLE_AGE = 40


def _age_feature() -> Column:
    """Return the age band centred on `_MIDDLE_AGE`, in units of 20 years. Unknown ages are treated as `_MIDDLE_AGE`."""
    return (age_band() - _MIDDLE_AGE) / 20


def _log2_bucket(count: Column) -> Column:
    """Bucket counts on a log2 scale: 0, 1-2, 3-6 and 7-14 map to 0, 1, 2 and 3, and so on."""
    return floor(log2(greatest(count, lit(0)) + 1))


def _split_by_time(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = to_day(time_col) < date_literal(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def _with_earlier_visits(encounters: DataFrame) -> DataFrame:
    """Return visits with `earlier_visits`, the patient's visit count on prior days. The window runs on daily counts."""
    dated_visits = visits(encounters).withColumn("day", to_day("admitted_at"))
    prior_days_window = (
        Window.partitionBy("patient_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_counts = dated_visits.groupBy("patient_id", "day").count()
    history = daily_counts.select(
        "patient_id",
        "day",
        coalesce_zero(F.sum("count").over(prior_days_window)).alias("earlier_visits"),
    )
    return skew_aware_join(dated_visits, history, ["patient_id", "day"], "inner")


def predict_missed_appointment(
    spark: SparkSession,
    source: Source,
    cutoff: date = TRAINING_CUTOFF,
    run_day: date = LAST_CLOSED_DAY,
) -> DataFrame:
    """Predict the no-show probability of each appointment due on or after `cutoff`, to prioritize calls.

    Features use only information available at the visit when the appointment was booked.
    """
    tables = open_tables(spark, source)
    categoricals = categorical_features(
        "payer_code", "province_id", "main_icd10", "encounter_type"
    )
    booking_visits = _with_earlier_visits(tables.encounters).select(
        "encounter_id", "earlier_visits", "birth_year", *categoricals
    )
    examples = materialize(
        compute_attendance(tables, run_day).join(booking_visits, "encounter_id")
    )
    features = categoricals | {
        "age": _age_feature(),
        "history": _log2_bucket(col("earlier_visits")),
        "notice": _log2_bucket(datediff("due_day", to_day("admitted_at"))).cast(
            "string"
        ),
    }
    training_df, scoring_df = _split_by_time(examples, "due_day", cutoff)
    predictions = predict_probability(
        training_df, scoring_df, features, col("outcome") == MISSED, "miss_probability"
    )
    return predictions.select("encounter_id", "due_day", "outcome", "miss_probability")


def predict_slow_approval(
    spark: SparkSession,
    source: Source,
    cutoff: date = TRAINING_CUTOFF,
    run_day: date = LAST_CLOSED_DAY,
    days: int = 7,
) -> DataFrame:
    """For discharges on or after `cutoff`, return the probability of no approval within `days` and the actual outcome."""
    is_outcome_known = real_day("discharged_at") <= date_literal(
        run_day - timedelta(days=days)
    )
    approved_on_time = (
        datediff(real_day("approved_at"), to_day("discharged_at")) <= days
    )
    examples = (
        open_tables(spark, source)
        .encounters.where(is_outcome_known)
        .withColumn("is_slow", ~approved_on_time.eqNullSafe(True))
    )
    features = categorical_features("payer_code", "encounter_type") | {
        "payer_and_type": concat_ws("/", "payer_code", "encounter_type"),
        "age": _age_feature(),
        "stay": _log2_bucket(
            datediff(to_day("discharged_at"), real_day("admitted_at"))
        ),
    }
    training_df, scoring_df = _split_by_time(examples, "discharged_at", cutoff)
    predictions = predict_probability(
        training_df, scoring_df, features, col("is_slow"), "slow_probability"
    )
    return predictions.select("encounter_id", "is_slow", "slow_probability")


def predict_encounter_charges(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return actual and predicted net charges for each encounter admitted on or after `cutoff`."""
    tables = open_tables(spark, source)
    charges = sum_encounter_charges(tables.service_lines).where(col("net") > 0)
    categoricals = categorical_features(
        "main_icd10", "encounter_type", "payer_code", "exam_room_id"
    )
    admitted = tables.encounters.where(is_real("admitted_at")).join(
        charges, "encounter_id"
    )
    examples = materialize(
        admitted.select(
            "encounter_id", "net", "admitted_at", "birth_year", *categoricals
        )
    )
    features = categoricals | {
        "type_and_diagnosis": concat_ws("/", "encounter_type", "main_icd10"),
        "age": _age_feature(),
    }
    predictions = predict_amount(
        *_split_by_time(examples, "admitted_at", cutoff),
        features,
        "net",
        "expected_net"
    )
    return predictions.select("encounter_id", "net", "expected_net")
