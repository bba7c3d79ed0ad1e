"""Patient return analytics: appointment attendance, readmissions, follow-up chains and episodes of care.

These queries avoid pairwise self-joins of a patient's visits, so a shared patient id with millions
of visits costs no more than the same number of visits spread across ordinary patients.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    inline,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from wardledger import rules
from wardledger.defaults import LAST_CLOSED_DAY
from wardledger.functions.dates import date_literal, is_real, real_day, to_day
from wardledger.functions.labels import first_matching_label
from wardledger.functions.money import coalesce_zero, sum_or_zero
from wardledger.operators.graphs import find_roots
from wardledger.operators.groups import first_per_group
from wardledger.operators.joins import semi_join
from wardledger.operators.ordered import earliest_after
from wardledger.operators.skew import skew_aware_join
from wardledger.plans.encounters import visit_sort_struct, visits
from wardledger.plans.services import sum_encounter_charges
from wardledger.sources.tables import Source, Tables, open_tables
from wardledger.storage import materialize

KEPT, OPEN, MISSED = "kept", "open", "missed"
TOLERANCE_DAYS = 7


def _with_next_visit(df: DataFrame, time_col: str, candidates: DataFrame) -> DataFrame:
    """Add `next_visit`: the patient's first candidate admitted strictly after `time_col`. The lowest id breaks ties."""
    patient_times = df.select(
        "patient_id", col(time_col).alias("admitted_at")
    ).distinct()
    next_visits = earliest_after(
        patient_times, candidates, ["patient_id"], "admitted_at", "next_visit"
    )
    next_visits = next_visits.withColumnRenamed("admitted_at", time_col)
    return skew_aware_join(df, next_visits, ["patient_id", time_col])


def _day_block(day: Column | str, tolerance_days: int) -> Column:
    return floor(unix_date(day) / (2 * tolerance_days + 1))


def _first_visits_by_block(history: DataFrame, tolerance_days: int) -> DataFrame:
    """Collect each day's first visit into a small `nearby` array per patient and `block` of due days."""
    block_bounds = (
        _day_block(date_add("day", offset), tolerance_days)
        for offset in (-tolerance_days, tolerance_days)
    )
    return (
        history.groupBy("patient_id", "day")
        .agg(F.min(visit_sort_struct()).alias("visit"))
        .withColumn("block", explode(sequence(*block_bounds)))
        .groupBy("patient_id", "block")
        .agg(collect_list("visit").alias("nearby"))
    )


def _find_same_day_next_visits(history: DataFrame) -> DataFrame:
    """Find `next_visit` for the few visits on days when the patient had more than one."""
    multi_visit_days = (
        history.groupBy("patient_id", "day").count().where(col("count") > 1)
    )
    same_day_visits = materialize(
        semi_join(history, multi_visit_days, ["patient_id", "day"]).drop("day")
    )
    return _with_next_visit(same_day_visits, "admitted_at", same_day_visits).select(
        "encounter_id", "next_visit"
    )


def _days_late(visit: Column) -> Column:
    return datediff(to_day(visit["admitted_at"]), "due_day")


def _nearest_return(candidates: Column, tolerance_days: int) -> Column:
    later_visits = F.filter(
        candidates, lambda visit: visit["admitted_at"] > col("admitted_at")
    )
    ranked = transform(
        later_visits,
        lambda visit: struct(
            F.abs(_days_late(visit)).alias("days"), visit.alias("visit")
        ),
    )
    return array_min(F.filter(ranked, lambda entry: entry["days"] <= tolerance_days))[
        "visit"
    ]


def compute_attendance(
    tables: Tables,
    run_day: date = LAST_CLOSED_DAY,
    tolerance_days: int = TOLERANCE_DAYS,
) -> DataFrame:
    """Return one row per visit and due day, with its `admitted_at`, nearest return visit and outcome.

    Only each day's first visit is a candidate return, except on the day of the booking visit, where
    the next visit is used. This bounds the candidates per appointment regardless of the patient's visit count.
    """
    history = visits(tables.encounters).select(
        "patient_id", "admitted_at", "encounter_id"
    )
    history = history.withColumn("day", to_day("admitted_at"))
    due_days = (
        tables.appointments.select("encounter_id", real_day("due_at").alias("due_day"))
        .dropna()
        .distinct()
    )
    appointments = (
        due_days.join(history, "encounter_id")
        .join(_find_same_day_next_visits(history), "encounter_id", "left")
        .withColumn("block", _day_block("due_day", tolerance_days))
    )
    nearby_visits = _first_visits_by_block(history, tolerance_days)
    appointments = skew_aware_join(
        appointments, nearby_visits, ["patient_id", "block"], keys_from=history
    )

    return_visit = col("came")
    outcomes = {
        KEPT: return_visit.isNotNull(),
        OPEN: date_add("due_day", tolerance_days) > date_literal(run_day),
    }
    candidates = array_append("nearby", col("next_visit"))
    return appointments.withColumn(
        "came", _nearest_return(candidates, tolerance_days)
    ).select(
        "encounter_id",
        "due_day",
        "patient_id",
        "admitted_at",
        return_visit["encounter_id"].alias("return_encounter_id"),
        _days_late(return_visit).alias("days_late"),
        first_matching_label(outcomes, MISSED).alias("outcome"),
    )


def appointment_attendance(
    spark: SparkSession,
    source: Source,
    run_day: date = LAST_CLOSED_DAY,
    tolerance_days: int = TOLERANCE_DAYS,
) -> DataFrame:
    """Classify each return appointment as kept within `tolerance_days`, missed or still open."""
    return compute_attendance(open_tables(spark, source), run_day, tolerance_days).drop(
        "admitted_at"
    )


def followup_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each visit back through kept appointments to the root visit of its follow-up chain.

    If a visit fulfills several appointments, its parent is the latest visit that booked one of them.
    """
    tables = open_tables(spark, source)
    kept_appointments = compute_attendance(tables).where(col("outcome") == KEPT)
    edges = first_per_group(
        kept_appointments,
        ["return_encounter_id"],
        [desc("admitted_at"), desc("encounter_id")],
    )
    parents = materialize(
        edges.select("return_encounter_id", "encounter_id").toDF("node", "parent")
    )
    nodes = visits(tables.encounters).select(col("encounter_id").alias("node"))
    return nodes.join(parents.join(find_roots(parents), "node"), "node", "left").select(
        col("node").alias("encounter_id"),
        col("parent").alias("parent_encounter_id"),
        coalesce("root", "node").alias("root_encounter_id"),
        coalesce_zero("depth", "int").alias("depth"),
    )


def readmissions_30_days(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Match each completed inpatient stay to the patient's next one, if admitted within `within_days` of discharge."""
    stays = visits(open_tables(spark, source).encounters).where(
        col("encounter_type") == rules.INPATIENT_TYPE
    )
    completed_stays = stays.where(
        is_real("discharged_at") & (col("discharged_at") >= col("admitted_at"))
    )
    candidates = stays.select("patient_id", "admitted_at", "encounter_id", "main_icd10")

    gap_days = datediff(to_day("next_visit.admitted_at"), to_day("discharged_at"))
    same_diagnosis = (col("main_icd10") != "") & (
        col("main_icd10") == col("next_visit.main_icd10")
    )
    readmission_cols = {
        "readmission_id": col("next_visit.encounter_id"),
        "days_between": gap_days,
        "same_diagnosis": same_diagnosis.eqNullSafe(True),
    }
    return _with_next_visit(completed_stays, "discharged_at", candidates).select(
        "encounter_id",
        "patient_id",
        to_day("discharged_at").alias("discharge_day"),
        *(
            when(gap_days <= within_days, value).alias(name)
            for name, value in readmission_cols.items()
        ),
    )


def care_episodes(
    spark: SparkSession, source: Source, episode_days: int = 30
) -> DataFrame:
    """Group each patient's visits into episodes spanning `episode_days` from the first visit, and sum their charges.

    Each episode's start depends on the previous one's, so a patient's days are processed
    sequentially. Pre-aggregating visits per day bounds that scan by the number of calendar days.
    """
    tables = open_tables(spark, source)
    daily_totals = (
        visits(tables.encounters)
        .join(sum_encounter_charges(tables.service_lines), "encounter_id", "left")
        .groupBy("patient_id", to_day("admitted_at").alias("day"))
        .agg(count("*").alias("visit_count"), F.sum("net").alias("net"))
    )
    histories = daily_totals.groupBy("patient_id").agg(
        collect_list(struct("day", "visit_count", "net")).alias("diary")
    )

    def accumulate_episode_starts(starts: Column, day: Column) -> Column:
        in_current_episode = datediff(day, array_max(starts)) <= episode_days
        return when(in_current_episode, starts).otherwise(array_append(starts, day))

    episode_starts = aggregate(
        sort_array("diary.day"), array().cast("array<date>"), accumulate_episode_starts
    )
    patient_days = histories.withColumn("starts", episode_starts).select(
        "patient_id", "starts", inline("diary")
    )
    episode_no = size(F.filter("starts", lambda start: start <= col("day")))
    return patient_days.groupBy("patient_id", episode_no.alias("episode_no")).agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("last_day"),
        F.sum("visit_count").alias("visit_count"),
        sum_or_zero("net").alias("net"),
    )
