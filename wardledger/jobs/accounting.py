"""Accounting tables maintained through incremental merges instead of full reloads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit

from wardledger.defaults import WORKLIST_DAYS
from wardledger.functions.dates import date_literal, real_day
from wardledger.functions.labels import first_matching_label
from wardledger.functions.money import (
    MONEY,
    is_charged,
    line_net,
    coalesce_zero,
    sum_or_zero,
)
from wardledger.plans.services import sum_encounter_charges
from wardledger.sinks.keyed import DELETED_COLUMN, KeyedTable
from wardledger.sinks.target import LoadId, TargetTable
from wardledger.sources.tables import Source, Tables, open_tables
from wardledger.storage import resolve_output_path


class AdmissionTotals:
    """Charges aggregated by admission day and service group, stored at `path`."""

    _KEYS = ("admission_day", "group_id")

    def __init__(self, spark: SparkSession, path: str):
        self._table = TargetTable(spark, path)

    def build(self, service_lines: DataFrame, encounters: DataFrame) -> None:
        """Overwrite the table with totals computed from the given service lines."""
        self._table.replace(
            self._totals(service_lines, encounters).withColumn(
                "merge_action", lit("unchanged")
            )
        )

    def merge(
        self, late_lines: DataFrame, encounters: DataFrame, increment_id: str
    ) -> None:
        """Merge late-arriving lines without rescanning earlier ones. Skip increments that were already applied."""
        load_id = LoadId(increment_id)
        if self._table.has(load_id):
            return
        late_totals = self._totals(late_lines, encounters).withColumn("late", lit(True))
        combined = (
            self.read()
            .drop("merge_action")
            .withColumn("late", lit(False))
            .unionByName(late_totals)
        )
        action = first_matching_label(
            {"inserted": bool_and("late"), "updated": bool_or("late")}, "unchanged"
        )
        merged = combined.groupBy(*self._KEYS).agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("net").alias("net"),
            action.alias("merge_action"),
        )
        self._table.replace(merged, load_id)

    def read(self) -> DataFrame:
        """Return the totals, with each row's `merge_action` from the latest merge."""
        return self._table.read()

    def _totals(self, service_lines: DataFrame, encounters: DataFrame) -> DataFrame:
        charges = service_lines.where(is_charged()).groupBy("encounter_id", "group_id")
        charges = charges.agg(
            count("*").alias("line_count"), F.sum(line_net()).alias("net")
        )
        admission_days = encounters.select(
            "encounter_id", real_day("admitted_at").alias("admission_day")
        ).dropna()
        grouped_charges = charges.join(admission_days, "encounter_id").groupBy(
            *self._KEYS
        )
        return grouped_charges.agg(
            F.sum("line_count").alias("line_count"), sum_or_zero("net").alias("net")
        )


def get_pending_encounters(tables: Tables, day: date) -> DataFrame:
    """Return admitted but unapproved encounters and their `net` charges as of the end of `day`."""
    cutoff = date_literal(day)
    is_approved = (real_day("approved_at") <= cutoff).eqNullSafe(True)
    pending = tables.encounters.where(
        (real_day("admitted_at") <= cutoff) & ~is_approved
    )
    charges = sum_encounter_charges(
        tables.service_lines.where(real_day("performed_at") <= cutoff)
    )
    return pending.join(charges, "encounter_id", "left").select(
        "encounter_id", coalesce_zero("net", MONEY).alias("net")
    )


class PendingWorklist:
    """Accounting worklist of unapproved encounters and its change log, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._list = KeyedTable(spark, f"{path}/worklist", ["encounter_id"])
        self._log = TargetTable(spark, f"{path}/changes")

    def advance(self, tables: Tables, day: date) -> None:
        """Update the worklist through the end of `day`. This is a no-op if it is already current through that day.

        Changes are written to the log first and then applied from it, so a run interrupted between
        the two steps is safe to retry.
        """
        load_id = LoadId("day", day.toordinal())
        if self._list.has(load_id):
            return
        new_df = get_pending_encounters(tables, day)
        old_df = self.read() if self._list.exists() else new_df.limit(0)
        self._log.append(
            _diff_worklists(old_df, new_df).withColumn(
                "worklist_day", date_literal(day)
            ),
            load_id,
        )
        action = col("merge_action")
        changes = self.changes(day).where(action != "keep")
        self._list.merge(
            changes.select(
                "encounter_id",
                col("new_net").alias("net"),
                (action == "delete").alias(DELETED_COLUMN),
            ),
            load_id,
        )

    def read(self) -> DataFrame:
        return self._list.read()

    def changes(self, day: date) -> DataFrame:
        """Return the change log for `day`, with one row per encounter in the previous or updated worklist."""
        return (
            self._log.read()
            .where(col("worklist_day") == date_literal(day))
            .drop("worklist_day")
        )


def _diff_worklists(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    joined = old_df.toDF("encounter_id", "old_net").join(
        new_df.toDF("encounter_id", "new_net"), "encounter_id", "full"
    )
    old_net = col("old_net")
    new_net = col("new_net")
    conditions = {
        "insert": old_net.isNull(),
        "delete": new_net.isNull(),
        "update": old_net != new_net,
    }
    return joined.select(
        "encounter_id",
        first_matching_label(conditions, "keep").alias("merge_action"),
        "old_net",
        "new_net",
    )


def pending_worklist_merge(
    spark: SparkSession,
    source: Source,
    days: Sequence[date] = WORKLIST_DAYS,
    path: str | None = None,
) -> DataFrame:
    """Update the worklist under `path` for each of `days` and return the last day's change log."""
    tables = open_tables(spark, source)
    worklist = PendingWorklist(
        spark, resolve_output_path(spark, "pending_worklist", path)
    )
    for day in days:
        worklist.advance(tables, day)
    return worklist.changes(days[-1])
