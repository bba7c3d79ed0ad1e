"""Reconcile date batches that were read from a database at different times.

A row whose timestamp is updated between two queries can be duplicated or missed. A single statement, however, sees a
consistent snapshot. So once the batches are stored, one statement computes each day's row count and id sum, and the
extract must match. Ids above the high-water mark taken before the first query are excluded, so that new admissions do
not cause a mismatch. Changes that cancel out within a day and an id are not detected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from wardledger.functions.dates import to_day
from wardledger.sources.database import Database, get_leading_id_column
from wardledger.sources.ranges import Between

CONTROL = "_control"


class ControlTotals:
    """A reconciliation check for one read of a table over `days`. Create it before the read starts."""

    def __init__(
        self, spark: SparkSession, database: Database, table: str, days: Between
    ):
        self._database = database
        self._table = table
        self._days = days
        self._mark = database.high_water_mark(spark, table)

    def column(self) -> Column:
        """Return each row's contribution to the totals, to be stored in its `CONTROL` column."""
        key = col(name) if (name := get_leading_id_column(self._table)) else lit(0)
        fields = to_day(self._days.column), lit(1), key.cast("decimal(28)")
        return when(coalesce(key <= self._mark, lit(True)), struct(*fields)).alias(
            CONTROL
        )

    def agree_with(self, extract_df: DataFrame) -> bool:
        """Return whether the database's current daily totals match those of the stored extract."""
        extract_totals_df = extract_df.where(isnotnull(CONTROL)).select(f"{CONTROL}.*")
        source_totals_df = self._database.daily_totals(
            extract_df.sparkSession, self._table, self._days, self._mark
        )
        return _collect_daily_totals(extract_totals_df) == _collect_daily_totals(
            source_totals_df
        )


def _collect_daily_totals(totals_df: DataFrame) -> set:
    by_day = totals_df.toDF("day", "rows", "ids").groupBy(to_day("day"))
    return set(by_day.agg(F.sum("rows"), F.sum("ids")).collect())
