"""Enrich ledger rows with check-ins, referrers and sales owners.

Two of these steps can fan out rows, and the hospital's reports keep the duplicates: a line appears
once per same-day check-in, and once per matching sales assignment.
`audits.revenue.revenue_double_count_audit` measures the effect.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from wardledger.functions.text import fill_default
from wardledger.operators.joins import (
    count_on_day,
    daily_counts,
    join_effective_dated,
    join_same_day,
)
from wardledger.operators.lookups import join_referrer
from wardledger.operators.skew import has_hot_key, skew_aware_join, repeat_rows
from wardledger.sources.tables import Tables

# Source tables shared by the revenue and payment reports.
LEDGER_TABLES = (
    "service_lines",
    "pharmacy_lines",
    "pharmacy_bills",
    "encounters",
    "charts",
    "receptions",
    "lookups",
    "sales_assignments",
)
OWNER_KEYS = ("referrer_code", "referrer_group")


def count_checkins(
    df: DataFrame, tables: Tables, time_col: str, keys_from: DataFrame
) -> DataFrame:
    """Add `checkins`: the encounter's reception count on the date of `time_col`."""
    if tables.in_buckets:
        daily_checkins = daily_counts(
            tables.receptions, "encounter_id", "received_at", "checkins"
        )
        joined_df = skew_aware_join(
            df, daily_checkins, "encounter_id", keys_from=keys_from
        )
        return joined_df.withColumn("checkins", count_on_day("checkins", time_col))
    return join_same_day(
        df,
        tables.receptions,
        "encounter_id",
        time_col,
        "received_at",
        "checkins",
        keys_from,
    )


def repeat_per_checkin(df: DataFrame, tables: Tables) -> DataFrame:
    """Repeat each row `checkins` times; a row without a check-in is kept once."""
    is_skewed = has_hot_key(tables.receptions, "encounter_id")
    return repeat_rows(df, "checkins", "_checkin", spread=is_skewed).drop("_checkin")


def weight_by_checkins(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Scale measures so their sums match the output of `repeat_per_checkin`, without duplicating rows."""
    weight = greatest("checkins", lit(1))
    return df.withColumns({name: col(name) * weight for name in measures})


def with_referrer(
    df: DataFrame, tables: Tables, walk_in_name: str, walk_in_group: str | Column
) -> DataFrame:
    """Add referrer details for `referrer_id`, defaulting to the ledger's labels for walk-in patients."""
    return join_referrer(df, tables.lookups).withColumns(
        {
            "referrer_name": fill_default("referrer_name", default=walk_in_name),
            "referrer_group": fill_default("referrer_group", default=walk_in_group),
        }
    )


def with_sales_owner(
    df: DataFrame, tables: Tables, open_end: date | None = None
) -> DataFrame:
    """Add the referrer's sales owner as of the admission date. Referrer code and group must match exactly."""
    return join_effective_dated(
        df, tables.sales_assignments, OWNER_KEYS, "admission_day", open_end
    )
