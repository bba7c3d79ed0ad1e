"""Detect changes between a published revenue report and a recomputed version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, xxhash64

from wardledger.functions.money import sum_or_zero
from wardledger.operators.prefilter import build_prefilter
from wardledger.periods import Period
from wardledger.plans.revenue import REVENUE_COLUMNS, revenue_rows
from wardledger.sinks.loads import publish
from wardledger.sources.tables import Tables
from wardledger.storage import intermediate_scope, materialize

ADDED = "added"
REMOVED = "removed"


def restate_revenue(
    tables: Tables,
    published_df: DataFrame,
    period: Period,
    change_log: str | None = None,
) -> DataFrame:
    """Diff a published report against current source data and aggregate the changes by encounter and specialty.

    The output of `diff_rows` overwrites the `change_log` target. The published report is not modified, and extra
    columns holding staff notes are ignored.
    """
    old_df = published_df.select(*REVENUE_COLUMNS).dropna(how="all")
    with intermediate_scope():
        changes = diff_rows(
            old_df,
            materialize(revenue_rows(tables, period)),
            ["encounter_id", "service_day"],
        )
        logged_changes = publish(changes, "revenue_changes", change_log)

    def sum_by_change_type(prefix: str, value: Column, data_type: str) -> list[Column]:
        return [
            sum_or_zero(when(col("change") == change_type, value), data_type).alias(
                f"{prefix}_{change_type}"
            )
            for change_type in (ADDED, REMOVED)
        ]

    return logged_changes.groupBy("encounter_id", "specialty").agg(
        *sum_by_change_type("rows", col("copies"), "long"),
        *sum_by_change_type("revenue", col("copies") * col("revenue"), "double"),
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose counts differ between the inputs, with the `change` type and the count difference as `copies`.

    Comparison is exact and null-safe. A single shuffle finds both additions and removals. It is keyed on all columns
    to avoid skew from large accounts, and duplicates are pre-aggregated before the shuffle.

    For materialized inputs, pass `group_columns`. An initial pass then computes a 128-bit checksum per group, and
    groups with matching checksums in both inputs are excluded from the shuffle.
    """
    signed_df = old_df.withColumn("_gain", lit(-1)).unionByName(
        new_df.withColumn("_gain", lit(1))
    )
    if group_columns:
        group_key = xxhash64(*group_columns)
        signed_df = build_prefilter(
            _find_changed_groups(signed_df, group_key, new_df.columns)
        )(signed_df, group_key)
    count_delta = col("_gain")
    changed_df = (
        signed_df.groupBy(*new_df.columns)
        .agg(F.sum(count_delta).alias("_gain"))
        .where(count_delta != 0)
    )
    change_type = when(count_delta > 0, ADDED).otherwise(REMOVED)
    return changed_df.select(
        change_type.alias("change"), F.abs(count_delta).alias("copies"), *new_df.columns
    )


def _find_changed_groups(
    signed_df: DataFrame, group_key: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the groups whose row hashes, weighted by `_gain`, have a nonzero sum."""
    # xxhash64 ignores nulls, so include null indicators to distinguish which columns are null.
    hash_inputs = [*columns, *map(isnull, columns)]
    hashes = {
        name: xxhash64(lit(name), *hash_inputs).cast("decimal(20, 0)")
        for name in ("_first", "_second")
    }
    weighted_sums = (F.sum(col(name) * col("_gain")).alias(name) for name in hashes)
    checksum_deltas = (
        signed_df.withColumns(hashes)
        .groupBy(group_key.alias("_group"))
        .agg(*weighted_sums)
    )
    return materialize(
        checksum_deltas.where((col("_first") != 0) | (col("_second") != 0)).select(
            "_group"
        )
    )
