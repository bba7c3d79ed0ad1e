"""Source extraction jobs: snapshots, date-batched extracts and reporting period previews."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when
from pyspark.sql.types import StructField

from wardledger import rules
from wardledger.defaults import LOAD_LOG_PERIOD, PREVIEW_RUN_DAY, RECORDED_HISTORY
from wardledger.functions.dates import date_literal, in_period, is_placeholder
from wardledger.functions.money import sum_or_zero
from wardledger.functions.text import is_non_blank
from wardledger.operators.calendar import batch_row_counts, filter_date_window
from wardledger.periods import (
    BATCH_DAYS,
    MONTH_TO_DATE,
    PREVIOUS_MONTH,
    TODAY_ONLY,
    Period,
    resolve_period,
)
from wardledger.plans.narrowing import narrow_to_admissions
from wardledger.plans.services import sum_encounter_charges
from wardledger.sinks.editions import new_edition
from wardledger.sinks.loads import publish
from wardledger.sources.buckets import BUCKETED_TABLES, write_buckets
from wardledger.sources.schemas import DAY, SCHEMAS, TEXT, TIME
from wardledger.sources.tables import Source, open_tables, scan_date_batched
from wardledger.storage import Folder, intermediate_scope, resolve_output_path

_PREVIEWED_STRATEGIES = (TODAY_ONLY, MONTH_TO_DATE, PREVIOUS_MONTH, None, "weekly")


def take_snapshot(
    spark: SparkSession, source: Source, root: str, num_buckets: int | None = None
) -> str:
    """Write a point-in-time snapshot of all source tables to a new edition under `root` and return its path.

    The snapshot can be used as a source. If `num_buckets` is set, it is bucketed for `Tables.by_encounter`, so service
    lines are shuffled once at write time instead of in every query that joins them to encounters.
    """
    with new_edition(spark, root) as edition, intermediate_scope(), open_tables(
        spark, source
    ).frozen() as snapshot:
        tables = snapshot.up_to_now(SCHEMAS)
        for name in SCHEMAS:
            if not num_buckets or name not in BUCKETED_TABLES:
                tables.read(name).write.parquet(f"{edition.draft}/{name}.parquet")
        if num_buckets:
            write_buckets(
                {name: tables[name] for name in BUCKETED_TABLES},
                Folder(spark, edition.draft),
                num_buckets,
            )
    return edition.path


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its row, null and sentinel value counts, computed in a single scan."""
    profiles = (
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            count_if(_is_sentinel_value(field)).alias("placeholder_count"),
        )
        for field in df.schema
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _is_sentinel_value(field: StructField) -> Column:
    if field.dataType in (TIME, DAY):
        return is_placeholder(field.name)
    if field.dataType == TEXT:
        return ~is_non_blank(field.name)
    return col(field.name) == rules.NO_ID if field.name.endswith("_id") else lit(False)


def source_snapshot(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Snapshot the source tables and profile every column in the snapshot."""
    snapshot_path = take_snapshot(
        spark, source, resolve_output_path(spark, "snapshot", root)
    )
    tables = {
        name: spark.read.schema(schema).parquet(f"{snapshot_path}/{name}.parquet")
        for name, schema in SCHEMAS.items()
    }
    return reduce(
        DataFrame.unionByName,
        (profile_columns(df, name) for name, df in tables.items()),
    )


def extract_by_date_batch(
    spark: SparkSession,
    source: Source,
    table: str = "service_lines",
    date_column: str = "performed_at",
    period: Period = RECORDED_HISTORY,
    batch_days: int = BATCH_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Extract a table's rows for `period` in date batches, stage them in `target` and return the staged data."""
    return publish(
        scan_date_batched(spark, source, table, date_column, period, batch_days),
        f"{table}_extract",
        target,
    )


def date_batch_row_counts(
    spark: SparkSession,
    source: Source,
    period: Period = LOAD_LOG_PERIOD,
    batch_days: int = BATCH_DAYS,
) -> DataFrame:
    """Count admissions, service lines and pharmacy bills per date batch to detect gaps in a load."""
    tables = open_tables(spark, source)
    count_specs = {
        "encounter_count": (tables.encounters, "admitted_at"),
        "line_count": (tables.service_lines, "performed_at"),
        "bill_count": (tables.pharmacy_bills, "billed_at"),
    }
    return batch_row_counts(count_specs, period, batch_days)


def report_period_totals(
    spark: SparkSession,
    source: Source,
    run_day: date = PREVIEW_RUN_DAY,
    strategies: Sequence[str | None] = _PREVIEWED_STRATEGIES,
) -> DataFrame:
    """Preview the date range, admission count and charges that each period strategy would cover on `run_day`.

    The defaults also show the fallback for a missing (`unset`) or unknown strategy.
    """
    periods = {
        strategy or "unset": resolve_period(strategy, run_day)
        for strategy in strategies
    }
    overall_period = Period(
        min(period.start for period in periods.values()),
        max(period.end for period in periods.values()),
    )
    tables = narrow_to_admissions(
        open_tables(spark, source), overall_period, "service_lines"
    )
    admissions = filter_date_window(tables.encounters, "admitted_at", overall_period)
    admission_charges = admissions.join(
        sum_encounter_charges(tables.service_lines), "encounter_id", "left"
    )

    def build_period_totals(strategy: str, period: Period) -> Column:
        is_in_period = in_period("admitted_at", period)
        return struct(
            lit(strategy).alias("strategy"),
            date_literal(period.start).alias("period_start"),
            date_literal(period.end).alias("period_end"),
            count_if(is_in_period).alias("encounter_count"),
            sum_or_zero(when(is_in_period, col("line_count")), "long").alias(
                "line_count"
            ),
            sum_or_zero(when(is_in_period, col("net"))).alias("net"),
        )

    all_totals = array(
        *(build_period_totals(strategy, period) for strategy, period in periods.items())
    )
    return admission_charges.agg(all_totals.alias("totals")).select(inline("totals"))
