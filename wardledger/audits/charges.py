"""Billing audits: unreconciled invoices, unmatched reversals, price outliers and duplicate charges."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from wardledger import rules
from wardledger.functions.dates import is_real, time_bucket, to_day
from wardledger.functions.labels import first_matching_label
from wardledger.functions.money import MONEY, coalesce_zero, safe_divide, sum_or_zero
from wardledger.operators.joins import semi_join
from wardledger.operators.ordered import SLICE, aggregate_preceding, sum_aggregator
from wardledger.operators.quantiles import MEDIAN, exact_quantiles
from wardledger.operators.sessions import merge_spans, aggregate_time_spans
from wardledger.operators.skew import (
    has_hot_key,
    skew_aware_join,
    repeat_rows,
    materialize_for_join,
)
from wardledger.plans.services import delivered_lines, is_valid_invoice
from wardledger.sources.tables import Source, open_tables

_CHARGE_MATCH_KEYS = ("encounter_id", "service_id", "quantity", "total")


def invoice_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoices that do not reconcile with their lines. Allocating their discounts misstates revenue."""
    tables = open_tables(spark, source)
    line_totals = (
        tables.service_lines.where(col("invoice_id") != rules.NO_ID)
        .groupBy("invoice_id")
        .agg(
            sum_or_zero("patient_amount").alias("line_amount"),
            count("*").alias("line_count"),
        )
    )
    invoices = tables.invoices.withColumn("valid", is_valid_invoice().eqNullSafe(True))
    finding_conditions = {
        "missing_invoice": isnull("valid"),
        "invalid_invoice": ~col("valid"),
        "no_lines": isnull("line_count"),
        "total_differs": ~col("invoice_total").eqNullSafe(col("line_amount")),
    }
    candidates = invoices.join(line_totals, "invoice_id", "full").where(
        col("valid") | isnotnull("line_count")
    )
    classified = candidates.select(
        "invoice_id",
        first_matching_label(finding_conditions).alias("finding"),
        "invoice_total",
        coalesce_zero("line_amount", MONEY).alias("line_amount"),
        coalesce_zero("line_count").alias("line_count"),
    )
    return classified.dropna(subset="finding")


def reversal_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each reversal to its original charge; `charged_at` is null if no unmatched charge remains.

    Among lines that differ only in sign and time, the n-th reversal matches the n-th charge. Lines with
    the same timestamp are numbered as a group, so duplicates are matched without a many-to-many join.
    """
    service_lines = open_tables(spark, source).service_lines
    lines = (
        service_lines.select(*_CHARGE_MATCH_KEYS, "performed_at")
        .dropna()
        .where(is_real("performed_at"))
    )
    reversals = lines.where(col("quantity") < 0).withColumn("reverses", lit(True))
    negated_cols = {
        "quantity": -col("quantity"),
        "total": -col("total"),
        "reverses": lit(False),
    }
    charges = semi_join(
        lines.where(col("quantity") > 0).withColumns(negated_cols),
        reversals,
        _CHARGE_MATCH_KEYS,
    )

    group_keys = [*_CHARGE_MATCH_KEYS, "reverses"]
    timestamp_counts = (
        reversals.unionByName(charges).groupBy(*group_keys, "performed_at").count()
    )
    timestamp_counts = timestamp_counts.withColumn(
        SLICE, time_bucket("performed_at", timedelta(hours=1))
    )
    with_offsets = aggregate_preceding(
        timestamp_counts,
        group_keys,
        ["performed_at"],
        {"earlier": sum_aggregator("count")},
    )
    exploded = repeat_rows(
        with_offsets, "count", "copy", spread=has_hot_key(service_lines, "encounter_id")
    )

    performed_at = col("performed_at")
    reversal_no = (col("earlier") + col("copy")).alias("reversal_no")
    paired = exploded.groupBy(*_CHARGE_MATCH_KEYS, reversal_no).agg(
        F.max(when(col("reverses"), performed_at)).alias("reversed_at"),
        F.max(when(~col("reverses"), performed_at)).alias("charged_at"),
    )
    return paired.dropna(subset="reversed_at").withColumn(
        "reversal_no", col("reversal_no").cast("int")
    )


def unit_price_outliers(
    spark: SparkSession, source: Source, factor: int = 3
) -> DataFrame:
    """Find lines with a unit price above `median * factor` or below `median / factor`, using exact service medians."""
    service_lines = open_tables(spark, source).service_lines
    priced = service_lines.where(
        isnotnull("service_id") & (col("quantity") > 0) & (col("total") > 0)
    )
    priced = priced.withColumn(
        "price",
        struct(safe_divide("total", "quantity").alias("unit"), "total", "quantity"),
    )
    medians = exact_quantiles(
        priced, ["service_id"], "price", {"median": MEDIAN}, magnitude="price.unit"
    )

    # Cross-multiply the decimals so rounding error cannot flag a price of exactly `factor` times the median.
    scaled_price = col("total") * col("median.quantity")
    scaled_median = col("median.total") * col("quantity")
    with_median = skew_aware_join(
        priced, materialize_for_join(medians), "service_id", "inner"
    )
    return with_median.where(
        (scaled_price > scaled_median * factor)
        | (scaled_price * factor < scaled_median)
    ).select(
        "encounter_id",
        "service_id",
        to_day("performed_at").alias("service_day"),
        "quantity",
        "total",
        col("price.unit").alias("unit_price"),
        col("median.unit").alias("median_price"),
    )


def repeated_charges(
    spark: SparkSession, source: Source, gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find runs of two or more charges for the same encounter and service, each within `gap` of the previous one."""
    keys = ["encounter_id", "service_id"]
    lines = delivered_lines(open_tables(spark, source).service_lines).dropna(
        subset=keys
    )
    aggregations = {"line_count": count("*"), "total_amount": sum_or_zero("total")}
    spans = aggregate_time_spans(lines, keys, "performed_at", gap, aggregations)
    sessions = merge_spans(spans, keys, gap).where(col("line_count") > 1)
    return sessions.withColumnsRenamed(
        {"started_at": "first_at", "ended_at": "last_at"}
    )
