"""Intermediate steps in the calculation of report amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.functions.money import line_net, safe_divide, sale_amount
from wardledger.operators.skew import skew_aware_join
from wardledger.plans.payment import sum_payments
from wardledger.plans.revenue import (
    RevenueOptions,
    with_pharmacy_amounts,
    revenue_rows,
    sort_ledger,
    union_ledgers,
)
from wardledger.plans.services import (
    AMOUNT_COLUMNS,
    allocate_discount,
    is_valid_invoice,
    with_service_amounts,
)
from wardledger.sources.tables import Source, open_tables

_JOURNAL_OPTIONS = RevenueOptions(
    ("encounter_id", "service_day", "item_code", "revenue")
)


def unit_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each service line's net amount, unit price and waived percentage."""
    return open_tables(spark, source).service_lines.select(
        "encounter_id",
        line_net().alias("net"),
        safe_divide("total", "quantity").alias("unit_price"),
        safe_divide(col("other_funding") * 100, "total").alias("waived_percent"),
    )


def amounts_before_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Return each service line's exact pre-discount amounts, as used by the payment report."""
    return with_service_amounts(open_tables(spark, source).service_lines).select(
        "encounter_id", *AMOUNT_COLUMNS
    )


def invoice_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Join each service line to its invoice's total and discount, which are null if the invoice is not valid."""
    tables = open_tables(spark, source)
    joined_df = skew_aware_join(
        tables.service_lines, tables.invoices.where(is_valid_invoice()), "invoice_id"
    )
    return joined_df.select(
        "invoice_id", "patient_amount", "invoice_total", "invoice_discount"
    )


def amounts_after_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Return each service line, billable or not, net of its allocated share of the invoice discount."""
    tables = open_tables(spark, source)
    return allocate_discount(tables.service_lines, tables).select(
        "invoice_id", "share", "revenue", "self_pay"
    )


def sale_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pharmacy line's amounts, mapped to the revenue report's columns."""
    lines_df = open_tables(spark, source).pharmacy_lines.withColumn(
        "amount", sale_amount()
    )
    return with_pharmacy_amounts(lines_df).select("bill_id", *AMOUNT_COLUMNS)


def encounter_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all service lines by encounter and service group, using the payment report's logic."""
    return sum_payments(
        with_service_amounts(open_tables(spark, source).service_lines),
        ["encounter_id", "group_id"],
    )


def revenue_counted_once(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full history of service and pharmacy lines, before the check-in and sales owner joins fan them out."""
    return union_ledgers(open_tables(spark, source), None, _JOURNAL_OPTIONS).select(
        *_JOURNAL_OPTIONS.columns
    )


def revenue_journal(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full history of revenue rows in report order, with only the main columns."""
    return sort_ledger(revenue_rows(open_tables(spark, source), None, _JOURNAL_OPTIONS))
