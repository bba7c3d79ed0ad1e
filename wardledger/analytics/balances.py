"""Outstanding patient balances for cashiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from wardledger import rules
from wardledger.functions import labels
from wardledger.functions.money import (
    HIGH_PRECISION_MONEY,
    is_charged,
    sale_amount,
    sum_or_zero,
)
from wardledger.operators.skew import broadcast_if_small
from wardledger.plans.services import get_billable_lines
from wardledger.sources.tables import Source, Tables, open_tables

_CONTACT_COLUMNS = ("patient_code", "patient_name", "phone")


def unpaid_patient_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return contact details, service and pharmacy balances and amount paid for each encounter with unpaid lines.

    Services take their encounter's paid status and are summed before invoice discounts. Medicines are paid
    when their bill is cashed. Retail sales roll up into one balance, as do bills with no encounter ID.
    """
    tables = open_tables(spark, source)
    charges_df = _aggregate_service_balances(tables).unionByName(
        _aggregate_pharmacy_balances(tables), allowMissingColumns=True
    )
    is_unpaid = col("status") == rules.UNPAID
    balances_df = charges_df.groupBy("encounter_id").agg(
        sum_or_zero(when(is_unpaid, col("line_count")), "long").alias(
            "unpaid_line_count"
        ),
        sum_or_zero(when(is_unpaid, col("services")), HIGH_PRECISION_MONEY).alias(
            "unpaid_services"
        ),
        sum_or_zero(when(is_unpaid, col("pharmacy")), HIGH_PRECISION_MONEY).alias(
            "unpaid_pharmacy"
        ),
        sum_or_zero(
            when(~is_unpaid, coalesce("services", "pharmacy")), HIGH_PRECISION_MONEY
        ).alias("paid_amount"),
    )
    contacts_df = broadcast_if_small(
        tables.encounters.select("encounter_id", *_CONTACT_COLUMNS)
    )
    outstanding_df = balances_df.where(col("unpaid_line_count") > 0).join(
        contacts_df, "encounter_id", "left"
    )
    return outstanding_df.select(
        "encounter_id", *_CONTACT_COLUMNS, *balances_df.columns[1:]
    )


def _aggregate_service_balances(tables: Tables) -> DataFrame:
    """Pre-aggregate service lines by encounter and chart so high-volume accounts do not skew the joins."""
    aggregations = count("*").alias("line_count"), sum_or_zero(
        "patient_amount", HIGH_PRECISION_MONEY
    ).alias("services")
    charges_df = (
        tables.service_lines.where(is_charged())
        .groupBy("encounter_id", "chart_id")
        .agg(*aggregations)
    )
    status = labels.paid_status("paid_flag").alias("status")
    billable_df = get_billable_lines(
        tables,
        tables.encounters.select("encounter_id", "patient_name", status),
        charges=charges_df,
    )
    return billable_df.select("encounter_id", "status", "line_count", "services")


def _aggregate_pharmacy_balances(tables: Tables) -> DataFrame:
    aggregations = count("*").alias("line_count"), sum_or_zero(
        sale_amount(), HIGH_PRECISION_MONEY
    ).alias("pharmacy")
    active_bills_df = tables.pharmacy_bills.where(
        col("cancelled") == rules.NOT_CANCELLED
    )
    bills_df = active_bills_df.select(
        "bill_id", "encounter_id", labels.cashed_status().alias("status")
    )
    sales_df = tables.pharmacy_lines.groupBy("bill_id").agg(*aggregations)
    return sales_df.join(broadcast_if_small(bills_df), "bill_id").drop("bill_id")
