"""Filters and joins for the pharmacy bills and line items included in reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardledger import rules
from wardledger.functions import labels
from wardledger.functions.dates import midnight_literal, null_sentinels, to_day
from wardledger.functions.money import sale_amount
from wardledger.operators.skew import skew_aware_join
from wardledger.sources.tables import Source, Tables, open_tables


def is_cashed() -> Column:
    """Check whether a bill was paid and not cancelled. Only the exact sentinel 0001-01-01 00:00:00 means unpaid."""
    return (col("cancelled") == rules.NOT_CANCELLED) & (
        col("cashed_at") != midnight_literal(rules.UNSET_DAY)
    )


def filter_cashed_bills(bills: DataFrame) -> DataFrame:
    return bills.where(is_cashed())


def is_retail() -> Column:
    """Check whether a bill is an over-the-counter sale to a customer with no encounter. Never null."""
    return col("encounter_id").eqNullSafe(rules.NO_ID)


def bill_encounter_id() -> Column:
    """Return a bill's encounter id, or null for a retail sale."""
    return null_sentinels("encounter_id", [rules.NO_ID])


def bill_admission_day(billed_at_col: str = "billed_at") -> Column:
    return to_day(
        when(col("encounter_id") != rules.NO_ID, col("admitted_at")).otherwise(
            col(billed_at_col)
        )
    )


def bill_care_type() -> Column:
    return when(is_retail(), rules.OUTPATIENT).otherwise(labels.care_type())


def cashed_bills_with_treatments(
    tables: Tables, treatment_details: DataFrame | None
) -> DataFrame:
    """Return cashed bills without their room columns, joined to `treatment_details` (one row per treatment) if given."""
    source_bills = tables.pharmacy_bills
    bills = filter_cashed_bills(source_bills).drop("room_id", "performing_room_id")
    if treatment_details is None:
        return bills
    return skew_aware_join(
        bills, treatment_details, "treatment_id", keys_from=source_bills
    )


def cashed_bills_with_encounters(
    tables: Tables, treatment_details: DataFrame | None = None
) -> DataFrame:
    """Join cashed bills to their encounters and add the `admission_day` they are reported under.

    This is the encounter's admission day, or the billing day if the bill references no encounter.
    `treatment_details` (one row per treatment) is joined before the encounter columns widen the rows.
    """
    bills = cashed_bills_with_treatments(tables, treatment_details)
    bills = skew_aware_join(
        bills, tables.encounters, "encounter_id", keys_from=tables.pharmacy_bills
    )
    return bills.withColumn("admission_day", bill_admission_day())


def sale_columns() -> list[Column | str]:
    """Return the columns that every pharmacy report selects from `cashed_bills_with_encounters`."""
    return [
        "bill_id",
        is_retail().alias("retail"),
        bill_encounter_id().alias("encounter_id"),
        "admission_day",
        to_day("billed_at").alias("service_day"),
        bill_care_type().alias("care_type"),
    ]


def join_bill_lines(pharmacy_lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Join bills to their lines, returning one row per line with its `item_code`, `item_name` and `amount`.

    Enrich the bills first and call this last, so that the larger table is shuffled only once.
    """
    return skew_aware_join(pharmacy_lines, bills, "bill_id", "inner").select(
        *bills.columns,
        col("medicine_code").alias("item_code"),
        col("medicine_name").alias("item_name"),
        sale_amount().alias("amount"),
    )


def sum_bill_amounts(pharmacy_lines: DataFrame) -> DataFrame:
    """Return the total `amount` for each bill that has lines."""
    return pharmacy_lines.groupBy("bill_id").agg(F.sum(sale_amount()).alias("amount"))


def cashed_pharmacy_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return all lines of cashed retail and prescription bills, with exact amounts and reporting dates."""
    tables = open_tables(spark, source)
    return join_bill_lines(
        tables.pharmacy_lines,
        cashed_bills_with_encounters(tables).select(*sale_columns()),
    )
