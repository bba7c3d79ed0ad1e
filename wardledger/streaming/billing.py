"""Streaming jobs for revenue, bills and pharmacy sales. See `start_table_stream` for `every`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from wardledger.functions import labels
from wardledger.functions.dates import is_real, to_day
from wardledger.functions.money import is_charged, line_net, sale_amount, sum_or_zero
from wardledger.operators.skew import skew_aware_join, materialize_for_join
from wardledger.plans.narrowing import narrow_to_referenced
from wardledger.plans.pharmacy import bill_encounter_id, is_cashed, is_retail
from wardledger.plans.services import allocate_discount, get_billable_lines
from wardledger.sinks.keyed import KeyedTable
from wardledger.sinks.target import LoadId, TargetTable
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import materialize
from wardledger.streaming.micro_batches import (
    LiveTable,
    extend,
    start_table_stream,
    read_rows_matching_keys,
)

_PARENT_JOIN_KEYS = {
    "encounters": "encounter_id",
    "charts": "chart_id",
    "invoices": "invoice_id",
}
_CHARGE_AMOUNTS = (
    "quantity",
    "total",
    "other_funding",
    "patient_amount",
    "insurer_pay",
    "co_pay",
    "self_pay",
)


def keep_daily_revenue(
    service_lines: DataFrame, source: Source, path: str, every: str | None = None
) -> LiveTable:
    """Maintain revenue net of invoice discounts per service date and care type.

    Each micro-batch applies the revenue report's rules, using the encounters, charts and invoices in
    `source` at processing time. Its totals are added to the stored totals, which have two rows per day.
    """
    table = TargetTable(service_lines.sparkSession, path)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        lines = materialize(batch_df)
        parent_tables = narrow_to_referenced(
            open_tables(batch_df.sparkSession, source), lines, _PARENT_JOIN_KEYS
        )
        tables = parent_tables.replacing(service_lines=lines)
        encounters = tables.encounters.select(
            "encounter_id", "patient_name", labels.care_type().alias("care_type")
        )
        revenue_rows = allocate_discount(
            get_billable_lines(tables, encounters), tables
        ).select(
            to_day("performed_at").alias("service_day"),
            "care_type",
            lit(1).alias("line_count"),
            "revenue",
            "insurer_pay",
        )
        if table.exists():
            revenue_rows = revenue_rows.unionByName(table.read())
        totals = revenue_rows.groupBy("service_day", "care_type").agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("revenue", "double").alias("revenue"),
            sum_or_zero("insurer_pay").alias("insurer_pay"),
        )
        table.replace(totals, load_id)

    return start_table_stream(
        service_lines.select(
            *_PARENT_JOIN_KEYS.values(), "performed_at", *_CHARGE_AMOUNTS
        ),
        table,
        process_batch,
        every,
    )


def keep_running_bills(
    service_lines: DataFrame, path: str, every: str | None = None
) -> LiveTable:
    """Maintain running charge totals per encounter, upserting only the bills that changed."""
    charged_lines = service_lines.where(is_charged() & isnotnull("encounter_id"))
    bills = charged_lines.groupBy("encounter_id").agg(
        count("*").alias("line_count"),
        count_if(col("quantity") < 0).alias("reversal_count"),
        sum_or_zero(line_net()).alias("net"),
        sum_or_zero("patient_amount").alias("patient_amount"),
        F.max(when(is_real("performed_at"), col("performed_at"))).alias(
            "last_performed_at"
        ),
    )
    table = KeyedTable(service_lines.sparkSession, path, ["encounter_id"])
    return start_table_stream(bills, table, table.merge, every, "update")


def keep_pharmacy_sales(
    pharmacy_bills: DataFrame,
    pharmacy_lines: DataFrame,
    path: str,
    every: str | None = None,
) -> LiveTable:
    """Append each line of a cashed bill once both the line and the bill have arrived, in either order.

    Join state is stored in two tables under `path`: one row per bill, and the lines that arrived before their bill.
    Each micro-batch looks up only its own bill IDs in them. A consolidated bill is handled like any other skewed key.
    """
    spark = pharmacy_bills.sparkSession
    sales, early_lines, all_bills = (
        TargetTable(spark, f"{path}{suffix}")
        for suffix in ("", "/_early_lines", "/_bills")
    )
    is_bill = isnotnull("cashed")
    bill_cols = ["bill_id", "encounter_id", "retail", "cashed_day"]
    line_cols = ["medicine_id", "quantity", "amount"]

    def join_cashed_bills(lines: DataFrame, bills: DataFrame) -> DataFrame:
        return skew_aware_join(lines, bills.where("cashed"), "bill_id", "inner").select(
            *bill_cols, *line_cols
        )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        batch_df = materialize(batch_df)
        bills = batch_df.where(is_bill).select(*bill_cols, "cashed")
        lines = batch_df.where(~is_bill).select("bill_id", *line_cols)
        known_bills = materialize_for_join(
            read_rows_matching_keys(
                all_bills, lines.select("bill_id"), like=bills
            ).union(bills)
        )
        buffered_lines = read_rows_matching_keys(
            early_lines, bills.select("bill_id"), like=lines
        )
        # Write each table before the state tables it is derived from, so an interrupted batch can be retried safely.
        extend(
            sales,
            join_cashed_bills(lines, known_bills).union(
                join_cashed_bills(buffered_lines, bills)
            ),
            load_id,
        )
        extend(
            early_lines,
            skew_aware_join(lines, known_bills, "bill_id", "left_anti"),
            load_id,
        )
        extend(all_bills, bills, load_id)

    bill_stream = pharmacy_bills.select(
        "bill_id",
        bill_encounter_id().alias("encounter_id"),
        is_retail().alias("retail"),
        to_day("cashed_at").alias("cashed_day"),
        is_cashed().eqNullSafe(True).alias("cashed"),
    )
    line_stream = pharmacy_lines.select(
        "bill_id", "medicine_id", "quantity", sale_amount().alias("amount")
    )
    combined_stream = bill_stream.unionByName(
        line_stream, allowMissingColumns=True
    ).dropna(subset="bill_id")
    return start_table_stream(
        combined_stream, all_bills, process_batch, every
    )._replace(table=sales)
