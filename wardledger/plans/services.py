"""Billable service line selection and invoice discount allocation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from wardledger import rules
from wardledger.functions.dates import is_real, to_day
from wardledger.functions.money import (
    is_charged,
    line_net,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from wardledger.operators.skew import skew_aware_join, materialize_for_join
from wardledger.plans.encounters import exclude_test_patients
from wardledger.sources.tables import Source, Tables, open_tables

AMOUNT_COLUMNS = ("revenue", "discount", "total", "insurer_pay", "co_pay", "self_pay")


def is_valid_invoice() -> Column:
    """Match service receipts that are not cancelled. Advances and their refunds are not receipts."""
    return (col("invoice_type") == rules.SERVICE_RECEIPT_TYPE) & (
        col("cancelled") == rules.NOT_CANCELLED
    )


def sum_encounter_charges(service_lines: DataFrame) -> DataFrame:
    """Aggregate charged lines by encounter into `line_count`, `net` and `insurer_pay`."""
    charged_lines = service_lines.where(is_charged() & isnotnull("encounter_id"))
    return charged_lines.groupBy("encounter_id").agg(
        count("*").alias("line_count"),
        sum_or_zero(line_net()).alias("net"),
        sum_or_zero("insurer_pay").alias("insurer_pay"),
    )


def delivered_lines(service_lines: DataFrame) -> DataFrame:
    """Return service lines with a valid `performed_at`, excluding voided lines and reversals."""
    return service_lines.where((col("quantity") > 0) & is_real("performed_at"))


def get_excluded_charts(charts: DataFrame) -> DataFrame:
    """Return the ids of charts excluded from billing, flagged with `chart_excluded`."""
    has_excluded_status = col("status") == rules.EXCLUDED_CHART_STATUS
    has_excluded_discharge = col("discharge_type") == rules.EXCLUDED_DISCHARGE_TYPE
    return charts.where(has_excluded_status | has_excluded_discharge).select(
        "chart_id", lit(True).alias("chart_excluded")
    )


def get_billable_lines(
    tables: Tables,
    encounters: DataFrame | None = None,
    *,
    chart_details: DataFrame | None = None,
    charges: DataFrame | None = None,
) -> DataFrame:
    """Return charged lines, excluding test patients and non-billable charts.

    `encounters` determines which encounters are included and which of their columns are added; it must
    contain `encounter_id` and `patient_name`. `chart_details`, one row per chart, is added in the same
    join that excludes charts. Pass `charges` to use pre-aggregated charges instead of the charged lines.
    """
    if encounters is None:
        encounters = tables.encounters.select("encounter_id", "patient_name")
    if charges is None:
        charges = tables.service_lines.where(is_charged())
    return join_non_test_encounters(
        filter_billable_chart_lines(charges, tables, chart_details), tables, encounters
    )


def join_non_test_encounters(
    lines: DataFrame, tables: Tables, encounters: DataFrame
) -> DataFrame:
    """Inner join lines to non-test encounters. Run this join last to keep encounter text columns out of other shuffles."""
    non_test_encounters = exclude_test_patients(encounters)
    return skew_aware_join(
        lines,
        non_test_encounters,
        "encounter_id",
        "inner",
        keys_from=tables.service_lines,
    )


def filter_billable_chart_lines(
    lines: DataFrame, tables: Tables, chart_details: DataFrame | None
) -> DataFrame:
    source_lines = tables.service_lines
    excluded_charts = get_excluded_charts(tables.charts)
    if chart_details is None:
        return skew_aware_join(
            lines,
            materialize_for_join(excluded_charts),
            "chart_id",
            "left_anti",
            keys_from=source_lines,
        )
    lines = skew_aware_join(
        lines,
        chart_details.join(excluded_charts, "chart_id", "full"),
        "chart_id",
        keys_from=source_lines,
    )
    return lines.where(isnull("chart_excluded")).drop("chart_excluded")


def with_invoice_terms(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add `invoice_total` and `invoice_discount`, joining only valid invoices with a non-zero discount."""
    discounted_invoices = tables.invoices.where(
        is_valid_invoice() & (col("invoice_discount") != 0)
    )
    invoice_terms = materialize_for_join(
        discounted_invoices.select("invoice_id", "invoice_total", "invoice_discount")
    )
    return skew_aware_join(
        lines, invoice_terms, "invoice_id", keys_from=tables.service_lines
    )


def with_discount_share(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add `share`: the invoice discount prorated by the line's `patient_amount` over `invoice_total`.

    The share is 0 if there is no valid invoice or the ratio is undefined.
    """
    return _with_share(with_invoice_terms(lines, tables))


def _with_share(lines: DataFrame) -> DataFrame:
    share = safe_divide("patient_amount", "invoice_total") * col(
        "invoice_discount"
    ).cast("double")
    return lines.withColumn("share", coalesce_zero(share, "double")).drop(
        "invoice_total", "invoice_discount"
    )


def with_service_amounts(lines: DataFrame) -> DataFrame:
    """Add the remaining `AMOUNT_COLUMNS` to service lines, at exact precision and before any invoice discount."""
    return lines.withColumns({"revenue": line_net(), "discount": col("other_funding")})


def allocate_discount(lines: DataFrame, tables: Tables) -> DataFrame:
    """Compute the `AMOUNT_COLUMNS` as doubles, subtracting the discount `share` from revenue and self-pay."""
    return deduct_discount(with_invoice_terms(lines, tables))


def deduct_discount(lines: DataFrame) -> DataFrame:
    """Like `allocate_discount`, but for lines already joined to their invoice terms."""
    amounts = {name: col(name).cast("double") for name in AMOUNT_COLUMNS}
    discounted_amounts = {
        name: amounts[name] - col("share") for name in ("revenue", "self_pay")
    }
    return with_service_amounts(_with_share(lines)).withColumns(
        amounts | discounted_amounts
    )


def invoice_discount_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each billable service line with its share of the invoice discount and its net amounts."""
    tables = open_tables(spark, source)
    return allocate_discount(get_billable_lines(tables), tables).select(
        "encounter_id",
        "invoice_id",
        to_day("performed_at").alias("service_day"),
        col("service_code").alias("item_code"),
        "share",
        *AMOUNT_COLUMNS,
    )
