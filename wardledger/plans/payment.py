"""The payment approval report: revenue that accounting approved in a period or has yet to approve.

Its ledgers contain the same lines as the revenue report's, but ignore invoice discounts, distinguish fewer
specialties and treat both sentinel dates as pending. All amounts are exact.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from wardledger import rules
from wardledger.background import run_concurrently
from wardledger.defaults import REPORTING_YEAR
from wardledger.functions import labels
from wardledger.functions.dates import (
    in_period,
    null_sentinels,
    is_unset_day,
    real_day,
    to_day,
)
from wardledger.functions.money import (
    HIGH_PRECISION_MONEY,
    is_charged,
    line_net,
    sale_amount,
)
from wardledger.operators.calendar import filter_window_or_pending
from wardledger.operators.id_sets import except_ids
from wardledger.operators.prefilter import (
    Prefilter,
    keep_all,
    build_prefilter,
    build_optional_prefilter,
)
from wardledger.operators.skew import (
    fits_broadcast,
    skew_aware_join,
    materialize_for_join,
)
from wardledger.periods import Period
from wardledger.plans.attribution import (
    LEDGER_TABLES,
    count_checkins,
    repeat_per_checkin,
    weight_by_checkins,
    with_referrer,
    with_sales_owner,
)
from wardledger.plans.encounters import (
    PAYMENT_PRIORITY,
    classify_specialty,
    flag_digestive_encounters,
)
from wardledger.plans.needs import REPORT_REQUIREMENTS
from wardledger.plans.pharmacy import (
    sum_bill_amounts,
    filter_cashed_bills,
    cashed_bills_with_encounters,
    is_retail,
    sale_columns,
)
from wardledger.plans.services import get_billable_lines
from wardledger.plans.staging import open_for_report
from wardledger.rules import SPECIALTY_RULES, SpecialtyRules
from wardledger.sinks.loads import publish
from wardledger.sources.buckets import BUCKETED_TABLES
from wardledger.sources.tables import Source, Tables, open_tables
from wardledger.storage import materialize

_PATIENT_COLUMNS = ("patient_code", "patient_name", "birth_year")
_DIMENSION_COLUMNS = (
    "admission_day",
    "discharge_day",
    "service_day",
    "approval_day",
    "encounter_id",
    *_PATIENT_COLUMNS,
    "referrer_name",
    "referrer_group",
    "item_class",
    "care_type",
    "specialty",
)
_AMOUNT_COLUMNS = ("revenue", "insurer_pay")
PAYMENT_LEDGER_COLUMNS = (*_DIMENSION_COLUMNS, "referrer_code", *_AMOUNT_COLUMNS)
PAYMENT_COLUMNS = (
    *_DIMENSION_COLUMNS,
    *_AMOUNT_COLUMNS,
    "non_insured_revenue",
    "sales_owner",
)


def _select_charges(service_lines: DataFrame) -> DataFrame:
    return service_lines.where(is_charged()).select(
        "encounter_id",
        "chart_id",
        "referrer_id",
        to_day("performed_at").alias("service_day"),
        labels.item_class().alias("item_class"),
        line_net().alias("revenue"),
        "insurer_pay",
    )


def _select_encounters(tables: Tables, period: Period | None) -> DataFrame:
    encounters = tables.encounters.withColumn("approval_day", real_day("approved_at"))
    return filter_window_or_pending(encounters, "approval_day", period)


def _select_bills(tables: Tables, period: Period | None) -> DataFrame:
    """Select cashed bills approved in the period or pending. Retail sales are filtered on their own date before the join."""
    dated_bills = tables.pharmacy_bills.withColumn(
        "handed_out", when(is_retail(), _dispensed_day())
    )
    candidates = filter_window_or_pending(dated_bills, "handed_out", period).drop(
        "handed_out"
    )
    bills = cashed_bills_with_encounters(
        tables.replacing(pharmacy_bills=candidates)
    ).withColumns(pharmacy_dates())
    return filter_window_or_pending(bills, "approval_day", period)


def select_encounter_ids(tables: Tables, period: Period) -> DataFrame:
    """Return the ids of encounters approved in the period or pending, unregistered ids on bills, and the retail id.

    Detecting unregistered ids requires all historical ids, which are shuffled as bitmaps.
    """
    candidate_ids = tables.encounters.select("encounter_id").union(
        filter_cashed_bills(tables.pharmacy_bills).select(_account_key())
    )
    out_of_period = tables.encounters.where(
        ~in_period(real_day("approved_at"), period) & ~is_retail()
    )
    return materialize(except_ids(candidate_ids, out_of_period.select("encounter_id")))


def prefilter_activity(tables: Tables, prefilter: Prefilter) -> Tables:
    """Filter the tables at scan time with a prefilter built from `select_encounter_ids`.

    Pending encounters can be any age, so id ranges cannot isolate them. A false positive passes the filter
    in all four tables, and is later dropped by the approval day filter.
    """
    filter_keys = dict.fromkeys(BUCKETED_TABLES, "encounter_id") | {
        "pharmacy_bills": _account_key()
    }
    return tables.replacing(
        **{name: prefilter(tables[name], key) for name, key in filter_keys.items()}
    )


def materialize_activity(tables: Tables, encounter_ids: DataFrame) -> Tables:
    """Semi-join the tables to `encounter_ids` and materialize the report's columns.

    Used when there are too many ids for a prefilter. The full history is shuffled once instead of in each
    of the report's shuffles. With a bucketed snapshot, only skewed keys are shuffled.
    """
    columns = REPORT_REQUIREMENTS["payment_approval"].columns

    def filter_table(name: str, partition: Tables) -> DataFrame:
        return skew_aware_join(
            partition[name].select(columns[name]),
            encounter_ids,
            "encounter_id",
            "left_semi",
        )

    null_key_bills = tables.pharmacy_bills.where(isnull("encounter_id")).select(
        columns["pharmacy_bills"]
    )
    filtered_tables = {
        name: tables.by_encounter(partial(filter_table, name))
        for name in BUCKETED_TABLES
    }
    filtered_tables["pharmacy_bills"] = filtered_tables["pharmacy_bills"].unionByName(
        null_key_bills
    )
    return tables.replacing(
        **{name: materialize(df) for name, df in filtered_tables.items()}
    )


def _account_key() -> Column:
    """Coalesce a null encounter id to the retail id. Such bills are always pending, so they must be retained."""
    return coalesce("encounter_id", lit(rules.NO_ID))


def _build_service_entries(
    tables: Tables,
    charges: DataFrame,
    period: Period | None,
    specialty_rules: SpecialtyRules,
) -> DataFrame:
    encounters = _select_encounters(tables, period)
    encounters = flag_digestive_encounters(
        encounters, tables.service_lines, specialty_rules, keys_from=tables.encounters
    ).select(
        "encounter_id",
        to_day("admitted_at").alias("admission_day"),
        real_day("discharged_at").alias("discharge_day"),
        "approval_day",
        *_PATIENT_COLUMNS,
        labels.care_type().alias("care_type"),
        classify_specialty(PAYMENT_PRIORITY, specialty_rules).alias("specialty"),
    )
    lines = get_billable_lines(tables, encounters, charges=charges)
    lines = count_checkins(lines, tables, "service_day", keys_from=tables.service_lines)
    return lines.withColumns(
        {name: col(name).cast(HIGH_PRECISION_MONEY) for name in _AMOUNT_COLUMNS}
    ).drop("chart_id")


def _aggregate_service_entries(
    tables: Tables, period: Period, specialty_rules: SpecialtyRules
) -> DataFrame:
    """Build service entries from pre-aggregated lines, so even a very large encounter has only a few rows per day."""
    charges = _select_charges(tables.service_lines)
    daily_totals = sum_payments(
        charges, [name for name in charges.columns if name not in _AMOUNT_COLUMNS]
    )
    return _build_service_entries(
        tables, daily_totals.select(*charges.columns), period, specialty_rules
    )


def _dispensed_day() -> Column:
    return null_sentinels(to_day("finished_at"), [rules.UNSET_DAY])


def pharmacy_dates() -> dict[str, Column]:
    """Return a bill's discharge and approval days: its encounter's, or the dispense date for a retail sale.

    A prescription bill that has not been dispensed has no discharge day.
    """
    discharge_day = (
        when(is_retail(), real_day("finished_at"))
        .when(is_unset_day("finished_at"), None)
        .otherwise(real_day("discharged_at"))
    )
    approval_day = when(is_retail(), _dispensed_day()).otherwise(
        real_day("approved_at")
    )
    return {"discharge_day": discharge_day, "approval_day": approval_day}


def _enrich_bills(
    tables: Tables, period: Period | None, specialty_rules: SpecialtyRules
) -> DataFrame:
    """Add report columns, deriving specialty from the bills. Retail bills share id 0, so one digestive bill flags them all."""
    source_bills = tables.pharmacy_bills
    bills = flag_digestive_encounters(
        _select_bills(tables, period),
        source_bills,
        specialty_rules,
        keys_from=source_bills,
    )
    return count_checkins(bills, tables, "cashed_at", keys_from=source_bills).select(
        *sale_columns(),
        "discharge_day",
        "approval_day",
        *_PATIENT_COLUMNS,
        "referrer_id",
        "checkins",
        lit(rules.PRESCRIBED_DRUG).alias("item_class"),
        classify_specialty(PAYMENT_PRIORITY, specialty_rules).alias("specialty"),
        lit(0).cast(HIGH_PRECISION_MONEY).alias("insurer_pay"),
    )


def _build_pharmacy_entries(tables: Tables, bills: DataFrame) -> DataFrame:
    sales = tables.pharmacy_lines.select("bill_id", sale_amount().alias("revenue"))
    return skew_aware_join(
        sales, bills, "bill_id", "inner", keys_from=tables.pharmacy_lines
    ).drop("bill_id", "retail")


def _aggregate_pharmacy_entries(tables: Tables, bills: DataFrame) -> DataFrame:
    """Build pharmacy entries for aggregation. If the join needs a shuffle, prefilter the lines and sum them per bill first."""
    bills = materialize_for_join(bills)
    if fits_broadcast(bills):
        return _build_pharmacy_entries(tables, bills)
    filtered_lines = build_prefilter(bills.select("bill_id"))(
        tables.pharmacy_lines, "bill_id"
    )
    return (
        sum_bill_amounts(filtered_lines)
        .toDF("bill_id", "revenue")
        .join(bills, "bill_id")
        .drop("bill_id", "retail")
    )


def _with_referrer(entries: DataFrame, tables: Tables) -> DataFrame:
    return with_referrer(
        entries, tables, rules.WALK_IN_UPPERCASE, rules.WALK_IN_UPPERCASE
    )


def _build_ledger(entries: DataFrame, tables: Tables) -> DataFrame:
    return repeat_per_checkin(_with_referrer(entries, tables), tables).select(
        *PAYMENT_LEDGER_COLUMNS
    )


def sum_payments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum ledger amounts by `keys`. Non-insured revenue is the difference of the sums, or null if either is null."""
    totals = df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS)
    )
    return totals.withColumn(
        "non_insured_revenue",
        (col("revenue") - col("insurer_pay")).cast(HIGH_PRECISION_MONEY),
    )


def payment_report(
    tables: Tables,
    period: Period,
    open_end: date | None = None,
    specialty_rules: SpecialtyRules = SPECIALTY_RULES,
) -> DataFrame:
    """Aggregate revenue that was approved in the period or is pending, by encounter, day and item class.

    A sales assignment with no end date is valid until `open_end`, or indefinitely if that is None. Lines of other
    encounters and bills are filtered at scan time, so a short period shuffles little more than its own rows.
    """
    tables.prefetch(*LEDGER_TABLES)
    encounter_ids = select_encounter_ids(tables, period)
    if not (prefilter := build_optional_prefilter(encounter_ids)):
        tables, prefilter = materialize_activity(tables, encounter_ids), keep_all

    def build_services(partition: Tables) -> DataFrame:
        return _aggregate_service_entries(
            prefilter_activity(partition, prefilter), period, specialty_rules
        )

    def build_bills(partition: Tables) -> DataFrame:
        return _enrich_bills(
            prefilter_activity(partition, prefilter), period, specialty_rules
        )

    def build_pharmacy_sales() -> DataFrame:
        return _aggregate_pharmacy_entries(tables, tables.by_encounter(build_bills))

    services, pharmacy = run_concurrently(
        tables.spark, lambda: tables.by_encounter(build_services), build_pharmacy_sales
    )
    entries = weight_by_checkins(services.unionByName(pharmacy), _AMOUNT_COLUMNS)
    attributed_entries = with_sales_owner(
        _with_referrer(entries, tables), tables, open_end
    )
    return sum_payments(
        attributed_entries, [*_DIMENSION_COLUMNS, "sales_owner"]
    ).select(*PAYMENT_COLUMNS)


def payment_service_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return every billable service line with its approval day and its revenue before invoice discounts."""
    tables = open_tables(spark, source)
    return _build_ledger(
        _build_service_entries(
            tables, _select_charges(tables.service_lines), None, SPECIALTY_RULES
        ),
        tables,
    )


def payment_pharmacy_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return every cashed pharmacy line with the discharge and approval days used by accounting."""
    tables = open_tables(spark, source)
    return _build_ledger(
        _build_pharmacy_entries(tables, _enrich_bills(tables, None, SPECIALTY_RULES)),
        tables,
    )


def payment_approval(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_YEAR,
    open_end: date | None = REPORTING_YEAR.end,
    target: str | None = None,
) -> DataFrame:
    """Overwrite `target` with the payment approval report and return the stored result."""
    tables = open_for_report(spark, source, "payment_approval", period)
    return publish(payment_report(tables, period, open_end), "payment_approval", target)
