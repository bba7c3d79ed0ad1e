"""Revenue report: amounts and attribution for each service and pharmacy line.

Lines are filtered to a period by admission day. Specialties and first treatments are derived from the
full history, so the reports for adjacent periods add up to the report for the combined period.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    every,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from wardledger import rules
from wardledger.background import run_concurrently
from wardledger.defaults import REPORTING_YEAR
from wardledger.functions import labels
from wardledger.functions.columns import ColumnOrName, as_column
from wardledger.functions.dates import in_period, is_unset_day, to_day
from wardledger.functions.money import is_charged
from wardledger.operators.calendar import filter_date_window
from wardledger.operators.joins import (
    count_on_day,
    daily_counts,
    join_via_distinct_keys,
)
from wardledger.operators.lookups import (
    abbreviate,
    join_lookup_entry,
    join_lookup_names,
    get_referrers,
)
from wardledger.operators.range_bounds import (
    RANGE_COLUMN,
    Bounds,
    repartition_by_range_id,
    join_in_ranges,
    compute_range_bounds,
    get_range_id,
    repartition_by_bounds,
)
from wardledger.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    has_hot_key,
    skew_aware_join,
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
    PHARMACY_PRIORITY,
    SERVICE_PRIORITY,
    classify_specialty,
    is_test_patient,
    add_specialty_flags,
    patient_columns,
    profile_columns,
    settlement_date,
)
from wardledger.plans.narrowing import narrow_for_revenue
from wardledger.plans.needs import REPORT_REQUIREMENTS
from wardledger.plans.pharmacy import (
    bill_admission_day,
    bill_care_type,
    bill_encounter_id,
    cashed_bills_with_encounters,
    cashed_bills_with_treatments,
    is_retail,
    join_bill_lines,
    sale_columns,
)
from wardledger.plans.services import (
    AMOUNT_COLUMNS,
    deduct_discount,
    join_non_test_encounters,
    filter_billable_chart_lines,
    with_invoice_terms,
)
from wardledger.plans.staging import open_for_report
from wardledger.plans.treatments import (
    CREDIT_COLUMNS,
    CREDIT_IDS,
    CREDIT_LOOKUPS,
    get_first_treatments,
    propagate_first_treatment_credits,
)
from wardledger.rules import SPECIALTY_RULES, SpecialtyRules
from wardledger.sinks.loads import publish
from wardledger.sources.tables import Source, Tables, open_tables
from wardledger.storage import materialize

_GROUP_COLUMNS = ("subgroup_code", "subgroup_name", "group_code")
_LINE_COLUMNS = (
    "admission_day",
    "service_day",
    "discharge_day",
    "care_type",
    "item_class",
    "patient_payer",
    "visit_kind",
    "encounter_id",
    "patient_code",
    "patient_name",
    "birth_year",
    "gender",
    "phone",
    "address",
    "referrer_group",
    "referrer_name",
    *CREDIT_COLUMNS,
    "item_code",
    "item_name",
    "line_payer",
    *_GROUP_COLUMNS,
    *AMOUNT_COLUMNS,
    "paid_status",
    "specialty",
    "discount_reason",
)
LEDGER_COLUMNS = (*_LINE_COLUMNS, "referrer_code")
REVENUE_COLUMNS = (*_LINE_COLUMNS, "sales_owner")

_PATIENT_TEXT_COLUMNS = ("patient_code", "patient_name", "phone")
_ADDRESS_COLUMNS = ("ward_name", "district_name", "province_name")
_PATIENT_FIELDS = (
    "payer_code",
    "birth_year",
    "gender_code",
    *_PATIENT_TEXT_COLUMNS,
    *_ADDRESS_COLUMNS,
)
_ENCOUNTER_CODES = ("encounter_type", "paid_flag", "approved_flag")
_SERVICE_CATALOGUE = (
    "service_code",
    "service_name",
    "group_id",
    "subgroup_id",
    "payer_code",
)


@dataclass(frozen=True)
class RevenueOptions:
    """Output columns and business rules for the revenue report.

    Spark cannot prove that a join preserves the row count, so it runs the join even if its columns are unused.
    List only the required `columns` to skip those joins.
    """

    columns: Sequence[str] = REVENUE_COLUMNS
    credit_treating_doctor: bool = False
    specialty_rules: SpecialtyRules = SPECIALTY_RULES

    def wants(self, columns: Iterable[str]) -> bool:
        return any(column in self.columns for column in columns)


FULL_REPORT = RevenueOptions()
BY_TREATING_DOCTOR = RevenueOptions(credit_treating_doctor=True)


def _enrich_encounters(
    tables: Tables, period: Period | None, options: RevenueOptions
) -> DataFrame:
    encounters = filter_date_window(tables.encounters, "admitted_at", period)
    checkins = daily_counts(
        tables.receptions, "encounter_id", "received_at", "_checkins_by_day"
    )
    encounters = encounters.join(broadcast_if_small(checkins), "encounter_id", "left")
    encounter_columns = [*profile_columns(), "_checkins_by_day"]
    if options.wants(["specialty"]):
        encounters = add_specialty_flags(
            encounters, tables.service_lines, options.specialty_rules, tables.encounters
        )
        encounter_columns.append(
            classify_specialty(SERVICE_PRIORITY, options.specialty_rules).alias(
                "specialty"
            )
        )
    return encounters.select(*encounter_columns)


def _with_encounters(
    lines: DataFrame, tables: Tables, period: Period | None, options: RevenueOptions
) -> DataFrame:
    return join_non_test_encounters(
        lines, tables, _enrich_encounters(tables, period, options)
    )


def _with_billing_terms(
    lines: DataFrame, tables: Tables, options: RevenueOptions
) -> DataFrame:
    """Drop lines on excluded charts, and add chart attribution ids and invoice discount terms."""
    chart_details = None
    if options.wants(CREDIT_COLUMNS):
        chart_details = get_first_treatments(tables.treatments).select(
            "chart_id",
            "ordering_department_id",
            "ordering_room_id",
            "ordering_doctor_id",
            col("performing_doctor_id").alias("treating_doctor_id"),
        )
    return with_invoice_terms(
        filter_billable_chart_lines(lines, tables, chart_details), tables
    )


def _build_service_entries(
    tables: Tables, period: Period | None, options: RevenueOptions
) -> DataFrame:
    """Build service entries, precomputing encounter and chart attributes so the lines are joined to each only once.

    Encounters are joined last to keep patient text columns out of the other joins. In a bucketed snapshot the encounter
    join needs no shuffle, so it runs first, followed by a combined chart and invoice join.
    """
    add_billing_terms = partial(_with_billing_terms, tables=tables, options=options)
    charged_lines = tables.service_lines.where(is_charged())
    if tables.is_bucketed:
        lines = tables.by_encounter(
            lambda part: _with_encounters(part.service_lines, part, period, options)
        )
        lines = join_via_distinct_keys(
            lines.where(is_charged()),
            charged_lines,
            ("chart_id", "invoice_id"),
            add_billing_terms,
        )
        lines = deduct_discount(lines)
    else:
        lines = _with_encounters(
            deduct_discount(add_billing_terms(charged_lines)), tables, period, options
        )
    return _as_service_entries(
        lines.withColumn("service_day", to_day("performed_at")), options
    )


def _as_service_entries(lines: DataFrame, options: RevenueOptions) -> DataFrame:
    use_treating_doctor = options.credit_treating_doctor and options.wants(
        CREDIT_COLUMNS
    )
    return lines.withColumn(
        "checkins", count_on_day("_checkins_by_day", "service_day")
    ).withColumns(
        {
            "from_pharmacy": lit(False),
            "item_class": labels.item_class(),
            "visit_kind": labels.classify_visit("checkins", retail=lit(False)),
            "performing_doctor_id": col(
                "treating_doctor_id" if use_treating_doctor else "performer_id"
            ),
            "item_code": col("service_code"),
            "item_name": col("service_name"),
            "line_payer": labels.line_payer(),
        }
    )


def _with_service_groups(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add service groups. A missing subgroup code or name falls back to the group's; pharmacy lines are always drugs."""
    lines = join_lookup_entry(
        lines,
        lookups,
        "service_group",
        "group_id",
        group_code="entry_code",
        group_name="entry_name",
    )
    lines = join_lookup_entry(
        lines,
        lookups,
        "service_subgroup",
        "subgroup_id",
        subgroup_code="entry_code",
        subgroup_name="entry_name",
    )
    drug_label = when(col("from_pharmacy"), rules.DRUG)
    subgroup_columns = {
        f"sub{name}": coalesce(drug_label, f"sub{name}", name)
        for name in ("group_code", "group_name")
    }
    return lines.withColumns(
        subgroup_columns | {"group_code": coalesce(drug_label, "group_code")}
    )


def _bill_closing_day() -> Column:
    return to_day(
        when(is_unset_day("cashed_at"), col("finished_at")).otherwise(col("cashed_at"))
    )


def _enrich_bills(
    tables: Tables,
    period: Period | None,
    options: RevenueOptions,
    treatment_credits: DataFrame | None = None,
) -> DataFrame:
    source_bills = tables.pharmacy_bills
    bills = filter_date_window(
        cashed_bills_with_encounters(tables, treatment_credits), "admission_day", period
    )
    bills = count_checkins(bills, tables, "cashed_at", keys_from=source_bills)
    bill_columns = [
        *sale_columns(),
        *patient_columns(),
        _bill_closing_day().alias("discharge_day"),
        labels.classify_visit("checkins", is_retail()).alias("visit_kind"),
        labels.paid_status("approved_flag").alias("paid_status"),
        "checkins",
        "referrer_id",
        "treatment_id",
    ]
    if options.wants(["specialty"]):
        bills = add_specialty_flags(
            bills, tables.service_lines, options.specialty_rules, keys_from=source_bills
        )
        bill_columns.append(
            classify_specialty(PHARMACY_PRIORITY, options.specialty_rules).alias(
                "specialty"
            )
        )
    if treatment_credits is not None:
        bill_columns.extend(CREDIT_IDS)
    return bills.select(*bill_columns)


def _build_pharmacy_entries(
    tables: Tables, period: Period | None, options: RevenueOptions
) -> DataFrame:
    """Build pharmacy entries. Join treatments while bills are still narrow, or encounters first in a bucketed snapshot."""
    treatment_credits = (
        propagate_first_treatment_credits(tables.treatments)
        if options.wants(CREDIT_COLUMNS)
        else None
    )
    if tables.is_bucketed and treatment_credits is not None:
        bills = tables.by_encounter(lambda part: _enrich_bills(part, period, options))
        treatment_credits = treatment_credits.select("treatment_id", *CREDIT_IDS)
        bills = skew_aware_join(
            bills, treatment_credits, "treatment_id", keys_from=tables.pharmacy_bills
        )
    else:
        bills = tables.by_encounter(
            lambda part: _enrich_bills(part, period, options, treatment_credits)
        )

    return _as_pharmacy_entries(
        join_bill_lines(tables.pharmacy_lines, bills.drop("treatment_id"))
    )


def _as_pharmacy_entries(lines: DataFrame) -> DataFrame:
    return with_pharmacy_amounts(lines).withColumns(
        {
            "from_pharmacy": lit(True),
            "item_class": lit(rules.DRUG),
            "line_payer": lit(rules.SELF_PAYING),
            "discount_reason": lit(None).cast("string"),
            **dict.fromkeys(("group_id", "subgroup_id"), lit(None).cast("long")),
        }
    )


def with_pharmacy_amounts(lines: DataFrame) -> DataFrame:
    """Derive the `AMOUNT_COLUMNS` from a pharmacy line's `amount`, which is entirely self-pay."""
    return lines.withColumns(
        dict.fromkeys(("revenue", "total", "self_pay"), col("amount").cast("double"))
        | dict.fromkeys(("discount", "insurer_pay", "co_pay"), lit(0.0))
    )


def _with_lookup_names(
    entries: DataFrame, tables: Tables, options: RevenueOptions
) -> DataFrame:
    """Add the referrer and the requested lookup names. These are joined last so that only their ids are shuffled."""
    if options.wants(_GROUP_COLUMNS):
        entries = _with_service_groups(entries, tables.lookups)
    walk_in_group = when(col("from_pharmacy"), rules.WALK_IN).otherwise(
        rules.WALK_IN_UPPERCASE
    )
    lookup_specs = {
        name: spec for name, spec in CREDIT_LOOKUPS.items() if name in options.columns
    }
    return join_lookup_names(
        with_referrer(entries, tables, rules.WALK_IN, walk_in_group),
        tables.lookups,
        lookup_specs,
    )


def _build_report_rows(
    entries: DataFrame, tables: Tables, options: RevenueOptions
) -> DataFrame:
    return _with_lookup_names(
        repeat_per_checkin(entries, tables), tables, options
    ).select(*options.columns)


def _narrow_source_tables(
    tables: Tables, period: Period | None, options: RevenueOptions
) -> Tables:
    tables.prefetch(*LEDGER_TABLES, "invoices", "treatments")
    columns = REPORT_REQUIREMENTS["revenue_detail"].columns
    return narrow_for_revenue(
        tables, period, with_treatments=options.wants(CREDIT_COLUMNS), columns=columns
    )


def _build_entries(
    tables: Tables, period: Period | None, options: RevenueOptions
) -> DataFrame:
    tasks = (
        partial(builder, tables, period, options)
        for builder in (_build_service_entries, _build_pharmacy_entries)
    )
    service_entries, pharmacy_entries = run_concurrently(tables.spark, *tasks)
    return service_entries.unionByName(pharmacy_entries, allowMissingColumns=True)


def _get_range_join_bounds(tables: Tables) -> Bounds | None:
    """Return `ledger_bounds`, or None if bucketing or broadcasting already avoids shuffling the lines for each join."""
    if tables.is_bucketed or all(
        map(
            fits_broadcast, (tables.service_lines, tables.encounters, tables.treatments)
        )
    ):
        return None
    return ledger_bounds(tables)


def _build_range_partitioned_entries(
    tables: Tables, period: Period | None, options: RevenueOptions, bounds: Bounds
) -> DataFrame:
    """Build the same entries as `_build_entries`, range-partitioned by the ledger sort key.

    The lines are shuffled only once, directly into their range partitions, and chart, invoice and encounter attributes
    are co-partitioned with them. Each encounter is therefore shuffled once for all its service lines and pharmacy sales.
    """
    lines = tables.service_lines.where(is_charged() & isnotnull("encounter_id"))
    lines = lines.withColumn("service_day", to_day("performed_at"))
    (lines, restore_catalogue_columns), billing_terms, sales = run_concurrently(
        tables.spark,
        partial(
            abbreviate,
            lines.withColumn("_item", F.hash("service_code")),
            _SERVICE_CATALOGUE,
        ),
        partial(_build_billing_terms_lookup, lines, tables, options),
        partial(_build_base_pharmacy_entries, tables, options),
    )
    sale_fields = sales.drop(
        "encounter_id", "service_day", "bill_id", "cashed_day", "amount"
    ).columns
    packed_columns = F.hash("item_code").alias("_item"), struct(
        *sale_fields, "cashed_day"
    ).alias("_sale")
    sales = sales.select("encounter_id", "service_day", *packed_columns)
    all_lines = lines.unionByName(sales, allowMissingColumns=True).withColumn(
        "_origin", spark_partition_id()
    )
    is_sale = isnotnull("_sale")
    ledger_encounter_id = when(is_sale, bill_encounter_id()).otherwise(
        col("encounter_id")
    )
    sort_key = _ledger_sort_key(
        F.hash("_item", "_origin"), encounter=ledger_encounter_id
    )
    rows = repartition_by_range_id(
        all_lines.withColumn(RANGE_COLUMN, get_range_id(sort_key, bounds)), bounds
    )

    composite_key = {"_links": struct("chart_id", "invoice_id")}
    key_span = _ledger_sort_key(lit(-(2**31)), "_first_day"), _ledger_sort_key(
        lit(2**31), "_last_day"
    )
    billing_terms = billing_terms.withColumns(
        composite_key | {"_billed": lit(True)}
    ).drop("chart_id", "invoice_id")
    rows = join_in_ranges(
        rows.withColumns(composite_key),
        billing_terms,
        ["encounter_id", "_links"],
        key_span,
        bounds,
    )
    rows = _join_encounters_by_range(rows, tables, period, options, bounds)
    rows = restore_catalogue_columns(
        rows.where(is_sale | (col("_billed") & ~is_test_patient()))
    )

    sale_overrides = {
        name: col("_sale")[name] for name in sale_fields
    } | _sale_encounter_overrides(options)
    entries = _as_service_entries(deduct_discount(rows), options).withColumns(
        {
            name: when(is_sale, value).otherwise(col(name))
            for name, value in sale_overrides.items()
        }
    )
    return filter_date_window(entries, "admission_day", period)


def _build_base_pharmacy_entries(tables: Tables, options: RevenueOptions) -> DataFrame:
    """Build pharmacy entries without encounter attributes. Retail sales still have `encounter_id` 0 at this stage."""
    treatment_credits = (
        propagate_first_treatment_credits(tables.treatments)
        if options.wants(CREDIT_COLUMNS)
        else None
    )
    bills = cashed_bills_with_treatments(tables, treatment_credits).select(
        "bill_id",
        "encounter_id",
        to_day("billed_at").alias("service_day"),
        to_day("cashed_at").alias("cashed_day"),
        _bill_closing_day().alias("discharge_day"),
        *(() if treatment_credits is None else CREDIT_IDS),
    )
    return _as_pharmacy_entries(join_bill_lines(tables.pharmacy_lines, bills))


def _join_encounters_by_range(
    rows: DataFrame,
    tables: Tables,
    period: Period | None,
    options: RevenueOptions,
    bounds: Bounds,
) -> DataFrame:
    """Add the `_enrich_encounters` columns and the inputs to `_sale_encounter_overrides` without reshuffling `rows`.

    Specialties and check-ins are joined separately because a bill can reference an id missing from the encounters table.
    """
    range_join = partial(
        join_in_ranges,
        keys=["encounter_id"],
        span=_encounter_key_bounds(),
        bounds=bounds,
    )
    encounters = tables.encounters
    if period is not None:
        encounters = encounters.where(in_period("admitted_at", period) | is_retail())
    encounters = encounters.select(
        "encounter_id",
        to_day("admitted_at").alias("admitted_at"),
        settlement_date().alias("discharge_day"),
        col("referrer_id").alias("_encounter_referrer_id"),
        *_ENCOUNTER_CODES,
        *_PATIENT_FIELDS,
    )
    derived_columns = {
        "admission_day": col("admitted_at"),
        "care_type": labels.care_type(),
        "paid_status": labels.paid_status("paid_flag"),
    }
    if options.wants(["specialty"]):
        rows = add_specialty_flags(
            rows, tables.service_lines, options.specialty_rules, join=range_join
        )
        derived_columns["specialty"] = classify_specialty(
            SERVICE_PRIORITY, options.specialty_rules
        )
    rows = range_join(
        rows.withColumnRenamed("payer_code", "_line_payer_code"), encounters
    )
    rows = range_join(
        rows,
        daily_counts(
            tables.receptions, "encounter_id", "received_at", "_checkins_by_day"
        ),
    )
    rows = rows.select(*rows.drop(*_PATIENT_FIELDS).columns, *patient_columns())
    return rows.withColumnRenamed("_line_payer_code", "payer_code").withColumns(
        derived_columns
    )


def _sale_encounter_overrides(options: RevenueOptions) -> dict[str, Column]:
    """Return the encounter columns that are derived differently for pharmacy sales than for service lines."""
    checkins = count_on_day("_checkins_by_day", "_sale.cashed_day")
    columns = {
        "encounter_id": bill_encounter_id(),
        "admission_day": bill_admission_day("service_day"),
        "care_type": bill_care_type(),
        "paid_status": labels.paid_status("approved_flag"),
        "referrer_id": col("_encounter_referrer_id"),
        "checkins": checkins,
        "visit_kind": labels.classify_visit(checkins, is_retail()),
    }
    if options.wants(["specialty"]):
        columns["specialty"] = classify_specialty(
            PHARMACY_PRIORITY, options.specialty_rules
        )
    return columns


def _build_billing_terms_lookup(
    lines: DataFrame, tables: Tables, options: RevenueOptions
) -> DataFrame:
    """Return the billing terms and service date range for each distinct (encounter, chart, invoice) in `lines`."""
    last_day = when(every(isnotnull("service_day")), F.max("service_day"))
    date_range_aggs = F.min("service_day").alias("_first_day"), last_day.alias(
        "_last_day"
    )
    distinct_keys = materialize(
        lines.groupBy("encounter_id", "chart_id", "invoice_id").agg(*date_range_aggs)
    )
    return _with_billing_terms(
        distinct_keys, tables.replacing(service_lines=distinct_keys), options
    )


def union_ledgers(
    tables: Tables, period: Period | None, options: RevenueOptions
) -> DataFrame:
    """Union service and pharmacy entries, before the fan-out by check-in and sales owner."""
    return _with_lookup_names(
        _build_entries(_narrow_source_tables(tables, period, options), period, options),
        tables,
        options,
    )


def revenue_rows(
    tables: Tables, period: Period | None, options: RevenueOptions = FULL_REPORT
) -> DataFrame:
    """Return the revenue report rows, unsorted."""
    tables = _narrow_source_tables(tables, period, options)
    bounds = _get_range_join_bounds(tables)
    entries = (
        _build_range_partitioned_entries(tables, period, options, bounds)
        if bounds
        else _build_entries(tables, period, options)
    )
    entries = repeat_per_checkin(entries, tables)
    return with_sales_owner(
        _with_lookup_names(entries, tables, options), tables
    ).select(*options.columns)


def revenue_for_totals(
    tables: Tables, period: Period | None, columns: Sequence[str]
) -> DataFrame:
    """Return the selected report columns in a cheaper, weighted form that sums to the same totals.

    Instead of being duplicated per check-in, a line appears once with its amounts scaled.
    `line_count` holds the number of report rows it represents.
    """
    options = RevenueOptions([*columns, "line_count"])
    entries = with_sales_owner(
        union_ledgers(tables, period, options), tables
    ).withColumn("line_count", lit(1))
    return weight_by_checkins(entries, [*AMOUNT_COLUMNS, "line_count"]).select(
        *options.columns
    )


def sort_ledger(
    rows: DataFrame,
    bounds: Bounds | None = None,
    enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Sort by encounter and service day, with retail sales last.

    Pass `bounds` from `ledger_bounds` to compute the rows once; otherwise Spark computes them again for sampling.
    The item and input partition are only tie-breakers, which spread a skewed encounter and day across several
    tasks. `enrich` adds columns after the shuffle to reduce shuffle size. It must preserve the partitioning.
    """
    sort_order = [*_ledger_sort_order(), "_origin"]
    rows = rows.withColumn("_origin", spark_partition_id())
    if bounds is None:
        partitioned_rows = rows.repartitionByRange(*sort_order)
    else:
        partitioned_rows = repartition_by_bounds(
            rows, _ledger_sort_key(F.hash("item_code", "_origin")), bounds
        )
    return enrich(partitioned_rows).sortWithinPartitions(*sort_order).drop("_origin")


def ledger_bounds(tables: Tables) -> Bounds | None:
    """Compute range partition bounds for `sort_ledger` by sampling the source lines' encounters and days.

    Return None if an encounter is a hot key in the check-ins, since the sample does not reflect the resulting fan-out.
    """
    if has_hot_key(tables.receptions, "encounter_id"):
        return None
    services = tables.service_lines
    sales = tables.pharmacy_lines

    def sample_keys(fraction: float) -> DataFrame:
        service_sample = services.sample(fraction, seed=0).select(
            "encounter_id", to_day("performed_at")
        )
        sales_sample = tables.pharmacy_bills.join(
            broadcast(sales.sample(fraction, seed=0).select("bill_id")), "bill_id"
        )
        sample = service_sample.union(
            sales_sample.select(bill_encounter_id(), to_day("billed_at"))
        ).toDF("encounter_id", "service_day")
        return sample.select(_ledger_sort_key(F.hash(monotonically_increasing_id())))

    return compute_range_bounds(
        tables.spark, services.select().union(sales.select()).count(), sample_keys
    )


def _ledger_sort_order() -> list[Column]:
    return [
        asc_nulls_last("encounter_id"),
        asc_nulls_last("service_day"),
        asc("item_code"),
    ]


def _encounter_key_bounds() -> tuple[Column, Column]:
    """Return lower and upper bounds on an encounter's `_ledger_sort_key` values. Id 0 extends through all retail sales."""
    upper_bound = when(is_retail(), array(lit(2))).otherwise(
        array(lit(0), "encounter_id", lit(2))
    )
    return array(lit(0), "encounter_id"), upper_bound


def _ledger_sort_key(
    tie_breaker: Column,
    day: str = "service_day",
    encounter: ColumnOrName = "encounter_id",
) -> Column:
    """Encode the ledger sort order as an array of integers."""
    parts = []
    for value in (as_column(encounter), unix_date(day)):
        parts += [value.isNull(), coalesce(value, lit(0))]
    return array(*(part.cast("long") for part in (*parts, tie_breaker)))


def revenue_report(
    tables: Tables, period: Period, options: RevenueOptions = FULL_REPORT
) -> DataFrame:
    """Build the revenue report for a period, sorted and ready to load."""
    tables = _narrow_source_tables(tables, period, options)
    can_broadcast_lookups = fits_broadcast(
        get_referrers(tables.lookups)
    ) and fits_broadcast(tables.sales_assignments)

    def with_names(rows: DataFrame) -> DataFrame:
        return with_sales_owner(_with_lookup_names(rows, tables, options), tables)

    if bounds := _get_range_join_bounds(tables):
        entries = repeat_per_checkin(
            _build_range_partitioned_entries(tables, period, options, bounds), tables
        )
        if can_broadcast_lookups:
            return (
                with_names(entries)
                .sortWithinPartitions(*_ledger_sort_order())
                .select(*options.columns)
            )
    else:
        tasks = partial(_build_entries, tables, period, options), partial(
            ledger_bounds, tables
        )
        entries, bounds = run_concurrently(tables.spark, *tasks)
        entries = repeat_per_checkin(entries, tables)
        if can_broadcast_lookups:
            return sort_ledger(entries, bounds, with_names).select(*options.columns)
    return sort_ledger(with_names(entries), bounds).select(*options.columns)


def service_ledger(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Return the revenue report's service rows, before joining sales owners. Defaults to the full history."""
    tables = narrow_for_revenue(open_tables(spark, source), period)
    options = RevenueOptions(LEDGER_COLUMNS)
    return _build_report_rows(
        _build_service_entries(tables, period, options), tables, options
    )


def pharmacy_ledger(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Return the revenue report's pharmacy rows, before joining sales owners. Defaults to the full history."""
    tables = narrow_for_revenue(open_tables(spark, source), period)
    options = RevenueOptions(LEDGER_COLUMNS)
    return _build_report_rows(
        _build_pharmacy_entries(tables, period, options), tables, options
    )


def revenue_detail(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Overwrite `target` with the revenue report and return the stored rows."""
    tables = open_for_report(spark, source, "revenue_detail", period)
    return publish(revenue_report(tables, period), "revenue_detail", target)


def revenue_by_treating_doctor(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Like `revenue_detail`, but take each service's performing doctor from its chart's first treatment."""
    tables = open_for_report(spark, source, "revenue_by_treating_doctor", period)
    return publish(
        revenue_report(tables, period, BY_TREATING_DOCTOR),
        "revenue_by_treating_doctor",
        target,
    )
