"""Full-history charge reports: referrers, payer mix, top items, discounts and co-ordered services."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    lower,
    nullif,
    trim,
    when,
)

from wardledger import rules
from wardledger.functions.dates import is_real, month_start, to_day
from wardledger.functions.labels import first_matching_label
from wardledger.functions.money import (
    HIGH_PRECISION_MONEY,
    MONEY,
    is_charged,
    line_net,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from wardledger.operators.baskets import mine_association_rules
from wardledger.operators.groups import top_per_group
from wardledger.operators.lookups import get_referrers
from wardledger.operators.ordered import (
    aggregate_preceding,
    sum_aggregator,
    with_range_slices,
)
from wardledger.plans.pharmacy import filter_cashed_bills, join_bill_lines
from wardledger.plans.services import delivered_lines
from wardledger.sources.tables import Source, open_tables

# A referrer gets the first tier whose threshold exceeds the revenue percentage of all higher-ranked referrers.
_TIER_PERCENTAGES = {"A": 80, "B": 95}
_LAST_TIER = "C"


def referrer_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank referrers by net service revenue, with their cumulative share and ABC tier."""
    tables = open_tables(spark, source)
    revenue_df = (
        tables.service_lines.where(is_charged())
        .groupBy("referrer_id")
        .agg(sum_or_zero(line_net()).alias("net"))
    )
    referrers_df = (
        get_referrers(tables.lookups)
        .select("referrer_id", "referrer_name")
        .join(revenue_df, "referrer_id")
    )

    order_by = [desc("net"), "referrer_id"]
    sliced_df = with_range_slices(referrers_df.where(col("net") > 0), order_by)
    total_net = lit(sliced_df.agg(sum_or_zero("net")).first()[0])
    ranked_df = aggregate_preceding(
        sliced_df,
        [],
        order_by,
        {"ahead": sum_aggregator(lit(1)), "net_ahead": sum_aggregator("net")},
    )
    tiers = {
        tier: col("net_ahead") * 100 < total_net * percentage
        for tier, percentage in _TIER_PERCENTAGES.items()
    }
    return ranked_df.select(
        *referrers_df.columns,
        (col("ahead") + 1).cast("int").alias("net_rank"),
        safe_divide(col("net_ahead") + col("net"), total_net).alias("cumulative_share"),
        first_matching_label(tiers, _LAST_TIER).alias("tier"),
    )


def payer_mix_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Sum insurer, insured patient, uninsured patient and waived amounts per month and service group."""
    tables = open_tables(spark, source)
    encounter_totals_df = (
        tables.service_lines.where(is_charged() & is_real("performed_at"))
        .groupBy(
            "encounter_id", month_start("performed_at").alias("month_start"), "group_id"
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("insurer_pay", "co_pay", "self_pay", "other_funding")
            )
        )
    )
    is_insured = col("payer_code").eqNullSafe(rules.INSURED_PATIENT_CODE)
    patient_pay = coalesce_zero("co_pay", MONEY) + coalesce_zero("self_pay", MONEY)
    payer_amounts = {
        "insurer_pay": col("insurer_pay"),
        "insured_patient_pay": when(is_insured, patient_pay),
        "uninsured_patient_pay": when(~is_insured, patient_pay),
        "other_funding": col("other_funding"),
    }
    payer_mix_df = (
        encounter_totals_df.join(
            tables.encounters.select("encounter_id", "payer_code"), "encounter_id"
        )
        .groupBy("month_start", "group_id")
        .agg(
            *(sum_or_zero(amount).alias(name) for name, amount in payer_amounts.items())
        )
    )
    return payer_mix_df.withColumn(
        "insurer_share", safe_divide("insurer_pay", sum(map(col, payer_amounts)))
    )


def top_items_per_month(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each month's top services and top medicines by revenue, ranked separately."""
    tables = open_tables(spark, source)
    services_df = tables.service_lines.where(
        is_charged() & is_real("performed_at")
    ).select(
        month_start("performed_at").alias("month_start"),
        col("service_code").alias("item_code"),
        line_net().alias("amount"),
    )
    bills_df = filter_cashed_bills(tables.pharmacy_bills).where(is_real("billed_at"))
    bill_months_df = bills_df.select(
        "bill_id", month_start("billed_at").alias("month_start")
    )
    medicines_df = join_bill_lines(tables.pharmacy_lines, bill_months_df)

    def aggregate_by_item(lines_df: DataFrame, ledger: str) -> DataFrame:
        grouped = lines_df.dropna(subset="item_code").groupBy(
            lit(ledger).alias("ledger"), "month_start", "item_code"
        )
        return grouped.agg(
            count("*").alias("line_count"),
            sum_or_zero("amount", HIGH_PRECISION_MONEY).alias("amount"),
        )

    revenue_df = aggregate_by_item(services_df, "service").unionByName(
        aggregate_by_item(medicines_df, "pharmacy")
    )
    top_items_df = top_per_group(
        revenue_df,
        ["ledger", "month_start"],
        [desc("amount"), "item_code"],
        limit,
        "item_rank",
    )
    return top_items_df.select(
        "ledger", "month_start", "item_rank", "item_code", "line_count", "amount"
    )


def discounts_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate discounts by reason, ignoring case and leading or trailing spaces."""
    discounts_df = (
        open_tables(spark, source)
        .service_lines.where(is_charged() & (col("other_funding") != 0))
        .groupBy("discount_reason", "encounter_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("other_funding").alias("discount"),
            F.sum("total").alias("total"),
        )
    )
    reason_totals_df = discounts_df.groupBy(
        nullif(lower(trim("discount_reason")), lit("")).alias("reason")
    ).agg(
        F.sum("line_count").alias("line_count"),
        count_distinct("encounter_id").alias("encounter_count"),
        count_distinct("discount_reason").alias("spelling_count"),
        sum_or_zero("discount").alias("discount"),
        sum_or_zero("total").alias("total_amount"),
    )
    return reason_totals_df.withColumn(
        "discount_rate", safe_divide("discount", "total_amount")
    )


def co_ordered_services(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 3,
    min_confidence: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Mine association rules between services, treating each day of an encounter as one basket.

    The rules help identify candidate service bundles and potentially missed charges.
    """
    lines_df = delivered_lines(open_tables(spark, source).service_lines).dropna(
        subset=["encounter_id", "service_id"]
    )
    dated_lines_df = lines_df.withColumn("day", to_day("performed_at"))
    rules_df = mine_association_rules(
        dated_lines_df,
        ["encounter_id", "day"],
        "service_id",
        min_baskets,
        min_confidence,
    )
    column_mapping = {
        "item": "service_id",
        "companion": "companion_id",
        "item_baskets": "service_baskets",
    }
    return rules_df.withColumnsRenamed(column_mapping)
