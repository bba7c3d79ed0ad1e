"""Pharmacy reports: sales by channel, prescription fill rates and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from wardledger import rules
from wardledger.functions.dates import is_real, month_start
from wardledger.functions.money import (
    HIGH_PRECISION_MONEY,
    safe_divide,
    sale_amount,
    sum_or_zero,
)
from wardledger.operators.quantiles import MEDIAN, exact_quantiles
from wardledger.operators.skew import skew_aware_join, shuffle_partitions
from wardledger.plans.clinical import prescribed_drugs
from wardledger.plans.pharmacy import filter_cashed_bills, is_retail
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import materialize


def pharmacy_channel_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute bill counts, sales, returns and the exact median bill per month and channel (retail or prescribed)."""
    tables = open_tables(spark, source)
    group_keys = ["month_start", "channel"]
    amount = sale_amount()
    bill_totals_df = tables.pharmacy_lines.groupBy("bill_id").agg(
        count("*").alias("line_count"),
        sum_or_zero(when(amount > 0, amount), HIGH_PRECISION_MONEY).alias("sold"),
        sum_or_zero(when(amount < 0, amount), HIGH_PRECISION_MONEY).alias("returned"),
    )
    bills_df = filter_cashed_bills(tables.pharmacy_bills).where(is_real("billed_at"))
    channels_df = bills_df.select(
        "bill_id",
        month_start("billed_at"),
        when(is_retail(), "retail").otherwise("prescribed"),
    )
    sales_df = materialize(
        bill_totals_df.join(channels_df.toDF("bill_id", *group_keys), "bill_id").drop(
            "bill_id"
        )
    )

    totals_df = sales_df.groupBy(*group_keys).agg(
        count("*").alias("bill_count"),
        *(F.sum(name).alias(name) for name in ("line_count", "sold", "returned"))
    )
    net_sales_df = sales_df.withColumn(
        "value", (col("sold") + col("returned")).cast(HIGH_PRECISION_MONEY)
    )
    return totals_df.join(
        exact_quantiles(net_sales_df, group_keys, "value", {"median_bill": MEDIAN}),
        group_keys,
    )


def prescription_fill_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each medicine's prescriptions filled at this pharmacy, counting each encounter once."""
    tables = open_tables(spark, source)
    join_keys = ["encounter_id", "medicine_id"]
    prescribed_df = prescribed_drugs(tables.service_lines).select(*join_keys).distinct()
    bills_df = filter_cashed_bills(tables.pharmacy_bills).where(
        col("encounter_id") != rules.NO_ID
    )
    sales_df = skew_aware_join(
        tables.pharmacy_lines.where(col("quantity") > 0), bills_df, "bill_id", "inner"
    )
    filled_df = sales_df.select(*join_keys).distinct().withColumn("filled", lit(True))
    counts_df = (
        prescribed_df.join(filled_df, join_keys, "left")
        .groupBy("medicine_id")
        .agg(
            count("*").alias("prescribed_count"), count("filled").alias("filled_count")
        )
    )
    return counts_df.withColumn(
        "fill_rate", safe_divide("filled_count", "prescribed_count")
    )


def frequent_medicine_sets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Mine frequent itemsets of two or more medicines from cashed bills using parallel FP-growth."""
    tables = open_tables(spark, source)
    sales_df = tables.pharmacy_lines.where(
        (col("quantity") > 0) & isnotnull("medicine_id")
    )
    bill_items_df = sales_df.groupBy("bill_id").agg(
        collect_set("medicine_id").alias("items")
    )
    baskets_df = materialize(
        bill_items_df.join(
            filter_cashed_bills(tables.pharmacy_bills), "bill_id", "left_semi"
        ).select("items")
    )

    total_baskets = baskets_df.count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    # FPGrowth rounds minSupport * total_baskets up; subtracting 0.5 makes the result exactly min_count.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / max(total_baskets, 1), 1.0),
        numPartitions=shuffle_partitions(spark),
    )
    itemsets_df = fp_growth.fit(baskets_df).freqItemsets.where(
        (size("items") > 1) & (col("freq") >= min_count)
    )
    return itemsets_df.select(
        sort_array("items").alias("medicine_ids"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        safe_divide("freq", lit(total_baskets)).alias("support"),
    )
