"""Detect bills whose services are anomalous for their diagnosis, so they can be reviewed before approval."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    log,
    nullif,
    sqrt,
    struct,
)

from wardledger.functions import labels
from wardledger.functions.dates import is_real
from wardledger.functions.money import is_charged, line_net, sum_or_zero
from wardledger.operators.ordered import number_rows
from wardledger.operators.skew import skew_aware_join
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import materialize

_PEER_GROUP_KEYS = ("diagnosis", "care_type")
# Pseudo-count, in bills, for smoothing each peer group's service frequencies towards the hospital-wide ones.
_SMOOTHING_BILLS = 20


def unusual_bill_review(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every billed encounter by how far its services deviate from those of its peer group.

    Peers share the main diagnosis and care type; a missing diagnosis is treated as its own value. A
    service's surprisal is the negative log of its leave-one-out frequency among peers. `departure` is
    the sum of the services' excess surprisal divided by the square root of the service count, so a
    typical bill scores about 0 regardless of length. `oddest_service_id` is the most anomalous service.
    Fully reversed services are excluded.
    """
    tables = open_tables(spark, source)
    billed_services = (
        tables.service_lines.where(is_charged() & isnotnull("service_id"))
        .groupBy("encounter_id", "service_id")
        .agg(F.sum("quantity").alias("quantity"), sum_or_zero(line_net()).alias("net"))
        .where(col("quantity") > 0)
    )
    encounters = tables.encounters.select(
        "encounter_id",
        coalesce("main_icd10", lit("")).alias("diagnosis"),
        labels.care_type().alias("care_type"),
        (~is_real("approved_at")).alias("awaits_approval"),
    )
    items = materialize(
        billed_services.join(encounters, "encounter_id").drop("quantity")
    )

    scored_items = skew_aware_join(
        items,
        materialize(_compute_excess_surprisal(items)),
        ["service_id", *_PEER_GROUP_KEYS],
        "inner",
    )
    bills = scored_items.groupBy(*encounters.columns).agg(
        F.count("*").alias("service_count"),
        sum_or_zero("net").alias("net"),
        F.max(struct("excess", "net", "service_id"))["service_id"].alias(
            "oddest_service_id"
        ),
        F.round(F.sum("excess") / sqrt(F.count("*")), 6).alias("departure"),
    )
    ranked = number_rows(bills, [desc("departure"), "encounter_id"], "review_rank")
    return ranked.withColumn(
        "diagnosis", nullif("diagnosis", lit(""))
    ).withColumnRenamed("diagnosis", "main_icd10")


def _compute_excess_surprisal(items: DataFrame) -> DataFrame:
    """Compute each service's surprisal in each peer group, minus the mean over the group's billed services.

    The window functions run on aggregated data, with one row per peer group and service.
    """
    group_sizes = materialize(
        items.groupBy(*_PEER_GROUP_KEYS).agg(
            count_distinct("encounter_id").alias("bills")
        )
    )
    total_bills = group_sizes.agg(sum_or_zero("bills", "long")).first()[0]
    service_counts = (
        items.groupBy(*_PEER_GROUP_KEYS, "service_id")
        .count()
        .join(group_sizes, list(_PEER_GROUP_KEYS))
    )
    count = col("count")

    overall_rate = F.sum(count).over(Window.partitionBy("service_id")) / total_bills
    leave_one_out_rate = (count - 1 + overall_rate * _SMOOTHING_BILLS) / (
        col("bills") - 1 + _SMOOTHING_BILLS
    )
    peer_window = Window.partitionBy(*_PEER_GROUP_KEYS)
    surprisal = col("surprise")
    excess = surprisal - F.sum(surprisal * count).over(peer_window) / F.sum(count).over(
        peer_window
    )
    return service_counts.withColumn("surprise", -log(leave_one_out_rate)).select(
        *_PEER_GROUP_KEYS, "service_id", excess.alias("excess")
    )
