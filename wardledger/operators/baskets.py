"""Pairwise association rule mining that avoids generating every item pair in large baskets."""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from wardledger.functions.money import coalesce_zero, safe_divide, sum_or_zero
from wardledger.operators.skew import skew_aware_join
from wardledger.storage import materialize

SMALL_BASKET_SIZE = 16


def mine_association_rules(
    df: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    min_baskets: int,
    min_confidence: Fraction,
    small_basket_size: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return each (`item`, `companion`) rule that meets both thresholds, with exact counts, confidence and lift.

    A basket is a set, so its size is bounded by the item catalogue. Identical baskets are deduplicated
    and weighted by frequency. Candidate pairs come from small baskets, which bound the pairs per item.
    Large baskets are only used to count existing candidates, unless an item appears in enough of them to
    form a rule from those alone. No rule is missed, so `small_basket_size` affects only performance.
    """

    def meets_thresholds(pair_count: Column) -> Column:
        meets_confidence = (
            pair_count * min_confidence.denominator
            >= col("item_baskets") * min_confidence.numerator
        )
        return (pair_count >= min_baskets) & meets_confidence

    basket_items = df.groupBy(*basket_keys).agg(
        sort_array(collect_set(item_col)).alias("items")
    )
    baskets = materialize(basket_items.groupBy("items").agg(count("*").alias("weight")))
    total_baskets = baskets.agg(sum_or_zero("weight", "long")).first()[0]

    exploded = baskets.withColumn(
        "large", size("items") > small_basket_size
    ).withColumn("item", explode("items"))
    item_counts = materialize(
        exploded.groupBy("item").agg(
            F.sum("weight").alias("item_baskets"),
            sum_or_zero(when(col("large"), col("weight")), "long").alias("in_large"),
        )
    )
    confidence = safe_divide("pair_baskets", "item_baskets")
    companion_counts = item_counts.select("item", "item_baskets").toDF(
        "companion", "companion_baskets"
    )
    return (
        _find_frequent_pairs(exploded, item_counts, meets_thresholds)
        .join(companion_counts, "companion")
        .select(
            "item",
            "companion",
            "pair_baskets",
            "item_baskets",
            confidence.alias("confidence"),
            safe_divide(
                confidence, safe_divide("companion_baskets", lit(total_baskets))
            ).alias("lift"),
        )
    )


def _find_frequent_pairs(
    exploded: DataFrame,
    item_counts: DataFrame,
    meets_thresholds: Callable[[Column], Column],
) -> DataFrame:
    """Generate candidate pairs that could meet the thresholds, then add their counts from the deferred baskets."""
    exploded = skew_aware_join(exploded, item_counts, "item", "inner")
    is_deferred = col("large") & ~meets_thresholds(col("in_large"))
    pairs = _count_shared_baskets(exploded.where(~is_deferred), col("items"), "seen")
    candidates = materialize(
        pairs.join(item_counts, "item").where(
            meets_thresholds(col("seen") + col("in_large"))
        )
    )

    candidates_by_item = candidates.groupBy("item").agg(
        collect_list("companion").alias("wanted")
    )
    deferred_items = skew_aware_join(
        exploded.where(is_deferred), candidates_by_item, "item", "inner"
    )
    deferred_counts = _count_shared_baskets(
        deferred_items, array_intersect("items", "wanted"), "confirmed"
    )

    joined = candidates.join(deferred_counts, ["item", "companion"], "left")
    pair_count = col("seen") + coalesce_zero("confirmed")
    return joined.where(meets_thresholds(pair_count)).withColumn(
        "pair_baskets", pair_count
    )


def _count_shared_baskets(
    exploded: DataFrame, companions: Column, output_col: str
) -> DataFrame:
    pairs = exploded.select("item", explode(companions).alias("companion"), "weight")
    return (
        pairs.where(col("item") != col("companion"))
        .groupBy("item", "companion")
        .agg(F.sum("weight").alias(output_col))
    )
