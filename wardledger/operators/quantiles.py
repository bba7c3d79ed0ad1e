"""Exact quantiles for groups of any size."""

import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardledger.operators.ordered import magnitude_band

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    magnitude: str | None = None,
) -> DataFrame:
    """Return the value at rank ceil(q * n) for each group and quantile q (nearest rank, no interpolation).

    A histogram of narrow bands locates the band containing the target rank, and only that band's
    distinct values are sorted. Keys and values must be non-null. If `value_col` is a struct,
    `magnitude` must name its first field, which must be numeric.
    """

    def reaches_quantile(count: Column, quantile: Fraction) -> Column:
        return count * quantile.denominator >= col("_size") * quantile.numerator

    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    counts = counts.withColumn("_band", magnitude_band(magnitude or value_col))

    group_window = Window.partitionBy(*keys)
    band_cumsum = F.sum("_count").over(group_window.orderBy("_band"))
    histogram = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_size": F.sum("_count").over(group_window),
                "_before": band_cumsum - col("_count"),
            }
        )
    )
    offset = col("_before")
    has_quantile = (
        ~reaches_quantile(offset, q) & reaches_quantile(offset + col("_count"), q)
        for q in quantiles.values()
    )
    target_bands = histogram.where(reduce(operator.or_, has_quantile)).drop("_count")

    value_cumsum = offset + F.sum("_count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    ranked = counts.join(target_bands, [*keys, "_band"]).withColumn(
        "_through", value_cumsum
    )
    aggs = (
        F.min(when(reaches_quantile(col("_through"), q), col(value_col))).alias(name)
        for name, q in quantiles.items()
    )
    return ranked.groupBy(*keys).agg(*aggs)
