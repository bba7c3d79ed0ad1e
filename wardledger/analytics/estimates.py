"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from wardledger.defaults import RECORDED_HISTORY
from wardledger.functions import labels
from wardledger.functions.columns import ColumnOrName
from wardledger.functions.dates import month_start, to_day
from wardledger.functions.money import coalesce_zero, sum_or_zero
from wardledger.operators.calendar import filter_date_window, pad_with_calendar_days
from wardledger.periods import Period
from wardledger.plans.encounters import visits
from wardledger.plans.services import delivered_lines
from wardledger.sinks.loads import publish
from wardledger.sources.tables import Source, open_tables

# 2^14 buckets give a standard error of about 0.8% and at most 16 KB per sketch.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _estimate_distinct_count(sketch_column: ColumnOrName) -> Column:
    """Estimate the distinct count from a group's HyperLogLog (HLL) sketches.

    An unmerged sketch's estimate depends on insertion order. Merging the union with itself
    makes the estimate depend only on the set of values.
    """
    merged_sketch = hll_union_agg(sketch_column)
    return coalesce_zero(hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)))


def approx_distinct_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patients per service group and month. Rows with a null month hold all-time totals."""
    tables = open_tables(spark, source)
    monthly_df = (
        delivered_lines(tables.service_lines)
        .dropna(subset="group_id")
        .groupBy("encounter_id", "group_id", month_start("performed_at").alias("month"))
        .count()
        .join(
            tables.encounters.select("encounter_id", "patient_id").dropna(),
            "encounter_id",
        )
        .groupBy("group_id", "month")
        .agg(
            F.sum("count").alias("lines"),
            hll_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"),
        )
    )
    rollup_input_df = monthly_df.withColumn(
        "month_start", explode(array("month", lit(None)))
    )
    return rollup_input_df.groupBy("group_id", "month_start").agg(
        F.sum("lines").alias("line_count"),
        _estimate_distinct_count("patients").alias("patient_estimate"),
    )


def daily_patient_sketches(encounters_df: DataFrame) -> DataFrame:
    """Return one row per admission `day` with its `visit_count` and an HLL sketch of its `patients`."""
    visits_by_day = visits(encounters_df).groupBy(to_day("admitted_at").alias("day"))
    sketch = hll_sketch_agg("patient_id", _SKETCH_BITS)
    return visits_by_day.agg(count("*").alias("visit_count"), sketch.alias("patients"))


def rolling_active_patients(
    sketches_df: DataFrame, period: Period, spans: Sequence[int]
) -> DataFrame:
    """Estimate each day's active patients over trailing windows of `spans` days, using only daily sketches."""
    days_back = col("days_back")
    exploded_df = sketches_df.withColumn(
        "days_back", explode(sequence(lit(0), lit(max(spans) - 1)))
    )
    exploded_df = filter_date_window(
        exploded_df.withColumn("report_day", date_add("day", days_back)),
        "report_day",
        period,
    )
    padded_df = pad_with_calendar_days(exploded_df, period, "report_day")
    return padded_df.groupBy("report_day").agg(
        sum_or_zero(when(days_back == 0, col("visit_count")), "long").alias(
            "visit_count"
        ),
        *(
            _estimate_distinct_count(when(days_back < span, col("patients"))).alias(
                f"active_{span}"
            )
            for span in spans
        ),
    )


def approx_rolling_active_patients(
    spark: SparkSession,
    source: Source,
    period: Period = RECORDED_HISTORY,
    spans: Sequence[int] = (7, 30, 90),
    target: str | None = None,
) -> DataFrame:
    """Store the daily sketches in `target` and estimate each day's active patients from them."""
    sketches_df = publish(
        daily_patient_sketches(open_tables(spark, source).encounters),
        "daily_patient_sketches",
        target,
    )
    return rolling_active_patients(sketches_df, period, spans)


def approx_charge_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of line totals per service group and payer, without interpolation."""
    priced_lines_df = open_tables(spark, source).service_lines.where(
        (col("quantity") > 0) & isnotnull("total")
    )
    summary_df = priced_lines_df.groupBy(
        "group_id", labels.line_payer().alias("line_payer")
    ).agg(
        count("*").alias("line_count"),
        F.min("total").alias("min_total"),
        percentile_approx("total", list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("total").alias("max_total"),
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return summary_df.select(
        "group_id", "line_payer", "line_count", "min_total", *quantiles, "max_total"
    )


def approx_heavy_accounts(
    spark: SparkSession,
    source: Source,
    id_columns: Sequence[str] = ("encounter_id", "service_id", "referrer_id"),
    one_in: int = 100,
) -> DataFrame:
    """Find heavy hitters: IDs on at least `1 / one_in` of all service lines, such as shared accounts.

    A frequent-items sketch yields at most `2 * one_in` candidates per column, with no false negatives.
    A second pass counts only those candidates, so shuffle size does not grow with ID cardinality.
    """
    lines_df = open_tables(spark, source).service_lines
    candidates = lines_df.freqItems(list(id_columns), support=1 / (2 * one_in)).first()
    candidate_structs = (
        struct(
            lit(name).alias("id_column"),
            when(col(name).isin(ids), col(name)).alias("id_value"),
        )
        for name, ids in zip(id_columns, candidates)
    )
    unpivoted_df = lines_df.select(inline(array(*candidate_structs)))
    counts_df = unpivoted_df.groupBy("id_column", "id_value").agg(
        count("*").alias("line_estimate")
    )
    # Non-candidates are grouped under null, so each small window partition sums to the table's row count.
    with_totals_df = counts_df.withColumn(
        "all_lines", F.sum("line_estimate").over(Window.partitionBy("id_column"))
    )
    is_heavy_hitter = col("line_estimate") * one_in >= col("all_lines")
    return with_totals_df.where(isnotnull("id_value") & is_heavy_hitter).drop(
        "all_lines"
    )
