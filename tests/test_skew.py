"""Tests that skew handling distributes hot keys across partitions without changing results."""

from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    current_date,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tests.compare import get_physical_plan
from tests.sessions import session_settings
from wardledger import open_tables
from wardledger.defaults import REPORTING_YEAR
from wardledger.jobs.runner import DEFAULT_REPORTS, built_in_reports
from wardledger.operators.range_bounds import repartition_by_bounds
from wardledger.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    skew_aware_join,
    repeat_rows,
    materialize_for_join,
)
from wardledger.plans.revenue import ledger_bounds, sort_ledger
from wardledger.storage import materialize

ROWS, PARTITIONS = 30_000, 32


@pytest.fixture
def many_partitions(spark, as_if_large):
    settings = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def lines(spark):
    """Return a skewed DataFrame: a third of the rows have key 7, a third a null key, and the rest unique keys."""
    bucket = col("id") % 3
    return spark.range(0, ROWS, 1, PARTITIONS).select(
        when(bucket == 0, 7).when(bucket == 1, col("id")).alias("key")
    )


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_key_below_row_threshold_is_not_hot_regardless_of_share(lines):
    assert find_hot_keys(lines, "key") == {}


@pytest.mark.usefixtures("many_partitions")
def test_salt_count_is_proportional_to_hot_key_frequency(spark):
    df = spark.range(3200).selectExpr(
        "if(id < 1600, -1, if(id < 2000, NULL, id div 50)) AS key"
    )
    assert find_hot_keys(df, "key") == {-1: 64, None: 16}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", DEFAULT_REPORTS)
def test_report_samples_each_table_once_per_key(spark, odd_folder, monkeypatch, name):
    df_class = type(spark.range(0))
    sampled_plan_hashes = []
    original_sample = df_class.sample

    def spy_sample(df, *args, **kwargs):
        sampled_plan_hashes.append(df.semanticHash())
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "sample", spy_sample)
    built_in_reports()[name](open_tables(spark, odd_folder), REPORTING_YEAR)
    assert len(set(sampled_plan_hashes)) == len(sampled_plan_hashes) > 0


@pytest.mark.usefixtures("many_partitions")
def test_skew_aware_join_distributes_hot_key_across_partitions(spark, lines):
    parent_df = spark.range(ROWS).toDF("key")
    assert get_max_partition_rows(lines.join(parent_df, "key", "left")) > ROWS / 3
    assert get_max_partition_rows(skew_aware_join(lines, parent_df, "key")) < ROWS / 10


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 8])
def test_salted_join_matches_unsalted_join(spark, lines, how, first_key):
    parent_df = spark.range(2 * first_key, 200).selectExpr(
        "id div 2 AS key", "id AS version"
    )
    salted_df = skew_aware_join(lines, parent_df, "key", how)
    unsalted_df = lines.join(parent_df, "key", how)
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_broadcasts_only_tables_of_known_small_size(spark, lines):
    large_df = spark.range(10**10).toDF("key")
    unknown_size_df = spark.createDataFrame([(1,)], "key long")
    assert [
        fits_broadcast(df) for df in (spark.range(5), large_df, unknown_size_df)
    ] == [True, False, False]
    assert "Broadcast" not in get_physical_plan(skew_aware_join(lines, large_df, "key"))


def test_small_aggregate_of_large_table_is_broadcastable_once_materialized(spark):
    summary_df = spark.range(5_000_000).selectExpr("id % 5 AS key").distinct()
    assert (
        fits_broadcast(summary_df),
        fits_broadcast(materialize_for_join(summary_df)),
    ) == (False, True)


@pytest.mark.usefixtures("many_partitions")
def test_repeat_rows_distributes_high_fanout_across_partitions(spark):
    repeated_df = repeat_rows(spark.range(3), col("id") * 50_000, "copy", spread=True)
    summary_df = repeated_df.groupBy("id").agg(
        count("*"), count_distinct("copy"), F.max("copy")
    )
    assert sorted(summary_df.collect()) == [
        (0, 1, 1, 1),
        (1, 50_000, 50_000, 50_000),
        (2, 100_000, 100_000, 100_000),
    ]
    assert get_max_partition_rows(repeated_df) < 20_000


@pytest.mark.usefixtures("many_partitions")
def test_repeat_rows_repartitions_only_high_fanout_rows(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("origin", floor(col("id") / 250))
    repeated_df = repeat_rows(
        df, when(col("id") == 0, 50_000).otherwise(2), "copy", spread=True
    )
    shuffled_df = repeated_df.withColumn("now", spark_partition_id()).where(
        "now != origin"
    )
    assert shuffled_df.select("id").distinct().collect() == [(0,)]


@pytest.mark.usefixtures("many_partitions")
def test_sort_ledger_splits_duplicate_rows_across_partitions(lines):
    ledger_df = lines.select(
        col("key").alias("encounter_id"),
        current_date().alias("service_day"),
        lit("x").alias("item_code"),
    )
    materialized_df = materialize(sort_ledger(ledger_df))
    assert (
        materialized_df.groupBy("_metadata.file_name")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < ROWS / 10
    )


@pytest.mark.usefixtures("many_partitions")
def test_range_bounds_from_source_keys_sort_ledger_and_split_skewed_day_and_bill(
    spark, hospital
):
    base_df = spark.range(0, ROWS, 1, PARTITIONS).withColumn(
        "item_code", (col("id") % 101).cast("string")
    )
    services_df = base_df.where("id % 3 < 2").selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 1000 - 500, 0)) AS encounter_id",
        "if(id % 3 = 0, DATE '2025-03-05', date_add(DATE '0001-01-01', nullif(int(id % 7), 0))) AS performed_at",
        "item_code",
    )
    sales_df = base_df.where("id % 3 = 2").selectExpr("1L AS bill_id", "item_code")
    source = hospital(
        pharmacy_bills=[{"bill_id": 1, "encounter_id": 0, "billed_at": "2025-03-05"}]
    )
    bounds = ledger_bounds(
        open_tables(spark, source).replacing(
            service_lines=services_df, pharmacy_lines=sales_df
        )
    )

    ledger_df = services_df.union(
        sales_df.selectExpr("NULL", "DATE '2025-03-05'", "item_code")
    )
    sorted_df = sort_ledger(
        ledger_df.withColumnRenamed("performed_at", "service_day"), bounds
    )
    keys = [
        [(value is None, value) for value in row[:2]] for row in sorted_df.collect()
    ]
    assert (
        len(keys) == ROWS
        and keys == sorted(keys)
        and get_max_partition_rows(sorted_df) < 2 * ROWS / PARTITIONS
    )


@pytest.mark.parametrize(
    "bounds", [[], [[3, 0]], [[-1, 0], [2, 1], [2, 1], [2, 2], [7, 0]]]
)
def test_repartition_by_bounds_assigns_rows_by_key_range(spark, bounds):
    partitioned_df = repartition_by_bounds(
        spark.range(20), array(expr("id div 3"), col("id") % 3), bounds
    )
    actual = partitioned_df.select("id", spark_partition_id()).collect()
    assert sorted(actual) == [
        (row_id, bisect_right(bounds, list(divmod(row_id, 3)))) for row_id in range(20)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_recomputing_lost_shuffle_output_does_not_drop_or_duplicate_rows(spark):
    df = spark.range(0, 3000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key", "CAST(id AS decimal) AS amount"
    )
    joined_rdd = (
        skew_aware_join(df.repartition("id"), spark.range(3000).toDF("key"), "key")
        .select("id")
        .rdd
    )
    sc = spark.sparkContext
    rows_before_loss = sc.runJob(joined_rdd, list, range(PARTITIONS // 2))

    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = sc.runJob(joined_rdd, list, range(PARTITIONS // 2, PARTITIONS))
    assert sorted(row.id for row in rows_before_loss + rows_after_loss) == list(
        range(3000)
    )
