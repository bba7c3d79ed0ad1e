"""Tests that join prefilters drop unmatched rows at the scan and retain every matching row."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.compare import (
    run_reference_sql,
    assert_matches_sql,
    get_physical_plan,
    collect_shuffle_metrics,
)
from tests.made_up import UNSET
from tests.sessions import session_settings
from wardledger import Period, open_tables
from wardledger.operators.id_sets import except_ids
from wardledger.operators.prefilter import (
    BLOOM_FILTER_BYTES,
    BloomFilter,
    build_prefilter,
)
from wardledger.plans.payment import payment_report, select_encounter_ids
from wardledger.sources.literals import create_literal_df
from wardledger.sql_texts import SqlLibrary

DAY = date(2025, 12, 3)
OPEN_END = date(2025, 12, 31)
PAYMENTS_OF_DAY = f"FROM ({SqlLibrary().statement('payment_approval')}) WHERE coalesce(approval_day = '{DAY}', true)"
ROWS, EVERY = 200_000, 20


def count_passing_rows(spark, max_bytes: int) -> tuple[int, int]:
    """Return the prefilter's true positive and false positive counts."""
    with session_settings(spark, {BLOOM_FILTER_BYTES: str(max_bytes)}):
        filtered_df = build_prefilter(spark.range(0, ROWS, EVERY))(
            spark.range(ROWS), "id"
        )
    assert not re.search("Exchange|Join|Python", get_physical_plan(filtered_df))
    return filtered_df.agg(
        count_if(col("id") % EVERY == 0), count_if(col("id") % EVERY > 0)
    ).first()


def test_prefilter_matches_broadcastable_ids_exactly(spark):
    filtered_df = build_prefilter(spark.range(0, 100, 10))(
        spark.range(1000), col("id") + 5
    )
    assert sorted(row.id for row in filtered_df.collect()) == list(
        range(5, 95, 10)
    ) and not collect_shuffle_metrics(filtered_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("most_bytes", "most_others"), [(1 << 20, 0.01), (10_000, 0.05), (2600, 0.45)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, most_bytes, most_others
):
    true_positives, false_positives = count_passing_rows(spark, most_bytes)
    assert true_positives == ROWS / EVERY and false_positives < most_others * (
        ROWS - true_positives
    )


@pytest.mark.usefixtures("as_if_large")
def test_prefilter_is_skipped_when_ids_exceed_bloom_filter_capacity(spark):
    assert sum(count_passing_rows(spark, 2000)) == ROWS


@pytest.mark.parametrize("values", [[], [None, 0, -1, 5, 5, -(2**63), 2**63 - 1]])
def test_bloom_filter_handles_edge_case_ids_within_size_limit(spark, values):
    ids_df = create_literal_df(spark, [(value,) for value in values], "id long")
    bloom = BloomFilter(ids_df, len(values), 5000)
    assert 4000 < 64 * len(bloom.words.first().words) <= 5000
    assert ids_df.where(bloom.may_hold("id")).count() == len(values)
    int_ids_df = spark.range(1, 1000).select(col("id").cast("int"))
    assert [
        row.id for row in int_ids_df.where(bloom.may_hold("id")).collect()
    ] == values[3:4]


@pytest.mark.parametrize("excluded", [[], [None, -64, 0, 0, 63, 99, 2**63 - 1]])
def test_except_ids_returns_exact_set_difference(spark, excluded):
    input_ids = [None, -(2**63), -65, -64, -1, 0, 1, 1, 63, 64, 10**15, 2**63 - 1]
    ids_df, excluded_df = (
        create_literal_df(spark, [(value,) for value in values], "bill_id long")
        for values in (input_ids, excluded)
    )
    assert sorted(
        row.bill_id for row in except_ids(ids_df, excluded_df).collect()
    ) == sorted({*input_ids} - {None, *excluded})


def test_consecutive_ids_are_shuffled_as_64_bit_bitmaps(spark):
    all_ids_df = spark.range(ROWS, numPartitions=5)
    remaining_df = except_ids(all_ids_df, all_ids_df.where(col("id") % EVERY > 0))
    assert sorted(row.id for row in remaining_df.collect()) == list(
        range(0, ROWS, EVERY)
    )
    assert [row_count for _, row_count in collect_shuffle_metrics(remaining_df)] == [
        2 * ROWS / 64
    ]


def test_select_encounter_ids_filters_by_approval_and_includes_orphan_bills(
    spark, hospital
):
    approvals = {0: "2025-02-05", 1: DAY, 2: "2025-02-05", 3: None, 4: UNSET}
    source = hospital(
        encounters=[
            {"encounter_id": key, "approved_at": day} for key, day in approvals.items()
        ],
        pharmacy_bills=[
            {"encounter_id": key, "cancelled": int(key == 8), "cashed_at": DAY}
            for key in (None, 2, 7, 8)
        ],
    )
    selected_df = select_encounter_ids(open_tables(spark, source), Period(DAY, DAY))
    assert sorted(row.encounter_id for row in selected_df.collect()) == [0, 1, 3, 4, 7]


@pytest.mark.usefixtures("as_if_large")
def test_short_period_limits_shuffled_service_and_pharmacy_lines(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    tables = open_tables(spark, folder)
    report_df = payment_report(tables, Period(DAY, DAY), OPEN_END)
    assert assert_matches_sql(report_df, PAYMENTS_OF_DAY, folder)

    shuffles = collect_shuffle_metrics(report_df)
    for ledger, source_df, columns in (
        ("payment_service_ledger", tables.service_lines, {"chart_id", "service_day"}),
        ("payment_pharmacy_ledger", tables.pharmacy_lines, {"bill_id"}),
    ):
        [(period_row_count,)] = run_reference_sql(
            folder,
            ledger,
            f"SELECT count(*) FROM {ledger} WHERE coalesce(approval_day = '{DAY}', true)",
        )
        assert (
            0
            < max(row_count for names, row_count in shuffles if columns <= names)
            <= period_row_count
            < source_df.count() / 2
        )


@pytest.mark.usefixtures("as_if_large")
def test_bloom_filter_false_positives_do_not_affect_payment_report(
    spark, odd_folder, monkeypatch
):
    def may_hold_with_false_positives(bloom, key):
        return original_may_hold(bloom, key) | (F.hash(key) % 2 == 0)

    original_may_hold = BloomFilter.may_hold
    monkeypatch.setattr(BloomFilter, "may_hold", may_hold_with_false_positives)
    report_df = payment_report(
        open_tables(spark, odd_folder), Period(DAY, DAY), OPEN_END
    )
    assert assert_matches_sql(report_df, PAYMENTS_OF_DAY, odd_folder)


@pytest.mark.usefixtures("as_if_large")
def test_exceeding_bloom_filter_capacity_preserves_payments_without_history_scans_in_plan(
    spark, odd_folder
):
    with session_settings(
        spark, {BLOOM_FILTER_BYTES: "0", "spark.sql.maxMetadataStringLength": "1000"}
    ):
        report_df = payment_report(
            open_tables(spark, odd_folder), Period(DAY, DAY), OPEN_END
        )
        assert not re.search(
            "(encounters|service_lines|receptions|pharmacy_bills).parquet",
            get_physical_plan(report_df),
        )
    assert assert_matches_sql(report_df, PAYMENTS_OF_DAY, odd_folder)
