"""Tests that bucketed snapshots join lines to encounters without a shuffle and still salt skewed accounts."""

from datetime import date

import pytest
from pyspark.sql.functions import desc

from tests.compare import assert_matches_sql, assert_same_rows, collect_shuffle_metrics
from tests.sessions import session_settings
from wardledger import Period, open_tables
from wardledger.defaults import REPORTING_YEAR
from wardledger.jobs.extracts import take_snapshot
from wardledger.operators.skew import HOT_KEY_ROWS
from wardledger.plans.payment import (
    payment_report,
    select_encounter_ids,
    materialize_activity,
)
from wardledger.plans.revenue import pharmacy_ledger, revenue_report, service_ledger
from wardledger.sources.buckets import BUCKETED_TABLES, read_buckets
from wardledger.sql_texts import SqlLibrary
from wardledger.steps.matching import line_patients
from wardledger.storage import Folder

BUCKETS = 4
SKEWED_ACCOUNT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    HOT_KEY_ROWS: "500",
}


@pytest.fixture(scope="module")
def exports(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def snapshot(spark, exports, tmp_path_factory) -> str:
    with session_settings(spark, SKEWED_ACCOUNT_SETTINGS):
        return take_snapshot(
            spark,
            exports,
            str(tmp_path_factory.mktemp("snapshots") / "it's here"),
            BUCKETS,
        )


def test_encounter_join_shuffles_only_hot_key_rows(spark, exports, snapshot):
    lines_df = open_tables(spark, exports).service_lines
    _, hot_row_count = (
        lines_df.groupBy("encounter_id").count().orderBy(desc("count")).first()
    )
    with session_settings(spark, SKEWED_ACCOUNT_SETTINGS):
        joined_df = line_patients(spark, snapshot)
        shuffles = collect_shuffle_metrics(joined_df)
    assert [count for columns, count in shuffles if "service_id" in columns] == [
        hot_row_count
    ]
    assert len(shuffles) == 2 and all("_salt" in columns for columns, _ in shuffles)
    assert_same_rows(joined_df.collect(), line_patients(spark, exports).collect())


def test_payment_report_matches_sql_and_aggregates_bucketed_lines_without_shuffle(
    spark, exports, snapshot
):
    with session_settings(spark, SKEWED_ACCOUNT_SETTINGS):
        report_df = payment_report(
            open_tables(spark, snapshot), REPORTING_YEAR, date(2025, 12, 31)
        )
        assert assert_matches_sql(
            report_df, SqlLibrary().statement("payment_approval"), exports
        )
        [partial_sum_count] = [
            count
            for columns, count in collect_shuffle_metrics(report_df)
            if {"chart_id", "sum"} <= columns
        ]
    _, skewed_tables = read_buckets(Folder(spark, snapshot))
    assert partial_sum_count <= skewed_tables["service_lines"].count()


def test_without_filter_out_of_period_bucketed_lines_are_dropped_without_shuffle(
    spark, snapshot, monkeypatch
):
    tables = open_tables(spark, snapshot)
    day = date(2025, 12, 3)
    ids_df = select_encounter_ids(tables, Period(day, day))
    monkeypatch.setattr("wardledger.plans.payment.materialize", lambda df: df)
    with session_settings(spark, SKEWED_ACCOUNT_SETTINGS):
        activity = materialize_activity(tables, ids_df)
        lines_df = activity.service_lines
        shuffled_lines = sum(
            count
            for columns, count in collect_shuffle_metrics(lines_df)
            if "total" in columns
        )
        shuffled_bills = sum(
            count
            for columns, count in collect_shuffle_metrics(activity.pharmacy_bills)
            if "bill_id" in columns
        )
    _, skewed_tables = read_buckets(Folder(spark, snapshot))
    assert (shuffled_lines, shuffled_bills) == (
        skewed_tables["service_lines"].count(),
        skewed_tables["pharmacy_bills"].count(),
    )
    assert (
        len(lines_df.collect())
        == tables.service_lines.join(ids_df, "encounter_id").count()
    )


def test_bucketed_revenue_report_matches_sql(spark, exports, snapshot):
    report_df = revenue_report(open_tables(spark, snapshot), REPORTING_YEAR)
    assert assert_matches_sql(
        report_df, SqlLibrary().statement("revenue_detail"), exports
    )


def test_service_ledger_for_period_joins_bucketed_lines_to_encounters_without_shuffle(
    spark, exports, snapshot
):
    march = Period(date(2025, 3, 1), date(2025, 3, 31))
    predicate = f"admission_day BETWEEN '{march.start}' AND '{march.end}'"
    with session_settings(spark, SKEWED_ACCOUNT_SETTINGS):
        ledger_df = service_ledger(spark, snapshot, march)
        assert assert_matches_sql(
            ledger_df,
            f"FROM ({SqlLibrary().statement('service_ledger')}) WHERE {predicate}",
            exports,
        )
        shuffles = collect_shuffle_metrics(ledger_df)
    _, skewed_tables = read_buckets(Folder(spark, snapshot))
    for name, own_column, other_column in (
        ("service_lines", "total", "patient_name"),
        ("encounters", "patient_name", "total"),
    ):
        pre_join_counts = [
            count
            for columns, count in shuffles
            if own_column in columns and not columns & {other_column, "_salt"}
        ]
        assert max(pre_join_counts, default=0) <= skewed_tables[name].count()
    assert (
        sum({"patient_amount", "patient_name"} <= columns for columns, _ in shuffles)
        == 1
    )


def test_bucketed_bills_join_encounters_checkins_and_specialties_without_shuffle(
    spark, exports, snapshot
):
    with session_settings(spark, SKEWED_ACCOUNT_SETTINGS):
        ledger_df = pharmacy_ledger(spark, snapshot)
        assert assert_matches_sql(
            ledger_df, SqlLibrary().statement("pharmacy_ledger"), exports
        )
        shuffles = collect_shuffle_metrics(ledger_df)
    bucketed_df, skewed_df = (
        part["pharmacy_bills"] for part in read_buckets(Folder(spark, snapshot))
    )
    assert bucketed_df.where("encounter_id = 0").isEmpty()
    assert (
        max(count for columns, count in shuffles if "cashed_at" in columns)
        <= skewed_df.count()
        < bucketed_df.count() / 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_bucketed_ledgers_match_sql_with_null_and_hot_join_keys(
    spark, odd_folder, tmp_path
):
    snapshot_path = take_snapshot(spark, odd_folder, str(tmp_path), BUCKETS)
    for ledger_fn in (service_ledger, pharmacy_ledger):
        assert assert_matches_sql(
            ledger_fn(spark, snapshot_path),
            SqlLibrary().statement(ledger_fn.__name__),
            odd_folder,
        )


def test_snapshot_missing_bucketed_tables_is_read_as_unbucketed(spark, tmp_path):
    (tmp_path / "_buckets.json").write_text('{"buckets": 4}')
    assert not open_tables(spark, str(tmp_path)).is_bucketed


def test_replacing_bucketed_table_disables_bucketing(spark, snapshot):
    tables = open_tables(spark, snapshot)
    assert tables.replacing(charts=tables.charts.limit(0)).is_bucketed
    without_lines = tables.replacing(service_lines=tables.service_lines.limit(0))
    assert without_lines.by_encounter(lambda part: part.service_lines).isEmpty()
    assert (
        tables.narrowed([], "receptions")
        .by_encounter(lambda part: part.receptions)
        .isEmpty()
    )


def test_snapshot_matches_source_and_leaves_no_persistent_catalog_tables(
    spark, exports, snapshot
):
    bucketed_tables, _ = read_buckets(Folder(spark, snapshot))
    for name in BUCKETED_TABLES:
        assert len(bucketed_tables[name].inputFiles()) == BUCKETS
        assert_same_rows(
            open_tables(spark, snapshot)[name].collect(),
            open_tables(spark, exports)[name].collect(),
        )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "keys", [[], [None] * 30 + [7] * 30 + [1, 1, 99]], ids=["empty", "hot nulls"]
)
def test_bucketing_handles_empty_tables_and_hot_null_keys(
    spark, hospital, tmp_path, keys
):
    source = hospital(
        service_lines=[{"encounter_id": key} for key in keys],
        encounters=[{"encounter_id": key, "patient_id": key} for key in (1, 7) if keys],
    )
    joined_df = line_patients(
        spark, take_snapshot(spark, source, str(tmp_path), BUCKETS)
    )
    assert_same_rows(
        joined_df.collect(),
        [(key, None, None if key == 99 else key, None) for key in keys],
    )
