"""Tests for the physical plans of the reports."""

import re
from datetime import date

import pytest

from tests.compare import assert_same_rows, get_physical_plan
from tests.sessions import session_settings, collect_stage_metrics
from wardledger import open_tables
from wardledger.analytics.revenue import sales_owner_monthly_revenue
from wardledger.defaults import REPORTING_YEAR, SCHEDULED_RUN_DAY
from wardledger.jobs.runner import DEFAULT_REPORTS, built_in_reports
from wardledger.operators.prefilter import build_prefilter
from wardledger.operators.range_bounds import compute_range_bounds
from wardledger.operators.skew import HOT_KEY_ROWS, source_bytes
from wardledger.periods import Period, resolve_period
from wardledger.plans import followup, revenue
from wardledger.plans.narrowing import narrow_for_revenue
from wardledger.plans.payment import (
    payment_report,
    prefilter_activity,
    select_encounter_ids,
)
from wardledger.plans.treatments import first_treatment_per_chart
from wardledger.sources.literals import create_literal_df
from wardledger.sources.ranges import compute_covering_ranges, in_ranges


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Scan parquet", node) and f"/{table}.parquet" in node
    ]


def run_without_prefilter(name: str, tables, period: Period) -> list:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            revenue, "narrow_for_revenue", lambda unfiltered, *_, **__: unfiltered
        )
        patch.setattr(followup, "narrow_for_followup", lambda unfiltered, _: unfiltered)
        return built_in_reports()[name](tables, period).collect()


@pytest.mark.parametrize("name", DEFAULT_REPORTS)
def test_reports_avoid_non_equi_joins_python_udfs_and_single_partition(
    spark, odd_folder, name
):
    plan = get_physical_plan(
        built_in_reports()[name](open_tables(spark, odd_folder), REPORTING_YEAR)
    )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", DEFAULT_REPORTS)
def test_large_tables_are_not_broadcast_and_service_lines_are_scanned_at_most_twice(
    spark, odd_folder, name
):
    report_df = built_in_reports()[name](open_tables(spark, odd_folder), REPORTING_YEAR)
    report_df.collect()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        final_plan = get_physical_plan(report_df, "simple").split(
            "\n+- == Initial Plan =="
        )[0]
    assert "Broadcast" not in final_plan
    assert 1 <= final_plan.count("/service_lines.parquet") <= 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_folder):
    plan = get_physical_plan(sales_owner_monthly_revenue(spark, odd_folder))
    assert any(
        "GreaterThanOrEqual(admitted_at,2025-01-01" in scan
        for scan in find_table_scans(plan, "encounters")
    )
    [lines_scan] = find_table_scans(plan, "service_lines")
    assert "service_name" not in lines_scan and "Not(EqualTo(quantity" in lines_scan
    assert not find_table_scans(plan, "treatments")


@pytest.mark.parametrize("name", ["revenue_detail", "patient_followup"])
@pytest.mark.parametrize("day", [date(2025, 12, 3), date(2025, 12, 4)])
def test_prefilter_preserves_results_with_unordered_ids(spark, odd_folder, name, day):
    tables = open_tables(spark, odd_folder)
    prefiltered_df = built_in_reports()[name](tables, Period(day, day))
    assert_same_rows(
        prefiltered_df.collect(), run_without_prefilter(name, tables, Period(day, day))
    )


@pytest.mark.parametrize("name", ["revenue_detail", "patient_followup"])
def test_short_period_pushes_down_encounter_filter_and_preserves_results(
    spark, data_dir, name
):
    tables = open_tables(spark, str(data_dir / "sf0.01"))
    period = resolve_period(None, SCHEDULED_RUN_DAY)
    prefiltered_df = built_in_reports()[name](tables, period)
    assert all(
        "GreaterThanOrEqual(encounter_id," in scan
        for scan in find_table_scans(get_physical_plan(prefiltered_df), "service_lines")
    )
    assert_same_rows(
        prefiltered_df.collect(), run_without_prefilter(name, tables, period)
    )


def test_covering_ranges_include_all_sparse_ids(spark):
    edge_cases_df = create_literal_df(
        spark, [(None,), (0,), (-(2**63),), (2**63 - 1,)], "id long"
    )
    ids_df = (
        spark.range(30_000)
        .selectExpr("id * id * id - 1000000 AS id")
        .union(edge_cases_df)
    )
    ranges = compute_covering_ranges(ids_df, ids_df.limit(0).toDF("none"))
    assert (
        len(ranges["id"]) <= 16
        and ids_df.where(in_ranges(ranges["id"])).count() == 30_003
    )
    assert ids_df.where(in_ranges(ranges["none"])).isEmpty()


def test_outlier_id_does_not_widen_single_day_prefilter(spark, hospital):
    day = date(2025, 3, 5)
    keys = range(10**8, 10**8 + 1000)
    expected_ids = {keys[3], *keys[900:910]}
    source = hospital(
        encounters=[
            {
                "encounter_id": key,
                "admitted_at": day if key in expected_ids else "2025-01-01",
            }
            for key in keys
        ],
        service_lines=[
            {"encounter_id": key, "chart_id": key, "invoice_id": key} for key in keys
        ],
        charts=[{"chart_id": key} for key in keys],
        invoices=[{"invoice_id": key} for key in keys],
        treatments=[
            {"treatment_id": key, "chart_id": key, "treated_at": "2020-01-01"}
            for key in keys
        ],
    )
    prefiltered_tables = narrow_for_revenue(
        open_tables(spark, source), Period(day, day)
    )
    for name in ("service_lines", "charts", "invoices", "treatments"):
        assert {row[0] for row in prefiltered_tables[name].collect()} == expected_ids


def steps(plan: str, node_type: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) \w*{node_type}", node)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_chart_treatment_and_invoice_shuffles_exclude_patient_columns(
    spark, odd_folder
):
    shuffles = steps(
        get_physical_plan(
            revenue.revenue_report(open_tables(spark, odd_folder), REPORTING_YEAR)
        ),
        "Exchange",
    )
    parent_shuffles = [
        node
        for node in shuffles
        if re.search(r"hashpartitioning\((chart|treatment|invoice)_id", node)
    ]
    assert parent_shuffles and not any(
        re.search("patient_name|phone|address|_checkins", node)
        for node in parent_shuffles
    )


def test_revenue_report_sorts_with_one_shuffle_that_excludes_lookup_columns(
    spark, odd_folder
):
    plan = get_physical_plan(
        revenue.revenue_report(open_tables(spark, odd_folder), REPORTING_YEAR)
    )
    [range_shuffle] = [
        node
        for node in steps(plan, "Exchange")
        if "shufflepartitionidpassthrough" in node
    ]
    assert "rangepartitioning" not in plan
    assert not re.search(
        "(referrer_name|subgroup_name|ordering_room|performing_doctor|sales_owner)#",
        range_shuffle,
    )


@pytest.mark.usefixtures("as_if_large")
def test_chart_aggregates_exclude_text_columns(spark, odd_folder):
    plan = get_physical_plan(
        followup.followup_report(open_tables(spark, odd_folder), REPORTING_YEAR)
    )
    text_aggregates = [
        node for node in steps(plan, "Aggregate") if "lab_summary" in node
    ]
    assert text_aggregates and all(
        "appointment_day" in node for node in text_aggregates
    )


def test_payment_report_aggregates_only_lines_of_approved_and_pending_encounters(
    spark, hospital, odd_folder
):
    approvals = {1: "2025-03-05", 2: "2025-02-05", 3: None, 4: "2001-01-01"}
    source = hospital(
        encounters=[
            {"encounter_id": key, "approved_at": day} for key, day in approvals.items()
        ],
        service_lines=[
            {"encounter_id": key, "performed_at": "2019-01-01"} for key in approvals
        ],
        receptions=[{"encounter_id": key} for key in approvals],
    )
    march = Period(date(2025, 3, 1), date(2025, 3, 31))
    tables = open_tables(spark, source)
    prefiltered_tables = prefilter_activity(
        tables, build_prefilter(select_encounter_ids(tables, march))
    )
    for df in (prefiltered_tables.service_lines, prefiltered_tables.receptions):
        assert sorted(row.encounter_id for row in df.collect()) == [1, 3, 4]

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            payment_report(open_tables(spark, odd_folder), march), "simple"
        )
    plan_above_scan = plan[: plan.index("/service_lines.parquet")]
    assert "LeftSemi" in plan_above_scan[plan_above_scan.rindex("partial_sum") :]


def test_first_treatment_applies_window_group_limit_before_shuffle(spark, odd_folder):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_physical_plan(first_treatment_per_chart(spark, odd_folder)),
    )


def assert_lines_are_shuffled_once(
    spark, folder: str, options: revenue.RevenueOptions
) -> None:
    """Assert one shuffle of the lines, unchanged rows and sorted output when only lookup tables can be broadcast."""
    tables = open_tables(spark, folder)
    expected = revenue.revenue_report(tables, REPORTING_YEAR, options).collect()
    threshold = max(
        2 * source_bytes(tables.lookups), source_bytes(tables.sales_assignments)
    )
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(threshold), HOT_KEY_ROWS: "300"},
    ):
        report_df = revenue.revenue_report(
            open_tables(spark, folder), REPORTING_YEAR, options
        )
        [lines_shuffle] = [
            node
            for node in steps(get_physical_plan(report_df), "Exchange")
            if "discount_reason#" in node
        ]
        rows = report_df.collect()
    assert not re.search("(patient_name|phone|address)#", lines_shuffle)
    assert_same_rows(rows, expected)
    sort_keys = [
        [(value is None, value) for value in (row.encounter_id, row.service_day)]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_revenue_lines_are_shuffled_once_for_joins_and_sort(spark, odd_folder):
    assert_lines_are_shuffled_once(spark, odd_folder, revenue.FULL_REPORT)


def test_revenue_by_treating_doctor_shuffles_lines_once(spark, odd_folder):
    assert_lines_are_shuffled_once(spark, odd_folder, revenue.BY_TREATING_DOCTOR)


@pytest.mark.usefixtures("as_if_large")
def test_services_and_sales_share_one_encounters_shuffle(spark, odd_folder):
    with session_settings(spark, {HOT_KEY_ROWS: "300"}):
        plan = get_physical_plan(
            revenue.revenue_rows(
                open_tables(spark, odd_folder),
                REPORTING_YEAR,
                revenue.BY_TREATING_DOCTOR,
            )
        )
    [encounters_shuffle] = [
        node for node in steps(plan, "Exchange") if "gender_code#" in node
    ]
    assert "shufflepartitionidpassthrough" in encounters_shuffle
    assert (
        len(find_table_scans(plan, "encounters"))
        == len(find_table_scans(plan, "receptions"))
        == 1
    )


def test_range_size_is_bounded_with_few_shuffle_partitions(spark):
    row_count = 40_000_000
    bounds = compute_range_bounds(
        spark,
        row_count,
        lambda fraction: spark.range(0, row_count, round(1 / fraction)).selectExpr(
            "array(id)"
        ),
    )
    assert len(bounds) == 99


@pytest.mark.parametrize("name", ["revenue_detail", "revenue_by_treating_doctor"])
def test_short_period_scans_historical_lines_once(spark, odd_folder, name):
    tables = open_tables(spark, odd_folder)
    day = date(2025, 12, 3)
    rows = []
    build_report = built_in_reports()[name]
    history_df = spark.range(10_000, 110_000).toDF("encounter_id")
    expected = build_report(tables, Period(day, day)).collect()
    tables_with_history = tables.replacing(
        service_lines=tables.service_lines.unionByName(
            history_df, allowMissingColumns=True
        ),
        encounters=tables.encounters.unionByName(
            spark.range(1000, 2000).toDF("encounter_id"), True
        ),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        stages = collect_stage_metrics(
            spark,
            lambda: rows.extend(
                build_report(tables_with_history, Period(day, day)).collect()
            ),
        )
    assert rows and sum(stage.inputRecords() for stage in stages) < 200_000
    assert_same_rows(rows, expected)
