"""Tests that reports built from a staged period extract match those built from the full tables."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.made_up import UNSET
from tests.pretend_database import FakeDatabase, mock_jdbc_reads
from wardledger import Period, open_tables
from wardledger.config import read_config
from wardledger.jobs.runner import (
    DEFAULT_REPORTS,
    built_in_reports,
    run_default_reports,
)
from wardledger.jobs.staging import period_source_extract
from wardledger.plans.needs import REPORT_REQUIREMENTS
from wardledger.plans.staging import Staging
from wardledger.rules import DIGESTIVE, GENERAL
from wardledger.sinks.target import TargetTable
from wardledger.sources.database import Database
from wardledger.sql_texts import SqlLibrary
from wardledger.storage import intermediate_scope

DECEMBER = Period(date(2025, 12, 1), date(2025, 12, 20))
IN_DECEMBER = "BETWEEN '2025-12-01' AND '2025-12-20'"
REPORTS = built_in_reports(open_end=date(2025, 12, 31))
# Dummy JDBC URL; no connection is opened.
DATABASE = Database("jdbc:made-up")

TEXTS = SqlLibrary()
DECEMBER_REPORTS = {
    "revenue_detail": f"FROM ({TEXTS.statement('revenue_detail')}) WHERE admission_day {IN_DECEMBER}",
    "payment_approval": f"""FROM ({TEXTS.statement('payment_approval')})
        WHERE approval_day IS NULL OR approval_day {IN_DECEMBER}""",
    "patient_followup": f"""SELECT * EXCLUDE (period, booked) FROM ({TEXTS.statement('calls_by_period')})
        WHERE period = 'december to date'""",
}
COVERED_ENCOUNTERS = {
    "revenue_detail": f"admitted_at::DATE {IN_DECEMBER}",
    "payment_approval": f"""approved_at::DATE {IN_DECEMBER}
        OR approved_at IS NULL OR approved_at::DATE IN ('0001-01-01', '2001-01-01')""",
    "patient_followup": f"""admitted_at::DATE {IN_DECEMBER}
        OR encounter_id IN (SELECT encounter_id FROM appointments WHERE created_at::DATE {IN_DECEMBER})""",
}
ROWS_OF_COVERED_ENCOUNTERS = """
    WITH ids AS (SELECT encounter_id FROM encounters WHERE {covered} UNION SELECT 0),
    visits AS (FROM encounters SEMI JOIN ids USING (encounter_id)),
    lines AS (FROM service_lines SEMI JOIN ids USING (encounter_id)),
    named_charts AS (
        SELECT chart_id FROM lines UNION SELECT exam_chart_id FROM visits
        UNION SELECT chart_id FROM appointments SEMI JOIN ids USING (encounter_id)
    )
    SELECT 'encounters', count(*) FROM visits
    UNION ALL SELECT 'service_lines', count(*) FROM lines
    UNION ALL SELECT 'invoices', count(*) FROM invoices SEMI JOIN lines USING (invoice_id)
    UNION ALL SELECT 'charts', count(*) FROM charts SEMI JOIN named_charts USING (chart_id)
"""


def build_staged_report(spark, source, report: str, staging_dir, batch_days: int = 5):
    staging = Staging(REPORT_REQUIREMENTS[report], str(staging_dir), batch_days)
    return REPORTS[report](staging(open_tables(spark, source), DECEMBER), DECEMBER)


def test_reports_are_complete_and_only_required_encounters_are_staged(
    spark, odd_folder, tmp_path
):
    counts = period_source_extract(spark, odd_folder, root=str(tmp_path)).collect()
    assert [
        sum(row.report == report for row in counts) for report in DEFAULT_REPORTS
    ] == [10, 8, 8]
    for report, sql in DECEMBER_REPORTS.items():
        row_count = assert_matches_sql(
            TargetTable(spark, f"{tmp_path}/{report}").read(), sql, odd_folder
        )
        table_stats = {row.table_name: row for row in counts if row.report == report}
        assert row_count and {row.report_rows for row in table_stats.values()} == {
            row_count
        }
        with connect(odd_folder) as connection:
            max_rows = connection.sql(
                ROWS_OF_COVERED_ENCOUNTERS.format(covered=COVERED_ENCOUNTERS[report])
            ).fetchall()
        assert all(
            0 < table_stats[table].staged_rows <= bound
            for table, bound in max_rows
            if table in table_stats
        )


def test_date_batched_jdbc_staging_produces_same_reports(
    spark, odd_folder, tmp_path, monkeypatch
):
    jdbc_reads = mock_jdbc_reads(spark, monkeypatch, open_tables(spark, odd_folder))

    def verify_report(report: str) -> int:
        report_df = build_staged_report(
            spark, DATABASE, report, tmp_path / report, batch_days=7
        )
        return assert_matches_sql(report_df, DECEMBER_REPORTS[report], odd_folder)

    with ThreadPoolExecutor() as pool:
        assert all(pool.map(verify_report, DECEMBER_REPORTS))
    day_ranges = (
        re.findall(r"2025-12-(\d\d)", predicate)
        for request in jdbc_reads
        for predicate in request["predicates"]
    )
    assert {tuple(bounds) for bounds in day_ranges if bounds} == {
        ("01", "08"),
        ("08", "15"),
        ("15", "21"),
    }


def test_payment_staging_limits_jdbc_overfetch(spark, data_dir, tmp_path, monkeypatch):
    file_tables = open_tables(spark, str(data_dir / "sf0.01"))
    jdbc_reads = mock_jdbc_reads(spark, monkeypatch, file_tables)
    staged = Staging(REPORT_REQUIREMENTS["payment_approval"], str(tmp_path), 20)(
        open_tables(spark, DATABASE), DECEMBER
    )
    fetched = Counter()
    for request in jdbc_reads:
        fetched[request["relation"]] += sum(
            result.count() for result in request["answers"]
        )
    for name in (
        "encounters",
        "service_lines",
        "charts",
        "receptions",
        "pharmacy_bills",
        "pharmacy_lines",
    ):
        assert (
            fetched[name] - staged[name].count()
            < file_tables[name].count() / 5
            < file_tables[name].count() - fetched[name]
        )


def test_payment_staging_keeps_orphan_bills_and_old_retail_bills_that_determine_specialty(
    spark, hospital, tmp_path
):
    old_bill = {"cancelled": 0, "cashed_at": "2025-02-01", "finished_at": "2025-02-01"}
    bills = [
        old_bill | {"encounter_id": 1},
        old_bill | {"encounter_id": 77},
        old_bill | {"encounter_id": 0, "room_id": 65},
        old_bill | {"encounter_id": 0, "finished_at": "2025-12-20 23:59:59"},
        old_bill | {"encounter_id": 0, "finished_at": UNSET, "room_id": 65},
    ]
    source = hospital(
        encounters=[
            {"encounter_id": 1, "patient_name": "An", "approved_at": "2025-02-02"}
        ],
        pharmacy_bills=[
            bill | {"bill_id": bill_id} for bill_id, bill in enumerate(bills, start=1)
        ],
        pharmacy_lines=[
            {"bill_id": bill_id, "price": bill_id, "quantity": 1}
            for bill_id in range(1, 6)
        ],
    )
    report_df = build_staged_report(spark, source, "payment_approval", tmp_path).select(
        "revenue", "specialty"
    )
    assert_same_rows(
        report_df.collect(), [(2, GENERAL), (4, DIGESTIVE), (5, DIGESTIVE)]
    )


def test_failed_extract_preserves_existing_target_and_does_not_block_other_reports(
    spark, hospital, tmp_path
):
    revenue_target = TargetTable(spark, f"{tmp_path}/revenue_detail")
    revenue_target.replace(spark.range(3))
    with pytest.raises(ExceptionGroup, match="not refreshed"):
        period_source_extract(
            spark, hospital() | {"receptions": spark.range(1)}, root=str(tmp_path)
        )
    assert revenue_target.read().count() == 3 and not list(
        tmp_path.glob("revenue_detail_staged/*")
    )
    assert TargetTable(spark, f"{tmp_path}/patient_followup").read().count() == 0


def test_configured_database_is_staged_in_temporary_directory(
    spark, hospital, tmp_path, monkeypatch
):
    (tmp_path / "reports.toml").write_text(
        'database.url = "jdbc:made-up"\nreports.payment_approval.target = "unused"'
    )
    config = read_config(tmp_path / "reports.toml")
    encounters = [{"encounter_id": 1}, {"encounter_id": 2, "approved_at": "2025-02-02"}]
    mock_jdbc_reads(spark, monkeypatch, hospital(encounters=encounters))
    with intermediate_scope():
        staged_df = (
            config.jobs[0].stage(open_tables(spark, config.source), DECEMBER).encounters
        )
        assert [row.encounter_id for row in staged_df.collect()] == [1]
    assert not any(Path(urlparse(uri).path).exists() for uri in staged_df.inputFiles())


def test_default_run_fully_reads_only_reference_tables_and_uses_one_snapshot_per_report(
    spark, data_dir, monkeypatch
):
    source_dir = str(data_dir / "sf0.001")
    database = FakeDatabase(spark, monkeypatch, open_tables(spark, source_dir))
    summary_df = run_default_reports(
        spark, Database("jdbc:postgresql://db.example/hospital")
    )
    assert_matches_sql(summary_df, TEXTS.statement("run_default_reports"), source_dir)
    full_scans = {
        request["relation"]
        for request in database.asked
        if request["predicates"][0].startswith("(1 = 1)")
    }
    assert full_scans == {"lookups", "sales_assignments"}
    assert (
        len(
            {
                request["properties"]["sessionInitStatement"]
                for request in database.asked
            }
        )
        == 3
    )
    assert [connection.is_open for connection in database.connections] == [False] * 3
