import logging
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql.functions import raise_error

from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import UNSET, make_dataframe
from tests.pretend_database import FakeDatabase
from tests.sessions import session_settings
from wardledger import open_tables
from wardledger.jobs.accounting import (
    AdmissionTotals,
    PendingWorklist,
    get_pending_encounters,
)
from wardledger.jobs.month_close import close_month
from wardledger.jobs.patient_records import PatientMaster, patient_contact_history
from wardledger.jobs.runner import (
    ReportJob,
    describe_targets,
    build_run_log,
    run_reports,
)
from wardledger.operators.calendar import calendar_days
from wardledger.plans.custom import run_sql_report
from wardledger.sinks.keyed import KeyedTable
from wardledger.sinks.published import PublishedRelation
from wardledger.sinks.target import TargetTable
from wardledger.sources.database import Database
from wardledger.sql_texts import SqlLibrary

RUN_DAY = date(2026, 1, 5)


def one_row_per_day(tables, period):
    return calendar_days(tables.spark, period, "admission_day")


def broken(tables, period):
    return run_sql_report(tables, period, "SELECT * FROM no_such_table")


@pytest.fixture
def jobs(tmp_path):
    return [
        ReportJob(
            "growing", one_row_per_day, f"{tmp_path}/growing", "today_only", "Append"
        ),
        ReportJob("broken", broken, f"{tmp_path}/broken"),
        ReportJob(
            "monthly",
            one_row_per_day,
            f"{tmp_path}/monthly",
            "previous_month",
            "no such strategy",
        ),
    ]


def test_reports_run_in_requested_order_and_continue_after_failure(
    spark, hospital, jobs, caplog
):
    names = ["monthly", "growing", "Growing", "broken", "growing", "monthly"]
    with caplog.at_level(logging.INFO, "wardledger"):
        log = build_run_log(
            spark, run_reports(spark, hospital(), jobs, RUN_DAY, names)
        ).collect()
    assert [
        (row.report, row.status, row.rows_loaded, row.target_rows) for row in log
    ] == [
        ("monthly", "ok", 31, 31),
        ("growing", "ok", 1, 1),
        ("broken", "failed", 0, 0),
        ("growing", "ok", 1, 2),
        ("monthly", "ok", 31, 31),
    ]
    assert "no_such_table" in log[2].error
    assert "monthly: loaded 31 rows for 2025-12-01 to 2025-12-31" in caplog.text


def test_run_reports_is_noop_for_unknown_report_names(spark, jobs, tmp_path):
    outcomes = run_reports(spark, "/no/such/folder", jobs, RUN_DAY, ["other"])
    assert (
        outcomes,
        list(tmp_path.iterdir()),
        describe_targets(spark, outcomes).collect(),
    ) == ([], [], [])


def test_describe_targets_includes_targets_of_failed_jobs(spark, hospital, jobs):
    TargetTable(spark, jobs[1].target).replace(
        spark.range(4).selectExpr("id % 2 AS encounter_id", "2.5 AS revenue")
    )
    summary = describe_targets(spark, run_reports(spark, hospital(), jobs, RUN_DAY))
    assert sorted(summary.drop("report", "period_start", "period_end").collect()) == [
        (1, "ok", 1, 1, 0, None),
        (2, "failed", 4, 2, 2, 10.0),
        (3, "ok", 31, 1, 0, None),
    ]


def test_month_close_resumes_after_failure_with_different_batch_size(
    spark, hospital, tmp_path
):
    class FailOnThirdBatchTable(TargetTable):
        def append(self, df, load=None):
            failing_df = df.where(raise_error("stopped").isNull())
            return super().append(failing_df if len(self.loads()) == 2 else df, load)

    def skip_first_five_days(tables, period):
        return one_row_per_day(tables, period).where("day(admission_day) > 5")

    tables = open_tables(spark, hospital())
    target = TargetTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        close_month(
            tables,
            FailOnThirdBatchTable(spark, target.path),
            RUN_DAY,
            5,
            skip_first_five_days,
        )
    assert [row_count for _, row_count in target.loads()] == [0, 5]

    assert [
        batch.start.day
        for batch in close_month(tables, target, RUN_DAY, 15, skip_first_five_days)
    ] == [11, 26]
    assert close_month(tables, target, RUN_DAY, 5, broken) == []
    loaded = sorted(
        (row.admission_day.day, row.batch_start.day, row.load_run)
        for row in target.read().collect()
    )
    batches = [(6, 11, 1), (11, 26, 2), (26, 32, 2)]
    assert loaded == [
        (day, start, run) for start, stop, run in batches for day in range(start, stop)
    ]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_patient_master_upsert_is_idempotent_and_order_independent(
    spark, tmp_path, order
):
    # Synthetic names and phone numbers.
    visits = [
        (1, "2025-01-01", "Old", "111"),
        (2, "2025-02-01", "Tie", "222"),
        (3, "2025-02-01", None, " "),
    ]
    rows = [
        {
            "patient_id": 7,
            **dict(
                zip(("encounter_id", "admitted_at", "patient_name", "phone"), visit)
            ),
        }
        for visit in visits
    ]
    master = PatientMaster(spark, str(tmp_path))
    for index in (*order, order[0]):
        master.upsert(
            make_dataframe(
                spark,
                "encounters",
                [
                    rows[index],
                    {"patient_id": 8, "encounter_id": 9, "admitted_at": UNSET},
                ],
            )
        )
    assert master.read().collect() == [
        (7, datetime(2025, 1, 1), datetime(2025, 2, 1), 3, None, None, None, "222")
    ]


def test_admission_totals_merge_is_idempotent(spark, tmp_path):
    def make_service_lines(*group_ids):
        base_line = {"encounter_id": 1, "quantity": 1, "total": 10, "other_funding": 1}
        return make_dataframe(
            spark,
            "service_lines",
            [base_line | {"group_id": group_id} for group_id in group_ids],
        )

    encounters = make_dataframe(
        spark, "encounters", [{"encounter_id": 1, "admitted_at": "2025-03-01"}]
    )
    day = date(2025, 3, 1)
    AdmissionTotals(spark, str(tmp_path)).build(make_service_lines(1, None), encounters)
    for _ in range(2):
        AdmissionTotals(spark, str(tmp_path)).merge(
            make_service_lines(None, 2), encounters, "late"
        )
    expected = [
        (day, 1, 1, 9, "unchanged"),
        (day, None, 2, 18, "updated"),
        (day, 2, 1, 9, "inserted"),
    ]
    assert_same_rows(AdmissionTotals(spark, str(tmp_path)).read().collect(), expected)


def test_worklist_recovers_from_failure_between_change_log_and_merge(
    spark, odd_folder, tmp_path, monkeypatch
):
    tables = open_tables(spark, odd_folder)
    worklist = PendingWorklist(spark, str(tmp_path))
    november = date(2025, 11, 30)
    december = date(2025, 12, 31)
    worklist.advance(tables, november)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "merge")
        worklist.advance(tables, december)
    logged_changes = worklist.changes(december).collect()

    for day in (december, december, november):
        worklist.advance(tables, day)
    assert_same_rows(
        worklist.read().collect(), get_pending_encounters(tables, december).collect()
    )
    assert_same_rows(worklist.changes(december).collect(), logged_changes)
    assert {row.merge_action for row in logged_changes} == {
        "insert",
        "update",
        "delete",
        "keep",
    }


def test_patient_contact_versions_continue_across_partitions(spark, odd_folder):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history = patient_contact_history(spark, odd_folder)
    assert_matches_sql(
        history, SqlLibrary().statement("patient_contact_history"), odd_folder
    )


def test_job_publishes_target_and_reports_rows_loaded_even_if_publish_fails(
    spark, hospital, tmp_path, monkeypatch
):
    def fail_on_missing_schema(request: str) -> None:
        if "missing" in request:
            raise OSError("no such schema")

    def make_job(name: str) -> ReportJob:
        relation = PublishedRelation(Database("jdbc:made-up"), f"{name}.report")
        handover_options = {
            "export_to": f"{tmp_path}/sheets",
            "batch_rows": 3,
            "copy_to": relation,
        }
        return ReportJob(
            name, one_row_per_day, f"{tmp_path}/{name}", **handover_options
        )

    database = FakeDatabase(spark, monkeypatch)
    database.before, jobs = fail_on_missing_schema, [
        make_job("days"),
        make_job("missing"),
    ]
    outcomes = run_reports(spark, hospital(), jobs, RUN_DAY)
    assert [(outcome.status, outcome.rows_loaded) for outcome in outcomes] == [
        ("ok", 5),
        ("failed", 5),
    ]
    assert database.relations["days.report"].count() == 5
    csv_batches = [
        file.read_text().split()[1:]
        for file in sorted(tmp_path.glob("sheets/edition-000001/*/*.csv"))
    ]
    assert csv_batches == [
        ["2026-01-01", "2026-01-02", "2026-01-03"],
        ["2026-01-04", "2026-01-05"],
    ]
