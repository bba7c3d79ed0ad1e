"""Streaming tests on synthetic data. Each query stops after every input batch and restarts from its checkpoint."""

from datetime import date, datetime
from functools import partial
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import UNSET, make_dataframe
from tests.sessions import session_settings
from wardledger import open_tables
from wardledger.plans.narrowing import narrow_to_referenced
from wardledger.sinks.keyed import KeyedTable
from wardledger.sinks.target import TargetTable
from wardledger.storage import materialize
from wardledger.streaming import activity, billing, customer_care
from wardledger.streaming.micro_batches import read_file_stream


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a function that appends rows to a job's sources, processes all available data and returns the sink rows."""

    def run_job(job, **rows_by_table):
        for name, rows in rows_by_table.items():
            make_dataframe(spark, name, rows).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/{name}"
            )
        stream = job(
            *(
                read_file_stream(spark, f"{tmp_path}/{name}", name)
                for name in rows_by_table
            ),
            path=f"{tmp_path}/result",
        )
        stream.query.awaitTermination()
        return stream.table.read().collect()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_job


def at(time_str: str) -> datetime:
    return datetime.fromisoformat(f"2025-09-28 {time_str}")


def line(time_str: str, **overrides) -> dict:
    return {
        "encounter_id": 1,
        "quantity": 1,
        "total": 100,
        "other_funding": 10,
        "performed_at": at(time_str),
    } | overrides


@pytest.mark.usefixtures("as_if_large")
def test_daily_revenue_includes_late_lines_net_of_discounts(deliver, hospital):
    source = hospital(
        encounters=[{"encounter_id": 1, "patient_name": "An", "encounter_type": 1}],
        invoices=[
            {
                "invoice_id": 1,
                "invoice_type": 1,
                "cancelled": 0,
                "invoice_total": 100,
                "invoice_discount": 20,
            }
        ],
    )
    job = partial(billing.keep_daily_revenue, source=source)
    deliver(
        job,
        service_lines=[
            line("10:00"),
            line("10:00", encounter_id=2),
            line("10:00", performed_at=None),
        ],
    )
    rows = deliver(
        job,
        service_lines=[line("08:00", invoice_id=1, patient_amount=50, insurer_pay=5)],
    )
    assert_same_rows(
        rows,
        [
            (date(2025, 9, 28), "Ngoại trú", 2, 170.0, 5),
            (None, "Ngoại trú", 1, 90.0, 0),
        ],
    )


def test_replaying_batch_written_before_crash_is_idempotent(deliver, monkeypatch):
    original_append = TargetTable.append

    def append_and_crash(table, df, load):
        original_append(table, df, load)
        raise OSError("crashed")

    first_batch = [
        {"encounter_id": 1, "received_at": at("08:00")},
        {"encounter_id": 1, "received_at": UNSET},
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(TargetTable, "append", append_and_crash)
        deliver(activity.keep_daily_checkins, receptions=first_batch)
    second_batch = [
        {"encounter_id": key, "received_at": at("07:00")} for key in (1, 2, None)
    ]
    assert_same_rows(
        deliver(activity.keep_daily_checkins, receptions=second_batch),
        [(1, date(2025, 9, 28)), (2, date(2025, 9, 28))],
    )


def test_running_bills_apply_reversals(deliver):
    deliver(
        billing.keep_running_bills,
        service_lines=[line("10:00", patient_amount=30), line("11:00", quantity=0)],
    )
    reversal = line("09:00", quantity=-1, total=-100, other_funding=-10)
    assert deliver(billing.keep_running_bills, service_lines=[reversal]) == [
        (1, 2, 1, 0, 30, at("10:00"))
    ]


def test_pharmacy_lines_join_bills_regardless_of_arrival_order(
    spark, deliver, tmp_path
):
    bill = {"encounter_id": 0, "cancelled": 0, "cashed_at": at("10:00")}
    lines = [
        {"bill_id": key, "medicine_id": 5, "price": 2, "quantity": 3}
        for key in (1, 2, 2, 3)
    ]
    assert (
        deliver(
            billing.keep_pharmacy_sales,
            pharmacy_bills=[bill | {"bill_id": 1}],
            pharmacy_lines=lines[1:],
        )
        == []
    )
    rows = deliver(
        billing.keep_pharmacy_sales,
        pharmacy_bills=[bill | {"bill_id": 2}],
        pharmacy_lines=lines[:1],
    )
    assert_same_rows(
        rows, [(key, None, True, date(2025, 9, 28), 5, 3, 6) for key in (1, 2, 2)]
    )
    state_tables = [
        TargetTable(spark, f"{tmp_path}/result/{name}")
        for name in ("_bills", "_early_lines")
    ]
    assert [table.row_count() for table in state_tables] == [2, 3]


@pytest.mark.parametrize("unwritten", ["_early_lines", "_bills"])
def test_pharmacy_sales_recover_from_crash_between_table_writes(
    deliver, monkeypatch, unwritten
):
    original_append = TargetTable.append

    def append_or_crash(table, df, load):
        if table.path.endswith(unwritten):
            raise OSError("crashed")
        original_append(table, df, load)

    bills = [
        {"bill_id": key, "cancelled": 0, "cashed_at": at("10:00")} for key in (1, 2)
    ]
    lines = [{"bill_id": 1}, {"bill_id": 2}]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(TargetTable, "append", append_or_crash)
        deliver(
            billing.keep_pharmacy_sales, pharmacy_bills=bills[:1], pharmacy_lines=lines
        )
    rows = deliver(
        billing.keep_pharmacy_sales, pharmacy_bills=bills[1:], pharmacy_lines=lines[:1]
    )
    assert sorted(row.bill_id for row in rows) == [1, 1, 2]


def test_single_row_batch_pushes_down_key_range_for_file_skipping(
    spark, odd_folder, tmp_path
):
    batch_df = materialize(spark.range(70, 71).toDF("encounter_id"))
    table = KeyedTable(spark, str(tmp_path), ["encounter_id"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.merge(
            spark.range(800)
            .selectExpr("id AS encounter_id", "-id AS value")
            .repartition(5)
        )
    key_file_pairs = (
        TargetTable(spark, str(tmp_path))
        .read()
        .select("encounter_id", "_metadata.file_name")
        .collect()
    )
    assert len(list(groupby(file_name for _, file_name in sorted(key_file_pairs)))) == 8

    parent_df = narrow_to_referenced(
        open_tables(spark, odd_folder), batch_df, {"encounters": "encounter_id"}
    ).encounters
    for df in (table.read(among=batch_df), parent_df):
        assert (
            "GreaterThanOrEqual(encounter_id,70), LessThanOrEqual(encounter_id,70)"
            in get_physical_plan(df)
        )
        assert df.count() == 1


def test_late_line_merges_two_sessions(deliver):
    rows = deliver(
        activity.keep_service_sessions,
        service_lines=[line("08:00"), line("10:00"), line("11:00:01")],
    )
    assert len(rows) == 3
    rows = deliver(
        activity.keep_service_sessions,
        service_lines=[line("09:00"), line("07:30", total=None)],
    )
    assert_same_rows(
        rows,
        [
            (1, at("07:30"), at("10:00"), 4, 300),
            (1, at("11:00:01"), at("11:00:01"), 1, 100),
        ],
    )


def test_sliding_windows_align_to_local_time(deliver):
    deliver(
        activity.keep_department_load,
        service_lines=[line("03:00", performing_department_id=4, payer_code=3)],
    )
    rows = deliver(
        activity.keep_department_load,
        service_lines=[line("02:59:59", performing_department_id=4)],
    )
    assert_same_rows(
        rows, [(4, at("02:00"), 1, 0), (4, at("02:30"), 2, 1), (4, at("03:00"), 1, 1)]
    )


def test_out_of_order_booking_does_not_overwrite_newer_booking(deliver, hospital):
    patient = {
        "patient_id": 7,
        "phone": "000",
        "referrer_id": 1,
        "main_icd10": "A01",
        "main_diagnosis": "Ho",
    }
    source = hospital(
        encounters=[patient | {"encounter_id": key} for key in (1, 2)],
        lookups=[
            {"kind": kind, "entry_id": 1, "parent_id": 1, "entry_name": "x"}
            for kind in ("referrer", "referrer_group")
        ],
    )
    job = partial(customer_care.keep_followup_queue, source=source)
    queue_history = []
    for key, time_str in [(1, "10:00"), (2, "09:00"), (2, "11:00")]:
        [row] = deliver(
            job,
            appointments=[
                {"encounter_id": key, "created_at": at(time_str), "due_at": at("23:00")}
            ],
        )
        queue_history.append((row.encounter_id, row.created_at.hour))
    assert queue_history == [(1, 10), (1, 10), (2, 11)]


def test_late_arriving_booking_created_by_deadline_retracts_alert(deliver):
    job = customer_care.keep_unbooked_discharges
    discharges = [
        {"encounter_id": key, "phone": "000", "discharged_at": "2025-09-26 12:00:00"}
        for key in (1, 2, 3)
    ]
    rows = deliver(
        job,
        encounters=discharges[:2],
        appointments=[{"encounter_id": 3, "created_at": "2025-09-01"}],
    )
    assert {row.encounter_id for row in rows} == {1, 2}
    bookings = [(1, "2025-09-29 12:00:00"), (2, "2025-09-29 12:00:01"), (2, UNSET)]
    rows = deliver(
        job,
        encounters=discharges[2:],
        appointments=[
            {"encounter_id": key, "created_at": created_at}
            for key, created_at in bookings
        ],
    )
    assert rows == [
        (2, None, "000", datetime(2025, 9, 26, 12), datetime(2025, 9, 29, 12))
    ]
