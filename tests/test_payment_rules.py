"""Test the payment report's business rules on synthetic rows against hand-computed results."""

from datetime import date

from tests.compare import get_physical_plan
from tests.made_up import OLD_PLACEHOLDER, UNSET
from wardledger import Period, open_tables
from wardledger.plans.payment import payment_pharmacy_ledger, payment_report

MARCH = Period(date(2025, 3, 1), date(2025, 3, 31))
BASE_LINE = {"quantity": 1, "total": 100, "other_funding": 0}


def test_report_counts_in_period_and_pending_encounters_once(spark, hospital):
    approval_times = [
        "2025-03-31 23:59:59",
        UNSET,
        f"{OLD_PLACEHOLDER} 10:00:00",
        None,
        "2025-04-01",
        "2025-02-28",
    ]
    source = hospital(
        encounters=[
            {"encounter_id": key, "patient_name": "An", "approved_at": ts}
            for key, ts in enumerate(approval_times)
        ],
        service_lines=[
            *(BASE_LINE | {"encounter_id": key} for key in range(6)),
            BASE_LINE | {"encounter_id": 0, "total": 50, "insurer_pay": 20},
        ],
    )
    report = payment_report(open_tables(spark, source), MARCH)
    totals = sorted(
        report.select(
            "encounter_id", "revenue", "insurer_pay", "non_insured_revenue"
        ).collect()
    )
    assert totals == [
        (0, 150, 20, 130),
        (1, 100, None, None),
        (2, 100, None, None),
        (3, 100, None, None),
    ]


def test_checkins_multiply_totals_without_exploding_rows(spark, hospital):
    source = hospital(
        encounters=[{"encounter_id": 1, "patient_name": "An"}],
        service_lines=[
            BASE_LINE
            | {"encounter_id": 1, "total": "0.01", "performed_at": "2025-03-01"}
        ]
        * 1000,
        receptions=[{"encounter_id": 1, "received_at": "2025-03-01"}] * 1000,
    )
    report = payment_report(open_tables(spark, source), MARCH)
    assert "Generate" not in get_physical_plan(report)
    assert [row.revenue for row in report.collect()] == [10_000]


def test_open_ended_assignment_expires_only_with_explicit_end_date(spark, hospital):
    source = hospital(
        encounters=[
            {"encounter_id": 1, "patient_name": "An", "admitted_at": "2026-01-01"}
        ],
        service_lines=[BASE_LINE | {"encounter_id": 1, "referrer_id": 5}],
        lookups=[{"kind": "referrer", "entry_id": 5, "entry_code": "R"}],
        sales_assignments=[
            {
                "referrer_code": "R",
                "referrer_group": "TỰ ĐẾN",
                "sales_owner": "Mai",
                "valid_from": "2025-01-01",
            }
        ],
    )
    owners = [
        payment_report(open_tables(spark, source), MARCH, end).first().sales_owner
        for end in (None, date(2025, 12, 31))
    ]
    assert owners == ["Mai", None]


def test_pharmacy_ledger_derives_dates_and_shared_retail_specialty(spark, hospital):
    bills = [
        (0, "2025-03-04"),
        (0, OLD_PLACEHOLDER),
        (0, UNSET),
        (1, OLD_PLACEHOLDER),
        (1, UNSET),
    ]
    source = hospital(
        encounters=[
            {
                "encounter_id": 1,
                "discharged_at": "2025-03-02",
                "approved_at": "2025-03-03",
            }
        ],
        pharmacy_bills=[
            {
                "bill_id": key,
                "encounter_id": encounter_id,
                "cancelled": 0,
                "cashed_at": "2025-03-01",
                "finished_at": finished_at,
            }
            for key, (encounter_id, finished_at) in enumerate(bills)
        ]
        + [{"bill_id": 9, "encounter_id": 0, "cancelled": 1, "room_id": 65}],
        pharmacy_lines=[
            {"bill_id": key, "price": key, "quantity": 1} for key in range(5)
        ],
    )
    ledger = payment_pharmacy_ledger(spark, source).orderBy("revenue")
    assert ledger.select("discharge_day", "approval_day", "specialty").collect() == [
        (date(2025, 3, 4), date(2025, 3, 4), "Tiêu hóa"),
        (None, date(2001, 1, 1), "Tiêu hóa"),
        (None, None, "Tiêu hóa"),
        (date(2025, 3, 2), date(2025, 3, 3), "Đa Khoa"),
        (None, date(2025, 3, 3), "Đa Khoa"),
    ]
