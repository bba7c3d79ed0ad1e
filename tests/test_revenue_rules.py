"""Tests for the revenue report's business rules, using synthetic rows and hand-computed expected results."""

from dataclasses import replace
from datetime import date

import pytest

from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import UNSET
from tests.sessions import LARGE_TABLE_SETTINGS, session_settings
from wardledger import Period, open_tables
from wardledger.plans.encounters import encounter_profile, encounter_specialty
from wardledger.plans.pharmacy import cashed_pharmacy_lines
from wardledger.plans.revenue import (
    RevenueOptions,
    pharmacy_ledger,
    revenue_detail,
    revenue_rows,
)
from wardledger.plans.services import invoice_discount_allocation
from wardledger.plans.treatments import first_treatment_per_chart
from wardledger.rules import SPECIALTY_RULES

BASE_ENCOUNTER = {
    "encounter_id": 1,
    "patient_name": "An",
    "admitted_at": "2025-03-10 08:00:00",
}
BASE_LINE = {
    "encounter_id": 1,
    "quantity": 1,
    "total": 1000,
    "other_funding": 100,
    "performed_at": "2025-03-11 09:00:00",
}
BASE_INVOICE = {
    "invoice_type": 1,
    "cancelled": 0,
    "invoice_total": 600,
    "invoice_discount": 60,
}
BASE_BILL = {
    "cancelled": 0,
    "billed_at": "2025-04-01",
    "cashed_at": "2025-04-02",
    "finished_at": "2025-04-03",
}


def test_discount_requires_valid_invoice_with_nonzero_total(spark, hospital):
    overrides = [
        {},
        {"cancelled": 1},
        {"invoice_type": 3},
        {"invoice_total": 0},
        {"invoice_discount": None},
    ]
    source = hospital(
        encounters=[BASE_ENCOUNTER],
        invoices=[
            BASE_INVOICE | override | {"invoice_id": key}
            for key, override in enumerate(overrides)
        ],
        service_lines=[
            BASE_LINE | {"invoice_id": key, "patient_amount": 300, "self_pay": 300}
            for key in range(6)
        ],
    )
    result_df = (
        invoice_discount_allocation(spark, source)
        .orderBy("invoice_id")
        .select("revenue", "self_pay", "discount")
    )
    assert result_df.collect() == [(870, 270, 100)] + [(900, 300, 100)] * 5


def test_excludes_non_billable_lines(spark, hospital):
    overrides = {
        "plain": {},
        "reversal": {"quantity": -1},
        "voided": {"quantity": 0},
        "no quantity": {"quantity": None},
        "lower-case test": {"encounter_id": 2},
        "trial": {"encounter_id": 3},
        "nameless": {"encounter_id": 4},
        "no encounter": {"encounter_id": 5},
        "excluded status": {"chart_id": 1},
        "excluded discharge": {"chart_id": 2},
        "blank chart": {"chart_id": 3},
    }
    source = hospital(
        encounters=[
            {"encounter_id": key, "patient_name": name}
            for key, name in enumerate(["An", "a test", "A TEST", None], 1)
        ],
        charts=[
            {"chart_id": 1, "status": 0},
            {"chart_id": 2, "discharge_type": 7},
            {"chart_id": 3},
        ],
        service_lines=[
            BASE_LINE | override | {"service_code": code}
            for code, override in overrides.items()
        ],
    )
    billable_codes = {
        row.item_code for row in invoice_discount_allocation(spark, source).collect()
    }
    assert billable_codes == {"plain", "reversal", "lower-case test", "blank chart"}


def test_settlement_date(spark, hospital):
    unsettled = {
        "approved_at": UNSET,
        "discharged_at": UNSET,
        "cost_updated_at": "2025-03-05",
        "paid_flag": 1,
    }
    overrides = [
        {},
        {"discharged_at": "2025-03-06"},
        {"approved_at": "2025-03-07"},
        {"paid_flag": 0},
        {"paid_flag": None},
    ]
    source = hospital(
        encounters=[
            unsettled | override | {"encounter_id": key}
            for key, override in enumerate(overrides)
        ]
    )
    days = [
        row.discharge_day
        for row in encounter_profile(spark, source).orderBy("encounter_id").collect()
    ]
    assert days == [
        date(2025, 3, 5),
        date(2025, 3, 6),
        date(2025, 3, 7),
        None,
        date(1, 1, 1),
    ]


def test_specialty_classification_under_both_precedence_orders(spark, hospital):
    source = hospital(
        encounters=[
            {"encounter_id": 1, "encounter_type": 2},
            {"encounter_id": 2, "admitted_at": "2025-06-30 23:59:59"},
            {"encounter_id": 3, "admitted_at": "2025-07-01"},
        ],
        service_lines=[
            {"encounter_id": 1, "service_code": "DV_0306", "quantity": 0},
            {"encounter_id": 2, "subgroup_id": 100049},
            {"encounter_id": 3, "subgroup_id": 100049, "room_id": 65},
            {"encounter_id": 4, "performing_room_id": 272},
        ],
    )
    assert sorted(encounter_specialty(spark, source).collect()) == [
        (1, "Phẫu thuật", "Nội trú"),
        (2, "Đa Khoa", "Đa Khoa"),
        (3, "Ngoại phẫu", "Ngoại phẫu"),
        (4, "Tiêu hóa", "Tiêu hóa"),
    ]
    reclassified_df = encounter_specialty(
        spark, source, replace(SPECIALTY_RULES, digestive_rooms=(1,))
    )
    assert (
        reclassified_df.where("encounter_id = 4").first().service_specialty == "Đa Khoa"
    )


def test_first_treatment_tie_breaking(spark, hospital):
    charts = {
        1: [("2025-01-02", None), ("2025-01-01", "a"), (None, None)],
        2: [("2025-01-01", "abc"), ("2025-01-01", ""), ("2025-01-01", None)],
        3: [("2025-01-01", "ếế"), ("2025-01-01", "abc"), ("2025-01-01", "xyz")],
    }
    treatments = [
        {
            "chart_id": chart_id,
            "treatment_id": 10 * chart_id + index,
            "treated_at": treated_at,
            "exam_request": request,
        }
        for chart_id, entries in charts.items()
        for index, (treated_at, request) in enumerate(entries)
    ]
    first_treatments_df = first_treatment_per_chart(
        spark, hospital(treatments=treatments)
    )
    assert {row.treatment_id for row in first_treatments_df.collect()} == {11, 22, 31}


def test_not_cashed_sentinel_requires_exact_timestamp_match(spark, hospital):
    overrides = [
        {"cashed_at": UNSET},
        {"cashed_at": None},
        {"cancelled": 1},
        {"cashed_at": f"{UNSET} 00:00:01"},
    ]
    source = hospital(
        pharmacy_bills=[
            BASE_BILL | override | {"bill_id": key}
            for key, override in enumerate(overrides)
        ],
        pharmacy_lines=[{"bill_id": key} for key in range(5)],
    )
    assert [row.bill_id for row in cashed_pharmacy_lines(spark, source).collect()] == [
        3
    ]


def test_retail_and_prescription_sales(spark, hospital):
    source = hospital(
        encounters=[BASE_ENCOUNTER | {"approved_flag": 1}],
        pharmacy_bills=[
            BASE_BILL | {"bill_id": 1, "encounter_id": 0},
            BASE_BILL | {"bill_id": 2, "encounter_id": 1, "treatment_id": 2},
        ],
        pharmacy_lines=[
            {"bill_id": key, "price": "2.50", "quantity": key} for key in (1, 2)
        ],
        treatments=[
            {"treatment_id": key, "chart_id": 1, "assistant_id": 70 + key}
            for key in (1, 2)
        ],
        receptions=[{"encounter_id": 1, "received_at": "2025-04-02 23:00:00"}],
    )
    columns = "revenue encounter_id admission_day visit_kind paid_status ordering_doctor_id referrer_group".split()
    assert sorted(pharmacy_ledger(spark, source).select(*columns).collect()) == [
        (2.5, None, date(2025, 4, 1), "THUOCLE", "Chưa nộp", None, "Tự đến"),
        (5.0, 1, date(2025, 3, 10), "KCB", "Đã nộp", 71, "Tự đến"),
    ]


def test_multiple_checkins_and_overlapping_assignments_fan_out_lines(spark, hospital):
    assignments = [
        ("ends that day", "2025-03-01", "2025-03-10"),
        ("open", "2025-03-10", None),
        ("starts on the service day", "2025-03-11", None),
        ("no start", None, None),
    ]
    source = hospital(
        encounters=[BASE_ENCOUNTER],
        service_lines=[BASE_LINE | {"referrer_id": 5}],
        receptions=[
            {"encounter_id": 1, "received_at": f"2025-03-{day}"} for day in (10, 11, 11)
        ],
        lookups=[{"kind": "referrer", "entry_id": 5, "entry_code": "R"}],
        sales_assignments=[
            {
                "referrer_code": "R",
                "referrer_group": "TỰ ĐẾN",
                "sales_owner": owner,
                "valid_from": start,
                "valid_to": end,
            }
            for owner, start, end in assignments
        ],
    )
    rows = revenue_rows(
        open_tables(spark, source), None, RevenueOptions(["sales_owner", "visit_kind"])
    ).collect()
    assert sorted(rows) == [("ends that day", "KCB")] * 2 + [("open", "KCB")] * 2


def test_treating_doctor_does_not_fall_back_to_line_performer(spark, hospital):
    source = hospital(
        encounters=[BASE_ENCOUNTER],
        service_lines=[
            BASE_LINE | {"chart_id": chart_id, "performer_id": 5} for chart_id in (1, 2)
        ],
        treatments=[{"treatment_id": 1, "chart_id": 1, "performer_id": 6}],
    )
    options = RevenueOptions(["performing_doctor_id"], credit_treating_doctor=True)
    assert_same_rows(
        revenue_rows(open_tables(spark, source), None, options).collect(),
        [(6,), (None,)],
    )


def test_union_of_adjacent_periods_matches_full_period(spark, odd_folder):
    tables = open_tables(spark, odd_folder)
    options = RevenueOptions(["encounter_id", "specialty", "revenue", "sales_owner"])
    periods = [
        ("2025-01-01", "2025-06-30"),
        ("2025-07-01", "2025-12-31"),
        ("2025-01-01", "2025-12-31"),
    ]
    first_half, second_half, full_year = (
        revenue_rows(
            tables, Period(*map(date.fromisoformat, bounds)), options
        ).collect()
        for bounds in periods
    )
    assert first_half and second_half
    assert_same_rows(first_half + second_half, full_year)


def test_target_is_written_in_sorted_order(spark, odd_folder, tmp_path):
    target_df = revenue_detail(spark, odd_folder, target=str(tmp_path))
    written_rows = sorted(
        target_df.select(
            "_metadata.file_name", "_metadata.row_index", "encounter_id", "service_day"
        ).collect()
    )
    sort_keys = [
        (row.encounter_id is None, row.encounter_id or 0, row.service_day or date.max)
        for row in written_rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("period", "count"), [(None, 21), (Period(date(2025, 3, 1), date(2025, 4, 1)), 9)]
)
def test_large_table_plan_preserves_sales_attributes_for_retail_and_missing_encounters(
    spark, hospital, period, count
):
    # The names are synthetic. Encounter 4 is missing, and encounters 0 and 3 were admitted before the period.
    ids = [-1, 0, 2, 3, 4, None]
    before_period = {"admitted_at": "2024-01-01"}
    overrides = {
        -1: {"approved_flag": 1},
        0: before_period | {"gender_code": 2},
        2: {"patient_name": "A TEST"},
        3: before_period,
    }
    bills = [
        BASE_BILL | {"encounter_id": key, "billed_at": day}
        for key in ids
        for day in ("2025-04-01", "2025-04-02")
    ]
    surgery_line = BASE_LINE | {
        "service_code": SPECIALTY_RULES.surgery_codes[0],
        "payer_code": 3,
        "referrer_id": 2,
    }
    inpatient_encounter = BASE_ENCOUNTER | {
        "encounter_type": 2,
        "payer_code": 1,
        "referrer_id": 1,
        "ward_name": "East",
    }
    source = hospital(
        encounters=[
            inpatient_encounter | override | {"encounter_id": key}
            for key, override in overrides.items()
        ],
        service_lines=[surgery_line | {"encounter_id": key} for key in ids] * 3,
        receptions=[{"encounter_id": key, "received_at": "2025-04-02"} for key in ids],
        pharmacy_bills=[bill | {"bill_id": key} for key, bill in enumerate(bills)],
        pharmacy_lines=[
            {"bill_id": key, "price": key, "quantity": 1} for key in range(len(bills))
        ],
        lookups=[
            {"kind": "referrer", "entry_id": key, "entry_name": f"Clinic {key}"}
            for key in (1, 2)
        ],
    )
    expected = revenue_rows(open_tables(spark, source), period).collect()
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        range_partitioned_df = revenue_rows(open_tables(spark, source), period)
        assert "shufflepartitionidpassthrough" in get_physical_plan(
            range_partitioned_df
        )
        assert_same_rows(range_partitioned_df.collect(), expected)
    assert len(expected) == count
