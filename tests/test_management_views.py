"""Test the management views on small synthetic datasets against hand-computed results."""

from datetime import date, timedelta
from hashlib import sha256

import pytest

from tests.compare import assert_same_rows
from tests.made_up import UNSET
from wardledger import Period
from wardledger.analytics import approvals, charges, patients, pharmacy, revenue
from wardledger.analytics.estimates import approx_heavy_accounts
from wardledger.jobs.extracts import report_period_totals

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))
CASHED_BILL = {"cancelled": 0, "cashed_at": JANUARY, "billed_at": JANUARY}


def visit(key: int, admitted_at: object = JANUARY, **overrides) -> dict:
    return {
        "encounter_id": key,
        "admitted_at": admitted_at,
        "patient_name": "An",
        "encounter_type": 1,
    } | overrides


def line(encounter: int, total: int, **overrides) -> dict:
    defaults = {"quantity": 1, "other_funding": 0, "performed_at": JANUARY}
    return defaults | {"encounter_id": encounter, "total": total} | overrides


@pytest.fixture(scope="module")
def clinic(hospital):
    """Build a dataset with revenue of 90 and 50 in January, 280 in February and 40 in April for sales owner Mai."""
    common_fields = {"referrer_id": 1, "performing_department_id": 1}
    return hospital(
        encounters=[
            visit(1, "2025-01-30", paid_flag=1),
            visit(2, "2025-02-02"),
            visit(3, "2025-04-07"),
        ],
        service_lines=[
            line(
                1,
                100,
                other_funding=10,
                performer_id=1,
                performing_room_id=1,
                chart_id=1,
                **common_fields,
            ),
            line(
                1, 50, performer_id=2, performing_room_id=2, chart_id=1, **common_fields
            ),
            line(2, 280, performer_id=2, performing_room_id=2, **common_fields),
            line(3, 40, performer_id=1, referrer_id=1),
            line(3, 999, quantity=0),
        ],
        treatments=[
            {"treatment_id": 1, "chart_id": 1, "performer_id": 2, "assistant_id": 3}
        ],
        lookups=[
            {"kind": "referrer", "entry_id": 1, "entry_code": "C1", "parent_id": 1},
            {"kind": "referrer_group", "entry_id": 1, "entry_name": "Clinics"},
            {"kind": "department", "entry_id": 1, "entry_name": "Lab"},
            *(
                {"kind": "room", "entry_id": key, "entry_name": f"R{key}"}
                for key in (1, 2)
            ),
        ],
        sales_assignments=[
            {
                "referrer_code": "C1",
                "referrer_group": "Clinics",
                "sales_owner": "Mai",
                "valid_from": JANUARY,
            }
        ],
    )


def test_daily_revenue_includes_empty_days_and_resets_running_total_monthly(
    spark, clinic
):
    daily_df = revenue.daily_revenue_by_specialty(
        spark, clinic, Period(date(2025, 1, 30), date(2025, 2, 2))
    )
    expected = [(2, 1, 140, 140), (0, 0, 0, 140), (0, 0, 0, 0), (1, 1, 280, 280)]
    assert [row[2:] for row in sorted(daily_df.collect())] == expected


def test_rollup_sums_each_level_and_counts_distinct_encounters(spark, clinic):
    expected = [
        ("room", "Lab", "R1", 1, 1, 90.0),
        ("room", "Lab", "R2", 2, 2, 330.0),
        ("room", None, None, 1, 1, 40.0),
        ("department", "Lab", None, 3, 2, 420.0),
        ("department", None, None, 1, 1, 40.0),
        ("all", None, None, 4, 3, 460.0),
    ]
    assert_same_rows(
        [row[:6] for row in revenue.department_revenue_rollup(spark, clinic).collect()],
        expected,
    )


def test_doctors_are_ranked_per_role(spark, clinic):
    ranking = revenue.doctor_revenue_ranking(
        spark, clinic, Period(JANUARY, date(2025, 1, 31))
    )
    rows = ranking.select(
        "doctor_role", "revenue_rank", "doctor_id", "revenue"
    ).collect()
    assert sorted(rows) == [
        ("ordering", 1, 3, 140),
        ("performing", 1, 1, 90),
        ("performing", 2, 2, 50),
    ]


def test_doctor_credit_shift_preserves_total_including_unattributed_revenue(
    spark, clinic
):
    expected = [
        (1, 130.0, 0.0, 2, 0),
        (2, 330.0, 140.0, 1, 1),
        (None, 0.0, 320.0, 0, 2),
    ]
    assert_same_rows(revenue.doctor_credit_shift(spark, clinic).collect(), expected)


def test_previous_revenue_is_null_after_missing_month(spark, clinic):
    assert sorted(revenue.sales_owner_monthly_revenue(spark, clinic).collect()) == [
        ("Mai", JANUARY, 1, 140, 140, None, None),
        ("Mai", FEBRUARY, 1, 280, 0, 140, 2),
        ("Mai", APRIL, 1, 40, 0, None, None),
    ]


def test_period_totals_use_date_range_of_each_strategy(spark, clinic):
    totals = {
        row.strategy: row[3:]
        for row in report_period_totals(spark, clinic, date(2025, 2, 3)).collect()
    }
    zeros, february = (0, 0, 0), (1, 1, 280)
    assert totals.pop("previous_month") == (1, 2, 140)
    assert totals == {
        "today_only": zeros,
        "weekly": zeros,
        "month_to_date": february,
        "unset": february,
    }


def test_pareto_tier_ends_when_preceding_share_equals_threshold(spark, hospital):
    net_by_referrer = {1: 60, 2: 20, 3: 15, 4: 5, 5: -3}
    source = hospital(
        service_lines=[
            line(1, net, referrer_id=key) for key, net in net_by_referrer.items()
        ],
        lookups=[{"kind": "referrer", "entry_id": key} for key in net_by_referrer],
    )
    rows = (
        charges.referrer_pareto(spark, source)
        .select("net_rank", "cumulative_share", "tier")
        .collect()
    )
    assert sorted(rows) == [(1, 0.6, "A"), (2, 0.8, "A"), (3, 0.95, "B"), (4, 1.0, "C")]


def test_payer_mix_counts_patient_payments_as_insured_only_for_insured_encounters(
    spark, hospital
):
    source = hospital(
        encounters=[visit(1, payer_code=1), visit(2)],
        service_lines=[
            line(1, 0, insurer_pay=50, co_pay=10, other_funding=5),
            line(2, 0, self_pay=35),
            line(9, 0, co_pay=7),
        ],
    )
    assert charges.payer_mix_by_month(spark, source).collect() == [
        (JANUARY, None, 50, 10, 35, 5, 0.5)
    ]


def test_top_items_are_ranked_per_ledger_with_ties_broken_by_code(spark, hospital):
    source = hospital(
        service_lines=[
            line(1, total, service_code=code)
            for code, total in zip("bbac", (5, 5, 10, 9))
        ],
        pharmacy_bills=[CASHED_BILL | {"bill_id": 1}],
        pharmacy_lines=[
            {"bill_id": 1, "medicine_code": "m", "price": 2, "quantity": 3}
        ],
    )
    rows = (
        charges.top_items_per_month(spark, source, limit=2)
        .drop("month_start")
        .collect()
    )
    assert sorted(rows) == [
        ("pharmacy", 1, "m", 1, 6),
        ("service", 1, "a", 1, 10),
        ("service", 2, "b", 2, 10),
    ]


def test_discount_reasons_are_normalized_before_grouping(spark, hospital):
    discounts = [(1, "Staff", 10), (2, " STAFF ", 30), (2, " ", 5), (2, "Staff", 0)]
    lines = [
        line(key, 100, discount_reason=reason, other_funding=amount)
        for key, reason, amount in discounts
    ]
    rows = charges.discounts_by_reason(spark, hospital(service_lines=lines)).collect()
    assert_same_rows(
        rows, [("staff", 2, 2, 2, 40, 200, 0.2), (None, 1, 1, 1, 5, 100, 0.05)]
    )


def test_aging_buckets_end_on_days_30_90_and_180(spark, hospital):
    today = date(2025, 12, 31)
    ages = (30, 31, 90, 91, 180, 181)
    pending = [visit(age, discharged_at=today - timedelta(days=age)) for age in ages]
    source = hospital(
        encounters=[*pending, visit(1, UNSET), visit(2, approved_at=MARCH)],
        service_lines=[line(key, key) for key in (*ages, 1, 2)],
    )
    rows = (
        approvals.pending_approval_aging(spark, source, today)
        .select("age_band", "revenue")
        .collect()
    )
    assert dict(rows) == {
        "0-30": 30,
        "31-90": 31 + 90,
        "91-180": 91 + 180,
        "181+": 181,
        "undated": 1,
    }


def test_backlog_includes_discharge_day_and_excludes_approval_day(spark, hospital):
    source = hospital(
        encounters=[
            visit(1, discharged_at="2025-01-02", approved_at="2025-01-05"),
            visit(2, discharged_at="2025-01-04"),
        ],
        service_lines=[line(1, 100, insurer_pay=80)],
    )
    backlog = approvals.daily_approval_backlog(
        spark, source, Period(JANUARY, date(2025, 1, 5)), overdue_days=1
    )
    assert [row[1:] for row in sorted(backlog.collect())] == [
        (0, 0, 0),
        (1, 80, 0),
        (1, 80, 0),
        (2, 80, 1),
        (1, 0, 0),
    ]


def test_audit_sample_is_reproducible_and_weights_sum_to_stratum_size(spark, hospital):
    approved = [visit(key, approved_at=JANUARY if key else MARCH) for key in range(6)]
    sample = approvals.approval_audit_sample(
        spark, hospital(encounters=[*approved, visit(9)]), size=2, salt="s"
    )
    first, second, *_ = sorted(
        range(1, 6), key=lambda key: sha256(f"s{key}".encode()).hexdigest()
    )
    rows = sample.select("encounter_id", "draw_no", "weight").collect()
    assert_same_rows(rows, [(first, 1, 2.5), (second, 2, 2.5), (0, 1, 1.0)])


def test_prescription_fill_requires_cashed_sale_for_same_encounter(spark, hospital):
    source = hospital(
        service_lines=[
            line(key, 1, service_id=5, drug_master_id=1, drug_quantity=1)
            for key in (1, 1, 2, 3, 4)
        ],
        pharmacy_bills=[
            CASHED_BILL
            | {"bill_id": key, "encounter_id": key, "cancelled": int(key == 2)}
            for key in range(4)
        ],
        pharmacy_lines=[
            {"bill_id": key, "medicine_id": 5, "quantity": -1 if key == 3 else 1}
            for key in range(4)
        ],
    )
    assert pharmacy.prescription_fill_rate(spark, source).collect() == [(5, 4, 1, 0.25)]


def test_medicine_itemset_is_counted_once_per_bill(spark, hospital):
    baskets = [(1, 2, 3), (1, 2, 3, 3), (1, 2), (3,)]
    source = hospital(
        pharmacy_bills=[CASHED_BILL | {"bill_id": key} for key in range(4)],
        pharmacy_lines=[
            {"bill_id": key, "medicine_id": item, "quantity": 1}
            for key in range(4)
            for item in baskets[key]
        ],
    )
    assert pharmacy.frequent_medicine_sets(spark, source).collect() == [
        ([1, 2], 2, 3, 0.75)
    ]


def test_cohort_retention_includes_every_month_up_to_run_day(spark, hospital):
    visits = [
        (1, JANUARY),
        (1, "2025-01-20"),
        (2, JANUARY),
        (1, MARCH),
        (2, "2025-03-16"),
    ]
    source = hospital(
        encounters=[
            visit(key, day, patient_id=patient)
            for key, (patient, day) in enumerate(visits)
        ]
    )
    rows = patients.patient_cohort_retention(spark, source, date(2025, 3, 15)).collect()
    assert sorted(rows) == [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 1, 2, 0, 0.0),
        (JANUARY, 2, 2, 1, 0.5),
    ]


def test_returning_patient_lapses_after_over_90_days_without_upcoming_appointment(
    spark, hospital
):
    today = date(2025, 12, 31)
    recency = {1: 91, 2: 90, 3: 91, 4: 91}
    latest = [
        visit(key, today - timedelta(days=days), patient_id=key, phone="000")
        for key, days in recency.items()
    ]
    source = hospital(
        encounters=[*latest, *(visit(10 + key, patient_id=key) for key in (1, 2, 3))],
        appointments=[
            {"encounter_id": 13, "due_at": today},
            {"encounter_id": 1, "due_at": "2025-12-30"},
        ],
        service_lines=[line(1, 5), line(11, 7)],
    )
    recall_df = patients.lapsed_patient_recall(spark, source, today)
    assert recall_df.collect() == [(1, "An", "000", date(2025, 10, 1), 2, 12)]


def test_later_visits_are_attributed_to_first_referrer(spark, hospital):
    source = hospital(
        encounters=[
            visit(2, patient_id=1, referrer_id=7),
            visit(1, MARCH, patient_id=1, referrer_id=8),
            visit(3, patient_id=2, referrer_id=0),
        ],
        service_lines=[line(1, 10), line(2, 20), line(3, 5)],
        pharmacy_bills=[CASHED_BILL | {"bill_id": 1, "encounter_id": 1}],
        pharmacy_lines=[{"bill_id": 1, "price": 2, "quantity": 3}],
    )
    rows = patients.first_referrer_lifetime_value(spark, source).collect()
    assert_same_rows(rows, [(7, 1, 1, 2, 30, 6, 36.0), (None, 1, 0, 1, 5, 0, 5.0)])


def test_diagnosis_share_is_relative_to_entire_age_band(spark, hospital):
    cases = [(1995, "B"), (1986, "B"), (1990, "A"), (1990, "C"), (1985, "A")]
    encounters = [
        visit(key, birth_year=birth_year, main_icd10=code)
        for key, (birth_year, code) in enumerate(cases)
    ]
    rows = patients.top_diagnoses_by_age(
        spark, hospital(encounters=encounters), limit=1
    ).collect()
    assert sorted(rows) == [(30, "", 1, "B", 2, 0.5), (40, "", 1, "A", 1, 1.0)]


def test_account_exactly_at_threshold_is_heavy_hitter(spark, hospital):
    source = hospital(
        service_lines=[
            line(key, 1) for key in [1] * 10 + [2] * 9 + list(range(100, 181))
        ]
    )
    assert approx_heavy_accounts(
        spark, source, ["encounter_id"], one_in=10
    ).collect() == [("encounter_id", 1, 10)]
