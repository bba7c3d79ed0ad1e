"""Tests for unpaid balances, using synthetic rows and hand-computed expected results."""

from decimal import Decimal

from tests.compare import assert_same_rows
from tests.made_up import UNSET
from wardledger.analytics.balances import unpaid_patient_balances


def test_paid_status_is_per_encounter_for_services_and_per_bill_for_medicines(
    spark, hospital
):
    line = {"quantity": 1, "patient_amount": 100}
    bills = [
        {"encounter_id": 1, "cashed_at": UNSET},
        {"encounter_id": 1, "cashed_at": f"{UNSET} 00:00:01"},
        {"encounter_id": 1, "cancelled": 1},
        {"encounter_id": 3},
        {"encounter_id": 0},
        {"encounter_id": None},
    ]
    source = hospital(
        encounters=[
            {"encounter_id": 1, "patient_name": "An", "paid_flag": 1},
            {"encounter_id": 2, "patient_name": "Bo"},
            {"encounter_id": 3, "patient_name": "A TEST"},
            {"encounter_id": 4, "patient_name": "Chi", "paid_flag": 1},
        ],
        charts=[{"chart_id": 9, "status": 0}],
        service_lines=[
            *(line | {"encounter_id": key} for key in (1, 2, 2, 3, 4, 5)),
            *(
                line | {"encounter_id": 2} | override
                for override in (
                    {"patient_amount": None},
                    {"quantity": 0},
                    {"chart_id": 9},
                )
            ),
        ],
        pharmacy_bills=[
            {"bill_id": bill_id, "cancelled": 0} | bill
            for bill_id, bill in enumerate(bills, start=1)
        ],
        pharmacy_lines=[
            {"bill_id": bill_id, "price": bill_id, "quantity": "0.25"}
            for bill_id in range(1, 8)
        ],
    )
    expected = [
        (1, "An", 1, 0, Decimal("0.25"), Decimal("100.5")),
        (2, "Bo", 3, 200, 0, 0),
        (3, "A TEST", 1, 0, 1, 0),
        (0, None, 1, 0, Decimal("1.25"), 0),
        (None, None, 1, 0, Decimal("1.5"), 0),
    ]
    assert_same_rows(
        unpaid_patient_balances(spark, source).drop("patient_code", "phone").collect(),
        expected,
    )
