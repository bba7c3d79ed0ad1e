"""Tests for call list rules, using synthetic patients and phone numbers and hand-computed expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from wardledger import Period, open_tables
from wardledger.plans.clinical import (
    encounter_clinical_summary,
    encounter_prescriptions,
)
from wardledger.plans.followup import (
    ResultLinks,
    followup_contacts,
    followup_report,
    patient_followup,
)
from wardledger.sinks.target import TargetTable

MARCH = Period(date(2025, 3, 1), date(2025, 3, 31))
CONTACTABLE_ENCOUNTER = {
    "phone": "000",
    "referrer_id": 1,
    "main_icd10": "A01",
    "main_diagnosis": "Ho",
    "admitted_at": "2025-03-05",
}
LOOKUPS = [
    {"kind": "referrer", "entry_id": 1, "parent_id": 1},
    {"kind": "referrer", "entry_id": 2, "parent_id": 2},
    {"kind": "referrer", "entry_id": 3},
    {"kind": "referrer_group", "entry_id": 1, "entry_name": "Clinics"},
    {"kind": "referrer_group", "entry_id": 2, "entry_name": "KHÁM SỨC KHỎE 1"},
    {"kind": "ward", "entry_id": 1, "entry_name": "Ward"},
    {"kind": "staff", "entry_id": 1, "entry_name": "Low"},
    {"kind": "staff", "entry_id": 2, "entry_name": "High"},
]


def test_contacts_include_only_eligible_encounters(spark, hospital):
    overrides = [
        {"patient_id": 7},
        {"phone": "\t"},
        {"phone": "  "},
        {"referrer_id": 2},
        {"referrer_id": 3},
        {"main_icd10": None},
        {"main_icd10": "z00.0", "main_diagnosis": "KHÁM SỨC KHỎE TỔNG QUÁT"},
    ]
    source = hospital(
        lookups=LOOKUPS,
        encounters=[
            CONTACTABLE_ENCOUNTER | override | {"encounter_id": key}
            for key, override in enumerate(overrides)
        ],
    )
    contacts_df = followup_contacts(
        spark, source, ResultLinks("p/", lambda patient_id: patient_id)
    )
    assert sorted(contacts_df.select("encounter_id", "result_link").collect()) == [
        (0, "p/7"),
        (1, None),
    ]


def test_each_encounter_is_in_one_cohort(spark, hospital):
    booking = {
        "encounter_id": 1,
        "created_at": "2025-03-31 10:00:00",
        "due_at": "2025-05-01",
    }
    source = hospital(
        lookups=LOOKUPS,
        encounters=[
            CONTACTABLE_ENCOUNTER
            | {"encounter_id": key, "exam_chart_id": key, "ward_id": 1}
            for key in (1, 2, 3)
        ],
        charts=[{"chart_id": 1, "status": 0}, {"chart_id": 3, "status": 0}],
        appointments=[
            booking,
            booking | {"due_at": "2025-05-01 15:00:00", "room_id": 404},
            {
                "encounter_id": 2,
                "chart_id": 2,
                "created_at": "2025-04-01",
                "due_at": "2025-06-01",
            },
        ],
    )
    calls_df = followup_report(open_tables(spark, source), MARCH).select(
        "encounter_id", "appointment_day", "address"
    )
    assert calls_df.collect() == [
        (1, "2025-05-01", "Ward--"),
        (2, "2025-06-01", "Ward"),
    ]


def test_written_call_list_is_sorted_by_visit_day_and_encounter_with_nulls_last(
    spark, hospital, tmp_path
):
    days = {
        1: None,
        2: "2025-03-20",
        3: "2025-03-02",
        4: "2025-03-09",
        5: "2025-03-02",
        6: "2024-12-01",
    }
    source = hospital(
        lookups=LOOKUPS,
        encounters=[
            CONTACTABLE_ENCOUNTER | {"encounter_id": key, "admitted_at": day}
            for key, day in days.items()
        ],
        appointments=[
            {"encounter_id": key, "created_at": "2025-03-25"} for key in (1, 2, 5, 6)
        ],
    )
    patient_followup(spark, source, MARCH, target=str(tmp_path))
    ids_per_file = [
        pq.read_table(file)["encounter_id"].to_pylist()
        for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert sum(ids_per_file, []) == [6, 3, 5, 4, 2, 1]


def test_appointment_with_duplicate_charts_fails_run_and_preserves_target(
    spark, hospital, tmp_path
):
    target = TargetTable(spark, str(tmp_path))
    target.replace(spark.range(3))
    source = hospital(
        lookups=LOOKUPS,
        encounters=[CONTACTABLE_ENCOUNTER | {"encounter_id": 1}],
        appointments=[{"encounter_id": 1, "chart_id": 1, "created_at": "2025-03-05"}],
        charts=[{"chart_id": 1}] * 2,
    )
    with pytest.raises(Exception, match="more than one row matches chart_id 1"):
        patient_followup(spark, source, target=target.path)
    assert target.read().count() == 3


def test_prescriptions_deduplicate_entries_and_skip_incomplete_ones(spark, hospital):
    drug = {
        "encounter_id": 1,
        "service_id": 1,
        "drug_master_id": 1,
        "drug_quantity": 10,
        "drug_usage": "daily",
        "drug_route": "",
    }
    overrides = [
        {},
        {},
        {"service_id": 2, "drug_quantity": "0.50"},
        {"service_id": 3},
        {"drug_usage": None},
        {"drug_quantity": 0},
    ]
    source = hospital(
        encounters=[{"encounter_id": 1}, {"encounter_id": 2}],
        service_lines=[drug | override for override in overrides],
        pharmacy_lines=[
            {"medicine_id": key, "medicine_name": name}
            for key, name in [(1, "b"), (1, "b"), (1, "Z"), (2, "a")]
        ],
    )
    assert sorted(encounter_prescriptions(spark, source).collect()) == [
        (1, "Z: 10 viên daily (); a: 0.5 viên daily (); b: 10 viên daily ()"),
        (2, None),
    ]


def test_clinical_summary_selects_max_assistant_id_and_earliest_booking(
    spark, hospital
):
    bookings = [
        (None, "2025-04-01", 2),
        ("2025-03-01", "2025-06-01", 2),
        ("2025-03-01", "2025-05-01", 1),
    ]
    source = hospital(
        lookups=LOOKUPS,
        encounters=[{"encounter_id": 1, "exam_chart_id": 1}],
        treatments=[
            {"treatment_id": key, "encounter_id": 1, "assistant_id": staff_id}
            for key, staff_id in enumerate([2, 1, None])
        ],
        exams=[{"chart_id": 1, "visit_reason": reason} for reason in ("a", "Z", None)],
        appointments=[
            {"chart_id": 1, "created_at": created, "due_at": due, "booker_id": staff_id}
            for created, due, staff_id in bookings
        ],
    )
    assert encounter_clinical_summary(spark, source).collect() == [
        (1, "High", "Z", "2025-05-01", 1, "Low")
    ]
