"""Test boundary cases of the patient visit analytics on synthetic rows against hand-computed results."""

from datetime import date

from wardledger.analytics.identity import duplicate_registrations, household_call_groups
from wardledger.analytics.returns import (
    appointment_attendance,
    care_episodes,
    readmissions_30_days,
)


def visits(*timestamps: str, **fields: object) -> list[dict]:
    return [
        {"encounter_id": key, "patient_id": 7, "admitted_at": ts} | fields
        for key, ts in enumerate(timestamps, 1)
    ]


def test_appointment_attendance_matches_nearest_strictly_later_visit(spark, hospital):
    history = visits(
        "2025-03-01 08:00",
        "2025-03-01 08:00",
        "2025-03-01 15:00",
        "2025-04-08",
        "2025-04-12",
    )
    due_days = [
        "2025-03-02",
        "2025-04-10",
        "2025-04-19",
        "2025-04-20",
        "2026-01-24",
        "2026-01-25",
    ]
    source = hospital(
        encounters=history,
        appointments=[{"encounter_id": 1, "due_at": day} for day in due_days],
    )
    attendance = appointment_attendance(spark, source).orderBy("due_day")
    assert attendance.select(
        "return_encounter_id", "days_late", "outcome"
    ).collect() == [
        (3, -1, "kept"),
        (4, -2, "kept"),
        (5, -7, "kept"),
        (None, None, "missed"),
        (None, None, "missed"),
        (None, None, "open"),
    ]


def test_readmission_is_after_discharge_and_within_30_days(spark, hospital):
    stays = visits(
        "2025-03-01",
        "2025-03-05",
        "2025-04-04 23:00",
        "2025-05-06",
        encounter_type=2,
        main_icd10="",
    )
    stays[0]["discharged_at"], stays[2]["discharged_at"] = "2025-03-05", "2025-04-05"
    readmissions = readmissions_30_days(spark, hospital(encounters=stays)).drop(
        "patient_id", "discharge_day"
    )
    assert sorted(readmissions.collect()) == [(1, 3, 30, False), (3, None, None, None)]


def test_care_episode_window_is_anchored_to_its_start_day(spark, hospital):
    source = hospital(
        encounters=visits(
            "2025-01-01", "2025-01-31", "2025-02-01", "2025-03-03", "2025-03-04"
        )
    )
    episodes = care_episodes(spark, source).select(
        "episode_no", "start_day", "visit_count"
    )
    assert sorted(episodes.collect()) == [
        (1, date(2025, 1, 1), 2),
        (2, date(2025, 2, 1), 2),
        (3, date(2025, 3, 4), 1),
    ]


def test_households_link_transitively_and_ignore_placeholder_phones(spark, hospital):
    phones = [
        (3, "000 555-0101"),
        (2, "0005550101"),
        (2, "0005550102"),
        (1, "(000)5550102"),
    ]
    phones += [(4, "111111111"), (5, "111111111"), (4, "12345678"), (5, "12345678")]
    rows = [
        {"encounter_id": key, "patient_id": patient, "phone": phone}
        for key, (patient, phone) in enumerate(phones)
    ]
    households = household_call_groups(spark, hospital(encounters=rows))
    assert sorted(households.collect()) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_duplicate_registrations_compare_latest_name_per_patient(spark, hospital):
    names = [(1, "Lê An"), (2, " LÊ  AN"), (3, "Lê Ân"), (4, "Lê An"), (4, "Lê Na")]
    base_row = {"birth_year": 1980, "gender_code": 1, "ward_id": 1}
    rows = [
        base_row | {"encounter_id": key, "patient_id": patient, "patient_name": name}
        for key, (patient, name) in enumerate(names)
    ]
    pairs = duplicate_registrations(spark, hospital(encounters=rows))
    assert sorted(pairs.collect()) == [
        (1, 2, 0, False),
        (1, 3, 1, False),
        (2, 3, 1, False),
    ]
