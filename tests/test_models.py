"""Evaluate the models on held-out data and check that they handle edge-case rows and empty training sets."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, year

from tests.compare import run_reference_sql, assert_same_rows
from tests.sessions import collect_stage_metrics
from wardledger import open_tables
from wardledger.models.bill_review import unusual_bill_review
from wardledger.models.diagnoses import suggest_diagnosis_code
from wardledger.models.forecast import forecast_daily_revenue
from wardledger.models.predictions import (
    predict_encounter_charges,
    predict_missed_appointment,
    predict_slow_approval,
)
from wardledger.models.segments import patient_segments, segmented_call_list

# Reference SQL for the rows each model must return. Covers all columns except the last, which is the prediction.
CASES = {
    predict_missed_appointment: (
        "appointment_attendance",
        "SELECT encounter_id, due_day, outcome FROM appointment_attendance WHERE due_day >= '2025-11-01'",
    ),
    predict_slow_approval: (
        "real_encounters",
        """SELECT encounter_id, (approved_at::DATE <= discharged_at::DATE + 7) IS NOT TRUE
        FROM real_encounters WHERE discharged_at::DATE BETWEEN '2025-11-01' AND '2026-01-24'""",
    ),
    predict_encounter_charges: (
        "charged_lines",
        """SELECT encounter_id, sum(net) FROM charged_lines JOIN encounters USING (encounter_id)
        WHERE admitted_at >= '2025-11-01' GROUP BY ALL HAVING sum(net) > 0""",
    ),
    patient_segments: (
        "priced_visits",
        "SELECT patient_id, DATE '2026-01-31' - max(admission_day), count(*), sum(net) FROM priced_visits GROUP BY ALL",
    ),
    forecast_daily_revenue: (
        "charged_lines",
        """SELECT day::DATE, coalesce(sum(net), 0)
        FROM generate_series(DATE '2026-01-01', DATE '2026-01-28', INTERVAL 1 DAY) days(day)
        LEFT JOIN charged_lines ON performed_at::DATE = day::DATE GROUP BY ALL""",
    ),
    suggest_diagnosis_code: (
        "real_encounters",
        """SELECT encounter_id, nullif(main_icd10, '') AS code FROM real_encounters
        WHERE admitted_at IS NOT NULL AND (code IS NULL OR admitted_at >= '2025-11-01')
            AND exam_chart_id IN (SELECT chart_id FROM exams WHERE trim(visit_reason, ' ') <> '')""",
    ),
}


@pytest.fixture
def history(data_dir) -> str:
    return str(data_dir / "sf0.1")


def table(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    assert scores.between(0, 1).all()
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("model", CASES, ids=lambda model: model.__name__)
def test_models_predict_every_expected_row_on_edge_case_data(spark, odd_folder, model):
    rows = model(spark, odd_folder).collect()
    assert rows and all(row[-1] is not None and row[-1] == row[-1] for row in rows)
    assert_same_rows(
        [row[:-1] for row in rows], run_reference_sql(odd_folder, *CASES[model])
    )


def test_models_handle_empty_training_set(spark, hospital):
    source = hospital(
        encounters=[
            {
                "encounter_id": 1,
                "patient_id": 1,
                "exam_chart_id": 1,
                "admitted_at": "2025-12-01",
                "discharged_at": "2025-12-01",
            }
        ],
        service_lines=[
            {"encounter_id": 1, "quantity": 1, "total": 5, "other_funding": 0}
        ],
        exams=[{"chart_id": 1, "visit_reason": "cough"}],
    )
    assert predict_slow_approval(spark, source).first().slow_probability == 0.5
    assert (
        0 < predict_encounter_charges(spark, source).first().expected_net < float("inf")
    )
    assert suggest_diagnosis_code(spark, source).collect() == [(1, None, None)]
    assert {
        row.forecast_net for row in forecast_daily_revenue(spark, source).collect()
    } == {0.0}
    assert patient_segments(spark, source).first().segment_no == 0


def test_missed_appointment_model_meets_auc_threshold(spark, history):
    predictions = table(predict_missed_appointment(spark, history))
    labeled = predictions[predictions.due_day <= date(2026, 1, 24)]
    assert (
        area_under_curve(labeled.miss_probability, labeled.outcome == "missed") >= 0.62
    )


def test_slow_approval_model_meets_auc_threshold_and_is_deterministic(spark, history):
    first_run, second_run = (
        table(predict_slow_approval(spark, history).orderBy("encounter_id"))
        for _ in range(2)
    )
    assert area_under_curve(first_run.slow_probability, first_run.is_slow) >= 0.65
    assert first_run.equals(second_run)


def test_charge_model_beats_constant_baseline(spark, history):
    predictions = table(predict_encounter_charges(spark, history))
    log_actual = np.log(predictions.net.astype(float))
    assert np.sqrt(
        np.mean((np.log(predictions.expected_net) - log_actual) ** 2)
    ) <= 0.85 * log_actual.std(ddof=0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_dir, scale):
    patients = table(patient_segments(spark, str(data_dir / scale)))
    features = np.column_stack(
        [
            patients.recency_days,
            np.log(patients.visit_count),
            np.log1p(patients.net.astype(float).clip(0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(patients.segment_no) == set(range(5))
    centroids = np.array(
        [
            features[patients.segment_no == segment_no].mean(axis=0)
            for segment_no in range(5)
        ]
    )
    assert ((features - centroids[patients.segment_no]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == patients.segment_no).mean() >= 0.95


def test_forecast_beats_recent_mean_without_data_leakage(spark, history):
    daily = table(forecast_daily_revenue(spark, history).orderBy("service_day"))
    baseline_sql = """SELECT sum(net)::DOUBLE / 28 FROM charged_lines
        WHERE performed_at::DATE BETWEEN '2025-12-04' AND '2025-12-31'"""
    [(recent_mean,)] = run_reference_sql(history, "charged_lines", baseline_sql)
    actual = daily.actual_net.astype(float)
    assert (daily.forecast_net - actual).abs().mean() < (
        recent_mean - actual
    ).abs().mean()

    training = {
        "service_lines": open_tables(spark, history).service_lines.where(
            year("performed_at") < 2026
        )
    }
    assert table(
        forecast_daily_revenue(spark, training).orderBy("service_day")
    ).forecast_net.equals(daily.forecast_net)


def test_suggested_codes_meet_accuracy_threshold(spark, history):
    labeled = table(suggest_diagnosis_code(spark, history)).dropna()
    assert (labeled.recorded_icd10 == labeled.suggested_icd10).mean() >= 0.4


def test_suggestions_ignore_case_and_duplicate_exams(spark, hospital):
    cases = [
        ("A", "ho khan"),
        ("A", "ho"),
        ("B", "đau bụng"),
        (None, "ĐAU"),
        (None, "12"),
    ]
    source = hospital(
        encounters=[
            {
                "encounter_id": key,
                "exam_chart_id": key,
                "main_icd10": code,
                "admitted_at": "2025-01-01",
            }
            for key, (code, _) in enumerate(cases)
        ],
        exams=[
            {"chart_id": key, "visit_reason": reason}
            for key, (_, reason) in enumerate(cases)
        ]
        * 2,
    )
    assert sorted(suggest_diagnosis_code(spark, source).collect()) == [
        (3, None, "B"),
        (4, None, "A"),
    ]


def test_suggestions_use_rarest_word_in_large_vocabulary(spark, hospital):
    # Synthetic visit reasons: 21,952 words for code A, and one word for code B that sorts after all of them.
    common_words = " ".join(
        map("".join, product("abcdefghijklmnopqrstuvwxyzàá", repeat=3))
    )
    cases = [
        ("A", common_words),
        ("A", common_words),
        ("B", "ỹỹỹỹ"),
        (None, "ỹỹỹỹ"),
        (None, "abc"),
    ]
    source = hospital(
        encounters=[
            {
                "encounter_id": key,
                "exam_chart_id": key,
                "main_icd10": code,
                "admitted_at": "2025-01-01",
            }
            for key, (code, _) in enumerate(cases)
        ],
        exams=[
            {"chart_id": key, "visit_reason": reason}
            for key, (_, reason) in enumerate(cases)
        ],
    )
    assert sorted(suggest_diagnosis_code(spark, source).collect()) == [
        (3, None, "B"),
        (4, None, "A"),
    ]


def test_word_shared_by_all_codes_does_not_shuffle_every_encounter_code_pair(
    spark, hospital, monkeypatch
):
    # Synthetic visit reasons: one word shared by all of them, plus one unique word for each of 200 codes.
    words = list(map("".join, product("abcdefghijklmno", repeat=2)))[:200]
    keys, actual = range(2200), []
    labels = {key: f"C{key:03}" for key in range(200)}
    source = hospital(
        encounters=[
            {
                "encounter_id": key,
                "exam_chart_id": key,
                "main_icd10": labels.get(key),
                "admitted_at": "2025-01-01",
            }
            for key in keys
        ],
        exams=[
            {
                "chart_id": key,
                "visit_reason": f"đau {words[key % 200]}" if key != 2199 else "đau",
            }
            for key in keys
        ],
    )
    monkeypatch.setattr(
        "wardledger.models.diagnoses._WORDS_PER_BLOCK", 1000, raising=False
    )
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(suggest_diagnosis_code(spark, source).collect())
    )
    assert sorted(actual) == [
        *((key, None, labels[key % 200]) for key in keys[200:-1]),
        (2199, None, "C000"),
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 20 * len(keys)


def test_bill_review_ranks_miscoded_encounters_high(spark, history):
    tables = open_tables(spark, history)
    [(top_code,)] = run_reference_sql(
        history, "visits", "SELECT mode(main_icd10) FROM visits"
    )
    # Inject synthetic anomalies by assigning an incorrect diagnosis to one in fifty encounters.
    is_anomaly = (col("encounter_id") % 50 == 0) & (col("main_icd10") != top_code)
    altered_df = tables.encounters.withColumn(
        "main_icd10", when(is_anomaly, top_code).otherwise(col("main_icd10"))
    )
    bills = table(unusual_bill_review(spark, tables.replacing(encounters=altered_df)))
    is_miscoded = bills.encounter_id.isin(
        [row.encounter_id for row in tables.encounters.where(is_anomaly).collect()]
    )
    assert sorted(bills.review_rank) == list(range(1, len(bills) + 1))
    assert area_under_curve(1 - bills.review_rank / len(bills), is_miscoded) >= 0.8
