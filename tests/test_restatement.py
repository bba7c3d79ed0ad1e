"""Tests for diffs between report versions, using synthetic rows and hand-computed expected results."""

from collections import Counter
from datetime import date

from pyspark.sql.functions import col, expr, lit

from tests.compare import assert_same_rows
from tests.sessions import collect_stage_metrics
from wardledger import Period, open_tables
from wardledger.jobs.restatement import ADDED, REMOVED, diff_rows, restate_revenue
from wardledger.plans.revenue import REVENUE_COLUMNS, revenue_detail
from wardledger.rules import DIGESTIVE, GENERAL
from wardledger.sinks.target import TargetTable
from wardledger.sources.literals import create_literal_df

YEAR = Period(date(2025, 1, 1), date(2025, 12, 31))


def test_diff_compares_rows_exactly_and_counts_duplicates(spark):
    old = [("a", None)] * 3 + [(None, "a"), ("é", ""), ("b", ""), (None, None)]
    new = [
        ("a", None),
        *[(None, "a")] * 4,
        ("e\N{COMBINING ACUTE ACCENT}", ""),
        ("B", ""),
        ("b ", ""),
        (None, None),
    ]
    changes = diff_rows(
        *(
            create_literal_df(spark, rows, "left string, right string")
            for rows in (old, new)
        )
    ).collect()
    for change_type, expected in (
        (ADDED, Counter(new) - Counter(old)),
        (REMOVED, Counter(old) - Counter(new)),
    ):
        assert {
            row[2:]: row.copies for row in changes if row.change == change_type
        } == expected


def test_late_arriving_line_reclassifies_encounter_specialty(spark, hospital, tmp_path):
    encounters = [
        {"encounter_id": key, "patient_name": "An", "admitted_at": "2025-03-01"}
        for key in (1, 2)
    ]
    line = {"encounter_id": 1, "quantity": 1, "total": 100, "other_funding": 0}
    lines = [line, line, line | {"encounter_id": 2}]
    published_df = revenue_detail(
        spark, hospital(encounters=encounters, service_lines=lines), YEAR
    )
    updated_source = hospital(
        encounters=encounters,
        service_lines=[*lines, line | {"room_id": 65, "total": None}],
    )

    summary_df = restate_revenue(
        open_tables(spark, updated_source), published_df, YEAR, str(tmp_path)
    )
    assert_same_rows(
        summary_df.collect(),
        [(1, GENERAL, 0, 2, 0.0, 200.0), (1, DIGESTIVE, 3, 0, 200.0, 0.0)],
    )
    assert TargetTable(spark, str(tmp_path)).read().columns == [
        "change",
        "copies",
        *REVENUE_COLUMNS,
    ]


def test_restatement_is_empty_for_unchanged_sources_regardless_of_notes(
    spark, odd_folder
):
    notes_df = spark.range(2).select(lit("checked").alias("note"))
    published_df = revenue_detail(spark, odd_folder, YEAR).unionByName(
        notes_df, allowMissingColumns=True
    )
    assert restate_revenue(open_tables(spark, odd_folder), published_df, YEAR).isEmpty()


def test_checksums_detect_moved_nulls_swapped_values_and_duplicate_pairs(
    spark, as_if_large
):
    old = [
        (1, "a", None),
        (2, "a", "b"),
        (2, "c", "d"),
        (3, "ab", ""),
        (None, "a", "a"),
        (4, "same", None),
    ]
    new = [
        (1, None, "a"),
        (2, "a", "d"),
        (2, "c", "b"),
        (3, "a", "b"),
        *[(None, "a", "a")] * 3,
        (4, "same", None),
    ]
    version_dfs = (
        create_literal_df(spark, rows, "key long, left string, right string")
        for rows in (old, new)
    )
    changes = diff_rows(*version_dfs, ["key"]).collect()
    for change_type, expected in (
        (ADDED, Counter(new) - Counter(old)),
        (REMOVED, Counter(old) - Counter(new)),
    ):
        assert {
            row[2:]: row.copies for row in changes if row.change == change_type
        } == expected


def test_unchanged_encounter_rows_are_not_shuffled(spark, monkeypatch):
    key_exprs = {"encounter_id": expr("id div 100"), "service_day": expr("id % 2")}
    column_exprs = dict.fromkeys(REVENUE_COLUMNS, col("id")) | key_exprs
    old_df, new_df = (
        spark.range(row_count).withColumns(column_exprs).drop("id")
        for row_count in (10_000, 9_999)
    )
    monkeypatch.setattr(
        "wardledger.jobs.restatement.revenue_rows", lambda tables, period: new_df
    )
    summary = []
    stages = collect_stage_metrics(
        spark, lambda: summary.extend(restate_revenue(None, old_df, YEAR).collect())
    )
    assert summary == [(99, 9_999, 0, 1, 0.0, 9_999.0)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
