"""Tests that the CSV handover stays in sync with its target: appends add chunks and overwrites replace them."""

from datetime import date
from pathlib import Path

import pytest

from wardledger.jobs.exports import report_sheet_handover
from wardledger.jobs.runner import APPEND, ReportJob, run_reports
from wardledger.sinks.editions import get_latest_edition
from wardledger.sinks.handover import sync_handover, read_handover
from wardledger.sinks.spreadsheet import describe_chunks
from wardledger.sinks.target import TargetTable
from wardledger.sources.literals import create_literal_df

MONDAY = date(2025, 12, 1)
TUESDAY = date(2025, 12, 2)


@pytest.fixture
def target(spark, tmp_path):
    table = TargetTable(spark, f"{tmp_path}/target")
    table.append(spark.range(10, 13))
    return table


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/sheets"


def read_csv_chunks(edition_path: str) -> dict[Path, list[str]]:
    return {
        file: file.read_text().split()
        for file in sorted(Path(edition_path).glob("*/*.csv"))
    }


def test_append_adds_chunks_and_preserves_existing_ones(spark, target, root):
    chunks_before = read_csv_chunks(sync_handover(target, root, MONDAY, ["id"], 2))
    for row_count in (0, 3):
        target.append(spark.range(row_count))
        chunks_after = read_csv_chunks(sync_handover(target, root, TUESDAY, ["id"], 2))
    assert list(chunks_after.items())[:2] == list(chunks_before.items())
    assert list(chunks_after.values()) == [
        ["id", "10", "11"],
        ["id", "12"],
        ["id", "0", "1"],
        ["id", "2"],
    ]
    summary_df = describe_chunks(read_handover(target, root), ["run_day"]).drop(
        "last_run_day"
    )
    assert sorted(summary_df.collect()) == [
        (1, 2, MONDAY),
        (2, 1, MONDAY),
        (3, 2, TUESDAY),
        (4, 1, TUESDAY),
    ]


def test_overwrite_replaces_all_chunks_and_sorts_nulls_last(spark, target, root):
    sync_handover(target, root, MONDAY, ["id"], 1)
    target.replace(
        create_literal_df(spark, [(None, 1), (5, 2), (4, 3)], "id long, line int")
    )
    edition_path = sync_handover(target, root, TUESDAY, ["id"], 2)
    assert edition_path == get_latest_edition(spark, root)
    assert list(read_csv_chunks(edition_path).values()) == [
        ["id,line", "4,3", "5,2"],
        ["id,line", ",1"],
    ]


def test_next_run_exports_load_after_failed_handover(
    spark, hospital, target, root, monkeypatch
):
    def failing_write(*args):
        raise OSError("made-up failure")

    edition_path = sync_handover(target, root, MONDAY)
    chunks_before = read_csv_chunks(edition_path)
    job = ReportJob(
        "ids",
        lambda tables, period: spark.range(period.days),
        target.path,
        None,
        APPEND,
        export_to=root,
    )
    with monkeypatch.context() as patched:
        patched.setattr("wardledger.sinks.handover.write_stored_chunks", failing_write)
        [failed_result] = run_reports(spark, hospital(), [job], MONDAY)
    assert failed_result.error and read_csv_chunks(edition_path) == chunks_before
    run_reports(spark, hospital(), [job], TUESDAY)
    assert list(read_csv_chunks(edition_path).values()) == [
        ["id", "10", "11", "12"],
        ["id", "0"],
        ["id", "0", "1"],
    ]


def test_report_failure_is_raised_after_other_reports_are_exported(
    spark, hospital, tmp_path
):
    with pytest.raises(ExceptionGroup, match="not refreshed"):
        report_sheet_handover(
            spark,
            hospital() | {"receptions": spark.range(1)},
            [MONDAY],
            root=str(tmp_path),
        )
    assert [folder.name for folder in tmp_path.glob("*_sheets")] == [
        "patient_followup_sheets"
    ]
