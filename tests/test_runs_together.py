"""Tests for running reports concurrently."""

from datetime import date
from threading import Barrier

import pytest

from wardledger.jobs.runner import ReportJob, run_reports_concurrently

RUN_DAY = date(2025, 12, 3)


def test_reports_run_concurrently_and_failures_are_isolated(spark, hospital, tmp_path):
    start_barrier = Barrier(2, timeout=60)

    def build_report(tables, period):
        start_barrier.wait()
        return spark.range(period.days)

    builders = {
        "broken": lambda tables, period: tables.no_such_table,
        "first": build_report,
        "second": build_report,
    }
    jobs = [
        ReportJob(name, builder, f"{tmp_path}/{name}")
        for name, builder in builders.items()
    ]
    outcomes = run_reports_concurrently(spark, hospital(), jobs, RUN_DAY)
    assert [(outcome.status, outcome.target_rows) for outcome in outcomes] == [
        ("failed", 0),
        ("ok", 3),
        ("ok", 3),
    ]


def test_rejects_reports_with_same_target(spark, hospital, tmp_path):
    job = ReportJob("ids", lambda tables, period: spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="same place"):
        run_reports_concurrently(spark, hospital(), [job, job], RUN_DAY)
