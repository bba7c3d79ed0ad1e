"""Tests that approximate aggregations are within tolerance of exact results from DuckDB."""

import math

import pytest

from tests.compare import run_reference_sql, assert_same_rows
from tests.sessions import session_settings
from wardledger import open_tables
from wardledger.analytics.estimates import (
    approx_charge_quantiles,
    approx_distinct_patients,
    approx_rolling_active_patients,
)


@pytest.fixture(params=["odd rows", "sf0.1"])
def folder(request, odd_folder, data_dir):
    return odd_folder if request.param == "odd rows" else str(data_dir / request.param)


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def test_distinct_patients(spark, folder):
    exact = run_reference_sql(
        folder,
        "delivered_lines",
        """SELECT group_id, month, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, date_trunc('month', performed_at)::DATE AS month FROM delivered_lines)
        JOIN encounters USING (encounter_id)
        WHERE group_id IS NOT NULL AND patient_id IS NOT NULL
        GROUP BY group_id, ROLLUP (month)""",
    )
    estimated = {
        tuple(row[:2]): tuple(row[2:])
        for row in approx_distinct_patients(spark, folder).collect()
    }
    assert estimated == {
        (group, month): (lines, about(patients))
        for group, month, lines, patients in exact
    }


def test_rolling_active_patients(spark, folder):
    count_exprs = ", ".join(
        f"count(DISTINCT patient_id) FILTER (day::DATE - admission_day < {days})"
        for days in (7, 30, 90)
    )
    exact = run_reference_sql(
        folder,
        "visits",
        f"""SELECT day::DATE, count(*) FILTER (admission_day = day), {count_exprs}
        FROM generate_series(DATE '2025-01-01', DATE '2026-01-31', INTERVAL 1 DAY) days(day)
        LEFT JOIN visits ON admission_day BETWEEN day::DATE - 89 AND day::DATE
        GROUP BY day ORDER BY day""",
    )
    estimated = sorted(
        map(tuple, approx_rolling_active_patients(spark, folder).collect())
    )
    assert estimated == [
        (day, visits, *map(about, active_counts))
        for day, visits, *active_counts in exact
    ]


def test_charge_quantiles(spark, folder):
    exact = run_reference_sql(
        folder,
        "charged_lines",
        """SELECT (group_id, if(payer_code = 3, 'BH', 'DV')), list(total ORDER BY total)
        FROM charged_lines WHERE quantity > 0 AND total IS NOT NULL GROUP BY ALL""",
    )
    estimated = {
        (row.group_id, row.line_payer): row
        for row in approx_charge_quantiles(spark, folder).collect()
    }
    assert estimated.keys() == dict(exact).keys()
    for group, totals in exact:
        row, size = estimated[group], len(totals)
        assert (row.line_count, row.min_total, row.max_total) == (
            size,
            totals[0],
            totals[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = math.floor((quantile - 0.001) * size)
            max_rank = math.ceil((quantile + 0.001) * size)
            assert row[name] in totals[max(min_rank - 1, 0) : max_rank]


def test_distinct_estimates_are_unaffected_by_row_order_and_duplicates(spark, data_dir):
    tables = open_tables(spark, str(data_dir / "sf0.1"))
    estimates = approx_distinct_patients(spark, tables).drop("line_count").collect()
    with_duplicates = tables.replacing(
        service_lines=tables.service_lines.union(tables.service_lines).repartition(3)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(
            approx_distinct_patients(spark, with_duplicates)
            .drop("line_count")
            .collect(),
            estimates,
        )
