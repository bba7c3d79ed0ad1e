"""Tests for audit edge cases and for reconciliation of audit totals with the reports."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.compare import assert_same_rows
from wardledger import Period, open_tables
from wardledger.audits.charges import (
    invoice_reconciliation,
    reversal_matching,
    unit_price_outliers,
)
from wardledger.audits.coverage import call_list_exclusions, unreported_charges
from wardledger.audits.revenue import (
    revenue_double_count_audit,
    revenue_payment_tie_out,
    sales_ownership_gaps,
)
from wardledger.audits.sources import broken_reference_audit, quarantine_lines
from wardledger.plans.followup import build_followup_rows
from wardledger.plans.payment import payment_service_ledger
from wardledger.plans.revenue import service_ledger

SECOND_HALF = Period(date(2025, 7, 1), date(2025, 12, 31))
# A synthetic referrer with no sales owner in January, Mai from February, and both Mai and Tú from March.
OWNERSHIP_TABLES = {
    "lookups": [
        {"kind": "referrer", "entry_id": 1, "entry_code": "C1", "parent_id": 1},
        {"kind": "referrer_group", "entry_id": 1, "entry_name": "Clinics"},
    ],
    "sales_assignments": [
        {
            "referrer_code": "C1",
            "referrer_group": "Clinics",
            "sales_owner": owner,
            "valid_from": start,
        }
        for owner, start in (("Mai", "2025-02-01"), ("Tú", "2025-03-01"))
    ],
    "encounters": [
        {
            "encounter_id": month,
            "admitted_at": date(2025, month, 1),
            "referrer_id": 1,
            "patient_name": "An",
        }
        for month in (1, 2, 3)
    ],
}


def test_each_charge_matches_at_most_one_reversal(spark, hospital):
    def make_line(sign: int, day: int) -> dict:
        amounts = {"quantity": sign, "total": 50 * sign}
        return {
            "encounter_id": 1,
            "service_id": 1,
            "performed_at": datetime(2025, 3, day),
        } | amounts

    source = hospital(
        service_lines=[
            make_line(1, 5),
            make_line(1, 1),
            make_line(-1, 2),
            make_line(-1, 2),
            make_line(-1, 9),
        ]
    )
    matched_df = reversal_matching(spark, source).select(
        "reversal_no", F.day("reversed_at"), F.day("charged_at")
    )
    assert sorted(matched_df.collect()) == [(1, 2, 1), (2, 2, 5), (3, 9, None)]


def test_exactly_three_times_the_median_is_not_an_outlier(spark, hospital):
    totals = ["0.09", "0.10", "0.30", "0.30", "0.90", "0.91"]
    source = hospital(
        service_lines=[
            {"service_id": 1, "quantity": 1, "total": total} for total in totals
        ]
    )
    assert sorted(
        row.unit_price for row in unit_price_outliers(spark, source).collect()
    ) == [0.09, 0.91]


def test_union_of_accepted_and_quarantined_lines_equals_input(
    spark, odd_folder, tmp_path
):
    tables = open_tables(spark, odd_folder)
    accepted_df, quarantined_df = quarantine_lines(tables, str(tmp_path))
    union_df = accepted_df.unionByName(quarantined_df.drop("verdict"))
    assert (
        union_df.count() == tables.service_lines.count()
        and union_df.exceptAll(tables.service_lines).isEmpty()
    )


def test_revenue_and_payment_reports_reconcile_after_invoice_discounts(
    spark, odd_folder
):
    rows = revenue_payment_tie_out(spark, odd_folder).collect()
    net_revenue = [float(row.payment_revenue) - row.invoice_discounts for row in rows]
    assert net_revenue == pytest.approx([row.report_revenue for row in rows])
    ledger_totals = (
        payment_service_ledger(spark, odd_folder)
        .agg(count("*"), F.sum("revenue"))
        .first()
    )
    assert ledger_totals == (
        sum(row.line_count for row in rows),
        sum(row.payment_revenue for row in rows),
    )


def test_reported_charge_count_matches_ledger_without_checkin_fanout(spark, odd_folder):
    tables = open_tables(spark, odd_folder)
    counts = dict(
        unreported_charges(spark, tables, SECOND_HALF)
        .groupBy("fate")
        .sum("line_count")
        .collect()
    )
    ledger_df = service_ledger(
        spark, tables.replacing(receptions=tables.receptions.limit(0)), SECOND_HALF
    )
    assert counts["reported"] == ledger_df.count() and counts["outside_period"] > 0
    assert sum(counts.values()) == tables.service_lines.count()


def test_callable_count_matches_call_list_encounters_admitted_in_period(
    spark, data_dir
):
    tables = open_tables(spark, str(data_dir / "sf0.01"))
    counts = dict(
        call_list_exclusions(spark, tables, SECOND_HALF)
        .groupBy("fate")
        .sum("encounter_count")
        .collect()
    )
    calls_df = build_followup_rows(tables, SECOND_HALF).where(
        col("visit_day").between("2025-07-01", "2025-12-31")
    )
    assert (
        counts["callable"] == calls_df.select("encounter_id").distinct().count()
        and counts["excluded_chart"] > 0
    )
    assert sum(counts.values()) == tables.encounters.count()


def test_checkin_and_sales_owner_fanouts_multiply(spark, hospital):
    line = {
        "quantity": 1,
        "total": 10,
        "other_funding": 0,
        "referrer_id": 1,
        "performed_at": "2025-03-02",
    }
    source = hospital(
        **OWNERSHIP_TABLES,
        service_lines=[line | {"encounter_id": key} for key in (1, 3)],
        receptions=[{"encounter_id": 3, "received_at": "2025-03-02"}] * 3,
    )
    monthly_rows = sorted(revenue_double_count_audit(spark, source).collect())
    assert [row[1:] for row in monthly_rows] == [
        (1, 1, 0, 0, 10, 10),
        (1, 6, 1, 1, 10, 60),
    ]


def test_flags_encounters_without_exactly_one_sales_owner(spark, hospital):
    gaps_df = sales_ownership_gaps(spark, hospital(**OWNERSHIP_TABLES)).select(
        "encounter_id", "finding", "owners"
    )
    assert sorted(gaps_df.collect()) == [
        (1, "unowned", None),
        (3, "contested", "Mai; Tú"),
    ]


def test_null_and_zero_foreign_keys_are_not_orphans(spark, hospital):
    source = hospital(
        charts=[{"chart_id": 1}],
        exams=[{"chart_id": key} for key in (1, 0, None, 8, 8, 9)],
    )
    counts_by_foreign_key = {
        row[:2]: row[2:] for row in broken_reference_audit(spark, source).collect()
    }
    assert counts_by_foreign_key.pop(("exams", "chart_id")) == (6, 2, 3, 2)
    assert list(counts_by_foreign_key.values()) == [(0, 0, 0, 0)] * 12


def test_invoice_reconciliation_detects_each_discrepancy_type(spark, hospital):
    receipt = {"invoice_type": 1, "invoice_total": 20}
    source = hospital(
        invoices=[
            receipt | {"invoice_id": key, "cancelled": int(key > 3)}
            for key in (1, 2, 3, 4, 5)
        ],
        service_lines=[
            {"invoice_id": key, "patient_amount": 10} for key in (0, 1, 1, 2, 4, 6)
        ],
    )
    expected = [
        (2, "total_differs"),
        (3, "no_lines"),
        (4, "invalid_invoice"),
        (6, "missing_invoice"),
    ]
    assert_same_rows(
        invoice_reconciliation(spark, source).select("invoice_id", "finding").collect(),
        expected,
    )
