"""Tests that custom SQL reports push column pruning and period filters down to the database."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.pretend_database import FakeDatabase
from tests.sessions import session_settings
from wardledger import Period, open_tables
from wardledger.plans.custom import (
    CHARGES_BY_DIAGNOSIS,
    VISITS_BY_ROOM,
    custom_sql_report,
    sql_file_report,
    run_sql_report,
)
from wardledger.sources.database import Database
from wardledger.sources.scope import parse_scope
from wardledger.storage import materialize

DAY = Period(date(2025, 12, 3), date(2025, 12, 3))
# Dummy JDBC URLs; no connection is opened.
DATABASE = Database("jdbc:made-up", connections=2)
POSTGRES = Database("jdbc:postgresql://db.example/hospital", connections=2)


def find_scans_with_column(df, column: str) -> list[str]:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return [
            node
            for node in get_physical_plan(df).split("\n\n")
            if re.search(f"ReadSchema: .*{column}", node)
        ]


def test_pushes_down_period_filter_and_prunes_columns_without_materializing(
    spark, data_dir, monkeypatch
):
    file_tables = open_tables(spark, str(data_dir / "sf0.01"))
    database = FakeDatabase(spark, monkeypatch, file_tables)
    monkeypatch.delattr("wardledger.sources.tables.materialize")
    report_df = sql_file_report(open_tables(spark, DATABASE), DAY, VISITS_BY_ROOM)

    assert {request["relation"] for request in database.asked} == {
        "encounters",
        "lookups",
    }
    scans = find_scans_with_column(report_df, "admitted_at")
    assert len(scans) == 2
    for scan in scans:
        assert (
            "GreaterThanOrEqual(admitted_at,2025-12-03" in scan
            and "LessThan(admitted_at,2025-12-04" in scan
        )
        assert "patient_name" not in scan
    assert report_df.count()
    assert_same_rows(
        report_df.collect(), sql_file_report(file_tables, DAY, VISITS_BY_ROOM).collect()
    )


def test_pushes_down_filter_on_column_with_narrower_source_type(
    spark, odd_folder, monkeypatch
):
    narrow_types = {
        "invoice_id": "int",
        "cancelled": "smallint",
        "invoice_total": "decimal(12,2)",
    }
    invoices_df = open_tables(spark, odd_folder).invoices
    source_df = materialize(
        invoices_df.withColumns(
            {name: col(name).cast(dtype) for name, dtype in narrow_types.items()}
        )
    )
    FakeDatabase(spark, monkeypatch, {"invoices": source_df})
    sql = "SELECT * FROM invoices WHERE invoice_id = 5 AND cancelled = 0 AND invoice_total > 1"
    report_df = run_sql_report(
        open_tables(spark, Database("jdbc:made-up", connections=1)), DAY, sql
    )
    [scan] = find_scans_with_column(report_df, "invoice_id")
    assert (
        report_df.dtypes == invoices_df.dtypes
        and "EqualTo(invoice_id,5)" in scan
        and "EqualTo(cancelled,0)" in scan
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_scope_filters_joined_tables_without_changing_results(
    spark, data_dir, odd_folder, monkeypatch, tables
):
    source_dir = odd_folder if tables == "odd" else str(data_dir / tables)
    file_tables = open_tables(spark, source_dir)
    database = FakeDatabase(spark, monkeypatch, file_tables)
    unscoped_sql = re.sub(
        r":period_\w+", f"DATE '{DAY.start}'", CHARGES_BY_DIAGNOSIS.read_text()
    )
    for source in (file_tables, open_tables(spark, DATABASE)):
        assert assert_matches_sql(
            sql_file_report(source, DAY, CHARGES_BY_DIAGNOSIS), unscoped_sql, source_dir
        )

    assert [request["relation"] for request in database.asked] == [
        "encounters",
        "service_lines",
        "charts",
    ]
    for request in database.asked:
        [fetched_df] = request["answers"]
        assert fetched_df.count() < file_tables[request["relation"]].count() / (
            1 if tables == "odd" else 100
        )


@pytest.mark.parametrize("from_database", [False, True])
def test_scopes_support_unions_aliased_keys_and_unset_timestamps(
    spark, odd_folder, monkeypatch, from_database
):
    scoped_sql = """
        -- scope: encounters by approved_at or unset
        -- Scope: service_lines  by  encounters.encounter_id
        -- scope: charts by service_lines.chart_id
        -- scope: charts by encounters.exam_chart_id
        -- scope: appointments by charts.chart_id
        -- scope: appointments by created_at
        SELECT * FROM appointments
    """
    expected_sql = f"""
        WITH visits AS (
            FROM encounters WHERE coalesce(approved_at::DATE IN ('{DAY.start}', '0001-01-01', '2001-01-01'), true)
        ),
        named AS (
            SELECT chart_id FROM service_lines SEMI JOIN visits USING (encounter_id)
            UNION SELECT exam_chart_id FROM visits
        )
        FROM appointments WHERE created_at::DATE = '{DAY.start}'
            OR chart_id IN (SELECT chart_id FROM charts SEMI JOIN named USING (chart_id))
    """
    file_tables = open_tables(spark, odd_folder)
    FakeDatabase(spark, monkeypatch, file_tables)
    report_df = run_sql_report(
        open_tables(spark, DATABASE) if from_database else file_tables, DAY, scoped_sql
    )
    assert (
        0
        < assert_matches_sql(report_df, expected_sql, odd_folder)
        < file_tables.appointments.count()
    )


@pytest.mark.parametrize(
    "scope",
    [
        "charts",
        "visits by admitted_at",
        "treatments by exam_request",
        "charts by service_lines.chart_id",
        "charts by encounters.patient_id",
        "receptions by receptions.encounter_id",
        "encounters by approved_at",
    ],
)
def test_invalid_scope_directive_raises(scope):
    valid_directives = "-- scope: encounters by admitted_at\n-- scope: receptions by encounters.encounter_id"
    with pytest.raises(ValueError, match=scope):
        parse_scope(f"{valid_directives}\n-- scope: {scope}\nSELECT 1", DAY)


def test_report_is_written_within_snapshot_transaction_and_leaves_no_temp_view(
    spark, hospital, monkeypatch, tmp_path
):
    def insert_encounters(request: str) -> None:
        database.relations["encounters"] = encounters_df.union(encounters_df)

    encounters_df = hospital(
        encounters=[{"encounter_id": key, "admitted_at": DAY.start} for key in (1, 2)]
    )["encounters"]
    database = FakeDatabase(
        spark, monkeypatch, hospital() | {"encounters": encounters_df}
    )
    database.before = insert_encounters
    report_df = custom_sql_report(spark, POSTGRES, period=DAY, target=str(tmp_path))
    assert [row.encounter_count for row in report_df.collect()] == [2]
    assert [connection.is_open for connection in database.connections] == [False]
    assert not spark.catalog.tableExists("encounters")
