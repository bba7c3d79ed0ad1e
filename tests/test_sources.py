from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows
from tests.made_up import UNSET, make_dataframe
from tests.pretend_database import FakeDatabase, mock_jdbc_reads
from wardledger import Period, open_tables
from wardledger.jobs.extracts import take_snapshot
from wardledger.plans.followup import followup_report
from wardledger.plans.revenue import revenue_report
from wardledger.sinks.editions import get_latest_edition
from wardledger.sources.database import Database
from wardledger.sources.ranges import Between
from wardledger.sources.schemas import SCHEMAS, MissingColumnsError
from wardledger.sources.tables import scan_date_batched, scan_table
from wardledger.storage import intermediate_scope

# The URLs and credentials in this module are dummy values; no connection is opened.
POSTGRES_URL = "jdbc:postgresql://db.example/hospital"


def invoices(spark, **overrides: str):
    exprs = {
        "invoice_discount": "0.1D + 0.2D",
        "invoice_total": "5",
        "cancelled": "'0'",
        "invoice_type": "1L",
    }
    exprs |= {"invoice_id": "7", "clerk": "'extra'"} | overrides
    return {
        "invoices": spark.range(1).selectExpr(
            *(f"{expr} AS {name}" for name, expr in exprs.items())
        )
    }


def test_scan_reorders_and_casts_columns_and_drops_extras(spark):
    df = scan_table(spark, invoices(spark), "invoices")
    assert df.schema.simpleString() == SCHEMAS["invoices"].simpleString()
    assert df.first() == (7, 1, 0, Decimal("5.00"), Decimal("0.30"))


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("cancelled", "'no'"),
        ("invoice_type", "3000000000"),
        ("invoice_id", "1.5D"),
        ("invoice_total", "1.005"),
    ],
)
def test_invalid_or_lossy_cast_raises(spark, column, value):
    with pytest.raises(PySparkException, match=f"{column} does not fit"):
        scan_table(spark, invoices(spark, **{column: value}), "invoices").collect()


def test_missing_column_raises_instead_of_returning_nulls(spark, tmp_path):
    spark.range(1).toDF("chart_id").write.parquet(f"{tmp_path}/exams.parquet")
    tables = open_tables(spark, str(tmp_path))
    tables.prefetch("exams")
    with pytest.raises(MissingColumnsError, match="exams.*visit_reason"):
        tables.exams.collect()


def test_snapshot_matches_source_and_failed_snapshot_is_not_published(
    spark, odd_folder, hospital, tmp_path
):
    tables = open_tables(spark, odd_folder)
    snapshot_path = take_snapshot(spark, tables, str(tmp_path))
    for name in SCHEMAS:
        assert_same_rows(
            scan_table(spark, snapshot_path, name).collect(), tables[name].collect()
        )

    with pytest.raises(MissingColumnsError):
        take_snapshot(spark, hospital() | {"treatments": spark.range(1)}, str(tmp_path))
    assert get_latest_edition(spark, str(tmp_path)) == snapshot_path
    assert [str(entry) for entry in tmp_path.iterdir()] == [snapshot_path]


@pytest.fixture
def database():
    return Database(
        POSTGRES_URL,
        {"user": "reader", "password": "made-up"},
        relations={"receptions": "desk.checkin"},
        columns={"receptions": {"encounter_id": "visit_no", "received_at": "came"}},
        rows_per_request=2,
    )


@pytest.fixture
def requests(spark, monkeypatch):
    timestamps = [
        "2025-01-01",
        "2025-01-05 23:59:59.999999",
        "2025-01-06",
        "2025-01-07 23:59:59",
        "2025-01-08",
        None,
    ]
    rows = [
        {"encounter_id": key, "received_at": ts} for key, ts in enumerate(timestamps)
    ]
    source_df = make_dataframe(spark, "receptions", rows).toDF("visit_no", "came")
    return mock_jdbc_reads(spark, monkeypatch, {"desk.checkin": source_df})


def test_jdbc_read_is_partitioned_and_applies_name_mappings(spark, database, requests):
    df = scan_table(spark, database, "receptions")
    assert df.columns == ["encounter_id", "received_at"]
    assert sorted(row.encounter_id for row in df.collect()) == list(range(6))
    assert (requests[-1]["relation"], len(requests[-1]["predicates"])) == (
        "desk.checkin",
        3,
    )
    assert requests[-1]["properties"]["preferTimestampNTZ"] == "true"


def test_jdbc_partitions_are_balanced_even_within_a_hot_key(spark, monkeypatch):
    days = [*(date(2025, 1, 1) + timedelta(day**3) for day in range(23)), UNSET, None]
    relations = {
        "service_lines": make_dataframe(
            spark,
            "service_lines",
            [{"encounter_id": 7, "performed_at": day} for day in days],
        ),
        "invoices": make_dataframe(
            spark,
            "invoices",
            [{"invoice_id": key} for key in (0, *range(101, 112), 10**9)],
        ),
    }
    jdbc_reads = mock_jdbc_reads(spark, monkeypatch, relations)
    with Database(POSTGRES_URL, rows_per_request=6, connections=2).frozen(
        spark
    ) as database:
        for name, sizes in {
            "service_lines": [7, 6, 6, 6],
            "invoices": [6, 6, 1],
        }.items():
            df = database.read(spark, name)
            assert [
                result.count() for result in jdbc_reads[-1]["answers"]
            ] == sizes and df.rdd.getNumPartitions() == 2
        filtered_df = database.read(
            spark, "invoices", [Between("invoice_id", 108, 10**9)]
        )
        assert filtered_df.count() == 5 and len(jdbc_reads[-1]["predicates"]) == 1


@pytest.mark.parametrize("url", [POSTGRES_URL, "jdbc:made-up"])
@pytest.mark.parametrize(("moved", "to"), [(1, "2025-01-09"), (6, "2024-12-31")])
def test_row_with_concurrent_timestamp_update_is_read_exactly_once(
    spark, monkeypatch, url, moved, to
):
    def make_receptions(times: dict) -> DataFrame:
        return make_dataframe(
            spark,
            "receptions",
            [{"encounter_id": key, "received_at": time} for key, time in times.items()],
        )

    def update_timestamp(request: str) -> None:
        if ">=" in request:
            database.relations["receptions"] = make_receptions(times | {moved: to})

    times = {key: date(2025, 1, key) for key in range(1, 7)}
    database = FakeDatabase(spark, monkeypatch, {"receptions": make_receptions(times)})
    database.before = update_timestamp
    rows = scan_table(spark, Database(url, rows_per_request=2), "receptions").collect()
    assert (
        sorted(row.encounter_id for row in rows) == list(times)
        and len(database.asked[0]["predicates"]) == 3
    )


def test_snapshot_is_consistent_across_tables(spark, hospital, monkeypatch, tmp_path):
    def insert_encounter(request: str) -> None:
        database.relations |= updated_tables

    updated_tables = hospital(
        encounters=[{"encounter_id": 1}], receptions=[{"encounter_id": 1}]
    )
    database = FakeDatabase(spark, monkeypatch, hospital())
    database.before = insert_encounter
    snapshot = open_tables(
        spark, take_snapshot(spark, Database(POSTGRES_URL), str(tmp_path))
    )
    assert snapshot.encounters.isEmpty() and snapshot.receptions.isEmpty()
    assert [connection.is_open for connection in database.connections] == [False]


def test_concurrent_inserts_are_excluded_without_snapshot_isolation(
    spark, hospital, monkeypatch, tmp_path
):
    def make_tables(*keys: int) -> dict[str, DataFrame]:
        return hospital(
            encounters=[{"encounter_id": key} for key in keys],
            service_lines=[{"encounter_id": key} for key in (None, *keys)],
            receptions=[{"encounter_id": 99}],
            pharmacy_bills=[{"bill_id": key, "encounter_id": key} for key in keys],
            pharmacy_lines=[{"bill_id": key} for key in keys[1:]],
        )

    def insert_after_encounters_read(request: str) -> None:
        if database.asked:
            database.relations |= updated_tables

    initial_tables = make_tables(1)
    updated_tables = make_tables(1, 2)
    database = FakeDatabase(spark, monkeypatch, initial_tables)
    database.before = insert_after_encounters_read
    snapshot = open_tables(
        spark, take_snapshot(spark, Database("jdbc:made-up"), str(tmp_path))
    )
    for name in (
        "encounters",
        "service_lines",
        "receptions",
        "pharmacy_bills",
        "pharmacy_lines",
    ):
        assert_same_rows(snapshot[name].collect(), initial_tables[name].collect())


def test_transaction_snapshot_is_set_before_user_init_statement(
    spark, hospital, monkeypatch
):
    jdbc_reads = mock_jdbc_reads(spark, monkeypatch, hospital())
    scan_table(
        spark,
        Database(POSTGRES_URL, {"sessionInitStatement": "SET search_path = clinic"}),
        "exams",
    )
    assert jdbc_reads[0]["properties"]["sessionInitStatement"].split("; ") == [
        "BEGIN",
        "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY",
        "SET TRANSACTION SNAPSHOT '0'",
        "SET search_path = clinic",
    ]


def test_transaction_resolves_jdbc_driver_like_spark(spark):
    with pytest.raises(Exception, match="No suitable driver"), Database(
        "jdbc:made-up"
    ).transaction(spark):
        pass


def test_single_day_revenue_report_reads_small_fraction_of_transactional_tables(
    spark, data_dir, monkeypatch
):
    file_tables = open_tables(spark, str(data_dir / "sf0.01"))
    period = Period(date(2025, 12, 3), date(2025, 12, 3))
    jdbc_reads = mock_jdbc_reads(spark, monkeypatch, file_tables)
    report_rows = revenue_report(
        open_tables(spark, Database("jdbc:made-up")), period
    ).collect()
    assert report_rows
    assert_same_rows(report_rows, revenue_report(file_tables, period).collect())
    for request in jdbc_reads:
        if request["relation"] not in ("lookups", "sales_assignments"):
            assert (
                request["answers"][0].count()
                < file_tables[request["relation"]].count() / 20
            )


def test_followup_report_materializes_only_distinct_medicine_names_from_pharmacy(
    spark, data_dir, monkeypatch
):
    file_tables = open_tables(spark, str(data_dir / "sf0.01"))
    period = Period(date(2025, 12, 3), date(2025, 12, 3))
    mock_jdbc_reads(spark, monkeypatch, file_tables)
    materialized_dfs = []

    def fake_materialize(df: DataFrame) -> DataFrame:
        materialized_dfs.append(df)
        return df

    monkeypatch.setattr("wardledger.sources.tables.materialize", fake_materialize)
    report_rows = followup_report(
        open_tables(spark, Database("jdbc:made-up")), period
    ).collect()
    assert any(row.prescription for row in report_rows)
    assert_same_rows(report_rows, followup_report(file_tables, period).collect())
    [names_df] = [df for df in materialized_dfs if "medicine_name" in df.columns]
    assert (
        names_df.columns == ["medicine_id", "medicine_name"]
        and names_df.count() == names_df.distinct().count()
    )


def test_database_table_is_read_from_materialized_copy(spark, database, requests):
    tables = open_tables(spark, database)
    with intermediate_scope():
        receptions_df = tables.receptions
    assert receptions_df.inputFiles() and receptions_df.count() == 6


def test_date_batched_scan_uses_one_jdbc_predicate_per_batch(spark, database, requests):
    df = scan_date_batched(
        spark,
        database,
        "receptions",
        "received_at",
        Period(date(2025, 1, 1), date(2025, 1, 7)),
    )
    assert sorted((row.encounter_id, row.batch_start.day) for row in df.collect()) == [
        (0, 1),
        (1, 1),
        (2, 6),
        (3, 6),
    ]
    assert len(requests[-1]["predicates"]) == 2


@pytest.mark.parametrize(
    ("changes", "reads"),
    [
        ({}, 1),
        ({7: "2025-01-02"}, 1),
        ({1: "2025-01-06"}, 2),
        ({6: "2025-01-01"}, 2),
        ({None: "2025-01-06"}, 2),
        ({1: "2025-01-06", 6: "2025-01-01"}, 2),
    ],
    ids=[
        "none",
        "new row",
        "would come twice",
        "would be lost",
        "without an id",
        "counts unchanged",
    ],
)
def test_row_moved_between_date_batches_appears_once_without_snapshot_isolation(
    spark, monkeypatch, changes, reads
):
    def make_receptions(times: dict) -> DataFrame:
        return make_dataframe(
            spark,
            "receptions",
            [{"encounter_id": key, "received_at": time} for key, time in times.items()],
        )

    def update_before_second_batch(request: str) -> None:
        if ">= {ts '2025-01-04" in request:
            database.relations["receptions"] = make_receptions(times | changes)

    times = {key: date(2025, 1, key or 2) for key in (None, *range(1, 7))}
    bounds = (date(2025, 1, 1), date(2025, 1, 6))
    database = FakeDatabase(spark, monkeypatch, {"receptions": make_receptions(times)})
    database.before = update_before_second_batch
    df = scan_date_batched(
        spark,
        Database("jdbc:made-up"),
        "receptions",
        "received_at",
        Period(*bounds),
        batch_days=3,
    )
    assert_same_rows(df.select("encounter_id").collect(), [(key,) for key in times])
    assert df.columns[:2] == SCHEMAS["receptions"].names and not any(
        name.startswith("_") for name in df.columns
    )
    assert len(database.asked) == reads and len(database.asked[0]["predicates"]) == 2


@pytest.mark.parametrize("starts", [[], [date(2025, 1, 2), date(2025, 1, 7)]])
def test_control_totals_handle_empty_tables_and_missing_ids(
    spark, hospital, monkeypatch, starts
):
    jdbc_reads = mock_jdbc_reads(
        spark,
        monkeypatch,
        hospital(sales_assignments=[{"valid_from": day} for day in starts]),
    )
    period = Period(date(2025, 1, 1), date(2025, 1, 7))
    df = scan_date_batched(
        spark, Database("jdbc:made-up"), "sales_assignments", "valid_from", period
    )
    assert (
        sorted(row.valid_from for row in df.collect()) == starts
        and len(jdbc_reads) == 1
    )


def test_database_repr_omits_credentials(database):
    assert "made-up" not in repr(database)
