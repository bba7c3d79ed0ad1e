"""Tests that loads are published atomically and exactly once, preserving notes. Data and failures are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import array, col, explode, expr, lit, raise_error, when

from tests.compare import assert_same_rows
from tests.pretend_database import FakeDatabase
from wardledger.cli import main
from wardledger.config import read_config
from wardledger.jobs.publishing import describe_deliveries, build_publishing_jobs
from wardledger.jobs.runner import APPEND, ReportJob, deliver_reports, run_reports
from wardledger.sinks.published import (
    PublishBatch,
    PublishedFolder,
    PublishedRelation,
    deliver,
)
from wardledger.sinks.target import TargetTable
from wardledger.sources.database import Database

RELATION = PublishedRelation(
    Database("jdbc:made-up"), "reports.revenue", batch_rows=500
)
LEDGER = "reports.report_deliveries"


@pytest.fixture
def database(spark, monkeypatch):
    return FakeDatabase(spark, monkeypatch)


@pytest.fixture(params=["folder", "relation"])
def published(request, database, tmp_path):
    return (
        PublishedFolder(f"{tmp_path}/published")
        if request.param == "folder"
        else RELATION
    )


@pytest.fixture
def target(spark, tmp_path):
    table = TargetTable(spark, f"{tmp_path}/target")
    table.append(lines(spark, 1, 1, 2))
    return table


def lines(spark, *line_ids: int):
    id_col = explode(array(*map(lit, line_ids)).cast("array<long>")).alias("id")
    return spark.range(1).select(id_col).withColumn("revenue", col("id") * 1.5)


def ids(spark, published) -> list:
    return sorted(row.id for row in published.read(spark).collect())


def write_notes(spark, published, database, **notes) -> None:
    annotated_df = published.read(spark).withColumns(notes)
    if isinstance(published, PublishedRelation):
        database.relations[RELATION.relation] = database.kept(annotated_df)
    else:
        TargetTable(spark, published.path).replace(annotated_df)


def test_delivery_is_incremental_and_idempotent(spark, target, published):
    assert deliver(target, published) == 3
    for new_ids in ([2, 3], [], [4]):
        target.append(lines(spark, *new_ids))
    assert [deliver(target, published) for _ in range(2)] == [3, 0]
    assert (
        ids(spark, published) == [1, 1, 2, 2, 3, 4]
        and published.received(spark) == target.load_names()
    )


def test_notes_are_preserved_on_append_and_overwrite(
    spark, target, published, database
):
    deliver(target, published)
    write_notes(
        spark,
        published,
        database,
        note=when(col("id") == 1, "called"),
        tries=lit(None).cast("int"),
    )
    target.append(lines(spark, 3))
    assert deliver(target, published) == 1
    annotated_row = (1, 1.5, "called", None)
    assert_same_rows(
        published.read(spark).collect(),
        [annotated_row, annotated_row, (2, 3.0, None, None), (3, 4.5, None, None)],
    )

    write_notes(spark, published, database, tries=when(col("id") == 3, 2))
    orphaned_notes = [
        (None, None, "called", None),
        (None, None, "called", None),
        (None, None, None, 2),
    ]
    for latest_ids in ([8], []):
        target.replace(lines(spark, 7))
        target.replace(lines(spark, *latest_ids))
        assert deliver(target, published) == len(latest_ids)
        assert_same_rows(
            published.read(spark).collect(),
            orphaned_notes + [(8, 12.0, None, None)] * len(latest_ids),
        )
    assert target.read().columns == ["id", "revenue"]
    assert published.totals(spark, ["id", "revenue"]) == (3, 3, None)


@pytest.mark.usefixtures("as_if_large")
def test_notes_are_reattached_only_on_unambiguous_key_match(
    spark, target, published, database
):
    def overwrite_and_deliver(*keys: int | None) -> list:
        target.replace(lines(spark, *keys).withColumn("revenue", lit(9.0)))
        assert deliver(target, published) == len(keys)
        return published.read(spark).collect()

    published = replace(published, note_keys=["id"])
    target.append(lines(spark, 3, 4, 5, None))
    deliver(target, published)
    write_notes(
        spark,
        published,
        database,
        **{"Dr. note": expr("if(id = 5, NULL, concat_ws(' ', 'on', id))")},
    )
    duplicate_or_null_key_notes = [
        (1, None, "on 1"),
        (1, None, "on 1"),
        (None, None, "on"),
    ]
    assert_same_rows(
        overwrite_and_deliver(1, 2, *[3] * 60, 6, None),
        [(key, 9.0, None) for key in (1, *[3] * 60, 6, None)]
        + [
            (2, 9.0, "on 2"),
            (3, None, "on 3"),
            (4, None, "on 4"),
            *duplicate_or_null_key_notes,
        ],
    )
    assert_same_rows(
        overwrite_and_deliver(3, 4),
        [
            (2, None, "on 2"),
            (3, 9.0, "on 3"),
            (4, 9.0, "on 4"),
            *duplicate_or_null_key_notes,
        ],
    )
    assert not any(
        "Dr. note" in sql for sql in database.statements if not sql.startswith("DELETE")
    )


@pytest.mark.parametrize("keys", [["patient"], ["id", "revenue"]])
def test_note_keys_must_be_proper_subset_of_report_columns(
    spark, target, published, keys
):
    with pytest.raises(ValueError, match=keys[-1]):
        deliver(target, replace(published, note_keys=keys))
    assert published.received(spark) == []


@pytest.mark.parametrize("replaces", [False, True])
def test_write_failure_leaves_published_table_unchanged(
    spark, target, published, replaces
):
    deliver(target, published)
    failing_df = lines(spark, 5, 6).withColumn(
        "revenue", when(col("id") == 6, raise_error("fault")).otherwise(1.0)
    )
    with pytest.raises(Exception, match="fault"):
        published.receive(PublishBatch(failing_df, {"next": 2}, replaces, received=1))
    assert (
        ids(spark, published) == [1, 1, 2]
        and published.received(spark) == target.load_names()
    )


def test_compaction_or_resend_overwrites_published_rows(spark, target, published):
    target.append(lines(spark, 3, 4, 5))
    deliver(target, published)
    target.compact(most_loads=1)
    assert [deliver(target, published, resend) for resend in (False, True, False)] == [
        6,
        6,
        0,
    ]
    assert ids(spark, published) == [1, 1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "step",
    [
        "finish writing",
        f"INSERT INTO {LEDGER}",
        "UPDATE",
        "INSERT INTO reports.revenue",
    ],
)
def test_failed_swap_rolls_back_and_drops_staging_table(spark, target, database, step):
    def inject_failure(request: str) -> None:
        if request.startswith(step):
            assert database.relations[RELATION.relation] is original_df
            raise OSError("connection lost")

    deliver(target, RELATION)
    write_notes(spark, RELATION, database, note=lit(None).cast("string"))
    target.replace(lines(spark, 9))
    original_df, database.before = database.relations[RELATION.relation], inject_failure
    with pytest.raises(OSError, match="connection lost"):
        deliver(target, RELATION)
    assert (
        database.relations.keys() == {RELATION.relation, LEDGER}
        and database.relations[RELATION.relation] is original_df
    )
    assert not any(connection.is_open for connection in database.connections)

    database.before = lambda request: None
    assert deliver(target, RELATION) == 1 and ids(spark, RELATION) == [9]


def test_delivery_is_not_resent_after_post_commit_failure(spark, target, database):
    def fail_on_drop(request: str) -> None:
        if request.startswith("DROP"):
            raise OSError("connection lost")

    deliver(target, RELATION)
    target.append(lines(spark, 3))
    database.before = fail_on_drop
    with pytest.raises(OSError):
        deliver(target, RELATION)
    assert deliver(target, RELATION) == 0 and ids(spark, RELATION) == [1, 1, 2, 3]


def test_delivery_deduplicates_task_retries_and_fails_on_missing_staged_rows(
    spark, target, database
):
    def make_staging_hook(transform):
        def hook(request: str) -> None:
            if request.startswith("finish writing reports.incoming"):
                database.relations[request.split()[-1]] = transform(
                    database.relations[request.split()[-1]]
                )

        return hook

    database.before = make_staging_hook(lambda staged_df: staged_df.limit(2))
    with pytest.raises(OSError, match="2 rows instead of 3"):
        deliver(target, RELATION)
    database.before = make_staging_hook(lambda staged_df: staged_df.union(staged_df))
    assert deliver(target, RELATION) == 3 and ids(spark, RELATION) == [1, 1, 2]


def test_concurrent_delivery_with_stale_ledger_state_is_rejected(
    spark, target, published
):
    deliver(target, published)
    batch = PublishBatch(lines(spark, 3), {"next": 1}, replaces=False, received=1)
    published.receive(batch)
    with pytest.raises(
        OSError, match="duplicate key" if published is RELATION else "another run"
    ):
        published.receive(batch)
    assert ids(spark, published) == [1, 1, 2, 3]


def test_relation_without_ledger_is_overwritten_then_loaded_incrementally_in_batches(
    spark, target, database
):
    database.relations[RELATION.relation] = lines(spark, 1, 1, 2, 99)
    deliver(target, RELATION)
    database.statements.clear()
    target.append(lines(spark, 3))
    deliver(target, RELATION)
    assert ids(spark, RELATION) == [1, 1, 2, 3]
    assert [
        (row_count, options["batchsize"]) for _, row_count, options in database.written
    ] == [(3, "500"), (1, "500")]
    assert not any(sql.startswith(("DELETE", "UPDATE")) for sql in database.statements)


def test_failed_delivery_is_reported_and_next_run_catches_up(
    spark, hospital, database, tmp_path
):
    def fail_on_insert(request: str) -> None:
        if request.startswith("INSERT"):
            raise OSError("disk full")

    def build_single_row_report(tables, period):
        return lines(spark, period.end.day)

    def get_delivery_summary(outcomes) -> tuple:
        return describe_deliveries(spark, outcomes).first()[1:]

    jobs = [
        ReportJob(
            "days",
            build_single_row_report,
            f"{tmp_path}/days",
            None,
            APPEND,
            copy_to=RELATION,
        )
    ]
    assert get_delivery_summary(deliver_reports(spark, jobs, date(2025, 12, 1))) == (
        "ok",
        0,
        0,
        0,
        None,
    )
    assert get_delivery_summary(
        run_reports(spark, hospital(), jobs, date(2025, 12, 2))
    ) == ("ok", 1, 1, 0, 3.0)
    database.before = fail_on_insert
    assert get_delivery_summary(
        run_reports(spark, hospital(), jobs, date(2025, 12, 4))
    ) == ("failed", 0, 1, 0, 3.0)
    database.before = lambda request: None
    write_notes(spark, RELATION, database, note=lit("seen"))
    assert get_delivery_summary(deliver_reports(spark, jobs, date(2025, 12, 4))) == (
        "ok",
        1,
        2,
        1,
        9.0,
    )


@pytest.mark.parametrize(
    "destination", [None, RELATION.database], ids=["folder", "relation"]
)
def test_daily_schedule_appends_each_days_visits(
    spark, hospital, database, tmp_path, destination
):
    days = [date(2025, 12, 1), date(2025, 12, 2)]
    source = hospital(
        encounters=[{"encounter_id": day.day, "admitted_at": day} for day in days]
    )
    jobs = build_publishing_jobs(str(tmp_path), destination)
    assert [job.load_strategy for job in jobs] == [
        "append",
        "append",
        "overwrite",
        "overwrite",
    ]
    for day in days:
        outcomes = run_reports(spark, source, jobs, day, ["custom_sql_report"])
        assert describe_deliveries(spark, outcomes).collect() == [
            ("custom_sql_report", "ok", 1, day.day, 0, None)
        ]


def test_config_note_keys_must_be_a_list_and_require_copy_to(tmp_path):
    (tmp_path / "reports.toml").write_text("""
        source_folder = "unused"
        reports.patient_followup = { target = "a", copy_to = "b", note_keys = ["encounter_id"] }
        reports.payment_approval = { target = "c", copy_to = "d", note_keys = "encounter_id" }
        reports.revenue_detail = { target = "e", note_keys = ["encounter_id"] }
        """)
    config = read_config(tmp_path / "reports.toml")
    assert [job.copy_to for job in config.jobs] == [
        PublishedFolder("b", ("encounter_id",))
    ]
    assert config.skipped == ["payment_approval", "revenue_detail"]


def test_cli_delivers_to_configured_folder_and_relation(
    spark, database, tmp_path, capsys
):
    (tmp_path / "day.sql").write_text("SELECT :period_end AS day")
    (tmp_path / "reports.toml").write_text(f"""
        source_folder = "unused"
        reports.to_folder = {{ sql_file = "day.sql", target = "{tmp_path}/a", copy_to = "{tmp_path}/published" }}
        [reports.to_relation]
        sql_file = "day.sql"
        target = "{tmp_path}/b"
        copy_to = {{ url = "jdbc:made-up", relation = "days", ledger = "receipts" }}
        """)
    expected = PublishedRelation(Database("jdbc:made-up"), "days", ledger="receipts")
    assert read_config(tmp_path / "reports.toml").jobs[1].copy_to == expected
    for command in (
        ["run"],
        ["deliver"],
        ["deliver", "--resend", "--report", "to_relation"],
    ):
        assert main(["--config", f"{tmp_path}/reports.toml", *command]) == 0
    assert [
        line.split(", ")[1] for line in capsys.readouterr().out.splitlines()[2:]
    ] == [f"{count} rows delivered" for count in (0, 0, 1)]
    assert (
        database.relations["days"].collect()
        == TargetTable(spark, f"{tmp_path}/published").read().collect()
    )
