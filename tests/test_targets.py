from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from wardledger.sinks.keyed import DELETED_COLUMN, KeyedTable
from wardledger.sinks.loads import (
    load_append,
    load_clear_columns,
    load_overwrite,
    get_target_extent,
)
from wardledger.sinks.target import LoadId, TargetTable
from wardledger.sources.literals import create_literal_df
from wardledger.storage import (
    Folder,
    intermediate_scope,
    materialize,
    get_shared_folder,
)


@pytest.fixture
def target(spark, tmp_path):
    return TargetTable(spark, str(tmp_path / "target"))


def stored(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_append_creates_target_and_keeps_duplicates(spark, target):
    assert [load_append(spark.range(size), target) for size in (2, 0, 1)] == [2, 0, 1]
    assert stored(TargetTable(spark, target.path)) == [(0,), (0,), (1,)]
    assert target.row_count() == 3


def test_append_rejects_schema_mismatch(spark, target):
    load_append(spark.range(1), target)
    with pytest.raises(ValueError, match="cannot append"):
        load_append(spark.range(1).toDF("other"), target)


def test_empty_overwrite_preserves_schema(spark, target):
    load_overwrite(spark.range(2), target)
    load_overwrite(spark.range(0), target)
    assert (target.read().columns, stored(target)) == (["id"], [])


@pytest.mark.parametrize("load", [load_append, load_overwrite, load_clear_columns])
def test_failed_load_leaves_no_partial_output(spark, target, load):
    load(spark.range(2), target)
    failing_df = spark.range(0, 40, 1, 1).select(
        when(col("id") < 39, col("id")).otherwise(raise_error("boom")).alias("id")
    )
    with pytest.raises(Exception, match="boom"):
        load(failing_df, target)
    assert stored(target) == [(0,), (1,)]
    assert len(list(Path(target.path).glob("load-*"))) == 1


def test_previous_snapshot_is_readable_after_overwrite(spark, target):
    load_overwrite(spark.range(2), target)
    (Path(target.path) / "notes.txt").write_text("not ours")
    snapshot_df = target.read()
    load_overwrite(snapshot_df.where("id = 1"), target)
    assert (snapshot_df.count(), stored(target)) == (2, [(1,)])
    assert [Path(path).name.split("-")[1] for path in target.superseded()] == [
        "000000000001"
    ]
    assert (Path(target.path) / "notes.txt").exists()


def test_append_with_load_id_is_idempotent_across_overwrites(spark, target):
    target.append(spark.range(1), LoadId("feed", 3))
    target.replace(spark.range(2))
    assert [
        target.append(spark.range(5), LoadId("feed", batch_id))
        for batch_id in (2, 3, 4)
    ] == [0, 0, 5]
    assert target.loads() == [(None, 2), (LoadId("feed", 4), 5)]


def test_compaction_merges_small_loads_and_skips_large_older_load(spark, target):
    for batch_id, size in enumerate([50, 2, 0, 3]):
        target.append(spark.range(size), LoadId("feed", batch_id))
        target.compact(most_loads=3)
    assert [row_count for _, row_count in target.loads()] == [50, 5]
    assert target.read().count() == 55 and target.has(LoadId("feed", 3))


def test_publishing_same_version_twice_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")


def test_clear_columns_preserves_extra_target_columns(spark, target):
    target.replace(
        create_literal_df(
            spark,
            [(1, "a", "called"), (2, "b", None), (3, "c", "called")],
            "id int, name string, note string",
        )
    )
    assert (
        load_clear_columns(
            create_literal_df(spark, [(4, "d")], "id int, name string"), target
        )
        == 1
    )
    assert stored(target) == [
        (4, "d", None),
        (None, None, "called"),
        (None, None, "called"),
    ]


def test_clear_columns_preserves_columns_outside_range(spark, target):
    df = create_literal_df(spark, [(1, "a")], "id int, name string")
    target.replace(df)
    load_clear_columns(df, target, "name", "name")
    assert stored(target) == [(1, "a"), (1, None)]
    with pytest.raises(ValueError, match="no column range"):
        load_clear_columns(df, target, "name", "id")


def test_target_extent_ends_at_last_row_with_non_empty_first_column(spark, target):
    assert get_target_extent(target, "row").first() == (0, 0)
    df = create_literal_df(
        spark,
        [(2, None), (3, "a"), (4, ""), (5, "b"), (6, None)],
        "row int, day string",
    )
    target.replace(df.limit(0))
    assert get_target_extent(target, "row").first() == (1, 0)
    target.replace(df)
    assert get_target_extent(target, "row").first() == (5, 2)


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"]), {}
    batches = [
        {1: "a", 2: "b", 3: "c", 9: None},
        {1: None},
        {1: "again", 2: None},
        {2: None, 4: "d"},
        {3: "e"},
    ]
    load_counts = []
    for changes in batches:
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.merge(
            create_literal_df(
                spark, rows, f"key int, value string, {DELETED_COLUMN} boolean"
            )
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert stored(table) == sorted(expected.items())
        load_counts.append(len(TargetTable(spark, table.path).loads()))
    assert load_counts == [1, 2, 3, 1, 2]


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_intermediate_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with intermediate_scope():
        scoped_df = materialize(spark.range(1))
    dfs = unscoped_df, scoped_df, materialize(spark.range(1))
    assert [Path(urlparse(df.inputFiles()[0]).path).exists() for df in dfs] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
