import csv
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, desc, expr, format_string, sha2

from tests.sessions import collect_stage_metrics
from wardledger.sinks.editions import get_latest_edition, list_superseded_editions
from wardledger.sinks.spreadsheet import (
    describe_chunks,
    export_chunked,
    export_csv,
    export_target,
    read_csv,
)
from wardledger.sinks.target import TargetTable
from wardledger.sources.literals import create_literal_df

# Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
TEXT_FRAGMENTS = [
    "",
    " ",
    "\t",
    ",",
    '"',
    "\r",
    "\n",
    "\\",
    "#",
    "0",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{BOM}",
    "null",
]
EDGE_CASE_STRINGS = sorted(
    {"".join(parts) for parts in product(TEXT_FRAGMENTS, repeat=3)} | {"x" * 100_000}
)


def read_csv_records(directory: str) -> list[list[list[str]]]:
    """Return the records of each CSV file in filename order, parsed independently of Spark."""
    csv.field_size_limit(1 << 20)
    records_by_file = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records_by_file.append(list(csv.reader(file)))
    return records_by_file


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        (text, number, text) for number, text in enumerate([None, *EDGE_CASE_STRINGS])
    ]
    df = create_literal_df(spark, rows, "first string, number int, last string")
    export_dir = export_csv(df, str(tmp_path))
    assert (
        sorted(
            read_csv(spark, export_dir, df.schema).collect(), key=lambda row: row.number
        )
        == rows
    )
    records = sorted(
        (int(number), first, last)
        for file in read_csv_records(export_dir)
        for first, number, last in file[1:]
    )
    assert records == [(number, text or "", text or "") for text, number, _ in rows]


# Synthetic CSV files that are deliberately malformed.
@pytest.mark.parametrize(
    "content",
    [
        "id,note\nx,a\n",
        "id,note\n1,a,b\n",
        "id,note\n1\n",
        'id,note\n1,"a"b"\n',
        "note,id\n1,2\n",
    ],
)
def test_malformed_csv_raises(spark, tmp_path, content):
    (tmp_path / "broken.csv").write_text(content)
    with pytest.raises(Exception, match="broken.csv"):
        read_csv(
            spark,
            str(tmp_path),
            create_literal_df(spark, [], "id int, note string").schema,
        ).collect()


@pytest.mark.parametrize(
    ("total", "batch_rows", "sizes"),
    [(103, 4, [4] * 25 + [3]), (20, 10, [10, 10]), (30, 0, [30]), (0, 10, [])],
)
def test_chunks_have_exact_size_and_filenames_follow_sort_order(
    spark, tmp_path, total, batch_rows, sizes
):
    df = spark.range(total).repartition(5)
    export_dir = export_chunked(df, str(tmp_path), [desc("id")], batch_rows)
    files = read_csv_records(export_dir)
    assert [(file[0], len(file) - 1) for file in files] == [
        (["id"], size) for size in sizes
    ]
    assert [int(value) for file in files for (value,) in file[1:]] == list(
        reversed(range(total))
    )
    chunk_stats = sorted(
        describe_chunks(read_csv(spark, export_dir, df.schema), ["id"]).collect()
    )
    assert chunk_stats == [
        (number, len(f) - 1, int(f[1][0]), int(f[-1][0]))
        for number, f in enumerate(files, start=1)
    ]


def test_export_contains_no_stale_files_from_previous_export(spark, tmp_path):
    export_chunked(spark.range(9), str(tmp_path), ["id"], 2)
    assert read_csv_records(
        export_chunked(spark.range(1), str(tmp_path), ["id"], 2)
    ) == [[["id"], ["0"]]]


def test_previous_export_is_superseded_and_unrelated_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the library's")
    first, second = (
        export_chunked(spark.range(row_count), str(tmp_path), ["id"], 2)
        for row_count in (9, 1)
    )
    assert sorted(map(str, tmp_path.iterdir())) == [
        first,
        second,
        str(tmp_path / "notes.txt"),
    ]
    assert (
        list_superseded_editions(spark, str(tmp_path)),
        get_latest_edition(spark, str(tmp_path)),
    ) == ([first], second)


def test_export_target_preserves_load_order(spark, tmp_path):
    target = TargetTable(spark, str(tmp_path / "target"))
    day_col = expr("TIMESTAMP_NTZ '0001-01-01 10:00:00'").alias("day")
    for start in (50, 0):
        target.append(
            spark.range(start, start + 20).select("id", day_col).orderBy(desc("id"))
        )
    files = read_csv_records(export_target(target, str(tmp_path / "export"), 15))
    expected = [
        [str(row_id), "0001-01-01"]
        for row_id in (*range(69, 49, -1), *range(19, -1, -1))
    ]
    assert [record for file in files for record in file[1:]] == expected


def test_export_target_shuffles_once_and_describe_chunks_scans_once(spark, tmp_path):
    target = TargetTable(spark, str(tmp_path / "target"))
    num_hashes = 10
    text_col = concat(
        *(sha2(format_string(f"{i} %d", "id"), 512) for i in range(num_hashes))
    )
    target.replace(spark.range(2000).select("id", text_col.alias("text")))
    export_root = str(tmp_path / "export")
    write_metrics = collect_stage_metrics(
        spark, lambda: export_target(target, export_root, 100)
    )
    assert (
        sum(stage.shuffleWriteBytes() for stage in write_metrics)
        < 1.5 * 2000 * 128 * num_hashes
    )

    exported_df = read_csv(
        spark, get_latest_edition(spark, export_root), target.read().schema
    )
    read_metrics = collect_stage_metrics(
        spark, lambda: describe_chunks(exported_df, ["id"]).collect()
    )
    assert sum(stage.inputRecords() for stage in read_metrics) < 1.5 * 2000
