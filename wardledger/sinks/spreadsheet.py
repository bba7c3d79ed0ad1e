"""Write and read back CSV exports for spreadsheet users, preserving every value exactly."""

import math
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnull,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from wardledger.functions.columns import ColumnOrName
from wardledger.functions.dates import format_day
from wardledger.operators.ordered import (
    SLICE,
    number_in_slices,
    repartition_in_runs,
    with_range_slices,
)
from wardledger.operators.skew import shuffle_partitions
from wardledger.sinks.editions import new_edition
from wardledger.sinks.target import TargetTable
from wardledger.storage import intermediate_scope, materialize

BATCH_ROWS = 1000

# Quotes are escaped by doubling, as spreadsheets expect. Null is an empty cell and an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark names files part-<task, 5 digits>-<job>-c<file, 3 digits>; more digits would break sorting by file name.
_MAX_TASKS = 100_000
_MAX_FILES_PER_TASK = 1000
_TASK_PREFIX_PATTERN = r"^.*/part-\d{5}"


def dates_to_text(df: DataFrame) -> DataFrame:
    """Format every date and timestamp column as YYYY-MM-DD, dropping the time."""
    date_types = (DateType, TimestampNTZType, TimestampType)
    return df.withColumns(
        {
            f.name: format_day(f.name)
            for f in df.schema
            if isinstance(f.dataType, date_types)
        }
    )


def export_csv(df: DataFrame, root: str) -> str:
    """Write `df`, with dates as strings, to a new edition under `root` and return its folder."""
    with new_edition(df.sparkSession, root) as edition:
        dates_to_text(df).write.options(**_CSV_OPTIONS).mode("append").csv(
            edition.draft
        )
    return edition.path


def export_chunked(
    df: DataFrame,
    root: str,
    order_by: Sequence[ColumnOrName],
    batch_rows: int = BATCH_ROWS,
) -> str:
    """Write a new edition under `root` with `write_chunks` and return its folder, which contains no other files."""
    with new_edition(df.sparkSession, root) as edition:
        write_chunks(df, edition.draft, order_by, batch_rows)
    return edition.path


def export_target(target: TargetTable, root: str, batch_rows: int = BATCH_ROWS) -> str:
    """Export a stored report like `export_chunked`, with its rows in load order."""
    with new_edition(target.spark, root) as edition:
        write_stored_chunks(target.read(), edition.draft, (), batch_rows)
    return edition.path


def write_chunks(
    df: DataFrame,
    folder: str,
    order_by: Sequence[ColumnOrName],
    batch_rows: int,
    drop_columns: Sequence[str] = (),
) -> None:
    """Write sorted rows to an empty folder, as files of exactly `batch_rows` rows with dates as strings.

    Only the last file may be shorter, and file names sort in row order. A `batch_rows` of 0 or less
    writes a single file. Each task writes a contiguous range of whole chunks. `drop_columns` are used
    only for sorting and are not written.
    """
    with intermediate_scope():
        sliced_df = with_range_slices(df, order_by)
        row_count = sliced_df.count()
        if not row_count:
            return
        chunk_rows, task_rows = _compute_chunk_and_task_sizes(
            df.sparkSession, row_count, batch_rows
        )
        partition_id = floor((col("_position") - 1) / task_rows).cast("int")
        sorted_df = (
            number_in_slices(sliced_df, [], order_by, "_position")
            .repartitionById(math.ceil(row_count / task_rows), partition_id)
            .sortWithinPartitions("_position")
            .drop("_position", *drop_columns)
        )
        _write_files(sorted_df, folder, chunk_rows)


def write_stored_chunks(
    df: DataFrame, folder: str, order_by: Sequence[str], batch_rows: int
) -> None:
    """Write a Parquet table like `write_chunks`, but with a single shuffle.

    Nulls sort last, and ties keep their order in the source files.
    """
    row_count = df.count()
    if not row_count:
        return
    chunk_rows, task_rows = _compute_chunk_and_task_sizes(
        df.sparkSession, row_count, batch_rows
    )
    sort_keys = [key for name in order_by for key in (isnull(name), col(name))]
    sort_keys += [col("_metadata.file_path"), col("_metadata.row_index")]
    keyed_df = df.withColumn(
        "_order",
        struct(*(key.alias(f"_{index}") for index, key in enumerate(sort_keys))),
    )
    with intermediate_scope():
        sorted_df = repartition_in_runs(
            keyed_df, "_order", task_rows
        ).sortWithinPartitions("_order")
        _write_files(sorted_df.drop("_order"), folder, chunk_rows)


def _write_files(sorted_df: DataFrame, folder: str, chunk_rows: int) -> None:
    dates_to_text(sorted_df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=chunk_rows
    ).mode("append").csv(folder)


def _compute_chunk_and_task_sizes(
    spark: SparkSession, row_count: int, batch_rows: int
) -> tuple[int, int]:
    chunk_rows = batch_rows if batch_rows > 0 else row_count
    return chunk_rows, chunk_rows * _files_per_task(
        math.ceil(row_count / chunk_rows), shuffle_partitions(spark)
    )


def _files_per_task(num_chunks: int, num_tasks: int) -> int:
    if num_chunks > _MAX_TASKS * _MAX_FILES_PER_TASK:
        raise ValueError(
            f"{num_chunks} files cannot be named in order; raise batch_rows"
        )
    return min(math.ceil(num_chunks / min(num_tasks, _MAX_TASKS)), _MAX_FILES_PER_TASK)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read exported files recursively. A mismatched header or a malformed record fails the job."""
    # Spark also reads "" as null, unless nullValue is a string that appears in no cell.
    strict_options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": uuid4().hex,
    }
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **strict_options, unescapedQuoteHandling="RAISE_ERROR"
    )
    return reader.csv(folder, recursiveFileLookup=True)


def describe_chunks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize `read_csv` output per file: chunk number, row count, and first and last values of `columns`."""
    # Multi-line CSV files are never split, so ids increase in record order within each file.
    records_df = df.select(
        "_metadata.file_path", monotonically_increasing_id().alias("_record"), *columns
    )
    boundary_aggs = [
        agg_func(column, "_record").alias(f"{prefix}_{column}")
        for prefix, agg_func in (("first", min_by), ("last", max_by))
        for column in columns
    ]
    # Numbering reads its input twice, so materialize it to avoid parsing the files again.
    chunks_df = materialize(
        records_df.groupBy("file_path").agg(
            count("*").alias("row_count"), *boundary_aggs
        )
    )
    sliced_df = chunks_df.withColumn(
        SLICE, regexp_extract("file_path", _TASK_PREFIX_PATTERN, 0)
    )
    return number_in_slices(sliced_df, [], ["file_path"], "chunk_no").select(
        "chunk_no", *chunks_df.columns[1:]
    )
