"""Helpers for reading file streams and applying each micro-batch to a target table exactly once.

Hospital records can be entered weeks late and must still be included, so these jobs set no watermarks.
They accept out-of-order rows and retain their state indefinitely, in stored tables or in RocksDB.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardledger.operators.joins import filter_by_keys
from wardledger.sinks.keyed import KeyedTable
from wardledger.sinks.target import LoadId, TargetTable
from wardledger.sources.schemas import SCHEMAS
from wardledger.storage import intermediate_scope

FILES_PER_BATCH = 1000


class LiveTable(NamedTuple):
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: TargetTable | KeyedTable


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream, using the source table's declared schema."""
    # By default, Spark ignores files with a timestamp more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(folder)


def start_table_stream(
    stream: DataFrame,
    table: TargetTable | KeyedTable,
    process_batch: Callable[[DataFrame, LoadId], object],
    every: str | None,
    output_mode: str = "append",
) -> LiveTable:
    """Start passing micro-batches to `process_batch`, which must commit each to `table` under the given load ID.

    `every` is the trigger interval, such as "1 minute". If set, the query runs until stopped; otherwise it
    processes the available data and terminates. The checkpoint is stored in the table's folder, so a restart
    resumes from it, and a batch committed just before a shutdown is not applied twice.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        load_id = LoadId("micro-batch", batch_id)
        if table.has(load_id):
            # An already committed batch must still be evaluated so that the streaming state advances.
            batch_df.write.format("noop").mode("append").save()
            return
        with intermediate_scope():
            process_batch(batch_df, load_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/_progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return LiveTable(writer.foreachBatch(process_batch_once).start(), table)


def extend(table: TargetTable, batch_df: DataFrame, load_id: LoadId) -> None:
    """Append a micro-batch sorted within partitions by its leading ID column, and periodically compact small loads."""
    table.append(batch_df.sortWithinPartitions(batch_df.columns[0]), load_id)
    table.compact()


def read_rows_matching_keys(
    table: TargetTable, keys: DataFrame, like: DataFrame
) -> DataFrame:
    """Return the rows matching `keys`, or an empty DataFrame with the schema of `like` if the table does not exist."""
    return filter_by_keys(table.read(), keys) if table.exists() else like.limit(0)
