"""Snapshots in which encounters and their service lines, receptions and pharmacy bills are co-partitioned.

Each of these tables has two partitions. Non-skewed encounters are bucketed and sorted by id, so that Spark joins and
groups them without a shuffle. A hot key, such as a standing account or the id shared by all retail sales, would create
an oversized bucket that cannot be split across tasks, so those rows are written unbucketed with their input
partitioning. A reader that is unaware of this layout sees one plain table.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from wardledger.operators.skew import find_hot_keys
from wardledger.sources.schemas import SCHEMAS
from wardledger.storage import Folder

BUCKETED_TABLES = ("encounters", "service_lines", "receptions", "pharmacy_bills")

_BUCKET_KEY = "encounter_id"
_LAYOUT_FILE = "_buckets.json"
_ORDINARY, _CROWDED = "ordinary", "crowded"


def write_buckets(
    tables: Mapping[str, DataFrame], folder: Folder, num_buckets: int
) -> None:
    """Write the `BUCKETED_TABLES`. An encounter that is a hot key in any of them is left unbucketed in all."""
    hot_keys = {
        value
        for name in BUCKETED_TABLES
        for value in find_hot_keys(tables[name], _BUCKET_KEY)
    }
    is_hot_key = when(isnull(_BUCKET_KEY), None in hot_keys).otherwise(
        col(_BUCKET_KEY).isin(hot_keys - {None})
    )
    for name in BUCKETED_TABLES:
        tables[name].where(is_hot_key).write.parquet(_path(folder, name, _CROWDED))
        repartitioned_df = (
            tables[name].where(~is_hot_key).repartition(num_buckets, _BUCKET_KEY)
        )  # One file per bucket.
        with _temporary_catalog_table(folder.spark) as temp_table:
            writer = repartitioned_df.write.bucketBy(num_buckets, _BUCKET_KEY).sortBy(
                _BUCKET_KEY
            )
            writer.saveAsTable(
                temp_table, "parquet", path=_path(folder, name, _ORDINARY)
            )
    folder.publish_text(
        _LAYOUT_FILE, json.dumps({"buckets": num_buckets, "tables": BUCKETED_TABLES})
    )


def read_buckets(folder: Folder) -> list[dict[str, DataFrame]]:
    """Return two sets of the `BUCKETED_TABLES`: the bucketed partitions, then the hot-key partitions.

    If these tables are not all bucketed, the result is empty and the folder is read as plain tables.
    """
    layout = (
        json.loads(folder.read_text(_LAYOUT_FILE)) if folder.holds(_LAYOUT_FILE) else {}
    )
    if tuple(layout.get("tables", ())) != BUCKETED_TABLES:
        return []
    spark = folder.spark
    num_buckets = int(layout["buckets"])

    def read_bucketed(name: str) -> DataFrame:
        clustering = f"CLUSTERED BY ({_BUCKET_KEY}) SORTED BY ({_BUCKET_KEY}) INTO {num_buckets} BUCKETS"
        with _temporary_catalog_table(spark) as temp_table:
            ddl = f"CREATE TABLE {temp_table} ({SCHEMAS[name].toDDL()}) USING parquet {clustering} LOCATION :path"
            spark.sql(ddl, args={"path": _path(folder, name, _ORDINARY)})
            return spark.table(temp_table)

    def read_skewed(name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(_path(folder, name, _CROWDED))

    return [
        {name: read(name) for name in BUCKETED_TABLES}
        for read in (read_bucketed, read_skewed)
    ]


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark only gets bucketing metadata from a catalog. The table is external, so dropping it keeps the files.
    """
    name = f"wardledger_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _path(folder: Folder, name: str, partition: str) -> str:
    return f"{folder.full_path()}/{name}.parquet/part={partition}"
