"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from wardledger.storage import materialize, short_lived_shuffles

# A word is a run of characters other than ASCII whitespace, matching Python's `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_LONG = 2**63 - 1


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{table_name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files.

    Operators materialize an aggregate before joining it back. Spark then knows its size and broadcasts
    it only if it is small; otherwise adaptive query execution can split the join's skewed partitions, which
    it cannot do when one side comes directly from an aggregation.
    """
    with short_lived_shuffles(df.sparkSession):
        return materialize(df)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a key that identifies a document even with duplicate or null ids. It sorts by id, with nulls last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_LONG))
    return struct(doc_id.alias("id"), xxhash64(text_or_empty()).alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_as_struct(
    docs_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    left_key: Column,
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join `lookup_df` as one struct column where its `key` equals `left_key`. Return the result and column name."""
    struct_col = unique_column_name(docs_df, "facts")
    return (
        docs_df.join(
            lookup_df.select(struct("*").alias(struct_col)),
            left_key == col(struct_col)[key],
            how,
        ),
        struct_col,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in an array function, it would be evaluated per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def bounded_sample(df: DataFrame, max_rows: int, key: Column, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `key`, so the result is independent of partitioning."""
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    # Filter first to avoid every partition contributing `max_rows` rows to the top-k.
    max_hash = min(_MAX_LONG, _MAX_LONG * (2 * max_rows + 20) // max(df.count(), 1))
    return df.where(key_hash <= max_hash).orderBy(key_hash).limit(max_rows)
