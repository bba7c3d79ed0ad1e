"""Per-group aggregation and top-N selection. Each operator reduces its input before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, isnotnull, sort_array

from wardledger.functions.columns import ColumnOrName


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit within each input partition first, so even a very large group shuffles
    only a few rows per partition to the task that ranks it.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def max_per_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the maximum non-null value of `column` for each key."""
    return df.groupBy(key).agg(F.max(column).alias(column))


def concat_distinct(
    df: DataFrame, keys: Sequence[str], column: str, separator: str
) -> DataFrame:
    """Concatenate each group's distinct strings, sorted by code point. Groups with only nulls are omitted.

    Values are deduplicated before the shuffle, so a group needs no more memory than its result.
    """
    concatenated = array_join(sort_array(collect_set(column)), separator)
    return df.where(isnotnull(column)).groupBy(*keys).agg(concatenated.alias(column))
