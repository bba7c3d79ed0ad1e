"""Fuzzy matching of strings at edit distance 1, without comparing all pairs in a block."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def find_one_edit_pairs(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str, match_col: str
) -> DataFrame:
    """Return each (`text_col`, `match_col`) pair at edit distance 1 once, given distinct strings per block.

    Two such strings become equal after deleting at most one code point from each (symmetric delete),
    so only strings that share a deletion variant are compared. The number of strings per variant is
    bounded by the number of single-character insertions into it, regardless of block size.
    """
    position = col("_position")
    variant = concat(left(text_col, position - 1), substr(text_col, position + 1))
    # Position 0 deletes nothing and yields the original string.
    deletions = df.withColumn("_position", explode(sequence(lit(0), length(text_col))))
    variants = deletions.select(
        *blocking_keys, text_col, xxhash64(variant).alias("_remainder")
    )

    candidates = variants.join(
        variants.withColumnRenamed(text_col, match_col), [*blocking_keys, "_remainder"]
    )
    matches = candidates.where(
        (col(text_col) < col(match_col)) & (levenshtein(text_col, match_col, 1) == 1)
    )
    return matches.select(*blocking_keys, text_col, match_col).distinct()
