"""Exact id sets encoded as bitmaps of 64-bit words, to reduce shuffle size when comparing full id histories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

# The low bits of an id are its bit offset within a word; the remaining bits are the word index.
_PLACE_BITS, _LAST_PLACE = 6, 63


def except_ids(ids: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the distinct non-null `ids` that are not in `excluded`. Each input must have one integer column.

    Each task packs its ids into bitmap words before the shuffle. Sequential ids then need 1/64 of the rows, and
    sparse ids need no more rows than they would unpacked. A hot id produces one row per task.
    """
    [id_col] = ids.columns
    combined = _to_bitmap_words(ids, "held").unionByName(
        _to_bitmap_words(excluded, "excluded"), allowMissingColumns=True
    )
    remaining_bits = bit_or("held").bitwiseAND(
        bitwise_not(coalesce(bit_or("excluded"), lit(0)))
    )
    words = (
        combined.groupBy("word")
        .agg(remaining_bits.alias("bits"))
        .where(col("bits") != 0)
    )
    bit_offsets = words.withColumn("place", explode(sequence(lit(0), lit(_LAST_PLACE))))
    decoded_id = shiftleft("word", _PLACE_BITS) + col("place")
    return bit_offsets.where(bit_get("bits", "place") == 1).select(
        decoded_id.alias(id_col)
    )


def _to_bitmap_words(ids: DataFrame, mask_col: str) -> DataFrame:
    value = col("id").cast("long")
    mask = call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(_LAST_PLACE).cast("int")
    )
    non_null_ids = ids.toDF("id").where(value.isNotNull())
    return non_null_ids.select(
        shiftright(value, _PLACE_BITS).alias("word"), mask.alias(mask_col)
    )
