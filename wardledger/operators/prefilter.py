"""Join prefilters that drop most non-matching rows at scan time, before they are shuffled."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardledger.functions.columns import ColumnOrName, as_column
from wardledger.operators.skew import fits_broadcast
from wardledger.storage import materialize

# Config key that caps the size in bytes of a Bloom filter, which is sent with every scan task.
BLOOM_FILTER_BYTES = "spark.wardledger.bloomFilter.maxBytes"

_DEFAULT_BYTES = 32 << 20
# The target size keeps the false positive rate under 1%. Below the minimum, the rate is too high to be worthwhile.
_BITS_PER_ID, _FEWEST_BITS_PER_ID = 16, 2
# Maximum bits set per id in one 64-bit word. Six hash bits select each offset; the remaining bits select the word.
_MAX_BITS_SET_PER_ID = 6
_WORDS_PER_PAGE = 16

Prefilter = Callable[[DataFrame, ColumnOrName], DataFrame]


def build_prefilter(ids: DataFrame) -> Prefilter:
    """Build a `(df, key)` filter that keeps every row whose key is in the stored `ids`, with few false positives.

    The filter needs no shuffle and accepts the same keys in every table. It is exact if the ids can be broadcast,
    and uses a Bloom filter otherwise. If the ids would saturate the largest allowed Bloom filter, it keeps all rows.
    """
    return build_optional_prefilter(ids) or keep_all


def keep_all(rows: DataFrame, key: ColumnOrName) -> DataFrame:
    return rows


def build_optional_prefilter(ids: DataFrame) -> Prefilter | None:
    """Like `build_prefilter`, but return None instead of a no-op filter."""
    ids = ids.toDF("_wanted")
    if fits_broadcast(ids):
        return lambda rows, key: rows.join(
            broadcast(ids), as_column(key) == col("_wanted"), "left_semi"
        )
    num_ids = ids.count()
    max_bits = 8 * int(
        ids.sparkSession.conf.get(BLOOM_FILTER_BYTES, str(_DEFAULT_BYTES))
    )
    if max_bits < max(_FEWEST_BITS_PER_ID * num_ids, 64 * _WORDS_PER_PAGE):
        return None
    bloom_filter = BloomFilter(ids, num_ids, min(_BITS_PER_ID * num_ids, max_bits))
    return lambda rows, key: rows.where(bloom_filter.may_hold(key))


class BloomFilter:
    """A blocked Bloom filter of approximately `bits` bits, built from a single column of `num_ids` ids.

    All bits for an id are in one word (Putze, Sanders and Singler, 2007), so a lookup takes one hash and one memory
    access in generated code. The words are built on executors, materialized as one row and read by a scalar subquery.
    """

    def __init__(self, ids: DataFrame, num_ids: int, bits: int):
        num_pages = max(bits // (64 * _WORDS_PER_PAGE), 1)
        self._word_count = num_pages * _WORDS_PER_PAGE
        self._marks = min(
            math.ceil(0.4 * 64 * self._word_count / max(num_ids, 1)),
            _MAX_BITS_SET_PER_ID,
        )

        index, mask = self._place(ids[0])
        masks = ids.select(
            floor(index / _WORDS_PER_PAGE), index % _WORDS_PER_PAGE, mask
        ).toDF("page", "slot", "mask")
        all_pages = ids.sparkSession.range(num_pages).toDF("page")
        slot_masks = (
            when(col("slot") == slot, col("mask")).otherwise(0)
            for slot in range(_WORDS_PER_PAGE)
        )
        by_page = masks.unionByName(all_pages, allowMissingColumns=True).groupBy("page")
        page_words = by_page.agg(array(*map(bit_or, slot_masks)).alias("words"))
        ordered_words = flatten(
            sort_array(collect_list(struct("page", "words")))["words"]
        )
        self.words = materialize(page_words.agg(ordered_words.alias("words")))

    def may_hold(self, key: ColumnOrName) -> Column:
        index, mask = self._place(as_column(key))
        return (
            mask.bitwiseAND(bitwise_not(get(self.words.scalar(), index.cast("int"))))
            == 0
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return the word index and bit mask for `key`."""
        key_hash = xxhash64(key.cast("long"))
        offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(self._marks)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        return shiftrightunsigned(
            key_hash, 6 * _MAX_BITS_SET_PER_ID
        ) % self._word_count, reduce(Column.bitwiseOR, bits)
