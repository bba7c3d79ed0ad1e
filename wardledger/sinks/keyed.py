"""A stored table with one row per key that supports inserts, updates and deletes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, struct

from wardledger.operators.groups import first_per_group
from wardledger.operators.joins import filter_by_keys
from wardledger.sinks.target import MAX_LOADS, LoadId, TargetTable
from wardledger.storage import materialize, release

DELETED_COLUMN = "_deleted"

_VERSION_COLUMN = "_version"


class KeyedTable:
    """A merge-on-read table: merges write only changed rows, and reads return the latest row per key.

    Keys must not be null. Once the pending changes are as large as the base table, or span too many
    loads, the next merge compacts them. This keeps small loads cheap and read cost close to the table's
    size. Files are sorted by key, so a lookup of a few keys skips most of them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._stored = TargetTable(spark, path)
        self.path = self._stored.path

    def exists(self) -> bool:
        return self._stored.exists()

    def has(self, load_id: LoadId | None) -> bool:
        return self._stored.has(load_id)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching the key columns in `among`."""
        df = self._stored.read()
        if among is not None:
            df = filter_by_keys(df, among)
        return (self._newest(df) if len(self._stored.loads()) > 1 else df).drop(
            _VERSION_COLUMN, DELETED_COLUMN
        )

    def merge(self, changes_df: DataFrame, load_id: LoadId | None = None) -> None:
        """Atomically apply at most one change per key. A row with `DELETED_COLUMN` set to true deletes its key."""
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes_df.columns else lit(False)
        )
        versioned_df = changes_df.select(
            *(name for name in changes_df.columns if name != DELETED_COLUMN),
            is_deleted.alias(DELETED_COLUMN),
            lit(self._stored.version()).cast("long").alias(_VERSION_COLUMN),
        )
        row_counts = [row_count for _, row_count in self._stored.loads()]
        if not row_counts:
            self._rewrite(versioned_df.where(~col(DELETED_COLUMN)), load_id)
        elif sum(row_counts[1:]) >= row_counts[0] or len(row_counts) > MAX_LOADS:
            self._rewrite(
                self._newest(self._stored.read().unionByName(versioned_df)), load_id
            )
        else:
            self._stored.append(versioned_df.sortWithinPartitions(*self.keys), load_id)

    def absorb(
        self,
        df: DataFrame,
        group_keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        load_id: LoadId | None = None,
    ) -> None:
        """Combine new rows with the stored rows that match on `group_keys`, which are some or all of the keys.

        `combine` receives the union of both and returns the new contents of those groups. Stored keys
        missing from its result are deleted, and unchanged rows are not rewritten.
        """
        if not self.exists():
            self.merge(combine(df), load_id)
            return
        df = materialize(df)
        existing_df = materialize(self.read(among=df.select(*group_keys)))
        self.merge(
            self._changes(existing_df, combine(df.unionByName(existing_df))), load_id
        )

    def _rewrite(self, df: DataFrame, load_id: LoadId | None) -> None:
        # A global sort reads its input twice, so materialize it to avoid re-evaluating a stateful micro-batch.
        unsorted_df = materialize(df)
        self._stored.replace(unsorted_df.orderBy(*self.keys), load_id)
        release(unsorted_df)

    def _changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        values = struct(*(name for name in old_df.columns if name not in self.keys))
        before = old_df.select(*self.keys, values.alias("old"))
        after = new_df.select(*self.keys, values.alias("new"))
        joined_df = before.join(after, self.keys, "full")
        changed_df = joined_df.where(~col("old").eqNullSafe(col("new")))
        columns = (
            name if name in self.keys else f"new.{name}" for name in old_df.columns
        )
        return changed_df.select(*columns, isnull("new").alias(DELETED_COLUMN))

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, [desc(_VERSION_COLUMN)]).where(
            ~col(DELETED_COLUMN)
        )
