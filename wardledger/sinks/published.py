"""Published tables that users read and annotate, kept in sync with a report's target.

Each published table has a ledger of the target loads it has received. A delivery sends only the missing loads, and
commits its rows and ledger entries atomically. A failed delivery therefore changes nothing and the next one catches
up, while repeating a delivery is a no-op.

Columns that are not in the target are notes. An append leaves the published rows unchanged. An overwrite deletes them,
except that annotated rows are kept with the report's columns set to null. With `note_keys`, notes stay attached to
their rows instead, as described in `sinks.notes`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, monotonically_increasing_id

from wardledger.sinks.notes import (
    merge_notes,
    has_note,
    no_note_predicate,
    build_merge_statement,
    get_update_columns,
)
from wardledger.sinks.spreadsheet import BATCH_ROWS
from wardledger.sinks.target import LoadId, TargetTable
from wardledger.sources.database import Database, quoted
from wardledger.sources.transactions import Transaction
from wardledger.storage import intermediate_scope

_LEDGER_COLUMNS = (
    "published_table VARCHAR(255) NOT NULL, receipt_no INTEGER NOT NULL, load_name VARCHAR(64) NOT NULL, "
    "row_count BIGINT NOT NULL, PRIMARY KEY (published_table, receipt_no)"
)
_ROW_NUMBER = "wardledger_row"
_REVENUE = "revenue"


class PublishBatch(NamedTuple):
    """Rows to publish. `loads` maps load names to row counts, and `received` counts the loads already delivered."""

    rows: DataFrame
    loads: dict[str, int]
    replaces: bool
    received: int


class PublishedTotals(NamedTuple):
    """A published table's row count, annotated row count, and total `revenue` if it has any."""

    row_count: int = 0
    note_count: int = 0
    revenue: float | Decimal | None = None


class PublishedTable(Protocol):
    def received(self, spark: SparkSession) -> list[str]:
        """Return the names of all loads ever delivered, oldest first."""

    def receive(self, batch: PublishBatch) -> None:
        """Atomically write the batch's rows and record its loads in the ledger."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the rows as users see them."""

    def totals(
        self, spark: SparkSession, report_columns: Sequence[str]
    ) -> PublishedTotals:
        """Return control totals for the published rows, computed where they are stored."""


def deliver(
    target: TargetTable, published: PublishedTable, resend: bool = False
) -> int:
    """Sync a published table with the target and return the number of rows sent.

    If the last delivered load is still part of the target, only later loads are appended. Otherwise the target was
    overwritten, and it replaces the published rows. `resend` forces this full refresh, to repair a damaged table.
    """
    names = target.load_names()
    received = published.received(target.spark)
    offset = (
        names.index(received[-1]) + 1
        if received and received[-1] in names and not resend
        else 0
    )
    pending_loads = {
        name: row_count
        for name, (_, row_count) in zip(names[offset:], target.loads()[offset:])
    }
    if pending_loads:
        published.receive(
            PublishBatch(
                target.read_load(*pending_loads),
                pending_loads,
                not offset,
                len(received),
            )
        )
    return sum(pending_loads.values())


@dataclass(frozen=True)
class PublishedFolder:
    """A published table stored as a separate `TargetTable` at `path`, whose manifest serves as the ledger."""

    path: str
    note_keys: Sequence[str] = ()

    def received(self, spark: SparkSession) -> list[str]:
        return [
            name
            for load_id in TargetTable(spark, self.path).applied()
            for name in load_id.name.split()
        ]

    def receive(self, batch: PublishBatch) -> None:
        df = batch.rows
        table = TargetTable(batch.rows.sparkSession, self.path)
        load_id = LoadId(" ".join(batch.loads), table.version() + 1)
        if len(self.received(table.spark)) != batch.received:
            raise FileExistsError(f"another run has delivered to {self.path} meanwhile")
        existing_df = table.read() if table.exists() else df
        if batch.replaces:
            with intermediate_scope():
                table.replace(merge_notes(df, existing_df, self.note_keys), load_id)
        else:
            table.append(
                existing_df.limit(0).unionByName(df, allowMissingColumns=True), load_id
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return TargetTable(spark, self.path).read()

    def totals(
        self, spark: SparkSession, report_columns: Sequence[str]
    ) -> PublishedTotals:
        df = self.read(spark)
        sums = [F.sum(_REVENUE)] if _REVENUE in df.columns else []
        return PublishedTotals(
            *df.agg(count("*"), count_if(has_note(df, report_columns)), *sums).first()
        )


@dataclass(frozen=True)
class PublishedRelation:
    """A published database table. It is created if missing, and otherwise keeps its types, indexes and grants.

    The executors write to a staging table, `batch_rows` per statement, and a single transaction then loads those rows
    into the relation. Both the staging table and the `ledger`, which relations can share, are in the relation's
    schema. `note_keys` requires a database that supports `MERGE`, such as PostgreSQL 15.
    """

    database: Database
    relation: str
    batch_rows: int = BATCH_ROWS
    ledger: str = "report_deliveries"
    note_keys: Sequence[str] = ()

    def received(self, spark: SparkSession) -> list[str]:
        ledger = self._beside(self.ledger)
        with self.database.transaction(spark) as txn:
            txn.execute(f"CREATE TABLE IF NOT EXISTS {ledger} ({_LEDGER_COLUMNS})")
            query = f"SELECT load_name FROM {ledger} WHERE published_table = ? ORDER BY receipt_no"
            return txn.texts(query, self.relation)

    def receive(self, batch: PublishBatch) -> None:
        df = batch.rows
        staging_table = self._beside(f"incoming_{uuid4().hex}")
        spark = df.sparkSession
        numbered_df = df.withColumn(_ROW_NUMBER, monotonically_increasing_id())
        try:
            self.database.create(staging_table, numbered_df, self.batch_rows)
            if batch.replaces:
                self.database.create(self.relation, df.limit(0), self.batch_rows)
            note_columns = self.read(spark).drop(*df.columns).columns
            with self.database.transaction(spark) as txn:
                self._enter_in_ledger(txn, batch)
                if batch.replaces:
                    self._clear(txn, df.columns, note_columns)
                self._move_over(txn, staging_table, batch)
        finally:
            with self.database.transaction(spark) as txn:
                txn.execute(f"DROP TABLE IF EXISTS {staging_table}")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.database.read_relation(spark, self.relation)

    def totals(
        self, spark: SparkSession, report_columns: Sequence[str]
    ) -> PublishedTotals:
        df = self.read(spark)
        note_flag = f"CASE WHEN NOT ({no_note_predicate(df.drop(*report_columns).columns)}) THEN 1 END"
        sums = [f"SUM({quoted(_REVENUE)}) AS revenue"] if _REVENUE in df.columns else []
        aggregates = ", ".join(
            ["COUNT(*) AS row_count", f"COUNT({note_flag}) AS note_count", *sums]
        )
        return PublishedTotals(
            *self.database.read_relation(
                spark, f"(SELECT {aggregates} FROM {self.relation}) totals"
            ).first()
        )

    def _enter_in_ledger(self, txn: Transaction, batch: PublishBatch) -> None:
        """Record the loads in the ledger. Runs first so that a concurrent delivery fails on the primary key."""
        insert_sql = f"INSERT INTO {self._beside(self.ledger)} (published_table, receipt_no, load_name, row_count)"
        for receipt_no, load in enumerate(
            batch.loads.items(), start=batch.received + 1
        ):
            txn.execute(
                f"{insert_sql} VALUES (?, ?, ?, ?)", self.relation, receipt_no, *load
            )

    def _clear(
        self, txn: Transaction, columns: list[str], note_columns: list[str]
    ) -> None:
        set_clause = ", ".join(
            f"{quoted(column)} = NULL"
            for column in get_update_columns(columns, self.note_keys)
        )
        txn.execute(
            f"DELETE FROM {self.relation} WHERE {no_note_predicate(note_columns)}"
        )
        if note_columns:
            txn.execute(f"UPDATE {self.relation} SET {set_clause}")

    def _move_over(
        self, txn: Transaction, staging_table: str, batch: PublishBatch
    ) -> None:
        """Load the staged rows into the relation, deduplicating if needed.

        A task that is retried after committing stages its rows twice, with the same row numbers.
        """
        expected_count = sum(batch.loads.values())
        columns = ", ".join(map(quoted, batch.rows.columns))
        [staged_count] = txn.texts(f"SELECT COUNT(*) FROM {staging_table}")
        source = (
            staging_table
            if int(staged_count) == expected_count
            else f"(SELECT DISTINCT * FROM {staging_table}) once_each"
        )
        if batch.replaces and self.note_keys:
            loaded_count = txn.execute(
                build_merge_statement(
                    self.relation, source, batch.rows.columns, self.note_keys
                )
            )
        else:
            loaded_count = txn.execute(
                f"INSERT INTO {self.relation} ({columns}) SELECT {columns} FROM {source}"
            )
        if loaded_count != expected_count:
            raise OSError(
                f"{loaded_count} rows instead of {expected_count} arrived for {self.relation}"
            )

    def _beside(self, table_name: str) -> str:
        schema, dot, _ = self.relation.rpartition(".")
        return f"{schema}{dot}{table_name}"
