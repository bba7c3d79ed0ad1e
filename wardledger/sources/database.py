"""JDBC source for the hospital database, with size-bounded partitions that read from a consistent snapshot."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardledger.periods import Period
from wardledger.rules import NO_ID, SENTINEL_DAYS
from wardledger.sources.conditions import And, Condition, ExistsIn, IsNull, MissingFrom
from wardledger.sources.ranges import Between
from wardledger.sources.schemas import ID, SCHEMAS
from wardledger.sources.transactions import Transaction, transaction

_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
_TIMESTAMP_TEMPLATE = "{{ts '{}'}}"
_MAX_SENTINEL_TIMESTAMP = datetime.combine(max(SENTINEL_DAYS), datetime.max.time())
# A single standing account can heavily skew these tables, so they are partitioned by timestamp instead of leading ID.
_TIME_PARTITION_COLUMNS = {
    "service_lines": "performed_at",
    "receptions": "received_at",
    "appointments": "created_at",
}
# Sequential, immutable IDs. A table's high-water mark uses the first of these columns that it has.
_STABLE_ID_COLUMNS = ("bill_id", "encounter_id")

# PostgreSQL support for sharing one snapshot across connections.
_SHARED_SNAPSHOT_URL_PREFIX = "jdbc:postgresql:"
_SET_REPEATABLE_READ = "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY"
_EXPORT_SNAPSHOT = "SELECT pg_export_snapshot()"
_IMPORT_SNAPSHOT = "SET TRANSACTION SNAPSHOT '{}'"


@dataclass(frozen=True)
class Database:
    """Connection settings and readers for the source tables in a database.

    `properties` are JDBC options such as the user and password. `relations` maps a table to its
    database relation, optionally schema-qualified, and `columns` maps a table's declared column
    names to that relation's. Identical names need no entry. A table is read in partitions of
    about `rows_per_request` rows, using at most `connections` concurrent connections.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    rows_per_request: int = 1_000_000
    connections: int = 8
    share_snapshot: bool = True
    # ID of the exported snapshot that all queries read; see `frozen`.
    snapshot: str | None = None
    # High-water mark (the maximum stable ID to read) per table; see `marked`.
    marks: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self):
        if min(self.rows_per_request, self.connections) < 1:
            raise ValueError("rows_per_request and connections must be positive")

    @contextmanager
    def frozen(self, spark: SparkSession) -> Iterator[Database]:
        """Pin all queries and retries in the block to one snapshot. Results must be materialized inside the block.

        Only PostgreSQL can share a snapshot. Elsewhere each query sees its own, so `read` partitions by ID only,
        and a timestamp update cannot move a row between partitions. Date batches need `ControlTotals`.
        """
        if self.snapshot or not (
            self.share_snapshot and self.url.startswith(_SHARED_SNAPSHOT_URL_PREFIX)
        ):
            yield self
            return
        with self.transaction(spark) as txn:
            txn.execute(_SET_REPEATABLE_READ)
            [snapshot] = txn.texts(_EXPORT_SNAPSHOT)
            yield replace(self, snapshot=snapshot)

    def marked(self, spark: SparkSession, tables: Iterable[str]) -> Database:
        """Return this database with high-water marks that exclude later encounters and bills. A snapshot needs none.

        One statement gets the maximum ID of each table. An admission or sale created during a long read is then
        excluded from all of them, instead of appearing only in those read later. Updates to older rows remain visible.
        """
        names = sorted(
            name
            for name in tables
            if _get_stable_id_column(name) and name not in self.marks
        )
        if self.snapshot or not names:
            return self
        max_ids_query = " UNION ALL ".join(
            f"SELECT {i} AS place, MAX({self._quoted(name, _get_stable_id_column(name))}) AS highest FROM {self._relation(name)}"
            for i, name in enumerate(names)
        )
        max_ids = self.read_relation(spark, f"({max_ids_query}) marks").collect()
        return replace(
            self,
            marks={
                **self.marks,
                **{names[int(i)]: int(max_id or NO_ID) for i, max_id in max_ids},
            },
        )

    def transaction(self, spark: SparkSession) -> AbstractContextManager[Transaction]:
        return transaction(spark, self.url, self.properties)

    def read(
        self,
        spark: SparkSession,
        table: str,
        conditions: Sequence[Condition] | None = None,
    ) -> DataFrame:
        """Read a whole table, or the rows matching any condition. Spark prunes columns that are not selected.

        The database first numbers these rows to find partition bounds, so even a small read costs one extra query.
        """
        predicate = "1 = 1" if conditions is None else self._any_of(table, conditions)
        partitions = self._slices(table, self._counted_bounds(spark, table, predicate))
        return self._fetch(
            spark,
            table,
            [f"({predicate}) AND ({partition})" for partition in partitions],
        )

    def view(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a lazy view of a table. Spark pushes filters down into one query per connection.

        Counting rows would require a full scan, so partitions are equal-width ranges between the minimum and maximum.
        """
        return self._fetch(
            spark, table, self._slices(table, self._even_bounds(spark, table))
        )

    def read_batches(
        self, spark: SparkSession, table: str, date_column: str, batches: list[Period]
    ) -> DataFrame:
        """Read each batch with one query. Half-open ranges include a day's last instant and can use an index."""
        time_col = self._quoted(table, date_column)
        predicates = [
            f"{time_col} >= {{ts '{batch.start} 00:00:00'}} AND {time_col} < {{ts '{batch.end + timedelta(days=1)} 00:00:00'}}"
            for batch in batches
        ]
        return self._fetch(spark, table, predicates or ["1 = 0"])

    def high_water_mark(self, spark: SparkSession, table: str) -> int:
        """Return the table's current maximum leading ID, or 0 if there is none."""
        subquery = f"(SELECT MAX({self._id_or_zero(table)}) AS highest FROM {self._relation(table)}) mark"
        return int(self.read_relation(spark, subquery).first()[0] or 0)

    def daily_totals(
        self, spark: SparkSession, table: str, date_range: Between, max_id: int
    ) -> DataFrame:
        """Return the row count and sum of leading IDs per day, in one query. IDs above `max_id` are excluded."""
        key = self._id_or_zero(table)
        day = f"CAST({self._quoted(table, date_range.column)} AS DATE)"
        predicate = (
            f"{self._test(table, date_range)} AND ({key} IS NULL OR {key} <= {max_id})"
        )
        from_clause = (
            f"{self._relation(table)} WHERE {self._below_mark(table, predicate)}"
        )
        select_list = f"{day} AS on_day, COUNT(*) AS row_count, CAST(SUM({key}) AS DECIMAL(28)) AS id_sum"
        return self.read_relation(
            spark, f"(SELECT {select_list} FROM {from_clause} GROUP BY {day}) totals"
        )

    def read_distinct(
        self, spark: SparkSession, table: str, columns: Sequence[str]
    ) -> DataFrame:
        """Push a SELECT DISTINCT down to the database. The result is a single partition, so it must be small."""
        select_list = ", ".join(self._quoted(table, column) for column in columns)
        subquery = (
            f"(SELECT DISTINCT {select_list} FROM {self._relation(table)}) different"
        )
        return self.read_relation(spark, subquery).toDF(*columns)

    def read_relation(self, spark: SparkSession, relation: str) -> DataFrame:
        """Read a relation or aliased subquery as a single partition."""
        return spark.read.jdbc(self.url, relation, properties=self._options())

    def create(self, relation: str, df: DataFrame, batch_size: int) -> None:
        """Create a relation from `df`, inserting `batch_size` rows per statement. Do nothing if it already exists.

        Each connection commits independently, so the write is not atomic; use `sinks.published` for that.
        """
        options = {"batchsize": str(batch_size), "numPartitions": str(self.connections)}
        df.write.jdbc(self.url, relation, "ignore", {**options, **self.properties})

    def _any_of(self, table: str, conditions: Sequence[Condition]) -> str:
        return (
            " OR ".join(self._test(table, condition) for condition in conditions)
            or "1 = 0"
        )

    def _test(self, table: str, condition: Condition) -> str:
        match condition:
            case Between(column):
                return condition.sql(self._quoted(table, column), _TIMESTAMP_TEMPLATE)
            case IsNull(column):
                return f"{self._quoted(table, column)} IS NULL"
            case And(left, right):
                return f"(({self._any_of(table, left)}) AND ({self._any_of(table, right)}))"
            case ExistsIn(column, ref_table, ref_conditions, ref_column):
                from_clause = f"{self._relation(ref_table)} WHERE {self._any_of(ref_table, ref_conditions)}"
                return f"{self._quoted(table, column)} IN (SELECT {self._quoted(ref_table, ref_column or column)} FROM {from_clause})"
            case MissingFrom(column, ref_table):
                key, ref_key = (
                    f"{self._relation(name)}.{self._quoted(name, column)}"
                    for name in (table, ref_table)
                )
                unmatched = f"NOT EXISTS (SELECT 1 FROM {self._relation(ref_table)} WHERE {ref_key} = {key})"
                return f"({key} IS NULL OR ({key} <> {NO_ID} AND {unmatched}))"
        raise TypeError(f"{condition!r} is not a condition")

    def _divider(self, table: str) -> str | None:
        """Return the table's partition column, or None if no column is suitable."""
        if self.snapshot and table in _TIME_PARTITION_COLUMNS:
            return _TIME_PARTITION_COLUMNS[table]
        return get_leading_id_column(table)

    def _id_or_zero(self, table: str) -> str:
        return (
            self._quoted(table, column)
            if (column := get_leading_id_column(table))
            else "0"
        )

    def _slices(self, table: str, split_points: set[int | datetime]) -> list[str]:
        """Build predicates that split a table on its partition column. The first partition also includes nulls."""
        if not split_points:
            return ["1 = 1"]
        key = self._quoted(table, self._divider(table))
        bounds = list(map(_to_sql_literal, sorted(split_points)))
        inner_predicates = (
            f"{key} >= {start} AND {key} < {end}"
            for start, end in zip(bounds, bounds[1:])
        )
        return [
            f"{key} IS NULL OR {key} < {bounds[0]}",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _counted_bounds(
        self, spark: SparkSession, table: str, predicate: str
    ) -> set[int | datetime]:
        if not (column := self._divider(table)):
            return set()
        key = self._quoted(table, column)
        from_clause = (
            f"{self._relation(table)} WHERE ({predicate}) AND {key} IS NOT NULL"
        )
        numbered = f"(SELECT {key} AS bound, ROW_NUMBER() OVER (ORDER BY {key}) - 1 AS earlier FROM {from_clause}) numbered"
        bounds_query = f"SELECT bound FROM {numbered} WHERE earlier > 0 AND MOD(earlier, {self.rows_per_request}) = 0"
        return {
            bound
            for (bound,) in self.read_relation(
                spark, f"({bounds_query}) bounds"
            ).collect()
        }

    def _even_bounds(self, spark: SparkSession, table: str) -> set[int | datetime]:
        if not (column := self._divider(table)) or self.connections == 1:
            return set()
        key = self._quoted(table, column)
        sentinel = (
            NO_ID if SCHEMAS[table][column].dataType == ID else _MAX_SENTINEL_TIMESTAMP
        )
        from_clause = (
            f"{self._relation(table)} WHERE {key} > {_to_sql_literal(sentinel)}"
        )
        subquery = f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {from_clause}) extremes"
        [(min_key, max_key)] = self.read_relation(spark, subquery).collect()
        if min_key == max_key:
            return set()
        return {
            max_key - (max_key - min_key) * step // self.connections
            for step in range(1, self.connections)
        }

    def _fetch(
        self, spark: SparkSession, table: str, predicates: list[str]
    ) -> DataFrame:
        predicates = [self._below_mark(table, predicate) for predicate in predicates]
        df = spark.read.jdbc(
            self.url,
            self._relation(table),
            predicates=predicates,
            properties=self._options(),
        )
        declared_names = {
            source_name: name
            for name, source_name in self.columns.get(table, {}).items()
        }
        return df.toDF(
            *(declared_names.get(name, name) for name in df.columns)
        ).coalesce(self.connections)

    def _below_mark(self, table: str, predicate: str) -> str:
        if table not in self.marks:
            return predicate
        key = self._quoted(table, _get_stable_id_column(table))
        return f"({predicate}) AND ({key} IS NULL OR {key} <= {self.marks[table]})"

    def _relation(self, table: str) -> str:
        return self.relations.get(table, table)

    def _quoted(self, table: str, column: str) -> str:
        return quoted(self.columns.get(table, {}).get(column, column))

    def _options(self) -> dict[str, str]:
        options = {**_READ_OPTIONS, **self.properties}
        if self.snapshot:
            statements = (
                "BEGIN",
                _SET_REPEATABLE_READ,
                _IMPORT_SNAPSHOT.format(self.snapshot),
                options.get("sessionInitStatement"),
            )
            options["sessionInitStatement"] = "; ".join(filter(None, statements))
        return options


def get_leading_id_column(table: str) -> str | None:
    """Return the name of the table's first column if it is an ID, otherwise None."""
    return SCHEMAS[table][0].name if SCHEMAS[table][0].dataType == ID else None


def quoted(column: str) -> str:
    """Quote a column name as an ANSI SQL identifier, preserving case and special characters."""
    return '"{}"'.format(column.replace('"', '""'))


def _get_stable_id_column(table: str) -> str | None:
    return next(
        (column for column in _STABLE_ID_COLUMNS if column in SCHEMAS[table].names),
        None,
    )


def _to_sql_literal(value: int | date) -> str:
    if isinstance(value, date):
        return _TIMESTAMP_TEMPLATE.format(
            value if isinstance(value, datetime) else f"{value} 00:00:00"
        )
    return str(value)
