"""A common interface to the source tables, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from wardledger.operators.calendar import assign_date_batch
from wardledger.periods import BATCH_DAYS, Period
from wardledger.sources.buckets import BUCKETED_TABLES, read_buckets
from wardledger.sources.conditions import Condition, build_scan_filter
from wardledger.sources.control_totals import CONTROL, ControlTotals
from wardledger.sources.database import Database
from wardledger.sources.ranges import Between, in_ranges
from wardledger.sources.schemas import (
    SCHEMAS,
    MissingColumnsError,
    conform_columns,
    get_schema,
)
from wardledger.storage import Folder, materialize, release


class Tables:
    """The source tables of one run. Each is opened lazily, so a job requires only the tables it uses.

    On first use, a database table or the requested `part` of it is materialized in the shared folder. The
    database is read only once, however often a plan scans the copy, and a retried task sees the same rows.
    """

    encounters: DataFrame
    service_lines: DataFrame
    treatments: DataFrame
    charts: DataFrame
    exams: DataFrame
    invoices: DataFrame
    receptions: DataFrame
    pharmacy_bills: DataFrame
    pharmacy_lines: DataFrame
    appointments: DataFrame
    lookups: DataFrame
    sales_assignments: DataFrame

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self.in_database = (
            source.in_database
            if isinstance(source, Tables)
            else isinstance(source, Database)
        )
        self._opened: dict[str, DataFrame] = {}
        # True for the non-skewed encounters in `by_encounter`, where a join on encounter ID alone needs no shuffle.
        self.in_buckets = isinstance(source, Tables) and source.in_buckets
        # Materialized copies must live as long as this instance, not just for the scope in which they are first used.
        self._origin = copy_context()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._origin.copy().run(
                scan_table, self.spark, self._source, name
            )
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no source table {name!r}")
        return self[name]

    @property
    def database(self) -> Database | None:
        """The database that directly backs these tables, if any."""
        return self._source if isinstance(self._source, Database) else None

    @property
    def is_bucketed(self) -> bool:
        """Whether these tables are a bucketed snapshot, either complete or filtered by `narrowed`."""
        return bool(self._bucket_parts)

    @cached_property
    def _bucket_parts(self) -> list[dict[str, DataFrame]]:
        return (
            read_buckets(Folder(self.spark, self._source))
            if isinstance(self._source, str)
            else []
        )

    @contextmanager
    def frozen(self) -> Iterator[Tables]:
        """Yield these tables pinned to one database snapshot for the duration of the block. See `Database.frozen`."""
        if not self.database:
            yield self
            return
        with self.database.frozen(self.spark) as database:
            yield self if database is self.database else Tables(self.spark, database)

    def up_to_now(self, names: Iterable[str]) -> Tables:
        """Return these tables with the named database tables capped at their high-water marks. See `Database.marked`."""
        database = self.database and self.database.marked(self.spark, names)
        return self if database is self.database else Tables(self.spark, database)

    def view(self, name: str) -> DataFrame:
        """Return a table without materializing it, so filters and column pruning can be pushed down to a database."""
        if name in self._opened or not self.in_database:
            return self[name]
        if isinstance(self._source, Tables):
            return self._source.view(name)
        return _conform_to_schema(self._source.view(self.spark, name), name)

    def read(
        self, name: str, conditions: Sequence[Condition] | None = None
    ) -> DataFrame:
        """Read a whole table, or the candidate rows that may match any condition, for a plan that scans them once."""
        if self.database:
            return _conform_to_schema(
                self.database.read(self.spark, name, conditions), name
            )
        return (
            self[name]
            if conditions is None
            else self[name].where(build_scan_filter(conditions))
        )

    def by_encounter(self, transform: Callable[[Tables], DataFrame]) -> DataFrame:
        """Apply a transform that processes each encounter and its service lines, receptions and bills independently.

        On a bucketed snapshot it runs once for the non-skewed encounters, which join without a shuffle, and
        once for the few skewed ones.
        """
        if not self.is_bucketed:
            return transform(self)
        non_skewed, skewed = (self.replacing(**part) for part in self._bucket_parts)
        non_skewed.in_buckets = True
        return transform(non_skewed).unionByName(transform(skewed))

    def prefetch(self, *names: str) -> None:
        """Open several tables concurrently, since file listing is I/O-bound.

        A table that fails to open raises its error when it is used. Database sources are skipped, since
        the job may need only a subset of their rows.
        """
        if self.in_database:
            return
        with ThreadPoolExecutor() as pool:
            for name in set(names) - self._opened.keys():
                pool.submit(
                    inheritable_thread_target(self.spark)(self.__getitem__), name
                )

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return these tables with some overridden by the given DataFrames, such as the lines of one micro-batch."""
        tables = Tables(self.spark, self)
        tables._opened.update(overrides)
        if overrides.keys().isdisjoint(BUCKETED_TABLES):
            tables._bucket_parts = self._bucket_parts
        return tables

    def part(self, name: str, ranges: Sequence[Between]) -> DataFrame:
        """Return the rows of a table that fall in any of the ranges. For a database, the filter is pushed down."""
        if name in self._opened or not self.in_database:
            return self[name].where(in_ranges(ranges))
        if isinstance(self._source, Tables):
            return self._source.part(name, ranges)
        with self.frozen() as source:
            return materialize(source.read(name, ranges))

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """Return the distinct values of the columns, such as catalogue names. For a database, this is pushed down."""
        if name in self._opened or not self.in_database:
            return self[name].select(*columns).distinct()
        if isinstance(self._source, Tables):
            return self._source.distinct(name, *columns)
        distinct_df = self._source.read_distinct(self.spark, name, columns)
        return materialize(conform_columns(distinct_df, get_schema(name, columns)))

    def narrowed(self, ranges: Sequence[Between], *names: str) -> Tables:
        """Return these tables with the named ones filtered to the ranges using `part`. Bucketing is preserved."""
        tables = self.replacing(**{name: self.part(name, ranges) for name in names})
        tables._bucket_parts = [
            {
                name: df.where(in_ranges(ranges)) if name in names else df
                for name, df in part.items()
            }
            for part in self._bucket_parts
        ]
        return tables


# A folder of `<table>.parquet` exports, a database, DataFrames by table name, or an existing `Tables` instance.
Source = str | Database | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)


def scan_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema.

    The source columns are validated first. Given an explicit schema, Spark would read a missing
    column as nulls and silently produce incorrect reports. A database table is materialized in
    the shared folder from a single snapshot.
    """
    if isinstance(source, Database):
        with source.frozen(spark) as database:
            return materialize(_conform_to_schema(database.read(spark, name), name))
    if isinstance(source, Tables):
        return source[name]
    if isinstance(source, Mapping):
        return _conform_to_schema(source[name], name)
    return _conform_to_schema(spark.read.parquet(f"{source}/{name}.parquet"), name)


def scan_date_batched(
    spark: SparkSession,
    source: Source,
    name: str,
    date_column: str,
    period: Period,
    batch_days: int = BATCH_DAYS,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read a table's rows for a period, assign each to a date batch, and select `columns`.

    A database is read with one query per batch, all from one snapshot, and materialized in the shared folder.
    Without a snapshot, the copy is reconciled against `ControlTotals`. On a mismatch, the period is read again
    partitioned by ID, so a timestamp update cannot move a row between partitions.
    """

    def assign_batches(df: DataFrame, *extra_columns: Column) -> DataFrame:
        return assign_date_batch(df, date_column, period, batch_days).select(
            *columns, *extra_columns
        )

    with open_tables(spark, source).frozen() as tables:
        if not (database := tables.database):
            return assign_batches(tables[name])
        batches = period.batches(batch_days)
        date_range = Between(date_column, period.start, period.end)
        totals = (
            None
            if database.snapshot or len(batches) < 2
            else ControlTotals(spark, database, name, date_range)
        )
        df = _conform_to_schema(
            database.read_batches(spark, name, date_column, batches), name
        )
        if not totals:
            return materialize(assign_batches(df))
        materialized_df = materialize(assign_batches(df, totals.column()))
        if totals.agree_with(materialized_df):
            return materialized_df.drop(CONTROL)
        release(materialized_df)
        return materialize(assign_batches(tables.read(name, [date_range])))


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    try:
        return conform_columns(df, SCHEMAS[name])
    except MissingColumnsError as error:
        raise MissingColumnsError(f"table {name} is {error}") from None
