"""Fakes for Spark's JDBC reader, writer and connection, so that database access can be tested without a database."""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, expr, lit, when

from wardledger.sources.literals import create_literal_df
from wardledger.sources.schemas import SCHEMAS
from wardledger.storage import materialize, release


def mock_jdbc_reads(spark, monkeypatch, relations) -> list[dict]:
    """Mock JDBC reads by running their SQL on DataFrames. Return a log of each table read and its results."""
    return FakeDatabase(spark, monkeypatch, relations).asked


class FakeDatabase:
    """A fake database that stores `relations` as DataFrames. Transactions modify a copy, which is applied on commit.

    Reads are recorded in `asked`, table writes with their row counts and options in `written`, and transaction SQL in
    `statements`. The `before` hook is called for each operation and may modify relations or raise an error.
    """

    def __init__(self, spark, monkeypatch, relations=None):
        self.spark = spark
        tables = relations or {}
        self.relations = {
            name: tables[name]
            for name in (tables if isinstance(tables, dict) else SCHEMAS)
        }
        self.asked = []
        self.written = []
        self.statements = []
        self.keys = {}
        self.connections: list[_FakeConnection] = []
        self.before: Callable[[str], None] = lambda request: None
        monkeypatch.setattr(
            DataFrameReader,
            "jdbc",
            lambda reader, url, *args, **kwargs: self._read(*args, **kwargs),
        )
        monkeypatch.setattr(
            DataFrameWriter,
            "jdbc",
            lambda writer, url, *args: self._write(writer._df, *args),
        )
        monkeypatch.setattr(
            "wardledger.sources.transactions.connect",
            lambda *args: _FakeConnection(self),
        )

    def select(self, sql: str, relation: Callable[[str], DataFrame]) -> DataFrame:
        sql = re.sub(r"\{ts (.*?)\}", r"TIMESTAMP_NTZ \1", sql).replace('"', "`")
        aliases = {
            name: name.replace(".", "_") for name in re.findall(r"FROM ([\w.]+)", sql)
        }
        for name, alias in aliases.items():
            sql = sql.replace(f"{name}.", f"{alias}.").replace(
                f"FROM {name}", f"FROM {{{alias}}} {alias}"
            )
        return self.spark.sql(
            sql, **{alias: relation(name) for name, alias in aliases.items()}
        )

    def kept(self, df: DataFrame) -> DataFrame:
        return self.spark.createDataFrame(df.toArrow(), df.schema.toNullable())

    def _read(self, relation: str, predicates=(), properties=None) -> DataFrame:
        snapshot = re.search(
            r"SNAPSHOT '(\d+)'", properties.get("sessionInitStatement", "")
        )
        get_relation = (
            self.connections[int(snapshot[1])].shared
            if snapshot
            else self.relations.__getitem__
        )

        def read_partition(predicate: str) -> DataFrame:
            self.before(sql := f"SELECT * FROM {relation} WHERE {predicate}")
            return self.select(sql, get_relation)

        if not predicates:
            return read_partition("1 = 1")
        partitions = list(map(read_partition, predicates))
        self.asked.append(
            dict(
                relation=relation,
                predicates=predicates,
                answers=partitions,
                properties=properties,
            )
        )
        return reduce(DataFrame.union, partitions)

    def _write(self, df: DataFrame, relation: str, mode: str, options: dict) -> None:
        assert mode == "ignore"
        if relation not in self.relations:
            self.relations[relation] = self.kept(df)
            self.written.append((relation, self.relations[relation].count(), options))
            self.before(f"finish writing {relation}")


class _FakeConnection:
    """A fake `java.sql.Connection` that implements only the methods the library calls."""

    def __init__(self, database: FakeDatabase):
        self.database = database
        self.relations = dict(database.relations)
        self.copies = {}
        self.is_open = True
        self.changed = set()
        self.commits_each = True
        database.connections.append(self)

    def shared(self, name: str) -> DataFrame:
        """Return a relation from this connection's snapshot. It is readable only while the connection is open."""
        assert self.is_open, "the snapshot has expired"
        if name not in self.copies:
            self.copies[name] = materialize(self.relations[name])
        return self.copies[name]

    def setAutoCommit(self, enabled: bool) -> None:
        self.commits_each = enabled

    def prepareStatement(self, sql: str) -> "_Statement":
        assert self.is_open and not self.commits_each
        self.database.before(sql)
        self.database.statements.append(sql)
        return _Statement(self, sql.replace('"', "`"))

    def commit(self) -> None:
        for name in self.changed:
            self.database.relations.pop(name, None)
        self.database.relations |= {
            name: self.relations[name] for name in self.changed & self.relations.keys()
        }

    def rollback(self) -> None:
        self.changed.clear()

    def close(self) -> None:
        self.is_open = False
        release(*self.copies.values())


class _Statement:
    """A fake `java.sql.PreparedStatement` that also acts as its own `ResultSet`."""

    def __init__(self, connection: _FakeConnection, sql: str):
        self.connection, self.sql = connection, sql

    def setObject(self, position: int, value: str | int) -> None:
        self.sql = self.sql.replace("?", repr(value), 1)

    def executeQuery(self) -> "_Statement":
        if "pg_export_snapshot" in self.sql:
            self.rows = iter(
                [(self.connection.database.connections.index(self.connection),)]
            )
        else:
            self.rows = iter(self._select(self.sql).collect())
        return self

    def next(self) -> bool:
        self.row = next(self.rows, None)
        return self.row is not None

    def getString(self, position: int) -> str:
        return str(self.row[position - 1])

    def executeLargeUpdate(self) -> int:
        if self.sql.startswith("SET TRANSACTION"):
            return 0
        command, name, clauses = re.fullmatch(
            r"([A-Z ]+) ([\w.]+) ?(.*)", self.sql
        ).groups()
        database = self.connection.database
        relations = self.connection.relations
        target_df, row_count = relations.get(name), 0
        match command:
            case "CREATE TABLE IF NOT EXISTS":
                columns, database.keys[name] = re.fullmatch(
                    r"\((.*), PRIMARY KEY \((.*)\)\)", clauses
                ).groups()
                relations.setdefault(
                    name,
                    create_literal_df(
                        database.spark, [], re.sub(r"VARCHAR\S+", "STRING", columns)
                    ),
                )
            case "DROP TABLE IF EXISTS":
                relations.pop(name, None)
            case "DELETE FROM":
                relations[name] = target_df.where(
                    f"({clauses.removeprefix('WHERE')}) IS NOT TRUE"
                )
            case "UPDATE":
                nulls = {
                    column: when(lit(False), col(column))
                    for column in re.findall("`(.*?)` = NULL", clauses)
                }
                relations[name] = target_df.withColumns(nulls)
            case "INSERT INTO":
                columns, source_sql = re.fullmatch(r"\((.*?)\) (.*)", clauses).groups()
                df = self._select(source_sql).toDF(
                    *columns.replace("`", "").split(", ")
                )
                relations[name], row_count = (
                    database.kept(target_df.unionByName(df, allowMissingColumns=True)),
                    df.count(),
                )
                if name in database.keys:
                    keys = (
                        relations[name]
                        .select(*database.keys[name].split(", "))
                        .collect()
                    )
                    if len(set(keys)) < len(keys):
                        raise OSError(f"duplicate key in {name}")
            case "MERGE INTO":
                relations[name], row_count = self._merge(target_df, clauses)
            case _:
                raise NotImplementedError(self.sql)
        self.connection.changed.add(name)
        return row_count

    def close(self) -> None:
        pass

    def _merge(self, existing_df: DataFrame, clauses: str) -> tuple[DataFrame, int]:
        actions_pattern = r"WHEN MATCHED THEN UPDATE SET (.*) WHEN NOT MATCHED THEN INSERT \((.*)\) VALUES \((.*)\)"
        merge_pattern = rf"published USING \((.*)\) incoming ON (.*) {actions_pattern}"
        source_sql, condition, assignments, columns, values = re.fullmatch(
            merge_pattern, clauses
        ).groups()
        target_df = existing_df.alias("published")
        join_condition = expr(condition)
        source_df = self.connection.database.kept(self._select(source_sql)).alias(
            "incoming"
        )
        column_exprs = {name: f"published.`{name}`" for name in existing_df.columns}
        column_exprs |= dict(re.findall(r"`(\w+)` = ([^,]+)", assignments))
        updated_df = (
            target_df.join(source_df, join_condition)
            .selectExpr(*column_exprs.values())
            .toDF(*column_exprs)
        )
        inserted_df = source_df.join(target_df, join_condition, "left_anti").selectExpr(
            *values.split(", ")
        )
        upserted_df = updated_df.unionByName(
            inserted_df.toDF(*re.findall("`(.*?)`", columns)), allowMissingColumns=True
        )
        merged_df = target_df.join(source_df, join_condition, "left_anti").union(
            upserted_df
        )
        return self.connection.database.kept(merged_df), upserted_df.count()

    def _select(self, sql: str) -> DataFrame:
        return self.connection.database.select(
            sql, self.connection.relations.__getitem__
        )
