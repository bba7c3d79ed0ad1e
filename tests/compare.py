"""Helpers for asserting that a Spark result matches a DuckDB query in columns, rows and duplicate counts."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardledger.sources.schemas import SCHEMAS
from wardledger.sql_texts import SqlLibrary


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in `source_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_sql(source_dir: str, cte_name: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB with the SQL library statement `cte_name` available as a CTE."""
    with connect(source_dir) as connection:
        return connection.sql(
            f"WITH {cte_name} AS ({SqlLibrary().statement(cte_name)}) {sql}"
        ).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that the DataFrame matches the DuckDB query result, and return the number of rows compared."""
    with connect(source_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert_same_rows(actual_df.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        differences = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _values_match(a, b)
        ]
        assert not differences, f"{differences} in {tuple(actual_row)}"


def _order(row: tuple) -> tuple:
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [
        float(f"{value:.9e}") for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the query and return the output columns and number of records written for each shuffle."""
    df.collect()
    shuffle_metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            columns = set(re.findall(r"(\w+)#", node.output().mkString(" ")))
            shuffle_metrics.append(
                (columns, node.metrics().apply("shuffleRecordsWritten").value())
            )
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffle_metrics
