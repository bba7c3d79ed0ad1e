"""Custom reports defined in Spark SQL files, so adding one requires no code changes."""

import re
from contextlib import ExitStack
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wardledger.defaults import LAST_CLOSED_DAY
from wardledger.periods import PREVIOUS_MONTH, Period, resolve_period
from wardledger.sinks.loads import publish
from wardledger.sources.schemas import SCHEMAS
from wardledger.sources.scope import parse_scope, build_scoped_views
from wardledger.sources.tables import Source, Tables, open_tables

VISITS_BY_ROOM = Path(__file__).parent / "custom_reports" / "visits_by_room.sql"
CHARGES_BY_DIAGNOSIS = VISITS_BY_ROOM.with_name("charges_by_diagnosis.sql")

_LAST_FULL_MONTH = resolve_period(PREVIOUS_MONTH, LAST_CLOSED_DAY)
# Temp view names are shared across the session. A report needs them only during query analysis.
_TEMP_VIEW_LOCK = Lock()


def run_sql_report(tables: Tables, period: Period, sql: str) -> DataFrame:
    """Run a SQL query that references source tables by their declared names.

    `:period_start` and `:period_end` are bound as date parameters. No table is staged up front: Spark pushes column
    pruning and filters down to the source. Tables that are only joined to the period's rows are filtered using
    the SQL comment directives in `sources.scope`. Materialize the result inside `Tables.frozen` to read
    from a single consistent database snapshot.
    """
    referenced_tables = SCHEMAS.keys() & set(re.findall(r"\w+", sql.lower()))
    tables = tables.up_to_now(referenced_tables)
    views = build_scoped_views(tables, parse_scope(sql, period))
    for name in referenced_tables - views.keys():
        views[name] = tables.view(name)
    with _TEMP_VIEW_LOCK, ExitStack() as stack:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
            stack.callback(tables.spark.catalog.dropTempView, name)
        return tables.spark.sql(
            sql, args={"period_start": period.start, "period_end": period.end}
        )


def sql_file_report(tables: Tables, period: Period, sql_file: str | Path) -> DataFrame:
    return run_sql_report(
        tables, period, Path(sql_file).read_text(encoding="utf-8-sig")
    )


def custom_sql_report(
    spark: SparkSession,
    source: Source,
    sql_file: str | Path = VISITS_BY_ROOM,
    period: Period = _LAST_FULL_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Run a UTF-8 SQL file, overwrite `target` with the result, and return the stored rows."""
    with open_tables(spark, source).frozen() as tables:
        return publish(
            sql_file_report(tables, period, sql_file), Path(sql_file).stem, target
        )
