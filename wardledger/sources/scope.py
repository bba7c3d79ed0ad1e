"""Parse and apply the scope comments that declare which rows of each table a SQL report needs for its period.

Spark pushes a query's filters down to the source, but a filter on one table does not prune the tables joined to it.
A scope line filters a table by one of its timestamp columns, or by the IDs in a previously scoped table:

    -- scope: encounters by approved_at or unset
    -- scope: service_lines by encounters.encounter_id
    -- scope: charts by service_lines.chart_id
    -- scope: charts by encounters.exam_chart_id

"or unset" also includes rows with a null or sentinel timestamp. IDs are matched on the column of the same name, falling
back to the table's leading column. Consecutive lines for the same table are combined with OR.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from wardledger.operators.joins import with_exists_flags
from wardledger.periods import Period
from wardledger.sources.conditions import (
    Condition,
    ExistsIn,
    is_unset,
    build_scan_filter,
)
from wardledger.sources.ranges import Between, compute_covering_ranges
from wardledger.sources.schemas import ID, SCHEMAS, TIME
from wardledger.sources.tables import Tables

Scope = Mapping[str, Sequence[Condition]]

_SCOPE_LINE = re.compile(r"^[ \t]*--[ \t]*scope:(.*)", re.MULTILINE)


def parse_scope(sql: str, period: Period) -> Scope:
    """Parse the scope lines in `sql` into conditions per table, in declaration order."""
    scope = {}
    for line in _SCOPE_LINE.findall(sql.lower()):
        name, _, rule = " ".join(line.split()).partition(" by ")
        conditions = _parse_time_rule(name, rule, period) or _parse_id_rule(
            name, rule, scope
        )
        if not conditions or name in list(scope)[:-1]:
            raise ValueError(
                f"the scope {line.strip()!r} needs a new table and its time, or an id of an earlier one"
            )
        scope[name] = [*scope.get(name, ()), *conditions]
    return scope


def build_scoped_views(tables: Tables, scope: Scope) -> dict[str, DataFrame]:
    """Return exactly the in-scope rows of each table. For a database, the ID filters are fully pushed down."""
    views = {}
    for name, conditions in scope.items():
        views[name] = (
            tables.read(name, conditions)
            if tables.database
            else _filter_to_scope(tables[name], conditions, views)
        )
    return views


def _parse_time_rule(name: str, rule: str, period: Period) -> list[Condition]:
    time_column = rule.removesuffix(" or unset")
    if _get_column_type(name, time_column) != TIME:
        return []
    return [
        Between(time_column, period.start, period.end),
        *(is_unset(time_column) if time_column != rule else ()),
    ]


def _parse_id_rule(name: str, rule: str, scope: Scope) -> list[Condition]:
    ref_table, _, ref_key = rule.partition(".")
    if name not in SCHEMAS or ref_table == name or ref_table not in scope:
        return []
    key = ref_key if ref_key in SCHEMAS[name].names else SCHEMAS[name][0].name
    is_join_key = _get_column_type(name, key) == _get_column_type(
        ref_table, ref_key
    ) == ID and ref_key.endswith(key)
    return [ExistsIn(key, ref_table, scope[ref_table], ref_key)] if is_join_key else []


def _get_column_type(table: str, column: str) -> DataType | None:
    return (
        SCHEMAS[table][column].dataType
        if table in SCHEMAS and column in SCHEMAS[table].names
        else None
    )


def _filter_to_scope(
    df: DataFrame, conditions: Sequence[Condition], views: Mapping[str, DataFrame]
) -> DataFrame:
    """Prune the file scan with ranges that cover the IDs, then filter on the exact IDs."""
    time_conditions = [cond for cond in conditions if not isinstance(cond, ExistsIn)]
    id_dfs = [
        views[cond.table].select(cond.theirs).toDF(cond.column)
        for cond in conditions
        if isinstance(cond, ExistsIn)
    ]
    ranges = (
        [
            r
            for column_ranges in compute_covering_ranges(*id_dfs).values()
            for r in column_ranges
        ]
        if id_dfs
        else []
    )
    flagged_df = candidates_df = df.where(
        build_scan_filter([*time_conditions, *ranges])
    )
    in_scope = build_scan_filter(time_conditions)
    for i, ids_df in enumerate(id_dfs):
        flagged_df = with_exists_flags(
            flagged_df,
            ids_df,
            ids_df.columns[0],
            {f"_named_{i}": lit(True)},
            keys_from=candidates_df,
        )
        in_scope |= col(f"_named_{i}")
    return flagged_df.where(in_scope).select(*df.columns)
