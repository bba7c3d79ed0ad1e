"""Filter conditions to push down to a source. A sequence of conditions is combined with OR."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit

from wardledger.rules import SENTINEL_DAYS
from wardledger.sources.ranges import Between, in_ranges


class IsNull(NamedTuple):
    column: str


class And(NamedTuple):
    """At least one condition in `first` and at least one in `second` are true."""

    first: Sequence[Condition]
    second: Sequence[Condition]


class ExistsIn(NamedTuple):
    """The id exists in the rows of `table` matching `wanted`, in column `theirs` (by default, the same column name)."""

    column: str
    table: str
    wanted: Sequence[Condition]
    theirs: str | None = None


class MissingFrom(NamedTuple):
    """The id is null or an orphaned foreign key: non-zero and absent from the same-named column of `table`."""

    column: str
    table: str


Condition = Between | IsNull | And | ExistsIn | MissingFrom


def is_unset(time_column: str) -> tuple[Condition, ...]:
    """Return conditions matching rows where `time_column` is null or a sentinel date."""
    return IsNull(time_column), *(
        Between(time_column, day, day) for day in SENTINEL_DAYS
    )


def build_scan_filter(conditions: Sequence[Condition]) -> Column:
    """Build a file scan filter. A scan cannot query another table, so cross-table conditions match every row."""

    def to_predicate(condition: Condition) -> Column:
        match condition:
            case Between():
                return in_ranges([condition])
            case IsNull(column):
                return isnull(column)
            case And(first, second):
                return build_scan_filter(first) & build_scan_filter(second)
        return lit(True)

    return reduce(operator.or_, map(to_predicate, conditions), lit(False))
