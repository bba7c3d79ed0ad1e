"""ID and date range predicates that let scans skip files and databases use indexes."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

_MAX_RANGES = 16
_MAX_CELLS = 2000
# IDs are binned into cells at several resolutions, each dropping this many low-order bits.
_CELL_BITS = range(3, 64, 4)


class Between(NamedTuple):
    """An inclusive range of IDs or whole days on a column, from `first` to `last`."""

    column: str
    first: int | date
    last: int | date

    def sql(self, name: str, timestamp_template: str) -> str:
        """Render the SQL predicate, given the column's SQL name and a template for timestamp literals."""
        first, last = self.first, self.last
        if isinstance(first, date):
            first = timestamp_template.format(f"{first} 00:00:00")
            last = timestamp_template.format(f"{last} 23:59:59.999999")
        return f"({name} >= {first} AND {name} <= {last})"


def in_ranges(ranges: Sequence[Between]) -> Column:
    return expr(
        " OR ".join(r.sql(f"`{r.column}`", "TIMESTAMP_NTZ '{}'") for r in ranges)
        or "false"
    )


def compute_covering_ranges(*id_dfs: DataFrame) -> dict[str, list[Between]]:
    """Return, for each ID column name in `id_dfs`, at most 16 ranges that cover all its values.

    The widest gaps are excluded, so an outlier gets its own range instead of widening another. Gaps are
    found in one pass, at the finest resolution with few enough non-empty cells to collect to the driver.
    """
    ids_df = reduce(
        DataFrame.union, (df.unpivot([], df.columns, "name", "id") for df in id_dfs)
    ).dropna()
    min_max = expr("min(first) AS first"), expr("max(last) AS last")
    binned_df = ids_df.selectExpr(
        "name", "id AS first", "id AS last", f"shiftright(id, {_CELL_BITS[0]}) AS cell"
    )
    exploded_df = (
        binned_df.groupBy("name", "cell")
        .agg(*min_max)
        .selectExpr("*", f"explode(array{tuple(_CELL_BITS)}) AS bits")
    )
    cells_df = exploded_df.groupBy("bits", "name", expr("shiftright(first, bits)")).agg(
        *min_max
    )
    cell_rows = (
        cells_df.select("bits", "name", "first", "last")
        .orderBy(desc("bits"))
        .take(_MAX_CELLS)
    )

    truncated_bits = cell_rows[-1].bits if len(cell_rows) == _MAX_CELLS else None
    selected_bits = min(
        {row.bits for row in cell_rows} - {truncated_bits}, default=None
    )
    cells_by_column = {name: [] for df in id_dfs for name in df.columns}
    for bits, name, first, last in sorted(cell_rows):
        if bits == selected_bits:
            cells_by_column[name].append(Between(name, first, last))
    return {
        name: _merge_cells_into_ranges(cells) for name, cells in cells_by_column.items()
    }


def _merge_cells_into_ranges(cells: list[Between]) -> list[Between]:
    """Merge sorted cells into a few ranges. A gap of up to 2% of their total width is not worth an extra predicate."""
    if not cells:
        return []
    total_width = sum(cell.last - cell.first + 1 for cell in cells)
    gaps = {
        index: cells[index].first - cells[index - 1].last - 1
        for index in range(1, len(cells))
    }
    widest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: _MAX_RANGES - 1]
    splits = [
        0,
        *sorted(
            index for index in widest_gap_indices if 50 * gaps[index] > total_width
        ),
        len(cells),
    ]
    return [
        cells[start]._replace(last=cells[end - 1].last)
        for start, end in zip(splits, splits[1:])
    ]
