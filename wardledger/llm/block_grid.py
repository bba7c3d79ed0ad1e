"""Co-partition queries and rows into size-bounded cells for a block nested-loop join.

Each query is paired exactly once with every row in its lane (a hash bucket of the join key), and with no other rows.
Within a lane, both sides are hash-partitioned into blocks by id, and a cell pairs one block from each side. This
prevents task skew from frequent labels or dense clusters.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardledger.operators.skew import shuffle_partitions
from wardledger.sources.literals import create_literal_df

# Cap the lane count because lane sizes are collected and broadcast. Beyond this limit, keys share lanes.
_MAX_LANES = 4096
_LANES_PER_BLOCK = 4
_LAYOUT_SCHEMA = "lane long, first_cell long, row_blocks long, query_blocks long"


def assign_lanes(key: str, row_count: int, block_rows: int) -> Column:
    """Hash `key` to a lane. The lane count scales with `row_count`, so rare values share lanes to avoid tiny cells."""
    return pmod(
        xxhash64(key),
        lit(min(_LANES_PER_BLOCK * row_count // block_rows + 1, _MAX_LANES)),
    )


class BlockGrid:
    """Splits materialized `rows` by `vec_id` into blocks of about `block_rows` rows.

    `lane` must be a constant or an expression from `assign_lanes`.
    """

    def __init__(self, rows: DataFrame, lane: Column, block_rows: int):
        self._rows = rows
        self._lane = lane.cast("long").alias("lane")
        self._block_rows = block_rows
        self._row_blocks = self._blocks_per_lane(rows)

    def cells(self, queries: DataFrame) -> GroupedData | None:
        """Return the union of rows and queries grouped by cell, or None if they have no lane in common.

        Columns missing from either side are filled with nulls. Rows in lanes without queries are not shuffled.
        """
        spark = queries.sparkSession
        layout_rows = []
        num_cells = 0
        for lane, query_blocks in sorted(self._blocks_per_lane(queries).items()):
            if row_blocks := self._row_blocks.get(lane):
                layout_rows.append((lane, num_cells, row_blocks, query_blocks))
                num_cells += row_blocks * query_blocks
        if not num_cells:
            return None
        layout_df = broadcast(create_literal_df(spark, layout_rows, _LAYOUT_SCHEMA))
        combined_df = self._dealt(self._rows, layout_df, "row", "query").unionByName(
            self._dealt(queries, layout_df, "query", "row"), allowMissingColumns=True
        )
        # The comparisons are CPU-bound, so partitions must not be coalesced based on their size in bytes.
        num_partitions = min(num_cells, shuffle_partitions(spark))
        assigned_df = combined_df.withColumn(
            "task", (col("cell") % num_partitions).cast("int")
        )
        return assigned_df.repartitionById(num_partitions, "task").groupBy(
            "task", "cell"
        )

    def _blocks_per_lane(self, df: DataFrame) -> dict[int, int]:
        lane_sizes = df.select(self._lane).groupBy("lane").count().collect()
        return {lane: math.ceil(size / self._block_rows) for lane, size in lane_sizes}

    def _dealt(
        self, df: DataFrame, layout_df: DataFrame, side: str, other: str
    ) -> DataFrame:
        """Hash each row to one block on its own `side`, and replicate it for every block on the `other` side."""
        salted_df = df.select("*", self._lane).join(layout_df, "lane")
        salted_df = salted_df.withColumn(
            f"{side}_block", pmod(F.hash("vec_id"), col(f"{side}_blocks"))
        )
        grid_df = salted_df.withColumn(
            f"{other}_block", explode(sequence(lit(0), col(f"{other}_blocks") - 1))
        )
        return grid_df.select(
            *df.columns,
            expr("first_cell + query_block * row_blocks + row_block").alias("cell"),
        )
