"""Tests that each query is paired with every row in its lane exactly once, in cells of bounded size."""

from collections import Counter

from pyspark.sql.functions import col, collect_list, isnull, lit, struct, when

from wardledger.llm.block_grid import BlockGrid, assign_lanes

ROWS, BLOCK_ROWS = 1200, 40


def labelled_df(spark):
    """Build a skewed DataFrame: a third of the rows have label -1, and the rest are spread over 100 labels."""
    label = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    return spark.range(ROWS).select(col("id").alias("vec_id"), label.alias("label"))


def collect_cell_sides(cells) -> list:
    item = struct("vec_id", "label")
    return cells.agg(
        *(collect_list(when(side, item)) for side in (col("asks"), isnull("asks")))
    ).collect()


def test_pairs_matching_labels_once_with_few_extra_pairs_and_splits_skewed_label(spark):
    df = labelled_df(spark)
    queries = df.where(col("vec_id") % 7 == 0).withColumn("asks", lit(True))
    cells = collect_cell_sides(
        BlockGrid(df, assign_lanes("label", ROWS, BLOCK_ROWS), BLOCK_ROWS).cells(
            queries
        )
    )
    pair_counts = Counter(
        (query, row)
        for *_, query_rows, data_rows in cells
        for query in query_rows
        for row in data_rows
    )

    all_rows = df.collect()
    pairs = [
        (query, row) for query in all_rows if query.vec_id % 7 == 0 for row in all_rows
    ]
    assert {
        pair_counts[query, row] for query, row in pairs if query.label == row.label
    } == {1}
    assert pair_counts.total() < len(pairs) / 6
    assert max(len(side) for cell in cells for side in cell[-2:]) < 2 * BLOCK_ROWS


def test_lanes_without_queries_or_data_produce_no_cells(spark):
    df = labelled_df(spark)
    grid = BlockGrid(df.where("label > 0"), col("label"), BLOCK_ROWS)
    queries = df.withColumn("asks", lit(True))
    assert (
        grid.cells(queries.limit(0)) is None
        and grid.cells(queries.where("label < 0")) is None
    )
    [(*_, query_rows, data_rows)] = collect_cell_sides(
        grid.cells(queries.where("label < 2"))
    )
    assert (
        sorted(query_rows)
        == sorted(data_rows)
        == sorted(df.where("label = 1").collect())
    )
