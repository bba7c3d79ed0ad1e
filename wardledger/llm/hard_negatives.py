"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Both an anchor's positives and a positive's negatives are the top-k rows within a score window. A threshold join first
searches the top of the window, where pruning is most effective. For windows that still have fewer than k matches, the
threshold is then lowered in steps until it reaches their lower bound. The result is exact. The search for positives
covers only the blocks that contain the anchor's label.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    struct,
)

from wardledger.llm.batches import sizes_to_offsets, concat_ranges, ranks_in_runs
from wardledger.llm.block_grid import BlockGrid, assign_lanes
from wardledger.llm.frames import stored
from wardledger.llm.lattice import (
    as_matrix,
    is_finite,
    compute_point_stats,
    norm,
    quantize,
)
from wardledger.llm.prefix_index import Pairs, PrefixIndex, min_threshold_ratio
from wardledger.sources.literals import create_literal_df
from wardledger.storage import release

_MATCH_SCHEMA = "anchor_id long, window long, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Mining parameters. Negatives must score between `least_percent` and `most_percent` of their positive's score.

    Components are multiplied by `scale` and rounded down. Two settings only affect performance: `steps` is the number
    of thresholds per window, and `block_rows` is the approximate maximum number of rows, and of anchors, per task.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256
    steps: int = 4
    block_rows: int = 8192


def mine_hard_negatives(
    vectors_df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets.

    Returns `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`, `positive_score` and `negative_score`.

    `vectors_df` has `vec_id`, `embedding` and an integer `label`, and `is_anchor` is a predicate on its rows. The score
    is the integer inner product with the anchor. Rows are ranked by descending score, then by ascending id. An anchor's
    positives are the top-ranked other rows with the same label. A positive that scores below zero has no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the one with the smallest label and vector. Other columns are
    ignored, and input without anchors produces no rows.
    """
    if min(config.positives, config.negatives, config.steps, config.block_rows) < 1:
        raise ValueError("positives, negatives, steps and block_rows must be positive")
    if not 0 <= config.least_percent <= config.most_percent:
        raise ValueError("least_percent must be from 0 to most_percent")
    points_df = _prepare_points(vectors_df, is_anchor, config.scale)
    anchors_df = stored(points_df.where("is_anchor").drop("is_anchor"))
    candidates_df = _limit_duplicate_points(points_df.drop("is_anchor"), config)
    release(points_df)
    num_candidates, dimensions, max_norm = compute_point_stats(candidates_df)
    search = _ThresholdSearch(
        anchors_df, candidates_df, num_candidates, dimensions, config
    )

    positive_windows_df = anchors_df.select(
        col("vec_id").alias("anchor_id"),
        col("vec_id").alias("window"),
        lit(0).cast("long").alias("low"),
        ceil(norm("point") * max_norm * 1.000001).alias("high"),
    )
    positives_df = search.fill(positive_windows_df, config.positives, same_label=True)
    negative_windows_df = positives_df.selectExpr(
        "anchor_id",
        "vec_id AS window",
        f"(CAST(score AS DECIMAL(20)) * {config.least_percent} + 99) DIV 100 AS low",
        f"CAST(score AS DECIMAL(20)) * {config.most_percent} DIV 100 AS high",
        "score AS positive_score",
    )
    negatives_df = search.fill(
        negative_windows_df.where("low <= high"), config.negatives, same_label=False
    )
    release(anchors_df, candidates_df)
    triplets_df = negatives_df.join(negative_windows_df, ["anchor_id", "window"])
    triplets_df = triplets_df.select(
        "anchor_id", "window", "rank", "vec_id", "positive_score", "score"
    )
    return triplets_df.withColumnsRenamed(
        {"window": "positive_id", "vec_id": "negative_id", "score": "negative_score"}
    )


def _prepare_points(vectors_df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    valid_df = vectors_df.where(
        isnotnull("vec_id") & isnotnull("label") & is_finite("embedding")
    )
    row = struct(
        col("label").cast("long").alias("label"),
        quantize("embedding", scale).alias("point"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return stored(by_id.agg(F.min(row).alias("row")).select("vec_id", "row.*"))


def _limit_duplicate_points(points_df: DataFrame, config: MiningConfig) -> DataFrame:
    """Keep only the smallest ids per label and point, since the rest cannot appear in any result.

    The limit allows for one of them being the anchor itself. Spark also applies it before the shuffle, so a large
    group of duplicates is never sent to a single task.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("label", "point").orderBy("vec_id")
    )
    max_duplicates = max(config.positives + 1, config.negatives)
    return stored(
        points_df.withColumn("copy", duplicate_rank)
        .where(col("copy") <= max_duplicates)
        .drop("copy")
    )


@dataclass(frozen=True)
class _ThresholdSearch:
    """Top-k search using threshold joins between `anchors` and `rows`. `count` is the row count of `rows`."""

    anchors: DataFrame
    rows: DataFrame
    count: int
    width: int
    mining: MiningConfig

    def fill(self, windows_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top `k` rows scoring from `low` to `high` for each `anchor_id` and `window`, with their `rank`.

        Each join returns a prefix of a window's final ranking, so the results only need to be unioned and deduplicated.
        """
        block_rows = self.mining.block_rows
        grid = BlockGrid(
            self.rows,
            assign_lanes("label", self.count, block_rows) if same_label else lit(0),
            block_rows,
        )
        match_dfs = [
            create_literal_df(self.rows.sparkSession, [], f"{_MATCH_SCHEMA}, rank int")
        ]
        for remaining_steps in reversed(range(self.mining.steps)):
            threshold = expr(
                f"low + (high - low) DIV {self.mining.steps} * {remaining_steps}"
            )
            if not (
                cells := grid.cells(
                    self._asking(windows_df.withColumn("low", threshold))
                )
            ):
                break
            match_dfs.append(
                stored(_top_k_per_window(cells, self.width, k, same_label))
            )
            windows_df = windows_df.join(
                match_dfs[-1].where(col("rank") == k),
                ["anchor_id", "window"],
                "left_anti",
            )
        merged_df = stored(reduce(DataFrame.union, match_dfs).distinct())
        release(*match_dfs)
        return merged_df

    def _asking(self, windows_df: DataFrame) -> DataFrame:
        """Join each anchor to an array of its `windows`, so it is scored only once for all of them."""
        by_anchor = windows_df.groupBy(col("anchor_id").alias("vec_id"))
        anchor_windows_df = by_anchor.agg(
            collect_list(struct("window", "low", "high")).alias("windows")
        )
        return self.anchors.join(anchor_windows_df, "vec_id")


def _top_k_per_window(
    cells: GroupedData, dimensions: int, k: int, same_label: bool
) -> DataFrame:
    block_matches_df = cells.applyInArrow(
        lambda block: top_k_in_block(block, dimensions, k, same_label), _MATCH_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "vec_id")
    )
    return block_matches_df.withColumn("rank", rank).where(col("rank") <= k)


def top_k_in_block(
    block: pa.Table, dimensions: int, k: int, same_label: bool
) -> pa.Table:
    """Return a block's top `k` rows for each score window of the anchors in that block."""
    rows = block.filter(block["windows"].is_null())
    anchors = block.filter(block["windows"].is_valid())
    (row_ids, row_labels), (anchor_ids, anchor_labels) = (
        (table["vec_id"].to_numpy(), table["label"].to_numpy())
        for table in (rows, anchors)
    )
    windows = anchors["windows"].combine_chunks()
    window_ids, lower_bounds, upper_bounds = (
        field.to_numpy() for field in windows.flatten().flatten()
    )
    counts = windows.value_lengths().to_numpy()
    offsets = sizes_to_offsets(counts)[:-1]
    queries = as_matrix(anchors["point"], dimensions)
    min_scores = np.minimum.reduceat(lower_bounds, offsets)
    index = PrefixIndex(
        as_matrix(rows["point"], dimensions), min_threshold_ratio(queries, min_scores)
    )

    def select_top_k(*batches: Pairs) -> Pairs:
        pairs = Pairs(*map(np.concatenate, zip(*batches)))
        sorted_pairs = pairs.where(
            np.lexsort((row_ids[pairs.row], -pairs.score, pairs.query))
        )
        return sorted_pairs.where(ranks_in_runs(sorted_pairs.query) < k)

    def is_eligible(pairs: Pairs) -> np.ndarray:
        passes_label_filter = (
            anchor_labels[pairs.query] == row_labels[pairs.row]
        ) == same_label
        return passes_label_filter & (anchor_ids[pairs.query] != row_ids[pairs.row])

    top_k_batches = [Pairs(*np.zeros((3, 0), np.int64))]
    for anchor, row, score in index.search(
        queries, min_scores, np.maximum.reduceat(upper_bounds, offsets), is_eligible
    ):
        candidates = Pairs(
            concat_ranges(offsets[anchor], counts[anchor]),
            row.repeat(counts[anchor]),
            score.repeat(counts[anchor]),
        )
        top_k_batches.append(
            select_top_k(
                candidates.where(
                    (lower_bounds[candidates.query] <= candidates.score)
                    & (candidates.score <= upper_bounds[candidates.query])
                )
            )
        )
    window, row, score = select_top_k(*top_k_batches)
    result_columns = (
        anchor_ids.repeat(counts)[window],
        window_ids[window],
        row_ids[row],
        score,
    )
    return pa.table(result_columns, ["anchor_id", "window", "vec_id", "score"])
