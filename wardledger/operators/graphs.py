"""Graph algorithms built on joins and aggregations. Intermediate results are materialized to shared storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from wardledger.functions.money import coalesce_zero, sum_or_zero
from wardledger.operators.skew import skew_aware_join
from wardledger.storage import materialize, release

_STEPS_BY_ID = 3
_ITERATIONS_PER_PLAN = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked `node` with its connected `component`, given undirected edges (`node`, `other`).

    Each iteration merges every node into its neighbour with the lowest hash, unless its own hash is
    lower (randomised contraction; Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant
    factor on average, so iterations get cheaper and their number is logarithmic, even for a long
    chain. The first iterations compare ids instead of hashes, which contracts a star centred on its
    smallest id in one pass. Each component is labelled with the id of an arbitrary member.
    """
    edges = materialize(_to_undirected_edges(links))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, len(mappings)))
        mappings.append(mapping)
        joined = skew_aware_join(edges, mapping, "node", "inner")
        joined = skew_aware_join(
            joined,
            mapping.toDF("other", "other_leader"),
            "other",
            "inner",
            keys_from=edges,
        )
        prev_edges = edges
        edges = materialize(
            _to_undirected_edges(
                joined.select("leader", "other_leader").toDF("node", "other")
            )
        )
        release(prev_edges)

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        relabelled = skew_aware_join(
            mapping, labels.toDF("leader", "component"), "leader"
        )
        labels = relabelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return links.where(col("node") != col("other")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return (
            col(node_col)
            if iteration < _STEPS_BY_ID
            else xxhash64(lit(iteration), node_col)
        )

    min_endpoint = when(sort_key("node") <= sort_key("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", sort_key("leader")).alias("leader")
    )


def find_roots(forest: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each child node, given one (`node`, `parent`) row per child.

    Uses pointer jumping, so a chain of length n takes about log2(n) iterations. Nodes leave the
    active set once their root is resolved. The input must be acyclic.
    """
    active = materialize(
        forest.select("node", col("parent").alias("root"), lit(1).alias("depth"))
    )
    resolved = active.limit(0)
    while not active.isEmpty():
        ancestors = active.unionByName(resolved).toDF(
            "root", "_next_root", "_next_depth"
        )
        joined = materialize(skew_aware_join(active, ancestors, "root"))
        is_resolved = isnull("_next_root")
        resolved = resolved.unionByName(
            joined.where(is_resolved).select("node", "root", "depth")
        )
        depth = col("depth") + col("_next_depth")
        active = joined.where(~is_resolved).select(
            "node", col("_next_root").alias("root"), depth.alias("depth")
        )
    return resolved


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over materialized edges (`sender`, `receiver`, `weight`), one row per pair.

    Returns each `node` with its total `sent` and `received` weights and its `score`. The scores of dangling
    nodes (no outgoing weight) are summed in a virtual pool node with a null id and redistributed evenly.
    Each iteration is therefore a single join and aggregation, with no total to collect to the driver.
    """
    weight = col("weight")
    endpoints = array(
        struct(
            col("sender").alias("node"),
            weight.alias("sent"),
            (weight * 0).alias("received"),
        ),
        struct(
            col("receiver").alias("node"),
            (weight * 0).alias("sent"),
            weight.alias("received"),
        ),
    )
    totals = [F.sum(name).alias(name) for name in ("sent", "received")]
    nodes = materialize(edges.select(inline(endpoints)).groupBy("node").agg(*totals))
    uniform_share = 1 / max(nodes.count(), 1)

    senders = nodes.select(col("node").alias("sender"), "sent")
    direct_edges = skew_aware_join(edges, senders, "sender").select(
        "sender", col("receiver").alias("node"), (weight / col("sent")).alias("share")
    )
    pool_edges = nodes.select("node", lit(uniform_share).alias("share"))
    transitions = materialize(
        _add_dangling_pool_edges(
            direct_edges.unionByName(pool_edges, allowMissingColumns=True), nodes
        )
    )

    scores = transitions.where(isnull("sender")).select(
        "node", col("share").alias("score")
    )
    reset_prob = coalesce_zero(when(isnull("sender"), 1 - damping), "double")
    new_score = F.sum(col("share") * (col("_score") * damping + reset_prob)).alias(
        "score"
    )
    join_condition = col("sender").eqNullSafe(col("_holder"))
    checkpoint = scores
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(scores.toDF("_holder", "_score"), join_condition)
            .groupBy("node")
            .agg(new_score)
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
    return nodes.join(scores, "node")


def _add_dangling_pool_edges(transitions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add edges so that any score sent to a dangling node is also sent to the pool node.

    The pool always has a self-loop, possibly with share 0, so it has a score in every iteration.
    """
    is_dangling = col("sent") == 0
    filtered = skew_aware_join(transitions, nodes, "node").where(
        is_dangling | isnull("sender")
    )
    pool_edges = filtered.groupBy("sender").agg(
        sum_or_zero(when(is_dangling, col("share")), "double").alias("share")
    )
    return transitions.unionByName(pool_edges, allowMissingColumns=True)
