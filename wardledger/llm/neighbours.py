"""Approximate nearest neighbour search: generate candidates with multi-probe LSH, then rank by exact distance."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    exists,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardledger.llm.bucket_search import find_nearest_in_block
from wardledger.llm.cross_polytope import CrossPolytopeHash, build_random_hash
from wardledger.llm.frames import bounded_sample, stored
from wardledger.llm.lattice import as_lists, as_matrix, is_finite
from wardledger.storage import release

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
# A cell groups 2**7 adjacent buckets. It is searched by one task and receives each of its queries only once.
_CELL_BITS = 7
_HASH_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Hash tables are sized to average at most `bucket_rows` vectors per bucket.

    The hash is fitted on up to `sample_rows` vectors. Up to `sample_queries` queries are run by brute force to tune
    the probe count for `target_recall`. `block_rows` is the approximate limit on vectors and on queries per task.
    """

    neighbours: int = 10
    tables: int = 10
    bucket_rows: int = 64
    target_recall: float = 0.97
    sample_rows: int = 1000
    sample_queries: int = 100
    block_rows: int = 16_384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate neighbours: `query_id`, one-based `rank`, `vec_id` and Euclidean `score`.

    Both inputs need `vec_id` and `embedding`. A query never matches its own id, and ties go to the smaller id.
    Queries with too few candidates fall back to brute force. Rows with a null id are dropped, as are vectors that
    are null, all zero or contain a null or non-finite component. Duplicate ids resolve to the lexicographically
    smallest vector. Shorter vectors are zero-padded. Other columns are ignored regardless of their names. The
    result is empty if either input is empty.
    """
    index_vectors = _select_index_vectors(vectors, config)
    query_vectors = stored(_clean_vectors(queries))
    num_vectors = index_vectors.count()
    dim = _max_dimension(index_vectors, query_vectors)
    if not num_vectors or query_vectors.isEmpty():
        return _rank(vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), config)

    sample = bounded_sample(
        index_vectors, config.sample_rows, col("vec_id"), config.seed
    ).toArrow()
    bits = ((num_vectors - 1) // config.bucket_rows).bit_length()
    lsh = build_random_hash(
        as_matrix(sample["embedding"], dim, float), config.tables, bits, config.seed
    )
    num_probes = _tune_probe_count(lsh, index_vectors, query_vectors, dim, config)

    def compute_probes(matrix: np.ndarray) -> list[np.ndarray]:
        return [lsh.probes(matrix, num_probes), lsh.limits(matrix, num_probes)]

    hashed_vectors = _with_hash_columns(
        index_vectors,
        dim,
        "homes array<long>",
        lambda matrix: [lsh.buckets(matrix)],
        _HASH_BATCH_SIZE,
    )
    hashed_queries = _with_hash_columns(
        query_vectors,
        dim,
        "buckets array<long>, limits array<float>",
        compute_probes,
        _HASH_BATCH_SIZE // num_probes + 1,
    )
    matches = stored(
        _search_buckets(
            hashed_vectors.withColumn("buckets", col("homes")),
            hashed_queries,
            dim,
            config,
            lsh,
        )
    )
    complete_ids = matches.where(col("rank") == config.neighbours).select("query_id")
    fallback_queries = query_vectors.join(
        complete_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    release(hashed_vectors, hashed_queries)
    if fallback_queries.isEmpty():
        return matches
    return matches.join(complete_ids, "query_id", "left_semi").unionByName(
        _brute_force_search(index_vectors, fallback_queries, dim, config)
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Like `nearest_neighbours`, but exact: compare every block of queries with every block of vectors."""
    index_vectors = _select_index_vectors(vectors, config)
    query_vectors = stored(_clean_vectors(queries))
    return _brute_force_search(
        index_vectors,
        query_vectors,
        _max_dimension(index_vectors, query_vectors),
        config,
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `approximate`, or 1 if `exact` is empty."""
    joined = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid = vectors.where(
        col("vec_id").isNotNull() & is_finite("embedding") & is_nonzero
    )
    return valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _select_index_vectors(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Select the vectors to index, keeping the `neighbours + 1` smallest ids for each distinct embedding.

    No other duplicate can appear in a result. Spark also applies this limit before the shuffle, so a large group
    of duplicates never ends up in a single task.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return stored(
        _clean_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .where(col("copy") <= config.neighbours + 1)
        .drop("copy")
    )


def _max_dimension(vectors: DataFrame, queries: DataFrame) -> int:
    return vectors.union(queries).agg(F.max(size("embedding"))).first()[0] or 0


def _tune_probe_count(
    lsh: CrossPolytopeHash,
    vectors: DataFrame,
    queries: DataFrame,
    dim: int,
    config: SearchConfig,
) -> int:
    """Increase the number of probes per table until a sample of the queries reaches the target recall."""
    sample = stored(
        bounded_sample(queries, config.sample_queries, col("vec_id"), config.seed)
    )
    ground_truth = _brute_force_search(vectors, sample, dim, config).select(
        "query_id", "vec_id"
    )
    neighbours = vectors.join(broadcast(ground_truth), "vec_id").toArrow()
    query_table = sample.toArrow()
    release(sample)
    if not len(neighbours):
        return 1
    neighbour_buckets = lsh.buckets(as_matrix(neighbours["embedding"], dim, float))
    target_buckets = [
        neighbour_buckets[neighbours["query_id"].to_numpy() == query_id]
        for query_id in query_table["vec_id"].to_pylist()
    ]
    query_matrix = as_matrix(query_table["embedding"], dim, float)

    def estimate_recall(num_probes: int) -> float:
        hits = (
            np.isin(buckets, lsh.probes(query[None], num_probes))
            for query, buckets in zip(query_matrix, target_buckets)
        )
        return sum(hit.any(axis=1).sum() for hit in hits) / len(neighbour_buckets)

    num_probes = 1
    while (
        num_probes < 1 << lsh.bits
        and estimate_recall(num_probes) < config.target_recall
    ):
        num_probes += num_probes // 4 + 1
    return num_probes


def _with_hash_columns(
    df: DataFrame,
    dim: int,
    columns_ddl: str,
    hash_fn: Callable[[np.ndarray], list],
    batch_size: int,
) -> DataFrame:
    """Append the array columns in `columns_ddl` and materialise the result. `hash_fn` returns one matrix per column."""
    schema = StructType([*df.schema, *StructType.fromDDL(columns_ddl)])

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = batch.slice(start, batch_size)
                hash_matrices = hash_fn(as_matrix(chunk["embedding"], dim, float))
                yield pa.record_batch(
                    [*chunk.columns, *map(as_lists, hash_matrices)], schema.names
                )

    return stored(df.mapInArrow(hash_batches, schema))


def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, dim: int, config: SearchConfig
) -> DataFrame:
    single_bucket = array(lit(0).cast("long"))
    return _search_buckets(
        vectors.withColumn("buckets", single_bucket),
        queries.withColumn("buckets", single_bucket),
        dim,
        config,
    )


def _search_buckets(
    vectors: DataFrame,
    queries: DataFrame,
    dim: int,
    config: SearchConfig,
    lsh: CrossPolytopeHash | None = None,
) -> DataFrame:
    """For each query, rank the vectors that share at least one of its `buckets`.

    To handle skew, oversized cells are salted into a grid that pairs every vector block with every query block.
    """

    def get_cell_id(bucket: Column) -> Column:
        return shiftright(bucket, _CELL_BITS)

    def assign_blocks(count_column: str, is_salted_side: Column) -> Column:
        num_blocks = greatest(count_column, lit(1))
        salt = array(pmod(xxhash64("vec_id"), num_blocks))
        return explode(
            when(is_salted_side, salt).otherwise(sequence(lit(0), num_blocks - 1))
        )

    is_query = col("is_query")
    vectors = vectors.withColumn("is_query", lit(False))
    queries = queries.withColumn("is_query", lit(True))
    combined = vectors.unionByName(queries, allowMissingColumns=True)
    combined = combined.withColumn(
        "cell", explode(array_distinct(transform("buckets", get_cell_id)))
    )
    combined = combined.withColumn(
        "buckets",
        F.filter("buckets", lambda bucket: get_cell_id(bucket) == col("cell")),
    )
    block_counts = combined.groupBy("cell").agg(
        ceil(count_if(~is_query) / config.block_rows).alias("item_blocks"),
        ceil(count_if(is_query) / config.block_rows).alias("query_blocks"),
    )
    grid = combined.join(
        stored(block_counts.where(greatest("item_blocks", "query_blocks") > 1)),
        "cell",
        "left",
    )
    grid = grid.withColumn("item_block", assign_blocks("item_blocks", ~is_query))
    grid = grid.withColumn("query_block", assign_blocks("query_blocks", is_query)).drop(
        "item_blocks", "query_blocks"
    )
    blocks = grid.groupBy("cell", "item_block", "query_block")
    matches = blocks.applyInArrow(
        lambda block: find_nearest_in_block(block, dim, config.neighbours, lsh),
        _MATCH_SCHEMA,
    )
    return _rank(matches, config)


def _rank(matches: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the top-k distinct matches for each query.

    Duplicate pairs occur only when a probe ties in cost with an excluded probe, and they share a dense rank.
    """
    rank = (
        dense_rank()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return (
        matches.select("query_id", rank, "vec_id", "score")
        .where(col("rank") <= config.neighbours)
        .distinct()
    )
