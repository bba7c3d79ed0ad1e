"""Document quality classifier: boosted trees that use only text statistics as features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from wardledger.llm.batches import map_texts
from wardledger.llm.boosting import BoostingConfig, Forest, fit_forest
from wardledger.llm.frames import bounded_sample
from wardledger.llm.text_statistics import NUM_STATISTICS, text_statistics


def held_out() -> Column:
    """Return a predicate selecting a deterministic 20% of ids as the evaluation holdout. False for null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> Forest:
    """Fit a forest on the documents that appear in `labels` (`doc_id`, `quality` 0 or 1).

    At most `max_rows` labelled documents are sampled by id hash, which bounds both the broadcast labels and the
    features collected to the driver. Labels with a null id or an invalid value are ignored, as are ids with
    conflicting labels. Duplicate rows count once. With no valid labels, every score is 0.5.
    """
    valid_labels = labels.where(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where(col("quality").isin(0, 1))
    )
    sampled_labels = broadcast(
        bounded_sample(consistent_labels, max_rows, col("doc_id"), seed)
    )
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features_df = map_texts(
        labelled_docs,
        "statistics array<double>",
        lambda texts: [list(text_statistics(texts))],
    )
    examples = (
        features_df.drop("text")
        .distinct()
        .orderBy(xxhash64("doc_id", "statistics"))
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_STATISTICS)
    )
    return fit_forest(feature_matrix, examples["quality"].to_numpy(), config)


def classify_quality(
    docs: DataFrame, forest: Forest, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (the probability of good quality) and `predicted` (1 if `score` >= `threshold`, else 0).

    Null text is scored as empty, and identical texts get the same score regardless of id. Texts are never
    truncated. Existing columns are preserved unless an output column has the same name. Empty input yields empty
    output.
    """
    scored_df = map_texts(
        docs, "score double", lambda texts: [forest.predict(text_statistics(texts))]
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
