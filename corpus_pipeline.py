"""Five-stage pipeline that turns raw documents into a tokenized training mix, materializing each stage's output.

Every stage processes texts of any length without truncation, accepts nulls in any column, ignores columns outside
`DOCUMENT_COLUMNS` and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wardledger.llm.frames import read_table, stored
from wardledger.llm.line_dedup import deduplicate_lines
from wardledger.llm.mixing import mix_sources
from wardledger.llm.queries import (
    TRAINING_MIX,
    train_and_score_quality,
    tokenize_with_digests,
)
from wardledger.llm.simhash import drop_near_duplicates
from wardledger.storage import release

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null text is scored as empty, and duplicate rows get the same prediction. If there are no labels, all rows are kept.
    """
    scored_df = train_and_score_quality(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return scored_df.where(col("predicted") == 1).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that lose over half their characters.

    Those documents are near-duplicates. Only their edited lines would remain, so the next stage could no longer
    match them to the original. Null and empty texts are kept. Rows with the same ID and text are treated as one
    document and get the same result. `n_chars` is recomputed.
    """
    text_length = length("text").cast("long")
    deduped_df = deduplicate_lines(
        docs.select(DOCUMENT_COLUMNS).withColumn("n_chars", text_length), max_edits=1
    )
    is_mostly_unique = (col("n_kept_lines") > 0) & (2 * text_length >= col("n_chars"))
    filtered_df = deduped_df.where(is_mostly_unique | (col("n_removed_lines") == 0))
    return filtered_df.withColumn("n_chars", text_length).select(DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Exact duplicates form a group, as do all texts with no words."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row each time the training mix samples a document. Documents with no words are never sampled.

    A null language or source is treated as its own category, and duplicate rows are emitted equally often.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS), TRAINING_MIX).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, with digests of the IDs and decoded text. Null text has no tokens."""
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Ignores extra columns; empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = stored(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs
