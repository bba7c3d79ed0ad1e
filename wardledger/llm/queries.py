"""Report queries that run each corpus operator with its production settings on a directory of tables."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from wardledger.llm import credentials
from wardledger.llm.bpe import load_tokenizer, round_trip_documents
from wardledger.llm.clustering import cluster_vectors
from wardledger.llm.frames import read_table, text_or_empty
from wardledger.llm.hard_negatives import mine_hard_negatives
from wardledger.llm.line_dedup import deduplicate_lines
from wardledger.llm.mixing import MixConfig, Weights, mix_sources
from wardledger.llm.neighbours import nearest_neighbours
from wardledger.llm.pii import find_pii, train_pii_tagger
from wardledger.llm.pii_patterns import PII_KINDS
from wardledger.llm.quality_classifier import (
    classify_quality,
    held_out,
    train_classifier,
)
from wardledger.llm.quality_rules import BASE_RULES, apply_rules
from wardledger.llm.repeats import remove_repeated_substrings
from wardledger.llm.sharding import SHARD_BYTES, write_shards
from wardledger.llm.simhash import near_duplicate_groups

TOKENIZER_FILE = "byte_bpe_50k.json"

# Source numbers by domain.
_DOMAIN_SOURCES = {
    "web": range(10),
    "encyclopedic": range(10, 16),
    "books": range(16, 20),
}
TRAINING_MIX = MixConfig(
    domain_of={
        f"src{number}": domain
        for domain, numbers in _DOMAIN_SOURCES.items()
        for number in numbers
    },
    domains=Weights({"web": 0.5, "encyclopedic": 0.3, "books": 0.2}, others=0.1),
    languages=Weights({"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, others=0.05),
    sources=Weights({"src0": 3}),
    max_epochs=2,
)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document statistics for removing repeated substrings of at least 200 bytes."""
    deduplicated_df = remove_repeated_substrings(
        _read_texts(spark, sf_dir), min_length=200
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the pattern matches, and all spans as a string."""
    docs = _read_texts(spark, sf_dir)
    pattern_spans = F.filter("spans", lambda span: ~span.learned)
    return find_pii(docs, train_pii_tagger(docs)).select(
        "doc_id", *_span_summary(col("spans"), pattern_spans, PII_KINDS)
    )


def document_shards(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write shards of at most `max_bytes` of text (64 MiB by default) and return each document's shard."""
    sharded_df = write_shards(read_table(spark, sf_dir, "documents"), target, max_bytes)
    return sharded_df.select(
        "doc_id", "shard", octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )


def distinct_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return deduplicate_lines(_read_texts(spark, sf_dir), max_edits=1)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it fails either base rule, and whether it passes all rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = greatest(
        *(rule.rejects({name: col(name) for name in count_cols}) for rule in BASE_RULES)
    )
    evaluated_df = apply_rules(_read_texts(spark, sf_dir), report=count_cols)
    return evaluated_df.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's predicted quality score and whether its label was held out of training."""
    scored_df = train_and_score_quality(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 100 == 0))


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per document for each epoch that includes it."""
    mixed_df = mix_sources(read_table(spark, sf_dir, "documents"), TRAINING_MIX)
    return mixed_df.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "draw"
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    return tokenize_with_digests(_read_texts(spark, sf_dir), tokenizer_dir).drop(
        "token_ids"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each embedding's cluster (k=40), squared distance, cluster and total inertia, and centroid digest."""
    assignments, centroids = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    [total_inertia] = centroids.agg(F.sum("inertia")).first()
    cluster_stats = centroids.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(total_inertia).cast("long").alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return assignments.join(broadcast(cluster_stats), "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts of live and example secrets.

    Each document is treated as one repository within its source.
    """
    high_confidence_kinds = [
        pattern.name for pattern in credentials.SECRET_PATTERNS if pattern.certain
    ]
    matched_spans = F.filter(
        "secrets", lambda secret: secret.kind.isin(high_confidence_kinds)
    )
    return credentials.find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *_span_summary(col("secrets"), matched_spans, high_confidence_kinds),
        *(
            _count(col("secrets"), "verdict", verdict)
            for verdict in (credentials.LIVE, credentials.EXAMPLE)
        ),
    )


def build_training_triples(vectors: DataFrame) -> DataFrame:
    """Mine five hard negatives for each of the five positives of every embedding whose id is divisible by 100."""
    return mine_hard_negatives(vectors, col("vec_id") % 100 == 0)


def train_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality classifier on the labels outside the holdout set, then score all documents."""
    return classify_quality(
        docs, train_classifier(docs, labels.where(~held_out())), threshold=0.3
    )


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return token ids with their digests. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer = load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return round_trip_documents(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _span_summary(
    spans: Column, matched_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns for the per-kind counts and digest of `matched_spans`, and for all `spans` as a string."""

    def serialize_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = (_count(matched_spans, "kind", kind) for kind in kinds)
    return [
        *counts,
        sha2(serialize_spans(matched_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]


def _count(spans: Column, field: str, value: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
