"""Suggest a diagnosis code from the visit reason. Uncoded encounters are excluded from the call list."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    lit,
    log,
    log1p,
    lower,
    nullif,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from wardledger.defaults import TRAINING_CUTOFF
from wardledger.functions.dates import date_literal, is_real, to_day
from wardledger.functions.text import is_non_blank
from wardledger.operators.groups import first_per_group
from wardledger.operators.joins import semi_join
from wardledger.operators.skew import skew_aware_join, materialize_for_join
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import materialize

_WORD_PATTERN = r"[\p{L}\p{M}]+"
_SMOOTHING = 0.1
# Gains are fixed-point integers, so sums are order-independent and ties do not depend on the partitioning.
_GAIN_DIGITS = 12
_GAIN_SCALE = 10**_GAIN_DIGITS
_WORDS_PER_BLOCK = 100_000


def extract_chart_words(exams: DataFrame) -> DataFrame:
    """Return one row per chart and distinct lowercase `word`. A non-blank visit reason with no words yields a null."""
    word = explode_outer(
        regexp_extract_all(lower("visit_reason"), lit(_WORD_PATTERN), 0)
    )
    return (
        exams.where(is_non_blank("visit_reason"))
        .select("chart_id", word.alias("word"))
        .distinct()
    )


def suggest_diagnosis_code(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest a code for uncoded encounters and those admitted on or after `cutoff`, using naive Bayes.

    The model is a table of word-code co-occurrence counts before `cutoff`, so the vocabulary is not capped.
    Encounters with no in-vocabulary words fall back to the most frequent code.
    """
    tables = open_tables(spark, source)
    words = materialize(extract_chart_words(tables.exams))
    recorded_code = nullif("main_icd10", lit(""))
    is_training = recorded_code.isNotNull() & (
        to_day("admitted_at") < date_literal(cutoff)
    )
    admitted = tables.encounters.where(is_real("admitted_at")).select(
        "encounter_id",
        col("exam_chart_id").alias("chart_id"),
        recorded_code.alias("code"),
        is_training.alias("teaches"),
    )
    examples = materialize(semi_join(admitted, words, ["chart_id"]))

    training_df = examples.where("teaches")
    scoring_df = examples.where(~col("teaches"))
    priors = training_df.groupBy("code").agg(count("*").alias("cases"))
    most_frequent = priors.orderBy(desc("cases"), "code").first()
    predictions = _predict_codes(
        semi_join(words, scoring_df, ["chart_id"]),
        _compute_word_log_likelihoods(training_df, words, priors),
    )
    suggested_code = coalesce(
        "likeliest", lit(most_frequent and most_frequent.code)
    ).alias("suggested_icd10")
    with_predictions = skew_aware_join(scoring_df, predictions, "chart_id")
    return with_predictions.select(
        "encounter_id", col("code").alias("recorded_icd10"), suggested_code
    )


def _compute_word_log_likelihoods(
    training_df: DataFrame, words: DataFrame, priors: DataFrame
) -> DataFrame:
    """Compute the naive Bayes log terms for each co-occurring `word` and `code`.

    `prior` is the code's log count, `unseen` is the log-likelihood of a word never seen with the code, and `gain`
    is this word's log-likelihood minus `unseen`, scaled by `_GAIN_SCALE`.
    """
    per_chart = training_df.groupBy("chart_id", "code").count()
    occurrences = skew_aware_join(words, per_chart, "chart_id", "inner").dropna(
        subset="word"
    )
    counts = materialize(
        occurrences.groupBy("word", "code").agg(F.sum("count").alias("count"))
    )
    vocab_size = counts.select("word").distinct().count()
    code_totals = (
        counts.groupBy("code").agg(F.sum("count").alias("words")).join(priors, "code")
    )
    gain = log1p(col("count") / _SMOOTHING).cast(f"decimal(18, {_GAIN_DIGITS})")
    log_likelihoods = skew_aware_join(
        counts, materialize_for_join(code_totals), "code"
    ).select(
        "word",
        "code",
        log("cases").alias("prior"),
        log(_SMOOTHING / (col("words") + _SMOOTHING * vocab_size)).alias("unseen"),
        (gain * _GAIN_SCALE).cast("long").alias("gain"),
    )
    return materialize(log_likelihoods)


def _predict_codes(words: DataFrame, log_likelihoods: DataFrame) -> DataFrame:
    """Predict each chart's `likeliest` code among those seen with any of its words. Ties go to the smallest code.

    Common words co-occur with nearly every code, so a row per chart and code would be far larger than the input.
    Instead, charts are hash-partitioned into bounded blocks, and each block receives its words' model rows once.
    """

    def score_block(chart_words: pa.Table, model: pa.Table) -> pa.Table:
        codes = (
            model.group_by(["code", "prior", "unseen"], use_threads=False)
            .aggregate([])
            .sort_by("code")
        )
        prior = codes["prior"].to_numpy()
        unseen = codes["unseen"].to_numpy()
        indexed_model = model.append_column(
            "place", pc.index_in(model["code"], codes["code"])
        )
        postings = indexed_model.group_by("word", use_threads=False).aggregate(
            [("place", "list"), ("gain", "list")]
        )
        inverted_index = {
            word.as_py(): (code_indices.values.to_numpy(), gains.values.to_numpy())
            for word, code_indices, gains in zip(
                postings["word"], postings["place_list"], postings["gain_list"]
            )
        }
        known_words = chart_words.filter(
            pc.is_in(chart_words["used"], postings["word"])
        )
        charts = known_words.group_by("chart_id", use_threads=False).aggregate(
            [("used", "list")]
        )

        best_indices = np.empty(len(charts), np.int64)
        for i, tokens in enumerate(charts["used_list"].to_pylist()):
            total_gain = np.zeros(len(codes), np.int64)
            for code_indices, gains in map(inverted_index.get, tokens):
                total_gain[code_indices] += gains
            best_indices[i] = np.where(
                total_gain > 0,
                prior + len(tokens) * unseen + total_gain / _GAIN_SCALE,
                -np.inf,
            ).argmax()
        return pa.table(
            {
                "chart_id": charts["chart_id"],
                "likeliest": codes["code"].take(best_indices),
            }
        )

    words = materialize(words.dropna(subset="word"))
    block_count = max(math.ceil(words.count() / _WORDS_PER_BLOCK), 1)
    block_id = pmod(xxhash64("chart_id"), lit(block_count))
    block_models = (
        words.select(block_id.alias("block"), "word")
        .distinct()
        .join(log_likelihoods, "word")
    )
    block_words = words.select(
        block_id.alias("block"), "chart_id", col("word").alias("used")
    )
    cogrouped = block_words.groupBy("block").cogroup(block_models.groupBy("block"))
    return cogrouped.applyInArrow(score_block, "chart_id long, likeliest string")
