"""Exact and fuzzy line deduplication using a join on deletion neighbourhoods.

A deletion variant of a line is produced by deleting zero or one character at each of `max_edits` positions and
recording those positions (Bocek, Hunt and Stiller, 2007). Two lines are within the edit distance threshold if and
only if they share a variant, so each line only needs to be compared with the earliest line for each variant.

Uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from wardledger.llm.frames import (
    WORD_PATTERN,
    join_as_struct,
    document_key,
    let,
    stored,
)
from wardledger.storage import release

# Line lengths are rounded to this step before splitting, so both lines of a pair get the same block boundaries.
_LENGTH_STEP = 8
_BLOCKS_PER_PASS = 8
_MIN_PASSES = 2
# Hashing the variants of a core takes time quadratic in its length.
_MAX_CORE_LENGTH = 2048


def deduplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from `text` every line within `max_edits` character edits of an earlier line in the corpus.

    Adds `n_kept_lines` and `n_removed_lines`. Lines are split on line feeds and ordered by `doc_id` (nulls last),
    text hash and position. Matching runs against the input, so a removed line still counts as an earlier
    occurrence. Lines with no words are preserved and not counted. Null text stays null. Rows with the same id and
    text are treated as one document and get the same result. Texts and lines are never truncated. Other columns
    are preserved unless they collide with an output column. Empty input produces empty output.

    For up to one edit, the cost is roughly linear in the text size. For k > 1 edits, a line of n characters has
    about n**k variants, which is only practical for short lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    doc_lines = split("text", "\n")
    exploded = docs.select(document_key().alias("key"), "text").select(
        "key", posexplode(doc_lines)
    )
    exploded = exploded.toDF("key", "number", "line").where(
        col("line").rlike(WORD_PATTERN)
    )
    lines = stored(
        exploded.groupBy("line").agg(F.min(struct("key", "number")).alias("place"))
    )
    deduplicated = (
        lines.join(_find_near_duplicates(lines, max_edits), "place", "left_anti")
        if max_edits
        else lines
    )
    retained_by_doc = stored(
        deduplicated.groupBy("place.key").agg(
            collect_list("place.number").alias("numbers")
        )
    )
    release(lines)

    joined, struct_name = join_as_struct(docs, retained_by_doc, "key", document_key())
    retained_indices = coalesce(col(struct_name)["numbers"], array())
    line_count = coalesce(
        array_size(F.filter(doc_lines, lambda line: line.rlike(WORD_PATTERN))), lit(0)
    )
    output_columns = {
        "text": let(
            doc_lines, lambda all_lines: _rebuild_text(all_lines, retained_indices)
        ),
        "n_kept_lines": F.size(retained_indices).cast("long"),
        "n_removed_lines": (line_count - F.size(retained_indices)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(struct_name)


def _rebuild_text(lines: Column, retained_indices: Column) -> Column:
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i))
    )
    return array_join(
        transform(
            sort_array(concat(retained_indices, blank_indices)), lambda i: lines[i]
        ),
        "\n",
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each distinct line that is within `max_edits` edits of an earlier line."""
    candidates, cores = (
        _find_candidates_and_cores(lines)
        if max_edits == 1
        else (lines.select("line", "place"), _init_cores(lines))
    )
    variants = _hash_variants(cores, max_edits)
    collisions = variants.groupBy("variant").agg(
        F.min("place").alias("earliest"), count("*").alias("count")
    )
    collisions = stored(collisions.where(col("count") > 1).drop("count"))
    pairs = (
        variants.join(collisions, "variant")
        .where(col("place") != col("earliest"))
        .drop("variant")
        .distinct()
    )
    earlier_lines = candidates.withColumnsRenamed(
        {"line": "other", "place": "earliest"}
    )
    verified = (
        pairs.join(candidates, "place")
        .join(earlier_lines, "earliest")
        .where(_within_edit_distance(max_edits))
    )
    duplicates = stored(verified.select("place").distinct())
    release(candidates, cores, collisions)
    return duplicates


def _find_candidates_and_cores(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return candidate lines for a single-edit match, and the substrings (`core`) that could contain the edit.

    A single edit affects only one block of a line. Whole blocks are therefore deleted first, starting with halves
    and getting progressively smaller. Individual characters are deleted only where the remaining context is shared
    with another line. This prunes only variants that could not have matched.
    """
    halves = _blocks(_init_cores(lines), 2)
    shared_contexts = _shared_contexts(halves)
    candidates = stored(
        lines.join(
            halves.join(shared_contexts, "context", "left_semi"), "place", "left_semi"
        )
    )
    release(shared_contexts)
    cores, passes = _init_cores(candidates), 0
    while (
        passes < _MIN_PASSES
        or not cores.where(length("core") > _MAX_CORE_LENGTH).isEmpty()
    ):
        blocks = _blocks(cores, _BLOCKS_PER_PASS)
        shared_contexts = _shared_contexts(blocks)
        previous_cores = cores
        cores = stored(blocks.join(shared_contexts, "context", "left_semi"))
        release(shared_contexts, previous_cores)
        passes += 1
    return candidates, cores


def _init_cores(lines: DataFrame) -> DataFrame:
    """Initialise `core` to the whole line, with no prefix (`head`) or suffix (`tail`) hashed into `context`."""
    empty_context = {"head": lit(0), "tail": lit(0), "context": lit(0).cast("long")}
    return lines.select("place", col("line").alias("core")).withColumns(empty_context)


def _blocks(cores: DataFrame, num_blocks: int) -> DataFrame:
    """Split each core into `num_blocks` smaller cores, hashing the text around each one into its context."""
    core = col("core")
    size = col("size")
    base = col("base")
    block = col("block")
    min_size = greatest(size - 1, lit(0))
    base_lengths = sequence(
        min_size - min_size % _LENGTH_STEP,
        size - size % _LENGTH_STEP,
        lit(_LENGTH_STEP),
    )
    splits = cores.withColumn("size", length(core)).withColumn(
        "base", explode(base_lengths)
    )
    splits = splits.withColumn(
        "block", explode(sequence(lit(0), when(base > 0, num_blocks - 1).otherwise(0)))
    )
    prefix_len = (base / num_blocks * block).cast("int")
    suffix_len = (base - base / num_blocks * (block + 1)).cast("int")
    return splits.select(
        "place",
        substring(core, prefix_len + 1, size - prefix_len - suffix_len).alias("core"),
        (col("head") + prefix_len).alias("head"),
        (col("tail") + suffix_len).alias("tail"),
        xxhash64(
            "context",
            base,
            left(core, prefix_len),
            substring(core, size - suffix_len + 1, suffix_len),
        ).alias("context"),
    )


def _shared_contexts(cores: DataFrame) -> DataFrame:
    return stored(
        cores.groupBy("context").count().where(col("count") > 1).drop("count")
    )


def _hash_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Hash every deletion variant of each core. The prefix before each edit position is hashed into the context."""
    for _ in range(max_edits):
        choices = cores.withColumn(
            "choice", explode(sequence(lit(0), 2 * length("core")))
        )
        prefix_len = shiftright("choice", 1)
        num_deleted = col("choice") % 2
        cores = choices.withColumns(
            {
                "context": xxhash64("context", left("core", prefix_len)),
                "core": substr("core", prefix_len + num_deleted + 1),
            }
        )
    return cores.select(
        xxhash64("context", "core").alias("variant"), "place", "head", "tail"
    )


def _within_edit_distance(max_edits: int) -> Column:
    """Check a pair's edit distance, stripping the common prefix and suffix because Spark's Levenshtein is quadratic."""
    head, tail = col("head"), col("tail")
    cores = (
        substring(name, head + 1, length(name) - head - tail)
        for name in ("line", "other")
    )
    affixes_match = (left("line", head) == left("other", head)) & (
        right("line", tail) == right("other", tail)
    )
    return affixes_match & (levenshtein(*cores, max_edits) >= 0)
