"""Detect secrets and distinguish live credentials from examples by their number of distinct owners.

A key copied from documentation looks just like a real one, but it appears in the repositories of many unrelated
owners, while a real key has a single owner no matter how often it is repeated. Candidates are therefore hashed, and
each hash is counted across the whole corpus. No credential is ever shuffled or stored, only its hash.

This module uses only built-in DataFrame functions.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    encode,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wardledger.llm.frames import (
    join_as_struct,
    document_key,
    let,
    stored,
    unique_column_name,
    text_or_empty,
)
from wardledger.operators.skew import skew_aware_join
from wardledger.storage import release

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

# Common placeholders used in place of a real credential.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|redacted|change_?me|your[_-]|password|x{5}|0{8}|123456"
_MIN_DISTINCT_CHARS = 4
_REDACTION_MARKER = "<SECRET>"
# A PEM-encoded key (RFC 7468). Inside JSON or a string literal, its line breaks are escaped.
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]{40,}+)-----END [A-Z ]{0,20}PRIVATE KEY-----"
_LINE_WRAP_PATTERN = r"\s|\\++[rn]?"


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule for one type of secret.

    Candidates are the leftmost non-overlapping matches of `pattern` whose value passes the `accepts` predicate. The
    value is the capture `group`, normalized by `spelling` so that all copies compare equal. If `certain` is set, every
    candidate is reported; otherwise only live ones are.
    """

    name: str
    pattern: str
    group: int = 0
    accepts: Callable[[Column], Column] = isnotnull
    certain: bool = False
    spelling: Callable[[Column], Column] = lambda value: value


def _looks_random(value: Column) -> Column:
    """Check for frequent switches between lowercase, uppercase and digits: common in random text, rare in names."""
    has_all_classes = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    return has_all_classes & (
        5 * regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+")) >= 2 * length(value)
    )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        accepts=lambda value: length(value) >= 6,
        certain=True,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", certain=True),
    SecretPattern("hex", "[0-9a-f]{24,}", certain=True),
    SecretPattern("url", r"://[^\s:/@]*+:([^\s/@<>{}$]{6,}+)@", group=1),
    SecretPattern("bearer", "Bearer ++([A-Za-z0-9._~+/-]{16,}+=*)", group=1),
    SecretPattern(
        "private_key",
        _PRIVATE_KEY_PATTERN,
        group=1,
        spelling=lambda value: regexp_replace(value, _LINE_WRAP_PATTERN, ""),
    ),
    SecretPattern("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    SecretPattern(
        "opaque", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+=*", accepts=_looks_random
    ),
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The repository and owner column names, and the minimum count of each to classify a value as an example.

    Repositories with the same name but different owners are distinct. Null counts as one more distinct name.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 5
    example_owners: int = 3


def find_secrets(
    docs_df: DataFrame,
    config: OwnershipConfig = OwnershipConfig(),
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` column listing the candidates in `text` that are live or match a `certain` pattern.

    Secrets are sorted by start offset, then in `SECRET_PATTERNS` order. Each has its `kind`, `start` and `end` (code
    points, end exclusive), the number of `repositories` and `owners` containing its value across the corpus, and the
    `verdict` from `count_owners`. For incremental runs where `docs_df` is only the latest crawl, pass the
    `get_secret_locations` output of earlier crawls as `history_df`. Values are then classified against the whole
    corpus without rescanning it.

    Texts are never truncated, and null or empty text has no secrets. Duplicate rows get the same result and do not
    affect the counts. Empty input produces no rows. Other columns are preserved, but an existing `secrets` is replaced.
    """
    occurrences_df = stored(_extract_occurrences(docs_df, config))
    # Most values occur only once, so they can be left out of the join.
    shared_counts_df = stored(
        _count_repositories_and_owners(_merge_locations(occurrences_df, history_df))
        .where(col("repositories") > 1)
        .drop("looks_live")
    )
    counts_df = skew_aware_join(occurrences_df, shared_counts_df, "digest").fillna(
        1, ["repositories", "owners"]
    )
    certain_indices = [
        index for index, rule in enumerate(SECRET_PATTERNS) if rule.certain
    ]
    reported_df = _with_verdict(counts_df, config).where(
        col("number").isin(certain_indices) | (col("verdict") == LIVE)
    )

    secret = struct("kind", "start", "end", "repositories", "owners", "verdict").alias(
        "secret"
    )
    sorted_secrets = sort_array(collect_set(struct("start", "number", secret)))[
        "secret"
    ]
    findings_df = stored(
        reported_df.groupBy("key").agg(sorted_secrets.alias("secrets"))
    )
    release(occurrences_df, shared_counts_df)

    key_col = unique_column_name(docs_df, "key")
    joined_df, struct_col = join_as_struct(
        docs_df.withColumn(key_col, document_key()), findings_df, "key", col(key_col)
    )
    return joined_df.withColumn(
        "secrets", coalesce(col(struct_col)["secrets"], array())
    ).drop(key_col, struct_col)


def mask_secrets(
    docs_df: DataFrame,
    config: OwnershipConfig = OwnershipConfig(),
    verdicts: Sequence[str] = (LIVE,),
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Run `find_secrets` and add `masked`: the text with <SECRET> replacing each secret whose verdict is in `verdicts`.

    The default leaves documentation examples intact. Overlapping secrets share one marker, and null text becomes empty.
    """
    secrets_to_mask = F.filter("secrets", lambda secret: secret.verdict.isin(*verdicts))
    masked_text = let(
        secrets_to_mask,
        lambda spans: when(
            size(spans) > 0, _mask_spans(text_or_empty(), spans)
        ).otherwise(text_or_empty()),
    )
    return find_secrets(docs_df, config, history_df).withColumn("masked", masked_text)


def get_secret_locations(
    docs_df: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per candidate `digest`, `owner` and `repository`, to be saved for classifying later crawls.

    Results from multiple crawls can be appended to one table, since duplicate rows count only once.
    """
    return _merge_locations(_extract_occurrences(docs_df, config))


def find_live_credentials(
    docs_df: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """List the credentials to revoke: one row per `owner` and `digest` of a live value, never the value itself.

    `repositories` counts the owner's repositories that contain the value, `first_repository` is the smallest of their
    names, and `owners` exceeds 1 if other owners have it too. Duplicate rows have no effect, and a corpus without live
    values produces no rows.
    """
    locations_df = stored(get_secret_locations(docs_df, config))
    live_df = stored(
        _with_verdict(_count_repositories_and_owners(locations_df), config)
        .where(col("verdict") == LIVE)
        .select("digest", "owners")
    )
    by_owner = skew_aware_join(locations_df, live_df, "digest", "inner").groupBy(
        "owner", "digest", "owners"
    )
    credentials_df = stored(
        by_owner.agg(
            F.count("*").alias("repositories"),
            F.min("repository").alias("first_repository"),
        )
    )
    release(locations_df, live_df)
    return credentials_df


def count_owners(
    docs_df: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return the SHA-256 `digest`, `repositories` and `owners` counts, and `verdict` of each distinct candidate value.

    A widely copied value is an `EXAMPLE`. Any other is `LIVE`, unless it looks like a `PLACEHOLDER`.
    """
    return _with_verdict(
        _count_repositories_and_owners(get_secret_locations(docs_df, config)), config
    ).drop("looks_live")


def _extract_occurrences(docs_df: DataFrame, config: OwnershipConfig) -> DataFrame:
    """Return one row per candidate, with its document's `key`, `repository` and `owner`."""
    texts_df = docs_df.select(
        document_key(), config.repository, config.owner, text_or_empty()
    )
    candidates = concat(
        *(
            _extract_candidates(col("text"), index, rule)
            for index, rule in enumerate(SECRET_PATTERNS)
        )
    )
    return texts_df.toDF("key", "repository", "owner", "text").select(
        "key", "repository", "owner", inline(candidates)
    )


def _merge_locations(
    occurrences_df: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    locations_df = occurrences_df.select("digest", "looks_live", "owner", "repository")
    return (
        locations_df
        if history_df is None
        else locations_df.union(history_df.select(locations_df.columns))
    ).distinct()


def _count_repositories_and_owners(locations_df: DataFrame) -> DataFrame:
    """Count repositories and owners per value, aggregating in two stages so a hot key cannot overload one task."""
    group_cols = "digest", "looks_live"
    owner_counts_df = locations_df.groupBy(*group_cols, "owner").count()
    return owner_counts_df.groupBy(*group_cols).agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def _with_verdict(counts_df: DataFrame, config: OwnershipConfig) -> DataFrame:
    is_example = (col("owners") >= config.example_owners) & (
        col("repositories") >= config.example_repositories
    )
    return counts_df.withColumn(
        "verdict",
        when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(PLACEHOLDER),
    )


def _extract_candidates(text: Column, rule_index: int, rule: SecretPattern) -> Column:
    """Return an array of the candidates in `text` that match `rule`.

    Spark does not expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def parse_match(match: Column, end: Column) -> Column:
        def build_candidate(value: Column) -> Column:
            fields = {
                "number": lit(rule_index),
                "kind": lit(rule.name),
                "start": end - length(match),
                "end": end,
                "digest": sha2(value, 256),
                "looks_live": _looks_live(value),
            }
            return when(
                rule.accepts(value),
                struct(*(field.alias(name) for name, field in fields.items())),
            )

        raw_value = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return let(rule.spelling(raw_value), build_candidate)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        candidates = zip_with(
            matches, _prefix_sums(segment_lengths, size(matches)), parse_match
        )
        return when(size(matches) > 0, array_compact(candidates)).otherwise(array())

    return let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the given spans of `text` with the redaction marker.

    The text is sliced as UTF-32 for constant-time indexing. With UTF-8, every slice would scan from the start.
    """

    def build_masked_text(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32_text, 4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        def mask_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), lit(_REDACTION_MARKER)),
            )

        return concat(
            array_join(transform(spans, mask_segment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    running_max_ends = _prefix_sums(spans["end"], size(spans), greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32_text: let(
            running_max_ends, lambda max_ends: build_masked_text(utf32_text, max_ends)
        ),
    )


def _prefix_sums(
    values: Column,
    count: Column,
    combine: Callable[[Column, Column], Column] = operator.add,
) -> Column:
    """Compute inclusive prefix sums, doubling the stride each pass. Appending them one by one would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, index: combine(x, coalesce(get(acc, index - stride), lit(0)))
        )

    return aggregate(sequence(lit(0), length(F.bin(count)) - 1), values, scan_step)


def _looks_live(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
    )
    return has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_PATTERN)
