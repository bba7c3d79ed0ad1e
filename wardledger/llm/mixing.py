"""Weighted source mixing, with a token budget allocated hierarchically by domain, language and source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_element_at,
    xxhash64,
)

from wardledger.llm.frames import (
    WORD_PATTERN,
    join_as_struct,
    document_key,
    stored,
    text_or_empty,
)
from wardledger.storage import release

_LEVELS = ("domain", "lang", "source")
_DRAW_BITS = 63
# Number of leading bits of the sampling hash resolved by each pass of the cutoff search.
_SEARCHED_BITS = (8, 16, 24, _DRAW_BITS)


@dataclass(frozen=True)
class Weights:
    """Relative weights of sibling nodes, by name. `others` is the default weight; a weight of 0 excludes a node."""

    named: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf") for weight in (*self.named.values(), self.others)
        ):
            raise ValueError("weights must be finite and not negative")

    def of(self, name: Column) -> Column:
        return _map_lookup(
            {key: float(weight) for key, weight in self.named.items()},
            name,
            float(self.others),
        )


@dataclass(frozen=True)
class MixConfig:
    """Target mix settings. `tokens` is the token budget and defaults to the corpus size. Each word is one token.

    `domain_of` maps sources to domains, defaulting to "other". Each (language, source) pair is sampled for at
    most `max_epochs` epochs.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domains: Weights = field(default_factory=Weights)
    languages: Weights = field(default_factory=Weights)
    sources: Weights = field(default_factory=Weights)
    tokens: int | None = None
    max_epochs: float = 4
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs <= 0 or (self.tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and tokens cannot be negative"
            )

    def weight(self, level: str) -> Column:
        return {"domain": self.domains, "lang": self.languages, "source": self.sources}[
            level
        ].of(col(level))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each document once per epoch in which it is sampled, adding `domain`, `n_tokens`, `epoch` and `draw`.

    Each leaf, a (`lang`, `source`) pair, is sampled in zero-based epochs ordered by the seeded hash `draw`, until
    it reaches its budget from `allocate_budgets`. Documents are never split, so the last one may exceed the budget.
    Sort by `draw` to shuffle the result. A null language or source is treated as "". Texts with no words have no
    tokens and are never sampled. Rows with the same id and text share a hash and are sampled together. Tokens are
    counted without truncation. Other columns are preserved unless they collide with an output column. Empty input
    produces empty output.
    """
    token_counts = _count_tokens(docs, config)
    budgets = _allocate(token_counts, config)
    full_epochs = expr("budget div tokens").alias("epochs")
    remainder = expr("budget % tokens").alias("rest")
    quotas = budgets.select(struct(*_LEVELS).alias("leaf"), full_epochs, remainder)
    plan = stored(
        quotas.join(
            _find_draw_cutoffs(token_counts, quotas, config.seed), "leaf", "left"
        )
    )
    release(token_counts, budgets)

    joined, struct_name = join_as_struct(
        docs.where(col("text").rlike(WORD_PATTERN)),
        plan,
        "leaf",
        _leaf_key(config),
        "inner",
    )
    quota = col(struct_name)
    in_partial_epoch = _sampling_hash(
        config.seed, quota["epochs"], document_key()
    ) <= coalesce(quota["last_draw"], lit(-1))
    num_epochs = quota["epochs"] + in_partial_epoch.cast("long")
    sampled = joined.where(num_epochs > 0).withColumns(
        {"domain": quota["leaf"]["domain"], "n_tokens": _token_count()}
    )
    repeated = sampled.withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
    return repeated.withColumn(
        "draw", _sampling_hash(config.seed, col("epoch"), document_key())
    ).drop(struct_name)


def allocate_budgets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the available `tokens` and allocated `budget` for each leaf (`domain`, `lang`, `source`).

    Each node splits its budget among its children by weight. Budget beyond a child's capacity is redistributed to
    its siblings, and goes to the parent's siblings only once all children are at capacity. The budgets sum to the
    configured budget or the corpus capacity, whichever is smaller.
    """
    token_counts = _count_tokens(docs, config)
    budgets = _allocate(token_counts, config)
    release(token_counts)
    return budgets


def _count_tokens(docs: DataFrame, config: MixConfig) -> DataFrame:
    return stored(
        docs.select(
            _leaf_key(config).alias("leaf"),
            document_key().alias("key"),
            _token_count().alias("tokens"),
        )
    )


def _allocate(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    leaves = stored(
        token_counts.groupBy("leaf")
        .agg(F.sum("tokens").alias("tokens"))
        .select("leaf.*", "tokens")
    )
    total_budget = (
        leaves.agg(F.sum("tokens")).first()[0]
        if config.tokens is None
        else config.tokens
    )
    eligible_leaves = leaves.where(least("tokens", *map(config.weight, _LEVELS)) > 0)
    aggregates = F.sum("tokens").alias("tokens"), F.sum(
        floor(col("tokens") * config.max_epochs)
    ).alias("capacity")
    budgets = None
    for depth, level in enumerate(_LEVELS):
        parent_keys = list(_LEVELS[:depth])
        nodes = (
            eligible_leaves.groupBy(*parent_keys, level)
            .agg(*aggregates)
            .withColumn("weight", config.weight(level))
        )
        nodes = (
            nodes.join(budgets.drop("tokens"), parent_keys)
            if parent_keys
            else nodes.withColumn("budget", lit(total_budget or 0))
        )
        budgets = _split_budget(nodes, parent_keys, level).select(
            *parent_keys, level, "tokens", "budget"
        )
    budgets = stored(budgets)
    release(leaves)
    return budgets


def _split_budget(
    nodes: DataFrame, parent_keys: Sequence[str], level: str
) -> DataFrame:
    """Replace the parent's `budget` with each child's allocation, using water-filling.

    Children saturate in order of capacity per unit weight. Each child gives a candidate rate, assuming all earlier
    children are saturated and the remaining budget is split by weight. The actual rate is the highest candidate.
    """
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy(*parent_keys)
    ordered_window = sibling_window.orderBy(capacity / weight, level)
    prefix_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    suffix_window = sibling_window.orderBy(
        (capacity / weight).desc(), desc(level)
    ).rowsBetween(Window.unboundedPreceding, 0)

    remaining_budget = col("budget") - F.sum(capacity).over(prefix_window) + capacity
    rates = nodes.withColumn(
        "rate", remaining_budget / F.sum(weight).over(suffix_window)
    )
    allocations = rates.withColumn(
        "part", least(capacity, weight * F.max("rate").over(sibling_window))
    )
    # Round the running total rather than each allocation, so no tokens are lost to rounding.
    running_totals = allocations.withColumn(
        "reach", F.round(F.sum("part").over(prefix_window)).cast("long")
    )
    return running_totals.withColumn(
        "budget", col("reach") - lag("reach", 1, 0).over(ordered_window)
    )


def _find_draw_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return the hash cutoff (`last_draw`) at which each `leaf` reaches `rest` tokens in its partial epoch.

    Uses radix selection to avoid sorting a leaf's documents: each pass sums tokens by the leading bits of the
    hash, then refines only the bucket that contains the cutoff.
    """
    sampling_hash = _sampling_hash(seed, col("epochs"), col("key"))
    prefix_window = (
        Window.partitionBy("leaf")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cutoffs = quotas.where(col("rest") > 0).withColumn("cell", lit(0))
    for known_bits, bits in zip((0, *_SEARCHED_BITS), _SEARCHED_BITS):
        candidates = token_counts.join(cutoffs, "leaf").where(
            shiftright(sampling_hash, _DRAW_BITS - known_bits) == col("cell")
        )
        hash_prefix = shiftright(sampling_hash, _DRAW_BITS - bits).alias("cell")
        buckets = candidates.groupBy("leaf", "epochs", "rest", hash_prefix).agg(
            F.sum("tokens").alias("tokens")
        )
        buckets = buckets.withColumn(
            "rest", col("rest") - F.sum("tokens").over(prefix_window) + col("tokens")
        )
        previous_cutoffs = cutoffs
        cutoffs = stored(
            buckets.where(col("rest").between(1, col("tokens"))).drop("tokens")
        )
        release(previous_cutoffs)
    return cutoffs.select("leaf", col("cell").alias("last_draw"))


def _leaf_key(config: MixConfig) -> Column:
    lang, source = (coalesce(col(name), lit("")) for name in ("lang", "source"))
    domain = _map_lookup(config.domain_of, source, "other")
    return struct(domain.alias("domain"), lang.alias("lang"), source.alias("source"))


def _map_lookup(mapping: Mapping, key: Column, default: str | float) -> Column:
    if not mapping:
        return lit(default)
    map_column = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(map_column, key), lit(default))


def _token_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _sampling_hash(seed: int, epoch: Column, key: Column) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), epoch, key), 64 - _DRAW_BITS)
