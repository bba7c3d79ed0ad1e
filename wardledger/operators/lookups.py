"""Joins that resolve names and codes from the `lookups` table, which has one row per kind and id.

Lookup entries are broadcast when their measured size allows it. Otherwise these are plain shuffle
joins of two unaggregated inputs, so adaptive query execution (AQE) can split skewed partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from wardledger.operators.skew import broadcast_if_small, fits_broadcast
from wardledger.storage import materialize


def join_lookup_entry(
    rows: DataFrame, lookups: DataFrame, kind: str, id_col: str, **outputs: str
) -> DataFrame:
    """Left join lookup entries of `kind` on `id_col`, adding one column per `output="field"` argument."""
    entries = (
        lookups.where(col("kind") == kind)
        .select("entry_id", *outputs.values())
        .toDF("_entry_id", *outputs)
    )
    return rows.join(
        broadcast_if_small(entries), col(id_col) == col("_entry_id"), "left"
    ).drop("_entry_id")


def join_lookup_names(
    rows: DataFrame, lookups: DataFrame, lookup_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Resolve several id columns to names. `lookup_specs` maps each output column to (kind, id column)."""
    for output_col, (kind, id_col) in lookup_specs.items():
        rows = join_lookup_entry(
            rows, lookups, kind, id_col, **{output_col: "entry_name"}
        )
    return rows


def get_referrers(lookups: DataFrame) -> DataFrame:
    """Return each referrer's id, code, name and group name."""
    entries = lookups.where(col("kind") == "referrer").select(
        "entry_id", "entry_code", "entry_name", "parent_id"
    )
    referrers = entries.toDF(
        "referrer_id", "referrer_code", "referrer_name", "_group_id"
    )
    return join_lookup_entry(
        referrers, lookups, "referrer_group", "_group_id", referrer_group="entry_name"
    ).drop("_group_id")


def join_referrer(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add `referrer_code`, `referrer_name` and `referrer_group` with a left join on `referrer_id`."""
    return rows.join(broadcast_if_small(get_referrers(lookups)), "referrer_id", "left")


def abbreviate(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Dictionary-encode low-cardinality `columns` as a single surrogate key to reduce shuffle size.

    Returns the encoded DataFrame and a function that decodes it. If the dictionary is too large to broadcast,
    returns the input unchanged with an identity function.
    """
    dictionary = materialize(
        rows.select(*columns)
        .distinct()
        .withColumn("_entry", monotonically_increasing_id())
    )
    if not fits_broadcast(dictionary):
        return rows, lambda df: df
    aliases = {column: f"_listed_{column}" for column in columns}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    encoded = rows.join(
        broadcast(dictionary.withColumnsRenamed(aliases)), conditions
    ).drop(*columns, *aliases.values())
    return encoded, lambda df: df.join(broadcast(dictionary), "_entry", "left").drop(
        "_entry"
    )
