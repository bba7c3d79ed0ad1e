"""Keep staff notes attached to their report rows when a report is overwritten.

A subset of the report's columns serves as the join key. A note is merged into a new row only if the match is
unambiguous: exactly one new row and one annotated row have that key, and no key column is null. Any other note is
kept on a separate row with its key and retried on the next refresh. As a result, no note is lost, duplicated or
attached to the wrong row, and no report row is duplicated.

The rule is implemented twice: for DataFrames, and as a SQL statement that merges notes inside the database.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from wardledger.operators.skew import skew_aware_join, materialize_for_join
from wardledger.sources.database import quoted


def has_note(published_df: DataFrame, report_columns: Sequence[str]) -> Column:
    """Return whether a published row has a non-null value in any column outside `report_columns`."""
    return reduce(
        operator.or_,
        map(isnotnull, _quote_column_names(published_df.drop(*report_columns))),
        lit(False),
    )


def no_note_predicate(note_columns: Sequence[str]) -> str:
    """Return the negation of `has_note` as a database SQL predicate."""
    return (
        " AND ".join(f"{quoted(column)} IS NULL" for column in note_columns) or "1 = 1"
    )


def get_update_columns(report_columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Return the report's non-key columns, the only ones that a refresh updates in an annotated row."""
    if not set(keys) < set(report_columns):
        raise ValueError(
            f"the keys of notes, {', '.join(keys)}, must be some of the report's columns"
        )
    return [column for column in report_columns if column not in keys]


def merge_notes(
    df: DataFrame, published_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the notes from `published_df` into `df`. Without keys, every note is kept on a separate row."""
    notes_df = published_df.where(has_note(published_df, df.columns)).drop(
        *get_update_columns(df.columns, keys)
    )
    note_columns = _quote_column_names(notes_df.drop(*keys))
    if not note_columns:
        return df
    if not keys:
        return df.unionByName(notes_df, allowMissingColumns=True)

    notes_df = materialize_for_join(
        notes_df.select(*keys, struct(*note_columns).alias("_notes"))
    )
    unique_keys_df = materialize_for_join(
        _get_non_duplicate_keys(df, keys).join(
            _get_non_duplicate_keys(notes_df, keys), list(keys), "left_semi"
        )
    )
    matched_df, unmatched_df = (
        skew_aware_join(notes_df, unique_keys_df, keys, how)
        for how in ("left_semi", "left_anti")
    )
    merged_df = skew_aware_join(df, matched_df, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return merged_df.select(*_quote_column_names(df), "_notes.*")


def build_merge_statement(
    relation: str, source: str, report_columns: Sequence[str], keys: Sequence[str]
) -> str:
    """Build the SQL equivalent of `merge_notes`, which upserts one row per `source` row.

    `relation` must contain only annotated rows.
    """

    def join_condition(left: str, right: str) -> str:
        return " AND ".join(
            f"{left}.{key} = {right}.{key}" for key in map(quoted, keys)
        )

    columns, key_list = (
        ", ".join(map(quoted, names)) for names in (report_columns, keys)
    )
    source_sql = f"SELECT {columns}, COUNT(*) OVER (PARTITION BY {key_list}) AS wardledger_fresh FROM {source}"
    note_counts_sql = f"SELECT {key_list}, COUNT(*) AS wardledger_noted FROM {relation} GROUP BY {key_list}"
    join_sql = f"({source_sql}) fresh LEFT JOIN ({note_counts_sql}) noted ON {join_condition('fresh', 'noted')}"
    updates = ", ".join(
        f"{name} = incoming.{name}"
        for name in map(quoted, get_update_columns(report_columns, keys))
    )
    values = ", ".join(f"incoming.{name}" for name in map(quoted, report_columns))
    return (
        f"MERGE INTO {relation} published USING (SELECT fresh.*, wardledger_noted FROM {join_sql}) incoming "
        f"ON ({join_condition('published', 'incoming')} AND wardledger_fresh = 1 AND wardledger_noted = 1) "
        f"WHEN MATCHED THEN UPDATE SET {updates} WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
    )


def _get_non_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur once. Hot keys, such as a standing account's, are aggregated before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .where(col("_rows") == 1)
        .drop("_rows")
    )


def _quote_column_names(df: DataFrame) -> list[str]:
    return ["`{}`".format(name.replace("`", "``")) for name in df.columns]
