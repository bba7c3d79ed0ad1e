"""Stage selected rows and columns of the source tables in a folder, and read them back as a source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators.prefilter import build_prefilter
from wardledger.operators.skew import (
    fits_broadcast,
    skew_aware_join,
    materialize_for_join,
)
from wardledger.periods import Period
from wardledger.rules import NO_ID
from wardledger.sources.conditions import Condition, MissingFrom
from wardledger.sources.ranges import compute_covering_ranges
from wardledger.sources.schemas import SCHEMAS, conform_columns, get_schema
from wardledger.sources.tables import Tables, scan_date_batched
from wardledger.storage import materialize

# The staged columns of each table.
Columns = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Extract:
    """Stages one period's extract in `folder`. Only `columns` are read from the source."""

    source: Tables
    columns: Columns
    period: Period
    batch_days: int
    folder: str

    def rows(
        self, name: str, conditions: Sequence[Condition] | None = None
    ) -> DataFrame:
        """Read a whole table, or the candidate rows that may match any of the conditions."""
        if database := self.source.database:
            return conform_columns(
                database.read(self.source.spark, name, conditions),
                get_schema(name, self.columns[name]),
            )
        return self.source.read(name, conditions).select(*self.columns[name])

    def of_period(self, name: str, date_column: str) -> DataFrame:
        """Read the rows whose `date_column` is in the period. Database reads use one query per date batch."""
        spark = self.source.spark
        return scan_date_batched(
            spark,
            self.source,
            name,
            date_column,
            self.period,
            self.batch_days,
            self.columns[name],
        )

    def named_by(
        self,
        name: str,
        ids_df: DataFrame,
        conditions: Sequence[Condition] | None = None,
    ) -> DataFrame:
        """Semi-join the table with `ids_df`, whose only column is the join key and has the same name in the table.

        By default, ranges covering the IDs are pushed down to the source. If the IDs are scattered across the full
        history, pass `conditions` that let a database select the rows instead.
        """
        [key], ids_df = ids_df.columns, materialize_for_join(ids_df.distinct())
        candidates_df = self.rows(
            name,
            compute_covering_ranges(ids_df)[key] if conditions is None else conditions,
        )
        if self.source.database:
            candidates_df = materialize(candidates_df)
        elif not fits_broadcast(ids_df):
            candidates_df = build_prefilter(ids_df)(candidates_df, key)
        return skew_aware_join(candidates_df, ids_df, key, "left_semi")

    def orphans(self, name: str, condition: MissingFrom) -> DataFrame:
        """Return exactly the rows whose foreign key has no match in the parent table."""
        df = self.rows(name, [condition])
        if self.source.database:
            return df
        key, parent = condition
        return skew_aware_join(
            df.where(~df[key].eqNullSafe(NO_ID)),
            self.source[parent].select(key),
            key,
            "left_anti",
        )

    def stage(self, name: str, *dfs: DataFrame) -> DataFrame:
        """Write the union of disjoint DataFrames as the staged table, then read it back."""
        reduce(DataFrame.unionByName, dfs).select(*self.columns[name]).write.parquet(
            _path(self.folder, name)
        )
        return _read(self.source.spark, self.folder, name, self.columns)


def open_extract(spark: SparkSession, folder: str, columns: Columns) -> Tables:
    """Open the staged tables as a source. Columns that were not staged are null."""

    def read_with_full_schema(name: str) -> DataFrame:
        null_columns = dict.fromkeys(
            column for column in SCHEMAS[name].names if column not in columns[name]
        )
        return conform_columns(
            _read(spark, folder, name, columns), SCHEMAS[name], null_columns
        )

    return Tables(spark, {name: read_with_full_schema(name) for name in columns})


def _read(spark: SparkSession, folder: str, name: str, columns: Columns) -> DataFrame:
    return spark.read.schema(get_schema(name, columns[name])).parquet(
        _path(folder, name)
    )


def _path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
