"""Load strategies for reports. Each returns the number of report rows loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wardledger.functions.text import is_non_blank
from wardledger.sinks.target import TargetTable
from wardledger.storage import resolve_output_path

HEADER_ROW = 1


def load_append(rows: DataFrame, target: TargetTable) -> int:
    """Append rows to the target without deduplicating."""
    return target.append(rows)


def load_overwrite(rows: DataFrame, target: TargetTable) -> int:
    """Overwrite the target. An empty report leaves an empty target with the report's schema."""
    return target.replace(rows)


def load_clear_columns(
    rows: DataFrame,
    target: TargetTable,
    first_column: str | None = None,
    last_column: str | None = None,
) -> int:
    """Set a range of the target's columns to null and append the rows, preserving notes in other columns.

    The range defaults to the report's first and last column. Existing rows that end up entirely
    null are dropped. Notes are not matched to the new rows.
    """
    if not target.exists():
        return target.replace(rows)
    existing_df = target.read()
    to_clear = _column_range(
        existing_df.columns,
        first_column or rows.columns[0],
        last_column or rows.columns[-1],
    )
    cleared_df = existing_df.withColumns(
        {name: lit(None).cast(existing_df.schema[name].dataType) for name in to_clear}
    )
    retained_df = cleared_df.dropna(how="all")
    return (
        target.replace(retained_df.unionByName(rows, allowMissingColumns=True))
        - retained_df.count()
    )


def _column_range(columns: list[str], first: str, last: str) -> list[str]:
    if first not in columns or last not in columns[columns.index(first) :]:
        raise ValueError(f"the target has no column range {first} to {last}")
    return columns[columns.index(first) : columns.index(last) + 1]


def publish(rows: DataFrame, label: str, target: str | None = None) -> DataFrame:
    """Overwrite the table at `target`, or create one in the shared folder, and read it back."""
    spark = rows.sparkSession
    table = TargetTable(spark, resolve_output_path(spark, label, target))
    load_overwrite(rows, table)
    return table.read()


def get_target_extent(target: TargetTable, position_column: str) -> DataFrame:
    """Return one row with the `last_row` whose first column is non-blank and the count of such `filled_rows`.

    `position_column` holds the sheet's row numbers, which start below the header. `last_row` is the
    header row if no row is filled, and 0 if the target has never been written.
    """
    if not target.exists():
        return target.spark.range(1).select(
            col("id").alias("last_row"), col("id").alias("filled_rows")
        )
    df = target.read()
    first_column = next(name for name in df.columns if name != position_column)
    return df.where(is_non_blank(col(first_column).cast("string"))).agg(
        coalesce(F.max(position_column), lit(HEADER_ROW))
        .cast("long")
        .alias("last_row"),
        count("*").alias("filled_rows"),
    )
