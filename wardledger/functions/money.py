"""Monetary expressions. Amounts use exact decimals; only discount shares and ratios use floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DataType

from wardledger.functions.columns import ColumnOrName, as_column

# MONEY is for summed service amounts; HIGH_PRECISION_MONEY is for amounts that include pharmacy price * quantity.
MONEY = "decimal(28,2)"
HIGH_PRECISION_MONEY = "decimal(38,4)"


def is_charged() -> Column:
    """Check whether a service line is charged. Excludes voided lines (quantity 0) but includes reversals (negative)."""
    return col("quantity") != 0


def line_net() -> Column:
    """Return a service line's total minus the waived amount. Null if either is null, so sums skip the line."""
    return col("total") - col("other_funding")


def sale_amount() -> Column:
    """Return a pharmacy line's price times quantity as an exact decimal."""
    return (col("price") * col("quantity")).cast(HIGH_PRECISION_MONEY)


def coalesce_zero(value: ColumnOrName, data_type: DataType | str = "long") -> Column:
    return coalesce(as_column(value).cast(data_type), lit(0).cast(data_type))


def sum_or_zero(value: ColumnOrName, data_type: str = MONEY) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value), data_type)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
