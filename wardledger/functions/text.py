"""String expressions for reports. Case, whitespace and Unicode form are preserved unless stated otherwise."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

from wardledger.functions.columns import ColumnOrName, as_column


def is_non_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-space character. Tabs count as non-blank; null input returns null."""
    return trim(text) != ""


def fill_default(*columns: ColumnOrName, default: str | Column) -> Column:
    return coalesce(*columns, lit(default))


def contains_ignoring_case(text: ColumnOrName, phrase: str) -> Column:
    return as_column(text).rlike(rf"(?iu)\Q{phrase}\E")


def equals_ignoring_case(text: ColumnOrName, phrase: str) -> Column:
    return as_column(text).rlike(rf"(?iu)\A\Q{phrase}\E\z")


def digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def format_compact_address(*parts: ColumnOrName) -> Column:
    """Join the non-null address parts with commas."""
    return concat_ws(", ", *parts)


def format_positional_address(*parts: ColumnOrName) -> Column:
    """Join all address parts with hyphens, replacing nulls with empty strings to preserve positions."""
    return array_join(array(*parts), "-", null_replacement="")


def format_diagnosis(code: ColumnOrName, description: ColumnOrName) -> Column:
    """Format a diagnosis as `<code>-<description>`, or return null if either is null."""
    return concat(code, lit("-"), description)


def plain_number(number: ColumnOrName) -> Column:
    """Format a decimal without trailing fractional zeros, e.g. 10, 0.5, 1.25."""
    return regexp_replace(
        as_column(number).cast("string"), r"\.0*$|(\.\d*[1-9])0+$", "$1"
    )


def format_dosage(
    name: ColumnOrName, quantity: ColumnOrName, usage: ColumnOrName, route: ColumnOrName
) -> Column:
    """Format a prescription entry as `<name>: <quantity> viên <usage> (<route>)`, omitting null parts."""
    dose = concat_ws("", plain_number(quantity), lit(" viên "), usage)
    return concat_ws("", name, lit(": "), dose, lit(" ("), route, lit(")"))


def result_link(
    patient_id: ColumnOrName, prefix: str, encoder: Callable[[Column], Column]
) -> Column:
    """Build a patient's results URL. `encoder` receives the ID as a string column; a null ID returns null."""
    patient_id = as_column(patient_id)
    return when(
        patient_id.isNotNull(), concat(lit(prefix), encoder(patient_id.cast("string")))
    )


def canonical(text: ColumnOrName) -> Column:
    """Normalize text to lowercase Unicode NFC, trim it and collapse repeated spaces.

    Spark has no built-in Unicode normalization, so that step uses a pandas UDF on Arrow batches.
    """

    @pandas_udf("string")
    def normalize_text(series):
        return series.astype("string").str.normalize("NFC").str.lower()

    return regexp_replace(trim(normalize_text(text)), " +", " ")
