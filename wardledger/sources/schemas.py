"""Schema definitions and schema enforcement for the twelve source tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
CODE = IntegerType()
TEXT = StringType()
AMOUNT = DecimalType(18, 2)
TIME = TimestampNTZType()
DAY = DateType()

_NARROWER_TYPES = {
    ID: (ByteType(), ShortType(), CODE),
    CODE: (ByteType(), ShortType()),
    TIME: (DAY,),
}


def _table(*groups: tuple[DataType, str]) -> StructType:
    """Build a schema from groups of columns that share a type."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in groups
            for name in names.split()
        ]
    )


SCHEMAS = {
    "encounters": _table(
        (
            ID,
            "encounter_id patient_id referrer_id exam_chart_id exam_room_id ward_id district_id province_id",
        ),
        (
            CODE,
            "birth_year gender_code encounter_type payer_code paid_flag approved_flag",
        ),
        (TEXT, "patient_code patient_name phone ward_name district_name province_name"),
        (TEXT, "main_icd10 main_diagnosis other_icd10 other_diagnosis"),
        (TIME, "admitted_at discharged_at approved_at cost_updated_at"),
    ),
    "service_lines": _table(
        (
            ID,
            "encounter_id chart_id invoice_id service_id group_id subgroup_id room_id",
        ),
        (
            ID,
            "performing_room_id performing_department_id performer_id referrer_id drug_master_id",
        ),
        (CODE, "payer_code"),
        (TEXT, "service_code service_name discount_reason drug_usage drug_route"),
        (
            AMOUNT,
            "quantity total other_funding patient_amount insurer_pay co_pay self_pay drug_quantity",
        ),
        (TIME, "performed_at"),
    ),
    "treatments": _table(
        (ID, "treatment_id chart_id encounter_id room_id performing_room_id"),
        (ID, "department_id performing_department_id performer_id assistant_id"),
        (TEXT, "exam_request"),
        (TIME, "treated_at"),
    ),
    "charts": _table(
        (ID, "chart_id doctor_id assistant_id nurse_id"),
        (CODE, "status discharge_type"),
        (TEXT, "advice lab_summary"),
    ),
    "exams": _table((ID, "chart_id"), (TEXT, "visit_reason")),
    "invoices": _table(
        (ID, "invoice_id"),
        (CODE, "invoice_type cancelled"),
        (AMOUNT, "invoice_total invoice_discount"),
    ),
    "receptions": _table((ID, "encounter_id"), (TIME, "received_at")),
    "pharmacy_bills": _table(
        (ID, "bill_id encounter_id treatment_id room_id performing_room_id"),
        (CODE, "cancelled"),
        (TIME, "billed_at cashed_at finished_at"),
    ),
    "pharmacy_lines": _table(
        (ID, "bill_id medicine_id"),
        (TEXT, "medicine_code medicine_name"),
        (AMOUNT, "price quantity"),
    ),
    "appointments": _table(
        (ID, "encounter_id chart_id room_id booker_id"), (TIME, "due_at created_at")
    ),
    "lookups": _table(
        (ID, "entry_id"), (TEXT, "kind entry_code entry_name"), (ID, "parent_id")
    ),
    "sales_assignments": _table(
        (TEXT, "referrer_code referrer_group sales_owner"), (DAY, "valid_from valid_to")
    ),
}


def get_schema(table: str, columns: Sequence[str]) -> StructType:
    """Return the declared schema for the given columns of a table."""
    return StructType([SCHEMAS[table][column] for column in columns])


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


def conform_columns(
    df: DataFrame, schema: StructType, constants: Mapping[str, object] | None = None
) -> DataFrame:
    """Select, order and cast the columns of `df` to match the schema exactly.

    Extra columns are dropped and those in `constants` are filled with literals. Any other missing column
    raises immediately; a value that does not fit its type raises when it is read.
    """
    constants = constants or {}
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [
        name
        for name in schema.names
        if name not in source_types and name not in constants
    ]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")

    def conform_field(field: StructField) -> Column | str:
        if field.name in constants:
            return lit(constants[field.name]).cast(field.dataType).alias(field.name)
        if source_types[field.name] == field.dataType:
            return field.name
        return _checked_cast(
            field.name, source_types[field.name], field.dataType
        ).alias(field.name)

    if not constants and list(source_types.items()) == [
        (field.name, field.dataType) for field in schema
    ]:
        return df
    return df.select(*map(conform_field, schema))


def _checked_cast(name: str, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column, raising on invalid values or precision loss. Floating-point amounts may be rounded to cents."""
    value = col(name)
    if _is_lossless_cast(target_type, source_type):
        return value.cast(target_type)
    converted = value.try_cast(target_type)
    is_valid = converted.isNotNull()
    is_float_to_decimal = isinstance(
        source_type, (FloatType, DoubleType)
    ) and isinstance(target_type, DecimalType)
    if isinstance(source_type, NumericType) and not is_float_to_decimal:
        is_valid = converted.try_cast(source_type) == value
    error = raise_error(f"a value of {name} does not fit {target_type.simpleString()}")
    return when(value.isNull() | is_valid, converted).otherwise(error)


def _is_lossless_cast(target: DataType, source: DataType) -> bool:
    """Return whether a cast is lossless and can skip validation, which would block predicate pushdown on the column."""
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    return source in _NARROWER_TYPES.get(target, ())
