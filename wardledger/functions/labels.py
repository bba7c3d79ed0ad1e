"""Map source system codes to report labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

from wardledger import rules
from wardledger.functions.columns import ColumnOrName, as_column
from wardledger.functions.dates import midnight_literal


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def decode_labels(
    code: ColumnOrName, codes_by_label: Mapping[str, tuple[int, ...]], default: str
) -> Column:
    """Map a code to its label, using `default` for null and unmapped codes."""
    code = as_column(code)
    return first_matching_label(
        {label: code.isin(*codes) for label, codes in codes_by_label.items()}, default
    )


def care_type(encounter_type: ColumnOrName = "encounter_type") -> Column:
    return decode_labels(
        encounter_type, {rules.OUTPATIENT: (rules.OUTPATIENT_TYPE,)}, rules.INPATIENT
    )


def item_class(group_id: ColumnOrName = "group_id") -> Column:
    return decode_labels(group_id, {rules.DRUG: rules.DRUG_GROUPS}, rules.PROCEDURE)


def patient_payer(payer_code: ColumnOrName = "payer_code") -> Column:
    """Label an encounter's patient as insured or self-paying. Line items use different codes; see `line_payer`."""
    return decode_labels(
        payer_code, {rules.INSURED: (rules.INSURED_PATIENT_CODE,)}, rules.SELF_PAYING
    )


def line_payer(payer_code: ColumnOrName = "payer_code") -> Column:
    return decode_labels(
        payer_code, {rules.INSURED: (rules.INSURED_LINE_CODE,)}, rules.SELF_PAYING
    )


def ledger_gender(gender_code: ColumnOrName = "gender_code") -> Column:
    """Return the gender label for ledgers, defaulting to male unless recorded as female."""
    return decode_labels(gender_code, {rules.FEMALE: (rules.FEMALE_CODE,)}, rules.MALE)


def recorded_gender(gender_code: ColumnOrName = "gender_code") -> Column:
    """Return the gender label for customer care, or an empty string if not recorded."""
    return decode_labels(
        gender_code,
        {rules.MALE: (rules.MALE_CODE,), rules.FEMALE: (rules.FEMALE_CODE,)},
        "",
    )


def paid_status(flag: ColumnOrName) -> Column:
    return decode_labels(flag, {rules.PAID: (rules.YES,)}, rules.UNPAID)


def cashed_status(cashed_at: ColumnOrName = "cashed_at") -> Column:
    """Return a pharmacy bill's accounting status: paid unless `cashed_at` is null or exactly 0001-01-01 00:00:00."""
    return first_matching_label(
        {rules.PAID: as_column(cashed_at) != midnight_literal(rules.UNSET_DAY)},
        rules.UNPAID,
    )


def classify_visit(checkin_count: ColumnOrName, retail: ColumnOrName) -> Column:
    """Classify a line as a retail sale, a visit with a same-day check-in, or a direct visit without one."""
    conditions = {
        rules.RETAIL_VISIT: as_column(retail),
        rules.CHECKED_IN_VISIT: as_column(checkin_count) > 0,
    }
    return first_matching_label(conditions, rules.DIRECT_VISIT)
