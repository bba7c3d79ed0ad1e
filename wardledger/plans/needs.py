"""Source rows and columns that each report requires for a period.

A report gives the same result on this subset as on the full tables. Besides the period's own rows, the subset
therefore includes anything evaluated over full history, such as all lines of an encounter and all treatments of a chart.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from wardledger import rules
from wardledger.functions.dates import in_period, is_real
from wardledger.operators.joins import semi_join
from wardledger.plans.clinical import prescribed_drugs
from wardledger.plans.pharmacy import bill_encounter_id, filter_cashed_bills, is_retail
from wardledger.sources.conditions import (
    And,
    Condition,
    ExistsIn,
    IsNull,
    MissingFrom,
    is_unset,
)
from wardledger.sources.extract import Columns, Extract
from wardledger.sources.literals import create_literal_df
from wardledger.sources.ranges import Between, compute_covering_ranges
from wardledger.sources.schemas import SCHEMAS
from wardledger.storage import materialize

# Retail sales share encounter id 0 and take their attributes from rows with that id in other tables.
_RETAIL = Between("encounter_id", rules.NO_ID, rules.NO_ID)
_UNREGISTERED = MissingFrom("encounter_id", "encounters")
_PENDING = is_unset("approved_at")
_NOT_DISPENSED = (
    IsNull("finished_at"),
    Between("finished_at", rules.UNSET_DAY, rules.UNSET_DAY),
)
_IN_DIGESTIVE_ROOM = tuple(
    Between(column, room, room)
    for column in ("room_id", "performing_room_id")
    for room in rules.SPECIALTY_RULES.digestive_rooms
)


class ReportRequirements(NamedTuple):
    """The columns that a report reads, and the function that stages its rows."""

    columns: Columns
    stage: Callable[[Extract], None]


def _stage_revenue(extract: Extract) -> None:
    admitted = extract.of_period("encounters", "admitted_at").where(~is_retail())
    encounters = extract.stage(
        "encounters", admitted, extract.rows("encounters", [_RETAIL])
    )
    admitted_ids = encounters.where(~is_retail()).select("encounter_id")
    encounter_ids = admitted_ids.union(
        create_literal_df(
            encounters.sparkSession, [(rules.NO_ID,)], "encounter_id long"
        )
    )
    extract.stage("receptions", extract.named_by("receptions", encounter_ids))
    lines = extract.stage(
        "service_lines", extract.named_by("service_lines", encounter_ids)
    )
    extract.stage("charts", extract.named_by("charts", lines.select("chart_id")))
    extract.stage("invoices", extract.named_by("invoices", lines.select("invoice_id")))

    prescription_bills = extract.named_by("pharmacy_bills", admitted_ids)
    otc_bills = extract.of_period("pharmacy_bills", "billed_at").where(
        isnull(bill_encounter_id())
    )
    bills = extract.stage(
        "pharmacy_bills",
        filter_cashed_bills(prescription_bills),
        filter_cashed_bills(otc_bills),
    )
    extract.stage(
        "pharmacy_lines", extract.named_by("pharmacy_lines", bills.select("bill_id"))
    )

    bill_chart_ids = materialize(
        extract.named_by("treatments", bills.select("treatment_id")).select("chart_id")
    )
    extract.stage(
        "treatments",
        extract.named_by("treatments", lines.select("chart_id").union(bill_chart_ids)),
    )
    _stage_full_tables(extract, "lookups", "sales_assignments")


def _stage_payments(extract: Extract) -> None:
    """Stage the payment report's rows. Pending rows can be any age, so databases are queried by status, not id range."""
    approved = extract.of_period("encounters", "approved_at").where(
        is_real("approved_at")
    )
    selected = approved.unionByName(extract.rows("encounters", _PENDING)).where(
        ~is_retail()
    )
    encounters = extract.stage(
        "encounters", selected, extract.rows("encounters", [_RETAIL])
    )
    encounter_ids = encounters.select("encounter_id")
    approved_ids = encounters.where(is_real("approved_at") & ~is_retail()).select(
        "encounter_id"
    )
    selected_filters = [
        *compute_covering_ranges(approved_ids)["encounter_id"],
        ExistsIn("encounter_id", "encounters", _PENDING),
    ]
    staged_filters = [*selected_filters, _RETAIL]

    lines = extract.stage(
        "service_lines",
        extract.named_by("service_lines", encounter_ids, staged_filters),
    )
    chart_filters = [ExistsIn("chart_id", "service_lines", staged_filters)]
    extract.stage(
        "charts", extract.named_by("charts", lines.select("chart_id"), chart_filters)
    )

    bills = _stage_payment_bills(
        extract, encounter_ids.where(~is_retail()), selected_filters
    )
    reception_filters = [*staged_filters, _UNREGISTERED]
    extract.stage(
        "receptions",
        extract.named_by(
            "receptions",
            encounter_ids.union(bills.select("encounter_id")),
            reception_filters,
        ),
    )
    _stage_full_tables(extract, "lookups", "sales_assignments")


def _stage_payment_bills(
    extract: Extract, selected_ids: DataFrame, selected_filters: list[Condition]
) -> DataFrame:
    """Stage the bills and their lines, and return the bills.

    A bill without a registered encounter is never approved. A retail sale counts as approved once dispensed.
    A single retail sale in a digestive room, on any date, determines the specialty of all retail sales.
    """
    all_time_retail_filter = And([_RETAIL], [*_NOT_DISPENSED, *_IN_DIGESTIVE_ROOM])
    bills = extract.stage(
        "pharmacy_bills",
        extract.named_by("pharmacy_bills", selected_ids, selected_filters),
        extract.orphans("pharmacy_bills", _UNREGISTERED),
        extract.of_period("pharmacy_bills", "finished_at").where(is_retail()),
        extract.rows("pharmacy_bills", [all_time_retail_filter]).where(
            _is_outside_period(extract, "finished_at")
        ),
    )
    dispensed_bill_ids = bills.where(
        is_retail() & in_period("finished_at", extract.period)
    ).select("bill_id")
    line_filters = [
        *compute_covering_ranges(dispensed_bill_ids)["bill_id"],
        ExistsIn(
            "bill_id",
            "pharmacy_bills",
            [*selected_filters, _UNREGISTERED, all_time_retail_filter],
        ),
    ]
    extract.stage(
        "pharmacy_lines",
        extract.named_by(
            "pharmacy_lines", filter_cashed_bills(bills).select("bill_id"), line_filters
        ),
    )
    return bills


def _stage_followup(extract: Extract) -> None:
    appointments = materialize(extract.of_period("appointments", "created_at"))
    admitted = extract.of_period("encounters", "admitted_at")
    other_encounters = extract.named_by(
        "encounters", appointments.select("encounter_id")
    ).where(_is_outside_period(extract, "admitted_at"))
    encounters = extract.stage("encounters", admitted, other_encounters)
    encounter_ids = encounters.select("encounter_id")
    exam_chart_ids = encounters.select(col("exam_chart_id").alias("chart_id"))

    appointment_chart_ids = semi_join(
        appointments, encounter_ids, ["encounter_id"]
    ).select("chart_id")
    extract.stage(
        "charts",
        extract.named_by(
            "charts", materialize(exam_chart_ids.union(appointment_chart_ids))
        ),
    )
    extract.stage("exams", extract.named_by("exams", exam_chart_ids))
    other_appointments = extract.named_by("appointments", exam_chart_ids).where(
        _is_outside_period(extract, "created_at")
    )
    extract.stage("appointments", appointments, other_appointments)
    extract.stage("treatments", extract.named_by("treatments", encounter_ids))

    drugs = prescribed_drugs(
        extract.stage("service_lines", extract.named_by("service_lines", encounter_ids))
    )
    medicine_names = extract.source.distinct(
        "pharmacy_lines", *extract.columns["pharmacy_lines"]
    )
    extract.stage("pharmacy_lines", semi_join(medicine_names, drugs, ["medicine_id"]))
    _stage_full_tables(extract, "lookups")


def _stage_full_tables(extract: Extract, *table_names: str) -> None:
    for name in table_names:
        extract.stage(name, extract.rows(name))


def _is_outside_period(extract: Extract, timestamp_col: str) -> Column:
    return isnull(timestamp_col) | ~in_period(timestamp_col, extract.period)


def _build_column_map(*full_tables: str, **projections: str) -> Columns:
    """Map table names to columns: all columns for `full_tables`, and only the listed ones for `projections`."""
    return {name: SCHEMAS[name].names for name in full_tables} | {
        name: columns.split() for name, columns in projections.items()
    }


_REVENUE_COLUMNS = _build_column_map(
    "invoices",
    "receptions",
    "lookups",
    "sales_assignments",
    encounters="""encounter_id referrer_id birth_year gender_code encounter_type payer_code paid_flag approved_flag
        patient_code patient_name phone ward_name district_name province_name
        admitted_at discharged_at approved_at cost_updated_at""",
    service_lines="""encounter_id chart_id invoice_id group_id subgroup_id room_id performing_room_id
        performing_department_id performer_id referrer_id payer_code service_code service_name discount_reason
        quantity total other_funding patient_amount insurer_pay co_pay self_pay performed_at""",
    treatments="""treatment_id chart_id room_id performing_room_id department_id performing_department_id
        performer_id assistant_id exam_request treated_at""",
    charts="chart_id status discharge_type",
    pharmacy_bills="bill_id encounter_id treatment_id cancelled billed_at cashed_at finished_at",
    pharmacy_lines="bill_id medicine_code medicine_name price quantity",
)
_PAYMENT_COLUMNS = _build_column_map(
    "receptions",
    "lookups",
    "sales_assignments",
    encounters="""encounter_id referrer_id birth_year encounter_type patient_code patient_name
        admitted_at discharged_at approved_at""",
    service_lines="""encounter_id chart_id group_id room_id performing_room_id referrer_id
        quantity total other_funding insurer_pay performed_at""",
    charts="chart_id status discharge_type",
    pharmacy_bills="bill_id encounter_id room_id performing_room_id cancelled billed_at cashed_at finished_at",
    pharmacy_lines="bill_id price quantity",
)
_FOLLOWUP_COLUMNS = _build_column_map(
    "appointments",
    "exams",
    "lookups",
    encounters="""encounter_id patient_id referrer_id exam_chart_id exam_room_id ward_id district_id province_id
        birth_year gender_code paid_flag patient_code patient_name phone main_icd10 main_diagnosis
        other_icd10 other_diagnosis admitted_at discharged_at approved_at cost_updated_at""",
    service_lines="encounter_id service_id drug_master_id drug_usage drug_route drug_quantity",
    treatments="encounter_id assistant_id",
    charts="chart_id assistant_id status advice lab_summary",
    pharmacy_lines="medicine_id medicine_name",
)

REPORT_REQUIREMENTS = {
    "revenue_detail": ReportRequirements(_REVENUE_COLUMNS, _stage_revenue),
    "revenue_by_treating_doctor": ReportRequirements(_REVENUE_COLUMNS, _stage_revenue),
    "payment_approval": ReportRequirements(_PAYMENT_COLUMNS, _stage_payments),
    "patient_followup": ReportRequirements(_FOLLOWUP_COLUMNS, _stage_followup),
}
