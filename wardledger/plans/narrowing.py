"""Filter source tables to the id ranges needed for a reporting period.

A report selects encounters by date but joins their lines, charts and bills by id, so even a one-day
report would otherwise shuffle the full history. Each table is filtered to a few ranges that cover the
required ids, which never drops a needed row, however the ids are distributed. Since ids are sequential,
a short period has narrow ranges: scans skip most files, and database reads return few extra rows.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from wardledger import rules
from wardledger.background import run_concurrently
from wardledger.operators.joins import semi_join
from wardledger.operators.skew import fits_broadcast
from wardledger.periods import Period
from wardledger.sources.ranges import Between, compute_covering_ranges
from wardledger.sources.tables import Tables
from wardledger.storage import materialize

_NO_ENCOUNTER = Between("encounter_id", rules.NO_ID, rules.NO_ID)
# Up to this fraction of all encounters, materializing their rows is cheaper than repeated full scans.
_MATERIALIZE_MAX_FRACTION = 0.25


def narrow_to_admissions(tables: Tables, period: Period, *table_names: str) -> Tables:
    """Filter the named tables to the encounter id ranges of the period's admissions, plus id 0."""
    return tables.narrowed(
        [*_get_admission_id_ranges(tables, period), _NO_ENCOUNTER], *table_names
    )


def narrow_for_revenue(
    tables: Tables,
    period: Period | None,
    with_treatments: bool = True,
    columns: Mapping[str, Sequence[str]] | None = None,
) -> Tables:
    """Filter tables to the id ranges referenced by the period's admissions and retail sales.

    All of an encounter's lines and all of a chart's treatments are kept, regardless of date.

    If `columns` lists the columns read from each table, small subsets of large file sources are materialized. A report
    samples and scans its tables several times, and files not sorted by id would need a full scan each time.
    """
    if period is None:
        return tables
    admission_ranges = _get_admission_id_ranges(tables, period)
    full_tables, tables = tables, tables.narrowed(
        [*admission_ranges, _NO_ENCOUNTER], "encounters", "service_lines", "receptions"
    )
    tables = tables.narrowed(
        [*admission_ranges, _days("billed_at", period)], "pharmacy_bills"
    )
    if should_materialize := columns and _should_materialize(tables, full_tables):
        tables = _stored(
            tables,
            columns,
            "service_lines",
            "encounters",
            "receptions",
            "pharmacy_bills",
        )

    lines = tables.service_lines
    bills = tables.pharmacy_bills
    id_ranges = compute_covering_ranges(
        lines.select("chart_id", "invoice_id"), bills.select("bill_id", "treatment_id")
    )
    join_keys = {
        "charts": "chart_id",
        "invoices": "invoice_id",
        "pharmacy_lines": "bill_id",
    }
    filtered_dfs = {
        name: tables.part(name, id_ranges[key]) for name, key in join_keys.items()
    }
    if with_treatments:
        prescribing_chart_ranges = compute_covering_ranges(
            tables.part("treatments", id_ranges["treatment_id"]).select("chart_id")
        )
        filtered_dfs["treatments"] = tables.part(
            "treatments", id_ranges["chart_id"] + prescribing_chart_ranges["chart_id"]
        )
    tables = tables.replacing(**filtered_dfs)
    return _stored(tables, columns, *filtered_dfs) if should_materialize else tables


def _should_materialize(filtered_tables: Tables, full_tables: Tables) -> bool:
    """Return whether materializing is worthwhile. Database extracts are already copies; bucketing would be lost."""
    if (
        full_tables.in_database
        or full_tables.is_bucketed
        or fits_broadcast(filtered_tables.service_lines)
    ):
        return False
    return (
        filtered_tables.encounters.count()
        <= _MATERIALIZE_MAX_FRACTION * full_tables.encounters.count()
    )


def _stored(
    tables: Tables, columns: Mapping[str, Sequence[str]], *table_names: str
) -> Tables:
    materialized_dfs = run_concurrently(
        tables.spark,
        *(
            partial(materialize, tables[name].select(*columns[name]))
            for name in table_names
        ),
    )
    return tables.replacing(**dict(zip(table_names, materialized_dfs)))


def narrow_for_followup(tables: Tables, period: Period) -> Tables:
    """Filter tables to the id ranges referenced by encounters with an admission or booking in the period."""
    admissions = tables.part("encounters", [_days("admitted_at", period)])
    bookings = tables.part("appointments", [_days("created_at", period)])
    encounter_ranges = compute_covering_ranges(
        admissions.select("encounter_id"), bookings.select("encounter_id")
    )["encounter_id"]
    tables = tables.narrowed(
        encounter_ranges, "encounters", "treatments", "service_lines"
    )

    exam_chart_ids = tables.encounters.select("exam_chart_id").toDF("chart_id")
    chart_ranges = compute_covering_ranges(exam_chart_ids, bookings.select("chart_id"))[
        "chart_id"
    ]
    tables = tables.narrowed(chart_ranges, "charts", "exams")
    return tables.narrowed([*chart_ranges, _days("created_at", period)], "appointments")


def narrow_to_referenced(
    tables: Tables, df: DataFrame, join_keys: Mapping[str, str]
) -> Tables:
    """Semi-join tables to a materialized `df`, such as a micro-batch. `join_keys` maps table names to id columns."""
    id_ranges = compute_covering_ranges(df.select(*join_keys.values()))
    filtered_dfs = {
        name: semi_join(tables.part(name, id_ranges[key]), df, [key])
        for name, key in join_keys.items()
    }
    return tables.replacing(**filtered_dfs)


def _get_admission_id_ranges(tables: Tables, period: Period) -> list[Between]:
    """Return id ranges for the period's admissions, excluding id 0, which would match all historical retail sales."""
    ids = tables.part("encounters", [_days("admitted_at", period)]).select(
        "encounter_id"
    )
    return compute_covering_ranges(ids.where(ids.encounter_id != rules.NO_ID))[
        "encounter_id"
    ]


def _days(time_col: str, period: Period) -> Between:
    return Between(time_col, period.start, period.end)
