"""Streaming jobs for the customer care call queue and alerts. See `start_table_stream` for `every`."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from wardledger.functions.dates import interval_literal, is_real
from wardledger.operators.groups import first_per_group
from wardledger.plans.followup import build_contacts, filter_contactable
from wardledger.plans.narrowing import narrow_to_referenced
from wardledger.sinks.keyed import DELETED_COLUMN, KeyedTable
from wardledger.sinks.target import LoadId
from wardledger.sources.tables import Source, open_tables
from wardledger.storage import materialize
from wardledger.streaming.micro_batches import LiveTable, start_table_stream


def keep_followup_queue(
    appointments: DataFrame, source: Source, path: str, every: str | None = None
) -> LiveTable:
    """Maintain the most recently booked appointment for each contactable patient.

    Bookings are ordered by `created_at`, so a late-arriving booking never overwrites a newer one.
    """
    table = KeyedTable(appointments.sparkSession, path, ["patient_id"])
    booking_cols = ("encounter_id", "created_at", "due_at")
    latest_first = [desc("created_at"), desc("due_at"), desc("encounter_id")]

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        latest_bookings = materialize(
            first_per_group(batch_df, ["encounter_id"], latest_first)
        )
        tables = narrow_to_referenced(
            open_tables(batch_df.sparkSession, source),
            latest_bookings,
            {"encounters": "encounter_id"},
        )
        calls = latest_bookings.join(
            build_contacts(tables).dropna(subset="patient_id"), "encounter_id"
        )
        calls = calls.select("patient_id", *booking_cols, "patient_name", "phone")
        table.absorb(
            calls,
            table.keys,
            lambda df: first_per_group(df, table.keys, latest_first),
            load_id,
        )

    return start_table_stream(
        appointments.where(is_real("created_at") & is_real("due_at")).select(
            *booking_cols
        ),
        table,
        process_batch,
        every,
    )


def keep_unbooked_discharges(
    encounters: DataFrame,
    appointments: DataFrame,
    path: str,
    every: str | None = None,
    grace: timedelta = timedelta(hours=72),
) -> LiveTable:
    """Maintain an alert for each discharged patient who has a phone number but no booking made within `grace`.

    Both streams are aggregated into one small state row per encounter. An alert is created when the discharge
    arrives and deleted when a booking made by the deadline arrives, however late that booking is received.
    """
    discharge_cols = ("patient_id", "phone", "discharged_at")
    discharges = (
        filter_contactable(encounters)
        .where(is_real("discharged_at"))
        .select("encounter_id", *discharge_cols)
    )
    bookings = (
        appointments.where(is_real("created_at"))
        .select("encounter_id", "created_at")
        .dropna()
    )
    encounter_state = (
        discharges.unionByName(bookings, allowMissingColumns=True)
        .groupBy("encounter_id")
        .agg(
            *(F.max(name).alias(name) for name in discharge_cols),
            F.min("created_at").alias("first_booked_at")
        )
    )
    deadline = col("discharged_at") + interval_literal(grace)
    is_booked_in_time = (col("first_booked_at") <= deadline).eqNullSafe(True)
    discharged = encounter_state.dropna(subset="discharged_at")
    alerts = discharged.select(
        "encounter_id",
        *discharge_cols,
        deadline.alias("deadline"),
        is_booked_in_time.alias(DELETED_COLUMN)
    )
    table = KeyedTable(encounters.sparkSession, path, ["encounter_id"])
    return start_table_stream(alerts, table, table.merge, every, "update")
