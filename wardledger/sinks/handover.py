"""Export a target table as CSV chunks for spreadsheet users, mirroring its appends and overwrites.

The current export (the handover) is the latest edition under its root, with one subfolder per target load.
Sorting the file paths gives the chunk order. Each subfolder is published atomically and is immutable.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from wardledger.sinks.editions import get_latest_edition, new_edition
from wardledger.sinks.spreadsheet import (
    BATCH_ROWS,
    dates_to_text,
    read_csv,
    write_stored_chunks,
)
from wardledger.sinks.target import TargetTable
from wardledger.storage import Folder

# Separates the load name from the run day in an export subfolder's name.
_RUN_DAY_SEPARATOR = "-on-"


def sync_handover(
    target: TargetTable,
    root: str,
    run_day: date,
    order_by: Sequence[str] = (),
    batch_rows: int = BATCH_ROWS,
) -> str:
    """Sync the CSV export under `root` with the target and return the export's path.

    If the target has only been appended to, export just the new loads, including any that a failed run missed.
    Otherwise write a new edition. Each load is sorted by `order_by`, nulls last, and then by its stored order.
    """

    def export_loads(edition_path: str, load_names: Sequence[str]) -> None:
        folder = Folder(target.spark, edition_path)
        for load_name in load_names:
            with folder.new_entry("_draft") as draft:
                folder.make_folder(draft)
                write_stored_chunks(
                    target.read_load(load_name),
                    folder.child(draft),
                    order_by,
                    batch_rows,
                )
                folder.publish(draft, f"{load_name}{_RUN_DAY_SEPARATOR}{run_day}")

    load_names = target.load_names()
    if latest_edition := get_latest_edition(target.spark, root):
        entry_names = Folder(target.spark, latest_edition).names()
        exported_loads = [
            name.partition(_RUN_DAY_SEPARATOR)[0]
            for name in entry_names
            if _RUN_DAY_SEPARATOR in name
        ]
        if exported_loads and exported_loads == load_names[: len(exported_loads)]:
            export_loads(latest_edition, load_names[len(exported_loads) :])
            return latest_edition
    with new_edition(target.spark, root) as edition:
        export_loads(edition.draft, load_names)
    return edition.path


def read_handover(target: TargetTable, root: str) -> DataFrame:
    """Read a target's CSV export with dates as strings, adding the `run_day` on which each record was written."""
    edition_path = get_latest_edition(target.spark, root)
    if edition_path is None:
        raise FileNotFoundError(f"nothing has been handed over in {root}")
    run_day = regexp_extract(
        "_metadata.file_path", f"{_RUN_DAY_SEPARATOR}([0-9-]+)/[^/]+$", 1
    ).cast("date")
    return read_csv(
        target.spark, edition_path, dates_to_text(target.read()).schema
    ).withColumn("run_day", run_day)
