"""Versioned folders (editions) for plain file outputs, such as exports and snapshots."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardledger.storage import Folder

_PREFIX = "edition-"


class Edition(NamedTuple):
    """An edition's temporary write location (`draft`) and final published location (`path`)."""

    draft: str
    path: str


@contextmanager
def new_edition(spark: SparkSession, root: str) -> Iterator[Edition]:
    """Yield an empty draft folder that is published as the next edition if the block succeeds.

    Readers never see a partially written edition or one mixed with files from an earlier edition.
    """
    folder = Folder(spark, root)
    name = _format_edition_name(_get_latest_edition_number(folder) + 1)
    with folder.new_entry("_draft") as draft:
        folder.make_folder(draft)
        yield Edition(folder.child(draft), folder.child(name))
        folder.publish(draft, name)


def get_latest_edition(spark: SparkSession, root: str) -> str | None:
    folder = Folder(spark, root)
    number = _get_latest_edition_number(folder)
    return folder.child(_format_edition_name(number)) if number else None


def list_superseded_editions(spark: SparkSession, root: str) -> list[str]:
    """List all editions except the latest, for retention cleanup. Other entries under `root` are ignored."""
    folder = Folder(spark, root)
    return [
        folder.child(_format_edition_name(number))
        for number in _list_edition_numbers(folder)[:-1]
    ]


def _get_latest_edition_number(folder: Folder) -> int:
    return max(_list_edition_numbers(folder), default=0)


def _list_edition_numbers(folder: Folder) -> list[int]:
    suffixes = (
        name.removeprefix(_PREFIX)
        for name in folder.names()
        if name.startswith(_PREFIX)
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def _format_edition_name(number: int) -> str:
    return f"{_PREFIX}{number:06d}"
