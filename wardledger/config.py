"""The TOML file that names the source and the reports to run. `reports.example.toml` shows every setting."""

import logging
import os
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from string import Template

from wardledger.jobs.runner import ReportBuilder, ReportJob, built_in_reports
from wardledger.periods import BATCH_DAYS
from wardledger.plans.custom import sql_file_report
from wardledger.plans.followup import EXAMPLE_LINKS, ResultLinks, aes_token
from wardledger.plans.needs import REPORT_REQUIREMENTS
from wardledger.plans.staging import Staging
from wardledger.sinks.published import (
    PublishedFolder,
    PublishedRelation,
    PublishedTable,
)
from wardledger.sinks.spreadsheet import BATCH_ROWS
from wardledger.sources.database import Database

_log = logging.getLogger(__name__)


class ConfigError(ValueError):
    """Raised when the configuration is unreadable or invalid."""


@dataclass(frozen=True)
class Config:
    source: str | Database
    jobs: list[ReportJob]
    # Names of report sections skipped because of invalid settings.
    skipped: list[str]


def read_config(path: str | Path) -> Config:
    """Read the config file and expand `${NAME}` environment variables. Invalid reports are logged and skipped."""
    path = Path(path)
    try:
        settings = _expand_env_vars(tomllib.loads(path.read_text(encoding="utf-8")))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error
    if ("source_folder" in settings) == ("database" in settings):
        raise ConfigError(f"{path} must name either source_folder or [database]")
    source = (
        _database(settings["database"])
        if "database" in settings
        else settings["source_folder"]
    )

    link_settings = settings.get("result_links")
    links = (
        ResultLinks(
            link_settings["prefix"], partial(aes_token, key=link_settings["key"])
        )
        if link_settings
        else EXAMPLE_LINKS
    )
    report_builders = built_in_reports(links, settings.get("open_assignments_end"))

    jobs, skipped = [], []
    for name, section in settings.get("reports", {}).items():
        try:
            jobs.append(_build_job(name, report_builders, path.parent, **section))
        except (TypeError, ConfigError) as error:
            _log.error("skipping report %s: %s", name, error)
            skipped.append(name)
    if not link_settings and any(
        job.build is report_builders["patient_followup"] for job in jobs
    ):
        _log.warning(
            "%s has no [result_links], so the call list's links are only stand-ins",
            path,
        )
    return Config(source, jobs, skipped)


def _build_job(
    name: str,
    report_builders: dict[str, ReportBuilder],
    folder: Path,
    /,
    report: str | None = None,
    sql_file: str | None = None,
    copy_to: str | dict | None = None,
    note_keys: Sequence[str] = (),
    stage_to: str | None = None,
    batch_days: int = BATCH_DAYS,
    **options: object,
) -> ReportJob:
    if note_keys and (isinstance(note_keys, str) or not copy_to):
        raise ConfigError("note_keys is a list of columns, and needs copy_to")
    if copy_to:
        options["copy_to"] = _build_published_table(
            copy_to, options.get("batch_rows", BATCH_ROWS), tuple(note_keys)
        )
    if sql_file and stage_to:
        raise ConfigError("only the built-in reports can be staged")
    if sql_file:
        return ReportJob(
            name, partial(sql_file_report, sql_file=folder / sql_file), **options
        )
    if (report or name) not in report_builders:
        raise ConfigError(
            f"it needs a sql_file, or a report out of {', '.join(report_builders)}"
        )
    staging = Staging(REPORT_REQUIREMENTS[report or name], stage_to, batch_days)
    return ReportJob(name, report_builders[report or name], stage=staging, **options)


def _build_published_table(
    destination: str | dict, batch_rows: int, note_keys: Sequence[str]
) -> PublishedTable:
    if isinstance(destination, str):
        return PublishedFolder(destination, note_keys)
    table_names = {
        key: destination[key] for key in ("relation", "ledger") if key in destination
    }
    database = _database(
        {key: value for key, value in destination.items() if key not in table_names}
    )
    batch_rows = batch_rows if batch_rows > 0 else BATCH_ROWS
    return PublishedRelation(
        database, batch_rows=batch_rows, note_keys=note_keys, **table_names
    )


def _database(settings: dict) -> Database:
    try:
        return Database(**settings)
    except (TypeError, ValueError) as error:
        raise ConfigError(f"cannot use the database settings: {error}") from error


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    try:
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )
    except KeyError as missing:
        raise ConfigError(f"the environment variable {missing} is not set") from None
