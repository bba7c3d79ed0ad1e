"""Command-line interface. See `python -m wardledger --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date

from wardledger.catalog import find_queries
from wardledger.config import Config, ConfigError, read_config
from wardledger.jobs.extracts import take_snapshot
from wardledger.jobs.month_close import close_month
from wardledger.jobs.restatement import restate_revenue
from wardledger.jobs.runner import RunOutcome, deliver_reports, run_reports
from wardledger.periods import BATCH_DAYS, Period
from wardledger.session import build_session
from wardledger.sinks.spreadsheet import BATCH_ROWS, export_target
from wardledger.sinks.target import TargetTable
from wardledger.sources.tables import Tables, open_tables


def _run(args: argparse.Namespace) -> int:
    """Load the configured reports. Exits with 1 if any of them failed or was skipped."""
    config = read_config(args.config)
    outcomes = run_reports(
        build_session(), config.source, config.jobs, args.run_day, args.report
    )
    for outcome in outcomes:
        print(
            f"{outcome.job.name}: {outcome.status}, {outcome.rows_loaded} rows for {outcome.period}"
        )
    return _exit_code(outcomes, config, args.report)


def _deliver(args: argparse.Namespace) -> int:
    """Deliver and publish existing target data, e.g. to retry a failed delivery. Uses the same exit codes as `run`."""
    config = read_config(args.config)
    outcomes = deliver_reports(
        build_session(), config.jobs, args.run_day, args.report, args.resend
    )
    for outcome in outcomes:
        print(
            f"{outcome.job.name}: {outcome.status}, {outcome.rows_delivered} rows delivered"
        )
    return _exit_code(outcomes, config, args.report)


def _exit_code(
    outcomes: Sequence[RunOutcome], config: Config, report_names: Sequence[str] | None
) -> int:
    skipped = [
        name for name in config.skipped if report_names is None or name in report_names
    ]
    return int(bool(skipped) or any(outcome.error for outcome in outcomes))


def _close_month(args: argparse.Namespace) -> None:
    """Append last month's revenue to a target in date batches, resuming where an earlier run stopped."""
    with _source(args) as tables:
        batches = close_month(
            tables,
            TargetTable(tables.spark, args.target),
            args.run_day,
            args.batch_days,
        )
    print(f"loaded {len(batches)} batches")


def _restate(args: argparse.Namespace) -> None:
    """Compare a published revenue report with current source data, log the changed rows and show a summary."""
    with _source(args) as tables:
        published = TargetTable(tables.spark, args.target).read()
        restate_revenue(tables, published, Period(*args.period), args.change_log).show()


def _snapshot(args: argparse.Namespace) -> None:
    """Snapshot the source tables to Parquet and print the output directory."""
    print(
        take_snapshot(
            build_session(), read_config(args.config).source, args.folder, args.buckets
        )
    )


def _export(args: argparse.Namespace) -> None:
    """Export a target as ordered CSV files for spreadsheets and print the output directory."""
    print(
        export_target(
            TargetTable(build_session(), args.target), args.folder, args.batch_rows
        )
    )


def _query(args: argparse.Namespace) -> None:
    """Run a query and overwrite the target with its result, or show the first rows if no target is given."""
    query = find_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name!r}; see the command `list`")
    cli_options = {
        "period": args.period and Period(*args.period),
        "run_day": args.run_day,
    }
    query_kwargs = {name: value for name, value in cli_options.items() if value}
    if unknown := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    with _source(args) as tables:
        result = query(tables.spark, tables, **query_kwargs)
        if args.target:
            print(
                f"loaded {TargetTable(tables.spark, args.target).replace(result)} rows"
            )
        else:
            result.show()


def _source(args: argparse.Namespace) -> AbstractContextManager[Tables]:
    """Open the configured source tables, frozen as of the start of the command."""
    return open_tables(build_session(), read_config(args.config).source).frozen()


def _list(args: argparse.Namespace) -> None:
    """List the available queries with a one-line description of each."""
    for name, query in find_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardledger", description="Hospital reporting on Apache Spark."
    )
    parser.add_argument(
        "--config", default="reports.toml", help="settings file (default: %(default)s)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    run_parser = add_command("run", _run)
    deliver_parser = add_command("deliver", _deliver)
    for subparser in (run_parser, deliver_parser):
        subparser.add_argument(
            "--report", action="append", help="take only this report; may be repeated"
        )
        subparser.add_argument(
            "--run-day", type=date.fromisoformat, default=date.today()
        )
    deliver_parser.add_argument(
        "--resend",
        action="store_true",
        help="replace the published rows whatever they hold",
    )

    close_month_parser = add_command("close-month", _close_month)
    close_month_parser.add_argument("target")
    close_month_parser.add_argument(
        "--run-day", type=date.fromisoformat, default=date.today()
    )
    close_month_parser.add_argument("--batch-days", type=int, default=BATCH_DAYS)

    restate_parser = add_command("restate", _restate)
    restate_parser.add_argument("target")
    restate_parser.add_argument("change_log")
    restate_parser.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        required=True,
    )

    snapshot_parser = add_command("snapshot", _snapshot)
    snapshot_parser.add_argument("folder")
    snapshot_parser.add_argument(
        "--buckets",
        type=int,
        help="bucket encounters, service lines and receptions alike",
    )

    export_parser = add_command("export", _export)
    export_parser.add_argument("target")
    export_parser.add_argument("folder")
    export_parser.add_argument("--batch-rows", type=int, default=BATCH_ROWS)

    query_parser = add_command("query", _query)
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("START", "END")
    )
    query_parser.add_argument("--run-day", type=date.fromisoformat)
    query_parser.add_argument("--target")

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.action(args) or 0
    except ConfigError as error:
        raise SystemExit(str(error)) from None
