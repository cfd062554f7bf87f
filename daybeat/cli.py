"""Command-line interface for scheduled runs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybeat import jobs
from daybeat.period import ReportPeriod
from daybeat.plans.compaction import TARGET_BYTES, compact
from daybeat.plans.dispatch import deliver_report, summarize_outbox
from daybeat.plans.erasure import (
    erase_users,
    record_erasure_requests,
    require_no_stale_versions,
)
from daybeat.plans.incremental import DailySummaries
from daybeat.plans.late_events import StoredLogs
from daybeat.plans.report import Report, build_report_from_logs
from daybeat.plans.restatement import restate_report
from daybeat.session import build_session
from daybeat.sinks.outbox import Outbox
from daybeat.sinks.partitions import save_new
from daybeat.sinks.reports import ReportStore
from daybeat.sinks.versions import VersionedLog
from daybeat.sources.database import Database, read_database
from daybeat.sources.readers import read_catalog, read_files
from daybeat.sources.schemas import LOGS
from daybeat.sources.wording import read_wording

INPUT_FORMATS = ["parquet", "orc", "csv", "json", "export", "stored", "catalog", "jdbc"]
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = arguments.command(spark, arguments)
    if arguments.save:
        result_df = save_new(result_df, arguments.save)
    result_df.orderBy(*result_df.columns).show(MAX_DISPLAY_ROWS, truncate=False)


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the ``daybeat.jobs`` modules, keyed by name."""
    modules = pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    return {
        name: job
        for module in (
            importlib.import_module(info.name) for info in modules if not info.ispkg
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "daybeat", description="Daily product analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    for name, command, as_of_nargs in [
        ("report", _report, "+"),
        ("restate", _restate, "+"),
        ("deliver", _deliver, None),
    ]:
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, nargs=as_of_nargs, required=True
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        _add_log_options(subparser)
    subparsers.choices["deliver"].add_argument(
        "--max-attempts",
        type=int,
        default=3,
        help="tries per output, earlier runs included",
    )

    for name, command in [("compact", _compact), ("erase", _erase)]:
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--store", required=True, help="output folder of a merge or an ingest"
        )
    subparsers.choices["compact"].add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_BYTES,
        help="the file size to aim for",
    )
    subparsers.choices["erase"].add_argument(
        "--users", required=True, help="Parquet table with the user_id of each account"
    )

    subparser = subparsers.add_parser("run", help=_run.__doc__)
    subparser.set_defaults(command=_run)
    subparser.add_argument(
        "job", choices=sorted(get_available_jobs()), metavar="JOB", help="%(choices)s"
    )
    subparser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    subparser.add_argument(
        "--as-of", type=date.fromisoformat, help="required by jobs that have one"
    )
    subparser.add_argument("--output", help="folder for what the job itself writes")

    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--save", help="new folder for the whole result; its start is shown"
        )
    return parser


def _add_log_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--feed", required=True, help="path or table name of the feed log")
    add("--messages", required=True, help="path or table name of the message log")
    add(
        "--format",
        default="parquet",
        choices=INPUT_FORMATS,
        help="jdbc is set up by DAYBEAT_JDBC_*",
    )
    add("--stored-by-day", action="store_true", help="the logs are partitioned by date")
    add("--connections", type=int, default=8, help="parallel reads per database table")
    add(
        "--summaries",
        help="folder of daily summaries, so that only days with news are read",
    )
    add("--wording", help="JSON file with the digests' wording and the charts' labels")


def _report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Publish the report for one or more dates."""
    return _build_report_from_args(spark, arguments).publish(
        ReportStore(spark, arguments.output)
    )


def _restate(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Overwrite published reports and show the metrics that changed."""
    return restate_report(
        _build_report_from_args(spark, arguments), ReportStore(spark, arguments.output)
    )


def _deliver(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Write the report's messages and figures to an outbox exactly once."""
    outbox = Outbox(spark, arguments.output, arguments.as_of, arguments.max_attempts)
    deliver_report(_build_report_from_args(spark, arguments), outbox)
    return summarize_outbox(outbox)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Compact small files in stored logs and list the stale directories that can be deleted."""
    stale_paths = []
    for log in _open_versioned_logs(spark, arguments.store).values():
        compact(log, arguments.target_bytes)
        stale_paths += log.leftovers()
    return spark.createDataFrame(
        pa.table({"replaced": pa.array(stale_paths, pa.string())})
    )


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Erase accounts from stored logs, failing until the stale version directories are deleted."""
    tables = _open_versioned_logs(spark, arguments.store)
    users_df = record_erasure_requests(
        spark.read.parquet(arguments.users), f"{arguments.store}/erased_users"
    )
    changes_df = erase_users(tables, users_df)
    require_no_stale_versions(tables.values())
    return changes_df


def _open_versioned_logs(
    spark: SparkSession, store_dir: str
) -> dict[str, VersionedLog]:
    tables = StoredLogs(spark, store_dir).tables
    if not any(log.exists() for log in tables.values()):
        raise SystemExit(f"{store_dir} holds no stored logs")
    return tables


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the named job on a data directory."""
    job = get_available_jobs()[arguments.job]
    cli_options = {"as_of": arguments.as_of, "output_dir": arguments.output}
    job_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    job_params = inspect.signature(job).parameters
    if unsupported_args := job_kwargs.keys() - job_params.keys():
        raise SystemExit(
            f"{arguments.job} takes no {' or '.join(sorted(unsupported_args))}"
        )
    if (
        "as_of" in job_params.keys() - job_kwargs.keys()
        and job_params["as_of"].default is not None
    ):
        raise SystemExit(f"{arguments.job} needs --as-of")
    return job(spark, arguments.data, **job_kwargs)


def _build_report_from_args(
    spark: SparkSession, arguments: argparse.Namespace
) -> Report:
    period = ReportPeriod(arguments.as_of)

    def read_log(app: str, location: str) -> DataFrame:
        schema = LOGS[app]
        is_partitioned = arguments.stored_by_day
        if arguments.format == "jdbc":
            num_partitions = arguments.connections
            return read_database(
                spark, schema, Database.from_environment(), location, num_partitions
            )
        if arguments.format == "catalog":
            return read_catalog(spark, schema, location, is_partitioned)
        if arguments.format == "stored":
            log = VersionedLog(spark, schema, location)
            if not log.exists():
                raise SystemExit(f"{location} is no stored log")
            return log.read()
        quarantine = partial(
            ReportStore(spark, arguments.output).quarantine, app, period.latest
        )
        return read_files(
            spark, schema, location, arguments.format, is_partitioned, quarantine
        )

    if arguments.summaries and arguments.format == "jdbc":
        raise SystemExit(
            "--summaries tells new rows by their files, which a database doesn't show"
        )
    feed_df = read_log("feed", arguments.feed)
    messages_df = read_log("message", arguments.messages)
    if arguments.summaries is None:
        report = build_report_from_logs(feed_df, messages_df, period)
    else:
        summaries = DailySummaries(spark, arguments.summaries)
        summaries.refresh(feed_df, messages_df, period.latest)
        report = summaries.report(period)
    if arguments.wording:
        wording, legends = read_wording(spark, arguments.wording)
        report = replace(report, wording=wording, legends=legends)
    return report
