"""Erasure of user accounts from stored logs and published reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.period import ReportPeriod
from daybeat.plans import erasure
from daybeat.plans.report import build_report_from_logs
from daybeat.sinks.reports import ReportStore
from daybeat.sinks.versions import VersionedLog, read_all_logs
from daybeat.sources.schemas import LOGS
from daybeat.workspace import run_concurrently, new_temp_path

# Ages of 0 or less are invalid data and are not treated as underage.
UNDERAGE_RANGE = (1, 15)


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Erase underage accounts from both stored logs and the report, and return change counts.

    For a new output directory, the job first writes the logs partitioned by date and publishes the
    report. If files from an earlier run were superseded, it completes the erasure and then raises
    an error listing their paths.
    """
    inputs = JobInputs(spark, data_dir)
    base_dir = output_dir or new_temp_path(spark, "erasure")
    logs = {
        app: VersionedLog(spark, schema, f"{base_dir}/{schema.name}")
        for app, schema in LOGS.items()
    }

    def publish_report() -> None:
        report = build_report_from_logs(
            logs["feed"].read(), logs["message"].read(), ReportPeriod(as_of)
        )
        report.publish(ReportStore(spark, f"{base_dir}/report"))

    if apps_to_load := [app for app, log in logs.items() if not log.days()]:
        run_concurrently(
            spark,
            lambda app: logs[app].append(inputs.table(LOGS[app]), 0),
            apps_to_load,
        )
        publish_report()
    underage_df = erasure.find_users_in_age_range(read_all_logs(logs), *UNDERAGE_RANGE)
    changes_df = erasure.erase_users(
        logs, erasure.record_erasure_requests(underage_df, f"{base_dir}/erased_users")
    )
    publish_report()
    erasure.require_no_stale_versions(logs.values())
    return erasure.with_remaining_counts(changes_df, logs)
