"""Jobs that publish the full daily report or individual report tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.operators.deliveries import delivered_rows, first_deliveries
from daybeat.period import ReportPeriod
from daybeat.plans.backfill import backfill_report, get_requested_dates
from daybeat.plans.dispatch import OUTPUTS, deliver_report, summarize_outbox
from daybeat.plans.incremental import DailySummaries
from daybeat.plans.report import Report, build_report_from_logs
from daybeat.plans.restatement import restate_report
from daybeat.sinks.outbox import Outbox
from daybeat.sinks.reports import ReportStore
from daybeat.sources.schemas import REPORT_REQUESTS
from daybeat.workspace import new_temp_path


def daily_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all sixteen report tables for one date and return their row counts."""
    return _build_report(JobInputs(spark, data_dir), as_of).publish(
        _open_report_store(spark, output_dir)
    )


def daily_report_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the daily report from stored daily summaries, reading only the days with new data.

    If no summaries exist yet, they are first backfilled from the historical logs.
    """
    inputs = JobInputs(spark, data_dir)
    store = _open_report_store(spark, output_dir)
    summaries = DailySummaries(spark, f"{store.root}/summaries")
    if summaries.until is None:
        summaries.refresh(inputs.feed, inputs.messages, as_of - timedelta(1))
    summaries.refresh(inputs.feed, inputs.messages, as_of)
    return summaries.report(ReportPeriod(as_of)).publish(store)


def audience_digest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the digest of active users, new users and retention."""
    with _build_report(JobInputs(spark, data_dir), as_of).sharing_rollup() as report:
        return _publish_table(
            report, "audience_digest", _open_report_store(spark, output_dir)
        )


def activity_digest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the digest of likes, views and messages."""
    inputs = JobInputs(spark, data_dir)
    report = Report(
        inputs.compared_activity(as_of), inputs.post_events, ReportPeriod(as_of)
    )
    return _publish_table(
        report, "activity_digest", _open_report_store(spark, output_dir)
    )


def audience_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the labelled data series for the four audience charts."""
    with _build_report(JobInputs(spark, data_dir), as_of).sharing_rollup() as report:
        return _publish_table(
            report, "audience_chart_series", _open_report_store(spark, output_dir)
        )


def activity_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the labelled data series for the three activity charts."""
    report = _build_report(JobInputs(spark, data_dir), as_of)
    return _publish_table(
        report, "activity_chart_series", _open_report_store(spark, output_dir)
    )


def daily_report_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the report for every requested date and return the headline metric history."""
    inputs = JobInputs(spark, data_dir)
    dates = get_requested_dates(inputs.table(REPORT_REQUESTS))
    return backfill_report(
        inputs.feed, inputs.messages, dates, _open_report_store(spark, output_dir)
    )


def daily_report_restate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report, restate it with late-arriving events, and return the changed metrics."""
    inputs = JobInputs(spark, data_dir)
    store = _open_report_store(spark, output_dir)
    late_events_df = first_deliveries(inputs.deliveries)
    _build_report(inputs, as_of).publish(store)
    corrected_report = build_report_from_logs(
        inputs.feed.unionByName(delivered_rows(late_events_df, "feed")),
        inputs.messages.unionByName(delivered_rows(late_events_df, "message")),
        ReportPeriod(as_of),
    )
    return restate_report(corrected_report, store).drop("as_of")


def daily_report_restart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Interrupt a delivery run halfway, resume it, and return a summary of the outbox."""
    inputs = JobInputs(spark, data_dir)
    outbox_dir = output_dir or new_temp_path(spark, "outbox")
    midpoint = len(OUTPUTS) // 2
    deliver_report(
        _build_report(inputs, as_of),
        Outbox(spark, outbox_dir, as_of),
        stop_after=midpoint,
    )
    resumed_outbox = Outbox(spark, outbox_dir, as_of)
    deliver_report(_build_report(inputs, as_of), resumed_outbox)
    return summarize_outbox(resumed_outbox)


def _build_report(inputs: JobInputs, as_of: date) -> Report:
    return build_report_from_logs(inputs.feed, inputs.messages, ReportPeriod(as_of))


def _open_report_store(spark: SparkSession, output_dir: str | None) -> ReportStore:
    return ReportStore(spark, output_dir or new_temp_path(spark, "report"))


def _publish_table(report: Report, table_name: str, store: ReportStore) -> DataFrame:
    return report.publish_table(table_name, store).drop("as_of")
