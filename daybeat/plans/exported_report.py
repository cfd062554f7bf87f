"""Build the daily report directly from the collectors' export files."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.period import ReportPeriod
from daybeat.plans.report import DIGESTS, build_report_from_logs
from daybeat.sinks.reports import ReportStore
from daybeat.sources.readers import read_files
from daybeat.sources.schemas import LOGS
from daybeat.sources.wording import read_wording
from daybeat.workspace import run_concurrently, materialize, empty_dataframe

REPORT_SUMMARY_SCHEMA = (
    "table_name string, position int, x date, series string, text string, value double"
)


def publish_report_from_exports(
    store: ReportStore, feed_dir: str, message_dir: str, as_of: date, wording_file: str
) -> DataFrame:
    """Overwrite the report and quarantine tables for ``as_of`` and summarize the published output.

    The summary contains the digest lines, the chart points and quarantined line counts by status.
    """
    spark = store.spark
    export_dirs = {"feed": feed_dir, "message": message_dir}

    def read_export(app: str) -> DataFrame:
        quarantine = partial(store.quarantine, app, as_of)
        log = read_files(
            spark, LOGS[app], export_dirs[app], "export", quarantine=quarantine
        )
        return materialize(log.select(*LOGS[app].required))

    wording, legends = read_wording(spark, wording_file)
    report = build_report_from_logs(
        *run_concurrently(spark, read_export, export_dirs), ReportPeriod(as_of)
    )
    replace(report, wording=wording, legends=legends).publish(store)
    return _summarize_report(store, as_of)


def _summarize_report(store: ReportStore, as_of: date) -> DataFrame:
    def read_table(name: str) -> DataFrame:
        return store.read(name, [as_of]).withColumn("table_name", F.lit(name))

    digest_lines = [
        read_table(name).selectExpr("table_name", "line_no AS position", "text")
        for name in DIGESTS
    ]
    chart_points = [
        read_table(f"{chart}_chart_series").selectExpr(
            "table_name", "panel AS position", "x", "series", "label AS text", "value"
        )
        for chart in ("audience", "activity")
    ]
    quarantine_counts = [
        read_table(f"{app}_quarantine")
        .groupBy("table_name", F.col("status").alias("series"))
        .agg(F.count("*").cast("double").alias("value"))
        for app in LOGS
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [*digest_lines, *chart_points, *quarantine_counts],
        empty_dataframe(store.spark, REPORT_SUMMARY_SCHEMA),
    )
