"""Run the daily report incrementally, without rescanning the full log history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeat.operators import events
from daybeat.period import ReportPeriod
from daybeat.plans.report import Report
from daybeat.sinks.folders import HadoopFolder
from daybeat.sinks.partitions import read_table_or_empty, overwrite_partitions
from daybeat.sources.files import (
    FILE_SCHEMA,
    collect_file_versions,
    list_source_files,
    filter_by_files,
    source_file,
)
from daybeat.workspace import run_concurrently, materialize, empty_dataframe

MANIFEST_SCHEMA = f"{FILE_SCHEMA}, date date"


class DailySummaries:
    """The summary tables that the report is built from: the daily rollup and active posts per day.

    A manifest stored alongside them maps each log file to the dates it contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self._progress = HadoopFolder(spark, f"{path}/_contents")

    @property
    def until(self) -> date | None:
        """The last day that has been summarized."""
        markers = self._progress.names("*.done")
        return date.fromisoformat(markers[-1].split(".")[1]) if markers else None

    def refresh(self, feed: DataFrame, messages: DataFrame, as_of: date) -> None:
        """Update the summaries through ``as_of``. Both logs must be file-based DataFrames.

        A day is summarized when first requested, and recomputed whenever a file containing its
        rows is added, rewritten or removed, however late the change arrives. Only files containing
        those days are read. If a refresh fails, the next one recovers from it.
        """
        version = self._progress.count("*.done")
        high_watermark = self.until
        as_of = max(as_of, high_watermark or as_of)
        old_manifest = (
            self._contents(version - 1)
            if version
            else empty_dataframe(self.spark, MANIFEST_SCHEMA)
        )
        new_manifest = materialize(
            self._updated(old_manifest, feed, messages), self._contents_path(version)
        )
        processed = old_manifest.filter(F.col("date") <= (high_watermark or as_of))
        required = new_manifest.filter(F.col("date") <= as_of)
        stale_dates = (
            required.subtract(processed)
            .union(processed.subtract(required))
            .select("date")
            .distinct()
        )
        days = [
            row[0] for row in stale_dates.select(F.col("date").cast("string")).collect()
        ]
        is_stale = F.col("date").isin([F.lit(day).cast("date") for day in days])
        files = collect_file_versions(new_manifest.filter(is_stale))
        feed = filter_by_files(feed, files)
        messages = filter_by_files(messages, files)
        summaries = {
            "rollup": events.daily_rollup(events.union_app_events(feed, messages)),
            "post_days": events.post_events(feed).select("post_id", "date").distinct(),
        }

        def write_summary(name: str) -> None:
            rows = summaries[name].filter(is_stale).hint("rebalance", "date")
            overwrite_partitions(rows, f"{self._folder.path}/{name}", "date", days)

        run_concurrently(self.spark, write_summary, summaries if days else ())
        self._progress.mark(f"{version:09}.{as_of}.done")

    def report(self, period: ReportPeriod) -> Report:
        """Build the report from the stored summaries, for dates up to ``until``."""
        rollup = read_table_or_empty(
            self.spark, f"{self._folder.path}/rollup", events.ROLLUP_SCHEMA
        )
        posts = read_table_or_empty(
            self.spark, f"{self._folder.path}/post_days", "post_id long, date date"
        )
        return Report(rollup, posts, period)

    @staticmethod
    def _updated(
        manifest: DataFrame, feed: DataFrame, messages: DataFrame
    ) -> DataFrame:
        """Return the manifest for the current source files, scanning only those not yet listed."""
        current_files = list_source_files(feed).union(list_source_files(messages))
        new_files = collect_file_versions(current_files.join(manifest, "file", "anti"))
        manifest = manifest.join(current_files, "file", "semi")
        for app, log in {"feed": feed, "message": messages}.items():
            rows = events.to_app_events(filter_by_files(log, new_files), app)
            manifest = manifest.union(rows.select(source_file(), "date"))
        return manifest.distinct()

    def _contents(self, version: int) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            self._contents_path(version)
        )

    def _contents_path(self, version: int) -> str:
        return f"{self._progress.path}/{version % 2}"
