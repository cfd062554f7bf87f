"""Streaming jobs that populate the live tables by replaying stored tables as streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.sources.schemas import DELIVERIES
from daybeat.streaming.counters import LiveActivity, LiveDailyUsers, LiveLifecycle
from daybeat.streaming.deliveries import LiveDailyActions, LiveIngest
from daybeat.streaming.live import LiveTable
from daybeat.streaming.replay import replay
from daybeat.streaming.revisions import LiveConversion, LiveNewUsers, LivePostFreshness
from daybeat.streaming.sessions import LiveSessions
from daybeat.workspace import new_temp_path


def stream_delivery_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivery queue into the two event logs, deduplicating events."""
    return _replay_logs(
        LiveIngest(spark, output_dir or new_temp_path(spark, "live")), data_dir
    )


def stream_daily_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count uploaded actions per day, and those that arrived too late for the daily report."""
    return _replay_logs(
        LiveDailyActions(spark, output_dir or new_temp_path(spark, "live")), data_dir
    )


def stream_dau_by_app(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact daily active user counts for both apps."""
    return _replay_logs(
        LiveDailyUsers(spark, output_dir or new_temp_path(spark, "live")), data_dir
    )


def stream_new_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain new user counts per day and source, correcting them when late events arrive."""
    return _replay_logs(
        LiveNewUsers(spark, output_dir or new_temp_path(spark, "live")), data_dir
    )


def stream_weekly_lifecycle(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain weekly counts of new, retained and churned users for each app."""
    return _replay_logs(
        LiveLifecycle(spark, output_dir or new_temp_path(spark, "live"), as_of),
        data_dir,
    )


def stream_post_freshness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of new and old posts."""
    return _replay_logs(
        LivePostFreshness(spark, output_dir or new_temp_path(spark, "live")), data_dir
    )


def stream_live_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track views, likes, messages and like rate over a one-hour window sliding by 15 minutes."""
    return _replay_logs(
        LiveActivity(spark, output_dir or new_temp_path(spark, "live")), data_dir
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build reading sessions, extending or merging them when late events arrive."""
    return _replay_logs(
        LiveSessions(spark, output_dir or new_temp_path(spark, "live")), data_dir
    )


def stream_view_like_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the hourly share of views that convert to a like within ten minutes."""
    return _replay_logs(
        LiveConversion(spark, output_dir or new_temp_path(spark, "live")), data_dir
    )


def _replay_logs(live_table: LiveTable, data_dir: str) -> DataFrame:
    """Replay all source rows, pruning logs to their required columns (all a live table reads)."""
    inputs = JobInputs(live_table.spark, data_dir)
    source_dfs = [
        (
            inputs.deliveries
            if schema is DELIVERIES
            else inputs.table(schema).select(*schema.required)
        )
        for schema in live_table.SOURCES
    ]
    return replay(live_table, *source_dfs)
