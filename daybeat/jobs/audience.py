"""Audience analysis jobs that supplement the daily report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.operators import audience, events, lifecycle, retention, segments, users
from daybeat.period import ReportPeriod
from daybeat.sinks.partitions import save_new
from daybeat.sources.schemas import LOGS
from daybeat.workspace import run_concurrently, new_temp_path


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, 7-day and 30-day active users and stickiness, per app and overall."""
    return audience.rolling_active_users(JobInputs(spark, data_dir).events)


def app_overlap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only, and both apps."""
    return audience.app_overlap_daily(JobInputs(spark, data_dir).events)


def active_days_histogram(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count users by their number of active days in the last 31 days."""
    return audience.active_days_histogram(JobInputs(spark, data_dir).events, as_of)


def dau_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily users and events by app, source, OS and country, with all subtotals."""
    return segments.dau_segment_cube(JobInputs(spark, data_dir).events)


def dau_change_drivers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Attribute the week-over-week change in DAU to location and OS segments."""
    return segments.dau_change_drivers(JobInputs(spark, data_dir).events, as_of)


def user_week_status(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the user-level statuses underlying the weekly lifecycle counts."""
    return lifecycle.user_week_status(JobInputs(spark, data_dir).events, as_of)


def weekly_growth_accounting(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down weekly growth into new, resurrected, retained and churned users."""
    return lifecycle.weekly_growth_accounting(JobInputs(spark, data_dir).events, as_of)


def weekly_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the long-term retention triangle by weekly cohort and traffic source."""
    return retention.weekly_cohort_retention(JobInputs(spark, data_dir).events, as_of)


def user_survival(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate user survival by traffic source, treating still-active users as right-censored."""
    return retention.user_survival(JobInputs(spark, data_dir).events, as_of)


def retention_decay_fit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a power law to each source's retention curve and extrapolate to days 30 and 90."""
    cohorts_df = retention.cohort_retention(
        JobInputs(spark, data_dir).events, ReportPeriod(as_of)
    )
    return retention.retention_decay_fit(retention.retention_curve(cohorts_df)).drop(
        "as_of"
    )


def new_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users who view, then like, then send a message in their first week."""
    return users.new_user_funnel(JobInputs(spark, data_dir).events)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their lifetime activity in both apps."""
    return users.user_activity_summary(JobInputs(spark, data_dir).events)


def user_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the user profile history table and read it back."""
    history_df = users.user_profile_history(JobInputs(spark, data_dir).events)
    return save_new(
        history_df,
        f"{output_dir or new_temp_path(spark, 'users')}/user_profile_history",
    )


def user_panel_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both logs for a deterministic 10% sample of users and return the sampled users.

    The output is a valid data directory, so any job that reads only the logs can run on the sample.
    """
    inputs = JobInputs(spark, data_dir)
    panel = JobInputs(spark, output_dir or new_temp_path(spark, "panel"))
    feed_df, messages_df = run_concurrently(
        spark,
        lambda schema: save_new(
            users.sample_by_user(inputs.table(schema)), panel.path(schema)
        ),
        LOGS.values(),
    )
    return users.panel_members(events.union_app_events(feed_df, messages_df))
