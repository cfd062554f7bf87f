"""Standalone jobs that compute the daily report's metric and headline tables from the logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.operators import (
    audience,
    engagement,
    headlines,
    lifecycle,
    posts,
    retention,
)
from daybeat.period import ReportPeriod


def user_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each user's active dates by app and source."""
    return audience.user_days(JobInputs(spark, data_dir).events, as_of)


def first_seen(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the active dates of each user and post, with first-seen date and age."""
    return audience.first_seen(JobInputs(spark, data_dir).events, as_of)


def dau_by_app(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count daily active users of the feed and the messenger over the last 31 days."""
    return audience.dau_by_app(
        JobInputs(spark, data_dir).events, ReportPeriod(as_of)
    ).drop("as_of")


def new_users_by_source(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count daily new users by traffic source over the last 31 days."""
    new_users_df = audience.new_users_by_source(
        JobInputs(spark, data_dir).events, ReportPeriod(as_of)
    )
    return new_users_df.drop("as_of").orderBy("reg_date", "source")


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute retention for each recent daily cohort, relative to its peak day of activity."""
    events_df = JobInputs(spark, data_dir).events
    return retention.cohort_retention(events_df, ReportPeriod(as_of)).drop("as_of")


def retention_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute mean retention by cohort age in days and source, for cohorts of the last 20 days."""
    cohorts_df = retention.cohort_retention(
        JobInputs(spark, data_dir).events, ReportPeriod(as_of)
    )
    return retention.retention_curve(cohorts_df).drop("as_of").orderBy("day", "source")


def weekly_lifecycle_feed(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new, retained and churned feed users, with one row per week and status."""
    events_df = JobInputs(spark, data_dir).feed_events
    return lifecycle.weekly_lifecycle(events_df, ReportPeriod(as_of)).drop(
        "as_of", "app"
    )


def weekly_lifecycle_message(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new, retained and churned messenger users, with one row per week and status."""
    events_df = JobInputs(spark, data_dir).message_events
    return lifecycle.weekly_lifecycle(events_df, ReportPeriod(as_of)).drop(
        "as_of", "app"
    )


def lifecycle_wide_feed(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new, retained and churned feed users, pivoted to one row per week."""
    weekly_df = lifecycle.weekly_lifecycle(
        JobInputs(spark, data_dir).feed_events, ReportPeriod(as_of)
    )
    return lifecycle.pivot_lifecycle(weekly_df, "feed").drop("as_of")


def lifecycle_wide_message(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new, retained and churned messenger users, pivoted to one row per week."""
    weekly_df = lifecycle.weekly_lifecycle(
        JobInputs(spark, data_dir).message_events, ReportPeriod(as_of)
    )
    return lifecycle.pivot_lifecycle(weekly_df, "message").drop("as_of")


def daily_actions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count daily views, likes and messages over the last 31 days."""
    events_df = JobInputs(spark, data_dir).events
    return engagement.daily_actions(events_df, ReportPeriod(as_of)).drop("as_of")


def actions_per_user(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute daily likes and views per feed user and messages per sender over the last 31 days."""
    rates_df = engagement.actions_per_user(
        JobInputs(spark, data_dir).events, ReportPeriod(as_of)
    )
    return rates_df.drop("as_of").orderBy("date")


def post_freshness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new and old posts over the last 31 days, with one row per day and type."""
    freshness_df = posts.post_freshness(
        JobInputs(spark, data_dir).post_events, ReportPeriod(as_of)
    )
    return freshness_df.drop("as_of").orderBy("date", "type")


def post_freshness_wide(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new and old posts over the last 31 days, pivoted to one row per day."""
    freshness_df = posts.post_freshness(
        JobInputs(spark, data_dir).post_events, ReportPeriod(as_of)
    )
    return posts.post_freshness_wide(freshness_df).drop("as_of")


def report_dates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest reported day and the boundaries of the report's two comparison weeks."""
    return headlines.get_report_dates(
        JobInputs(spark, data_dir).events, ReportPeriod(as_of)
    ).drop("as_of")


def dau_wow(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each app's DAU on the latest reported day with the same day a week earlier."""
    activity_df = JobInputs(spark, data_dir).compared_activity(as_of)
    period = ReportPeriod(as_of)
    return headlines.dau_wow(audience.dau_by_app(activity_df, period), period).drop(
        "as_of"
    )


def new_users_wow(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare new users in the latest seven reported days with the previous seven."""
    cohorts_df = audience.reported_cohorts(JobInputs(spark, data_dir).events, as_of)
    return headlines.cohorts_wow(cohorts_df, ReportPeriod(as_of)).drop("as_of")


def retention_milestones(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return day 1, day 7 and day 14 retention as percentages."""
    events_df = JobInputs(spark, data_dir).events
    period = ReportPeriod(as_of)
    curve_df = retention.retention_curve(retention.cohort_retention(events_df, period))
    return headlines.retention_milestones(curve_df, period).drop("as_of")


def actions_wow(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare likes, views and messages on the latest reported day with a week earlier."""
    activity_df = JobInputs(spark, data_dir).compared_activity(as_of)
    period = ReportPeriod(as_of)
    totals_df = engagement.daily_actions(activity_df, period)
    rates_df = engagement.actions_per_user(activity_df, period)
    return headlines.actions_wow(totals_df, rates_df, period).drop("as_of")
