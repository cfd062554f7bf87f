"""User-level tables. There is no source table of users, so the first event counts as signup."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.times import day_of, week_of
from daybeat.operators.events import (
    first_touch,
    is_like,
    is_message,
    has_user_and_time,
    is_view,
)
from daybeat.operators.slices import apply_by_key_bucket

PROFILE_COLUMNS = ["country", "city", "os", "source", "exp_group"]


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Return one row per user with their lifetime activity in both apps."""
    total_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(
            F.sum(metric).alias(metric)
            for metric in ("views", "likes", "messages_sent")
        ),
    ]
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    activity = (
        events.groupBy("user_id", "date")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_message()).alias("messages_sent"),
        )
        .withColumn("streak", F.date_sub("date", row_number))
        .groupBy("user_id", "streak")
        .agg(*total_aggs, F.count("*").alias("days"))
        .groupBy("user_id")
        .agg(
            *total_aggs,
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
    # An event has a post or a receiver, never both, so one distinct() covers both counts.
    distinct_counts = (
        events.select("user_id", "post_id", "receiver_id")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count("post_id").alias("posts"), F.count("receiver_id").alias("contacts")
        )
    )
    received_counts = (
        events.filter(is_message())
        .groupBy(F.col("receiver_id").alias("user_id"))
        .agg(F.count("*").alias("messages_received"))
    )
    return (
        activity.join(distinct_counts, "user_id")
        .join(received_counts, "user_id", "left")
        .select(
            "user_id",
            "first_time",
            "last_time",
            "active_days",
            "longest_streak",
            "views",
            "likes",
            "posts",
            "messages_sent",
            "contacts",
            F.zeroifnull("messages_received").alias("messages_received"),
        )
    )


def user_profile_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 user dimension, with a new version when the end-of-day profile changes.

    Each day's profile comes from its latest event. Ties are broken by the greatest profile value.
    """
    return apply_by_key_bucket(
        events.select("user_id", "date", "time", *PROFILE_COLUMNS),
        ["user_id"],
        _daily_profile_versions,
    )


def _daily_profile_versions(events: DataFrame) -> DataFrame:
    """Build profile versions, pre-aggregating per profile and day because a struct max needs a sort."""
    user_window = Window.partitionBy("user_id").orderBy("date")
    return (
        events.groupBy("user_id", "date", *PROFILE_COLUMNS)
        .agg(F.max("time").alias("time"))
        .groupBy("user_id", "date")
        .agg(
            F.max(
                F.struct("time", F.struct(*PROFILE_COLUMNS).alias("profile"))
            ).profile.alias("profile")
        )
        .withColumn(
            "unchanged", F.col("profile").eqNullSafe(F.lag("profile").over(user_window))
        )
        .filter(~F.col("unchanged"))
        .select(
            "user_id",
            F.row_number().over(user_window).alias("version"),
            "profile.*",
            F.col("date").alias("valid_from"),
            F.lead("date").over(user_window).alias("valid_to"),
        )
    )


def new_user_funnel(
    events: DataFrame, conversion_window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count users per weekly cohort and source who view, then like, then message within the window."""
    users = (
        events.groupBy("user_id", "source")
        .agg(
            F.min("time").alias("time"),
            F.min(F.when(is_view(), F.col("time"))).alias("viewed"),
        )
        .groupBy("user_id")
        .agg(first_touch("time").alias("first"), F.min("viewed").alias("viewed"))
        .withColumn("deadline", F.col("first.time") + conversion_window)
        .select(
            "user_id",
            week_of("first.time").alias("cohort_week"),
            "first.source",
            "deadline",
            F.when(F.col("viewed") < F.col("deadline"), F.col("viewed")).alias(
                "viewed"
            ),
        )
    )
    users = _add_funnel_step(
        users, events.filter(is_like()), after="viewed", name="liked"
    )
    users = _add_funnel_step(
        users, events.filter(is_message()), after="liked", name="messaged"
    )
    return users.groupBy("cohort_week", "source").agg(
        F.count("*").alias("users"),
        *(F.count(step).alias(step) for step in ("viewed", "liked", "messaged")),
    )


def _add_funnel_step(
    users: DataFrame, events: DataFrame, after: str, name: str
) -> DataFrame:
    """Add the time of each user's first event between their previous step and their deadline.

    Including the date in the join key reduces skew by spreading very active users across tasks.
    """
    window_dates = F.sequence(day_of(after), day_of("deadline"))
    in_window = (F.col("time") >= F.col(after)) & (F.col("time") < F.col("deadline"))
    event_times = (
        events.select("user_id", "time").distinct().withColumn("date", day_of("time"))
    )
    return (
        users.withColumn("date", F.explode_outer(window_dates))
        .join(event_times, ["user_id", "date"], "left")
        .groupBy(*users.columns)
        .agg(F.min(F.when(in_window, F.col("time"))).alias(name))
    )


def sample_by_user(log: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all valid rows for a sampled fraction of users.

    Sampling hashes the user id, so the sample is consistent across both logs and across reruns.
    """
    normalized_hash = F.xxhash64(F.lit(seed), "user_id") / 2.0**64 + 0.5
    return log.filter(has_user_and_time() & (normalized_hash < fraction))


def panel_members(events: DataFrame) -> DataFrame:
    """Return each user's first active date and event count per app."""
    return events.groupBy("user_id").agg(
        F.min("date").alias("reg_date"),
        F.count_if(~is_message()).alias("feed_events"),
        F.count_if(is_message()).alias("message_events"),
    )
