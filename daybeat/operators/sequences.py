"""Metrics that depend on event order.

Logs can be heavily skewed towards one account, so no window here spans all of a user's events.
Events are ordered within short time buckets, and only the per-bucket aggregates are merged.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.times import (
    day_of,
    floor_to_hour,
    seconds_between,
    floor_to_interval,
)
from daybeat.operators.events import is_like, is_message, is_view
from daybeat.workspace import materialize

SESSION_GAP_MINUTES = 30
SESSION_BOUNDS = ["user_id", "start_time", "end_time"]


def user_sessions(
    events_df: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize user events across both apps. Inactivity longer than the gap ends a session."""
    return merge_sessions(build_partial_sessions(events_df, gap_minutes), gap_minutes)


def build_partial_sessions(
    events_df: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate events per user into time buckets too short to contain more than one session."""
    return (
        events_df.groupBy(
            "user_id", floor_to_interval("time", gap_minutes).alias("slot")
        )
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("events"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_message()).alias("messages"),
        )
        .drop("slot")
    )


def merge_sessions(
    partial_sessions_df: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge a user's partial sessions that overlap or fall within the gap, summing their counts."""
    count_cols = [
        column for column in partial_sessions_df.columns if column not in SESSION_BOUNDS
    ]
    user_window = Window.partitionBy("user_id").orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("start_time") <= prev_max_end + timedelta(
        minutes=gap_minutes
    )
    return (
        partial_sessions_df.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(column).alias(column) for column in count_cols),
        )
    )


def like_attribution(posts_df: DataFrame) -> DataFrame:
    """Attribute each like to the same user's latest view of the post at or before the like.

    This as-of join avoids enumerating like-view pairs. A running maximum finds the latest view on
    the same day, and unmatched likes fall back to the latest view from earlier days.
    """
    keys = ["user_id", "post_id"]
    same_day_window = Window.partitionBy(*keys, "date").orderBy("time")
    interactions_df = (
        posts_df.filter(is_view() | is_like())
        .groupBy(*keys, "time")
        .agg(F.count_if(is_like()).alias("likes"), F.bool_or(is_view()).alias("viewed"))
        .withColumn("date", day_of("time"))
        .withColumn(
            "view_today",
            F.max(F.when(F.col("viewed"), F.col("time"))).over(same_day_window),
        )
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_likes = F.col("likes") > 0
    prior_views_df = (
        interactions_df.groupBy(*keys, "date")
        .agg(
            F.max("view_today").alias("last_view"),
            F.bool_or(has_likes & F.isnull("view_today")).alias("wanted"),
        )
        .withColumn("view_before", F.max("last_view").over(prior_days_window))
        .filter(F.col("wanted") & F.isnotnull("view_before"))
    )
    view_time = F.coalesce("view_today", "view_before")
    return (
        interactions_df.filter(has_likes)
        .join(prior_views_df, [*keys, "date"], "left")
        .select(
            *keys,
            F.col("time").alias("like_time"),
            "likes",
            view_time.alias("view_time"),
            seconds_between(view_time, "time").cast("double").alias("delay_seconds"),
        )
    )


def automated_accounts(
    events_df: DataFrame, window_seconds: int = 60, min_events: int = 20
) -> DataFrame:
    """Find accounts reaching ``min_events`` in ``window_seconds``, with their share of all events.

    Sliding-window counts are partitioned by user and hour, with events near the end of an hour
    replicated into the next. Each count is the difference of two running totals, so its cost is
    independent of the burst size.
    """
    if not 0 < window_seconds <= 3600:
        raise ValueError("a burst must last between a second and an hour")
    hour_buckets = F.array(
        floor_to_hour("time"),
        floor_to_hour(F.col("time") + timedelta(seconds=window_seconds)),
    )
    running_total_sql = (
        "sum(count) OVER (PARTITION BY user_id, hour ORDER BY time {frame})"
    )
    expired_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {window_seconds} SECONDS PRECEDING"
    burst_size = F.expr(running_total_sql.format(frame="")) - F.zeroifnull(
        F.expr(running_total_sql.format(frame=expired_frame))
    )
    user_stats_df = materialize(
        events_df.groupBy("user_id", "time")
        .count()
        .select("*", F.posexplode(F.array_distinct(hour_buckets)).alias("lent", "hour"))
        .withColumn("burst", burst_size)
        .filter(F.col("lent") == 0)
        .groupBy(
            "user_id",
            F.when(F.col("burst") >= min_events, F.col("burst")).alias("burst"),
        )
        .agg(F.min("time").alias("time"), F.sum("count").alias("events"))
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_events"),
            F.max_by("time", "burst").alias("peak_time"),
            F.sum("events").alias("events"),
        )
    )
    share = F.col("events") / user_stats_df.agg(F.sum("events")).scalar()
    return user_stats_df.filter(F.isnotnull("peak_events")).withColumn(
        "event_share", share
    )


def message_conversations(messages_df: DataFrame) -> DataFrame:
    """Compute message counts in each direction, replies and mean reply time per user pair.

    A reply is a message that follows one from the other user. Replies are detected within each
    day first, then between a day's last message and the first on the pair's next active day.
    """
    pair_cols = ["user_a", "user_b"]
    is_from_a = F.col("user_id") < F.col("receiver_id")
    segments_df = (
        messages_df.filter(
            F.isnotnull("time") & (F.col("user_id") != F.col("receiver_id"))
        )
        .groupBy("user_id", "receiver_id", "time")
        .count()
        .select(
            F.least("user_id", "receiver_id").alias("user_a"),
            F.greatest("user_id", "receiver_id").alias("user_b"),
            day_of("time").alias("date"),
            F.when(is_from_a, F.col("count")).otherwise(0).alias("a_to_b"),
            F.when(is_from_a, 0).otherwise(F.col("count")).alias("b_to_a"),
            *(F.col("time").alias(name) for name in ("first_time", "last_time")),
            *(F.col("user_id").alias(name) for name in ("first_sender", "last_sender")),
            *(F.lit(0).alias(name) for name in ("replies", "reply_seconds")),
        )
    )
    mean_reply_seconds = F.try_divide(F.col("reply_seconds").cast("double"), "replies")
    return _merge_conversation_segments(
        _merge_conversation_segments(segments_df, *pair_cols, "date"), *pair_cols
    ).select(
        *pair_cols,
        "a_to_b",
        "b_to_a",
        "first_time",
        "last_time",
        "replies",
        mean_reply_seconds.alias("mean_reply_seconds"),
    )


def _merge_conversation_segments(segments_df: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive conversation segments, counting replies at segment boundaries."""
    segment_window = Window.partitionBy(*keys).orderBy("first_time", "first_sender")
    is_reply = F.lag("last_sender").over(segment_window) != F.col("first_sender")
    reply_delay = F.when(
        is_reply, seconds_between(F.lag("last_time").over(segment_window), "first_time")
    )
    return (
        segments_df.withColumns(
            {"wait": reply_delay, "place": F.row_number().over(segment_window)}
        )
        .groupBy(*keys)
        .agg(
            F.sum("a_to_b").alias("a_to_b"),
            F.sum("b_to_a").alias("b_to_a"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.min_by("first_sender", "place").alias("first_sender"),
            F.max_by("last_sender", "place").alias("last_sender"),
            (F.sum("replies") + F.count("wait")).alias("replies"),
            (F.sum("reply_seconds") + F.zeroifnull(F.sum("wait"))).alias(
                "reply_seconds"
            ),
        )
    )
