"""Engagement metrics. Duplicate rows are counted, as the logs have no event id to deduplicate on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.numbers import sum_if
from daybeat.operators.events import is_like, is_message, is_view
from daybeat.period import ReportPeriod

# Maps each reported action to its rate column in ``actions_per_user``.
RATE_COLUMN_BY_ACTION = {
    "like": "likes_per_user",
    "view": "views_per_user",
    "message": "messages_per_user",
}
ACTIONS = list(RATE_COLUMN_BY_ACTION)


def daily_actions(activity: DataFrame, period: ReportPeriod) -> DataFrame:
    """Count events per day and action. Unknown and null actions get their own rows."""
    daily = (
        activity.filter(period.covers("date"))
        .groupBy("date", "action")
        .agg(F.sum("events").alias("total_actions"))
    )
    return period.windows(daily, "date")


def actions_per_user(activity: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute likes and views per feed user and messages per sender, for days with feed events."""
    num_feed_users = F.count_if("reads")
    num_senders = F.count_if(F.col("messages") > 0)
    daily = (
        user_day_totals(activity.filter(period.covers("date")))
        .groupBy("date")
        .agg(
            F.try_divide(F.sum("likes"), num_feed_users).alias("likes_per_user"),
            F.try_divide(F.sum("views"), num_feed_users).alias("views_per_user"),
            F.try_divide(F.sum("messages"), num_senders).alias("messages_per_user"),
        )
        .filter(F.col("views_per_user").isNotNull())
        .na.fill({"messages_per_user": 0.0})
    )
    return period.windows(daily, "date")


def user_day_totals(activity: DataFrame) -> DataFrame:
    """Sum views, likes and messages per user and day, flagging any feed activity in ``reads``."""
    return activity.groupBy("user_id", "date").agg(
        F.bool_or(~is_message()).alias("reads"),
        sum_if(is_view(), "events").alias("views"),
        sum_if(is_like(), "events").alias("likes"),
        sum_if(is_message(), "events").alias("messages"),
    )


def actions_per_user_percentiles(
    activity: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of actions per user, for each day and action.

    Percentiles come from a histogram of the counts, to avoid sorting a day's users in one task.
    """
    histogram = (
        activity.filter(F.col("action").isin(ACTIONS))
        .groupBy("date", "action", "user_id")
        .agg(F.sum("events").alias("actions"))
        .groupBy("date", "action", "actions")
        .count()
    )
    day_action_window = Window.partitionBy("date", "action")
    cumulative_counts = histogram.withColumns(
        {
            "users": F.sum("count").over(day_action_window),
            "within": F.sum("count").over(day_action_window.orderBy("actions")),
        }
    )
    reaches_percentile = {
        p: F.col("within") * 100 >= F.col("users") * p for p in percentiles
    }
    return cumulative_counts.groupBy("date", "action", "users").agg(
        *(
            F.min(F.when(reaches_percentile[p], F.col("actions"))).alias(f"p{p}")
            for p in percentiles
        ),
        F.max("actions").alias("max_actions"),
    )
