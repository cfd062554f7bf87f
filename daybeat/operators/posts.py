"""Feed post metrics. There is no posts table, so a post's first event sets its creation date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.times import days_between
from daybeat.operators.events import is_like, is_view, until, with_first_date
from daybeat.period import ReportPeriod
from daybeat.workspace import materialize

POST_TYPES = ["new", "old"]


def post_type() -> Column:
    """Classify a post as ``new`` on its first day and ``old`` afterwards."""
    return (
        F.when(F.col("date") == F.col("first_date"), "new")
        .otherwise("old")
        .alias("type")
    )


def post_freshness(posts_df: DataFrame, period: ReportPeriod) -> DataFrame:
    """Count the distinct new and old posts that users interacted with each day."""
    # Earlier history only shows that a post isn't new, so collapse it to one row per post.
    clamped_date = F.greatest("date", F.lit(period.first_day - timedelta(1))).alias(
        "date"
    )
    post_days_df = (
        until(posts_df, period.last_day).select("post_id", clamped_date).distinct()
    )
    daily_df = (
        with_first_date(post_days_df, "post_id")
        .groupBy("date", post_type())
        .agg(F.count("*").alias("posts"))
    )
    return period.windows(daily_df, "date")


def post_freshness_wide(freshness_df: DataFrame) -> DataFrame:
    """Pivot ``post_freshness`` to one row per day and one column per post type."""
    return (
        freshness_df.groupBy("as_of", F.col("date").cast("string").alias("date"))
        .pivot("type", POST_TYPES)
        .sum("posts")
        .na.fill(0)
    )


def top_posts_daily(posts_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most viewed posts with their reach, like rate and freshness.

    Distinct viewers are counted in a second scan, for the top posts only. Counting them for every
    post would shuffle nearly the whole log.
    """
    rank_window = Window.partitionBy("date").orderBy(F.desc("views"), "post_id")
    top_posts_df = materialize(
        _daily_post_stats(posts_df)
        .filter(F.col("views") > 0)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("date", "position", "post_id", post_type(), "views", "likes")
    )
    return (
        posts_df.filter(is_view())
        .select("date", "post_id", "user_id")
        .join(top_posts_df, ["date", "post_id"])
        .groupBy(*top_posts_df.columns)
        .agg(F.count_distinct("user_id").alias("viewers"))
        .withColumn("like_rate", F.col("likes") / F.col("views"))
    )


def post_attention_decay(posts_df: DataFrame) -> DataFrame:
    """Aggregate views and likes by post age, with the cumulative share of views at each age."""
    by_age_df = (
        _daily_post_stats(posts_df)
        .groupBy(days_between("first_date", "date").alias("age_days"))
        .agg(
            F.count("*").alias("posts"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per day of age.
    cumulative_window = Window.orderBy("age_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("views").over(cumulative_window), F.sum("views").over(total_window)
    )
    return by_age_df.withColumn("cumulative_view_share", share)


def _daily_post_stats(posts_df: DataFrame) -> DataFrame:
    daily_df = posts_df.groupBy("post_id", "date").agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")
    )
    return with_first_date(daily_df, "post_id")
