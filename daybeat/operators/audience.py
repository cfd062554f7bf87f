"""Active-user and new-user metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.numbers import sum_if
from daybeat.functions.times import days_between
from daybeat.operators.events import until, with_first_date
from daybeat.period import ReportPeriod
from daybeat.sources.schemas import APPS

# App label for both apps combined, with users deduplicated across apps.
ALL_APPS = "all"
AUDIENCES = [*APPS, ALL_APPS]

# Window length in calendar days for each rolling active-user metric.
ACTIVE_USER_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def user_days(activity: DataFrame, as_of: date) -> DataFrame:
    """Return each user's distinct active days per app and source."""
    return until(activity, as_of).select("app", "date", "user_id", "source").distinct()


def first_seen(events: DataFrame, as_of: date) -> DataFrame:
    """Return the active days of each user and post, with its first-seen date and age in days."""
    entity_days = (
        until(events, as_of)
        .select("date", F.col("user_id").alias("user"), F.col("post_id").alias("post"))
        .unpivot("date", ["user", "post"], "entity", "entity_id")
        .filter(F.col("entity_id").isNotNull())
        .select("entity", "entity_id", "date")
        .distinct()
    )
    return with_first_date(entity_days, "entity", "entity_id").withColumn(
        "age_days", days_between("first_date", "date")
    )


def dau_by_app(activity: DataFrame, period: ReportPeriod) -> DataFrame:
    """Count exact distinct active users per day and app. Days without events are omitted."""
    daily = (
        activity.filter(period.covers("date"))
        .groupBy("date", "app")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    return period.windows(daily, "date")


def new_users_by_source(activity: DataFrame, period: ReportPeriod) -> DataFrame:
    """Count new users by traffic source and the date of their first event in either app.

    Source is an event-level attribute, so a user is counted under every source seen for them up to
    the report date, including sources that appear after their first day.
    """
    user_sources = (
        until(activity, period.latest)
        .groupBy("user_id", "source")
        .agg(F.min("date").alias("date"))
    )
    new_user_counts = (
        with_first_date(user_sources, "user_id", name="reg_date")
        .filter(period.covers("reg_date"))
        .groupBy("reg_date", "source", "date")
        .count()
    )
    return (
        period.windows(new_user_counts, "reg_date")
        .filter(F.col("date") <= F.col("as_of"))
        .groupBy("as_of", "reg_date", "source")
        .agg(F.sum("count").alias("new_users"))
    )


def reported_cohorts(activity: DataFrame, as_of: date) -> DataFrame:
    """Return the size and last active date within the report period of each ``reg_date`` cohort.

    Users are counted once per source. Those first seen outside the period get a null ``reg_date``.
    """
    period = ReportPeriod(as_of)
    date_in_period = F.when(period.covers("date"), F.col("date"))
    user_sources = (
        until(activity, as_of)
        .groupBy("user_id", "source")
        .agg(F.min("date").alias("date"), F.max(date_in_period).alias("last_active"))
    )
    return (
        with_first_date(user_sources, "user_id")
        .groupBy(
            F.when(period.covers("first_date"), F.col("first_date")).alias("reg_date")
        )
        .agg(F.count("*").alias("new_users"), F.max("last_active").alias("last_active"))
    )


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness, per app and across all apps.

    Each window counts a user once, by their latest active day in it. An active day remains the
    latest until the user's next one, so user-days are first aggregated by the length of that gap.
    Only these counts, rather than per-user rows, are exploded over the following days.
    """
    user_app_window = Window.partitionBy("user_id", "app").orderBy("date")
    gap_days = F.least(
        F.datediff(F.lead("date").over(user_app_window), "date"),
        F.lit(max(ACTIVE_USER_WINDOW_DAYS.values())),
    )
    gap_counts = (
        _build_app_usage_flags(activity)
        .repartition("user_id")
        .withColumn(
            "app", F.explode(F.array(*(F.when(F.col(app), app) for app in AUDIENCES)))
        )
        .filter(F.isnotnull("app"))
        .withColumn("gap", gap_days)
        .groupBy("app", "date", "gap")
        .count()
    )
    return (
        gap_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy("app", F.date_add("date", "age").alias("date"))
        .agg(
            *(
                sum_if(F.col("age") < days, "count").alias(name)
                for name, days in ACTIVE_USER_WINDOW_DAYS.items()
            )
        )
        .filter(F.col("dau") > 0)
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def app_overlap_daily(activity: DataFrame) -> DataFrame:
    """Count daily users of the feed only, the messenger only, and both apps."""
    used_feed = F.col("feed")
    used_messenger = F.col("message")
    return (
        _build_app_usage_flags(activity)
        .groupBy("date")
        .agg(
            F.count_if(~used_messenger).alias("feed_only"),
            F.count_if(~used_feed).alias("message_only"),
            F.count_if(used_feed & used_messenger).alias("both_apps"),
            F.count("*").alias("users"),
        )
    )


def active_days_histogram(
    activity: DataFrame, as_of: date, days: int = 31
) -> DataFrame:
    """Count users per app by their number of active days in the ``days`` days before ``as_of``."""
    return (
        _build_app_usage_flags(
            activity.filter(ReportPeriod(as_of, days).covers("date"))
        )
        .groupBy("user_id")
        .agg(*(F.count_if(app).cast("int").alias(app) for app in AUDIENCES))
        .unpivot("user_id", AUDIENCES, "app", "active_days")
        .filter(F.col("active_days") > 0)
        .groupBy("app", "active_days")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "share", F.col("users") / F.sum("users").over(Window.partitionBy("app"))
        )
    )


def _build_app_usage_flags(activity: DataFrame) -> DataFrame:
    """Return one row per user and active day, with a boolean column for each of ``AUDIENCES``."""
    flags = [F.bool_or(F.col("app") == app).alias(app) for app in APPS]
    return activity.groupBy("user_id", "date").agg(*flags, F.lit(True).alias(ALL_APPS))
