"""Weekly user lifecycle and growth accounting, with weeks starting on Monday.

A user is *new* in a week if they were inactive in the previous week, so returning users count as
new again; *retained* if active in both weeks; and *gone* (churned) in their first inactive week.
Churned user counts are negative so that they stack below the chart axis. The incomplete week
containing the report date is included, which overstates churn for that week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.times import week_of
from daybeat.operators.events import until
from daybeat.period import ReportPeriod

STATUSES = ["gone", "new", "retained"]


def user_week_status(activity_df: DataFrame, as_of: date) -> DataFrame:
    """Return each user's lifecycle status (new, retained or gone) per week and app."""
    return _weekly_statuses(activity_df, as_of, "app", "user_id").select(
        "app", "user_id", "current_week", previous_week(), "status"
    )


def weekly_lifecycle(activity_df: DataFrame, period: ReportPeriod) -> DataFrame:
    """Count users per app, week and status over the full history up to each report date.

    Every user active in a week is provisionally counted as gone in the next, and each retained
    user offsets that count. Grouping users by their first active date in a week therefore supports
    any report date, including one in the middle of the week.
    """
    counts_df = (
        _active_weeks(activity_df, period.latest, "app", "user_id")
        .groupBy("app", "week", "date", "status")
        .count()
    )
    week = F.col("week")
    status = F.col("status")
    users = F.col("count")
    deltas = [
        (week, status, users),
        (week + 7, F.lit("gone"), -users),
        (week, F.lit("gone"), F.when(status == "retained", users).otherwise(0)),
    ]
    delta_structs = [
        F.struct(
            week.alias("current_week"), status.alias("status"), users.alias("users")
        )
        for week, status, users in deltas
    ]
    return (
        period.spread(counts_df)
        .filter(F.col("date") <= F.col("as_of"))
        .repartition(
            "as_of"
        )  # Only a few rows per calendar day; avoids all later shuffles
        .select("as_of", "app", F.inline(F.array(*delta_structs)))
        .filter(F.col("current_week") <= F.col("as_of"))
        .groupBy("as_of", "app", "current_week", previous_week(), "status")
        .agg(F.sum("users").alias("users"))
        .filter(F.col("users") != 0)
    )


def pivot_lifecycle(lifecycle_df: DataFrame, app: str) -> DataFrame:
    """Pivot one app's ``weekly_lifecycle`` to one row per week and one column per status."""
    return (
        lifecycle_df.filter(F.col("app") == app)
        .groupBy("as_of", F.col("current_week").cast("string").alias("current_week"))
        .pivot("status", STATUSES)
        .sum("users")
        .na.fill(0)
    )


def weekly_growth_accounting(activity_df: DataFrame, as_of: date) -> DataFrame:
    """Compute weekly growth accounting across apps, separating first-time and returning users."""
    status = F.col("status")
    seen_before = F.col("seen_before")
    return (
        _weekly_statuses(activity_df, as_of, "user_id")
        .groupBy("current_week")
        .agg(
            F.count_if((status == "new") & ~seen_before).alias("first_timers"),
            F.count_if((status == "new") & seen_before).alias("returned"),
            F.count_if(status == "retained").alias("retained"),
            (-F.count_if(status == "gone")).alias("gone"),
        )
        .withColumn(
            "quick_ratio",
            F.try_divide(F.col("first_timers") + F.col("returned"), -F.col("gone")),
        )
    )


def previous_week() -> Column:
    return F.date_sub("current_week", 7).alias("previous_week")


def _active_weeks(activity_df: DataFrame, as_of: date, *keys: str) -> DataFrame:
    """Return one row per key and active week, with the week's first active ``date``."""
    week_window = Window.partitionBy(*keys).orderBy("week")
    week = F.col("week")
    prev_active = F.lag("week").over(week_window)
    next_active = F.lead("week").over(week_window)
    return (
        until(activity_df, as_of)
        .groupBy(*keys, week_of("date").alias("week"))
        .agg(F.min("date").alias("date"))
        .withColumns(
            {
                "status": F.when(prev_active == week - 7, "retained").otherwise("new"),
                "seen_before": prev_active.isNotNull(),
                "leaves": ~next_active.eqNullSafe(week + 7),
            }
        )
    )


def _weekly_statuses(activity_df: DataFrame, as_of: date, *keys: str) -> DataFrame:
    """Return one row per key and week in which the user is new, retained or gone."""
    churn_week = F.when(F.col("leaves"), F.col("week") + 7)
    status_structs = F.array(
        F.struct(F.col("week").alias("current_week"), "status"),
        F.struct(churn_week.alias("current_week"), F.lit("gone").alias("status")),
    )
    return (
        _active_weeks(activity_df, as_of, *keys)
        .select(*keys, "seen_before", F.inline(status_structs))
        .filter(F.col("current_week") <= as_of)
    )
