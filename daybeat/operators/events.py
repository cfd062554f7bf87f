"""Normalize logs into the common input schema for all metrics.

*Events* are log rows with a non-null user and time, plus ``app``, ``date`` and an ``events`` count
of 1. *Activity* is any DataFrame with the daily rollup's columns: either the rollup itself or
unaggregated events.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.times import day_of
from daybeat.period import ReportPeriod
from daybeat.workspace import materialize

ROLLUP_KEY = ["app", "date", "user_id", "source", "action"]
ROLLUP_SCHEMA = (
    "app string, date date, user_id bigint, source string, action string, events bigint"
)


def is_view() -> Column:
    return F.col("action") == "view"


def is_like() -> Column:
    return F.col("action") == "like"


def is_message() -> Column:
    return F.col("app") == "message"


def has_user_and_time() -> Column:
    """Return a predicate for rows with a non-null ``user_id`` and ``time``."""
    return F.col("user_id").isNotNull() & F.col("time").isNotNull()


def with_app_and_date(log: DataFrame, app: str) -> DataFrame:
    """Add ``app``, ``events`` and ``date`` columns to a log, preserving an existing ``date``."""
    new_columns = {"app": F.lit(app), "events": F.lit(1).cast("long")}
    if "date" not in log.columns:
        new_columns["date"] = day_of("time")
    if app == "message":
        new_columns["action"] = F.lit("message")
    return log.withColumns(new_columns)


def to_app_events(log: DataFrame, app: str) -> DataFrame:
    """Convert one app's log to events, dropping rows without a user or time."""
    return with_app_and_date(log, app).filter(has_user_and_time())


def post_events(feed: DataFrame) -> DataFrame:
    """Return feed events with a non-null ``post_id``."""
    return to_app_events(feed, "feed").filter(F.col("post_id").isNotNull())


def union_app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the events of both apps. Messages are attributed to the sender, not the receiver."""
    return to_app_events(feed, "feed").unionByName(
        to_app_events(messages, "message"), allowMissingColumns=True
    )


def until(activity: DataFrame, as_of: date) -> DataFrame:
    """Filter to rows dated on or before ``as_of``, for point-in-time correctness."""
    return activity.filter(F.col("date") <= as_of)


def get_week_over_week_rows(df: DataFrame, as_of: date) -> tuple[date, DataFrame]:
    """Return the report period's latest date with data, and the rows for it and a week earlier.

    Week-over-week metrics need only these two dates. The latest date is almost always the day
    before ``as_of``, so that is tried first, and the rest of the period is scanned only if that
    day has no rows.
    """

    def filter_comparison_days(day: date) -> DataFrame:
        return df.filter((F.col("date") == day) | (F.col("date") == day - timedelta(7)))

    period = ReportPeriod(as_of)
    comparison_rows = materialize(filter_comparison_days(period.last_day))
    if not comparison_rows.filter(F.col("date") == period.last_day).isEmpty():
        return period.last_day, comparison_rows
    latest_date = (
        df.filter(period.covers("date")).agg(F.max("date")).first()[0]
        or period.last_day
    )
    return latest_date, filter_comparison_days(latest_date)


def daily_rollup(activity: DataFrame) -> DataFrame:
    """Sum events by app, date, user, source and action, a grain that supports all audience metrics."""
    return activity.groupBy(*ROLLUP_KEY).agg(F.sum("events").alias("events"))


def with_first_date(
    df: DataFrame, *entity_cols: str, name: str = "first_date"
) -> DataFrame:
    """Add a column with each entity's earliest ``date``.

    Aggregate to daily grain first, so window partitions grow with days rather than with events.
    """
    return df.withColumn(name, F.min("date").over(Window.partitionBy(*entity_cols)))


def first_touch(time_col: str) -> Column:
    """Return an aggregate expression for the ``time`` and ``source`` of a user's earliest event.

    Ties are broken by ``source`` in ascending order, with nulls last.
    """
    return F.min(
        F.struct(F.col(time_col).alias("time"), F.col("source").isNull(), "source")
    )
