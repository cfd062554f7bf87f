"""Live tables built on stateful aggregations that use Spark's state store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeat.functions.times import week_of
from daybeat.operators.events import (
    is_like,
    is_message,
    is_view,
    union_app_events,
    until,
)
from daybeat.operators.lifecycle import STATUSES, previous_week
from daybeat.sources.schemas import FEED, MESSAGES
from daybeat.streaming.live import LiveCounts


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp. Spark reuses the original timestamp when retrying a batch."""
    return stream.withColumn("batch_time", F.current_timestamp())


def seen_in_earlier_batch(condition: Column) -> Column:
    """Return a streaming aggregate that is true if an earlier batch had a matching row.

    Like ``dropDuplicates``, this distinguishes new keys from existing ones. It handles skew better:
    ``dropDuplicates`` sends every row of a hot key to one task, whereas an aggregate combines them
    before the shuffle.
    """
    match_time = F.when(condition, F.col("batch_time"))
    now = F.current_timestamp()
    return F.ifnull(
        (F.min(match_time) != now) | (F.max(match_time) != now), F.lit(False)
    )


class LiveDailyUsers(LiveCounts):
    """Exact active user counts per day and app."""

    SOURCES = (FEED, MESSAGES)
    SCHEMA = "date date, app string, users bigint"
    DATED_BY = "date"
    COUNTS = ("users",)

    def prepare(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        return (
            with_batch_time(union_app_events(feed, messages))
            .groupBy("date", "app", "user_id")
            .agg(seen_in_earlier_batch(F.lit(True)).alias("counted"))
            .filter(~F.col("counted"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(
            batch.groupBy("date", "app").agg(F.count("*").alias("users")), batch_id
        )


class LiveLifecycle(LiveCounts):
    """New, retained and churned (``gone``) users per app and week, optionally up to ``as_of``.

    An event affects its user's status in both its own week and the next. For each of those, the
    state tracks activity in that week and the previous one, before and after the current batch.
    The old status can therefore be retracted and the new one added without reading any history.
    """

    SOURCES = (FEED, MESSAGES)
    SCHEMA = (
        "app string, current_week date, previous_week date, status string, users bigint"
    )
    DATED_BY = "current_week"
    COUNTS = ("users",)

    def __init__(self, spark: SparkSession, folder: str, as_of: date = date.max):
        super().__init__(spark, folder)
        self.as_of = as_of

    def prepare(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        def classify(active: Column, was_active: Column) -> Column:
            return (
                F.when(active & was_active, "retained")
                .when(active, "new")
                .when(was_active, "gone")
            )

        weeks = F.posexplode(F.array(week_of("date"), week_of("date") + 7))
        this_week = F.col("weeks_back") == 0
        last_week = F.col("weeks_back") == 1
        return (
            with_batch_time(until(union_app_events(feed, messages), self.as_of))
            .select(
                "app",
                "user_id",
                "batch_time",
                weeks.alias("weeks_back", "current_week"),
            )
            .filter(F.col("current_week") <= self.as_of)
            .groupBy("app", "user_id", "current_week")
            .agg(
                classify(
                    seen_in_earlier_batch(this_week), seen_in_earlier_batch(last_week)
                ).alias("was"),
                classify(F.bool_or(this_week), F.bool_or(last_week)).alias("now"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def net_change(status: str) -> Column:
            return F.count_if(F.col("now") == status) - F.count_if(
                F.col("was") == status
            )

        deltas = (
            batch.groupBy("app", "current_week", previous_week())
            .agg(
                net_change("new").alias("new"),
                net_change("retained").alias("retained"),
                (-net_change("gone")).alias("gone"),
            )
            .unpivot(
                ["app", "current_week", "previous_week"], STATUSES, "status", "users"
            )
        )
        self._table.merge(deltas, batch_id)


class LiveActivity(LiveCounts):
    """Views, likes, messages and like rate over a one-hour window that slides every 15 minutes."""

    SOURCES = (FEED, MESSAGES)
    SCHEMA = (
        "window_start timestamp_ntz, window_end timestamp_ntz, events bigint, views bigint,"
        " likes bigint, messages bigint, like_rate double"
    )
    DATED_BY = "window_start"
    COUNTS = ("events", "views", "likes", "messages")

    def prepare(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        return (
            union_app_events(feed, messages)
            .groupBy(F.window("time", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("events"),
                F.count_if(is_view()).alias("views"),
                F.count_if(is_like()).alias("likes"),
                F.count_if(is_message()).alias("messages"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .drop("window")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch, batch_id)

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Take the maximum per window, as batches emit non-decreasing totals rather than deltas."""
        return (
            rows.groupBy("window_start", "window_end")
            .agg(*(F.max(column).alias(column) for column in self.COUNTS))
            .withColumn("like_rate", F.try_divide("likes", "views"))
        )
