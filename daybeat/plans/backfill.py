"""Backfill the report for multiple dates and track its headline metrics over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.functions.numbers import value_if
from daybeat.period import ReportPeriod
from daybeat.plans.report import build_report_from_logs
from daybeat.sinks.reports import ReportStore
from daybeat.workspace import empty_dataframe

HISTORY_SCHEMA = """
    as_of date, last_day date, feed_users bigint, message_users bigint, new_users bigint,
    new_users_prev bigint, retention_d1 double, retention_d7 double, retention_d14 double,
    likes bigint, views bigint, messages bigint
"""


def get_requested_dates(requests: DataFrame) -> list[date]:
    """Return the distinct requested dates, sorted. Their low cardinality makes collecting safe."""
    return sorted(
        row.as_of for row in requests.select("as_of").dropna().distinct().collect()
    )


def backfill_report(
    feed: DataFrame, messages: DataFrame, dates: Sequence[date], store: ReportStore
) -> DataFrame:
    """Publish a point-in-time report for each date and return the ``headline_history``."""
    if not dates:
        return empty_dataframe(store.spark, HISTORY_SCHEMA)
    period = ReportPeriod(dates)
    build_report_from_logs(feed, messages, period).publish(store)
    return headline_history(store, period.dates)


def headline_history(store: ReportStore, dates: Sequence[date]) -> DataFrame:
    """Return one row of headline metrics per published date."""

    def pivot_metric(
        table: str, key_col: str, value_col: str, aliases: Mapping[str | int, str]
    ) -> DataFrame:
        aggs = [
            value_if(F.col(key_col) == key, value_col).alias(name)
            for key, name in aliases.items()
        ]
        return store.read(table, dates).groupBy("as_of").agg(*aggs)

    user_aliases = {"feed": "feed_users", "message": "message_users"}
    retention_aliases = {1: "retention_d1", 7: "retention_d7", 14: "retention_d14"}
    action_aliases = {"like": "likes", "view": "views", "message": "messages"}
    return (
        store.read("new_users_wow", dates)
        .join(pivot_metric("dau_wow", "app", "users", user_aliases), "as_of")
        .join(
            pivot_metric(
                "retention_milestones", "day", "retention_pct", retention_aliases
            ),
            "as_of",
        )
        .join(pivot_metric("actions_wow", "action", "total", action_aliases), "as_of")
        .select(
            "as_of",
            "last_day",
            *user_aliases.values(),
            "new_users",
            "new_users_prev",
            *retention_aliases.values(),
            *action_aliases.values(),
        )
    )
