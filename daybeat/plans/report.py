"""Define the daily report's tables, their dependencies and their publishing order."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.functions.times import week_of
from daybeat.operators import (
    audience,
    charts,
    digests,
    engagement,
    events,
    headlines,
    lifecycle,
    posts,
    retention,
)
from daybeat.period import ReportPeriod
from daybeat.sinks.reports import ReportStore
from daybeat.workspace import cached, run_concurrently


@dataclass
class Report:
    """Report tables for one or more dates. ``report[name]`` lazily builds a table's query plan."""

    activity: DataFrame
    posts: DataFrame
    period: ReportPeriod
    wording: digests.DigestTemplates = digests.ENGLISH_TEMPLATES
    legends: charts.Legends = charts.ENGLISH_LEGENDS
    _tables: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = TABLES[name](self)
        return self._tables[name]

    @contextmanager
    def sharing_rollup(self) -> Iterator[Report]:
        """Yield a copy of the report whose user metrics share one cached activity rollup.

        The rollup is partitioned by user, so no metric shuffles user-level rows again. Skew is
        bounded because each user has at most one row per day, source and action.
        """
        rollup = events.daily_rollup(
            _prune_activity(self.activity, self.period)
        ).repartition("user_id")
        with cached(rollup):
            rollup.count()
            yield replace(self, activity=rollup)

    def publish(self, store: ReportStore) -> DataFrame:
        """Overwrite the period's partitions in every table and return the published row counts.

        Later stages read the published output of earlier ones, which avoids recomputation and
        keeps the digests consistent with the other tables.
        """
        with self.sharing_rollup() as report:
            for stage in (METRICS, SUMMARIES, DIGESTS):
                run_concurrently(
                    store.spark, lambda name: report.publish_table(name, store), stage
                )
        return report._row_counts()

    def publish_table(self, name: str, store: ReportStore) -> DataFrame:
        """Overwrite the period's partitions in one table; later lookups read the published data."""
        self._tables[name] = store.publish(name, self[name], self.period.dates)
        return self[name]

    def _row_counts(self) -> DataFrame:
        zero_counts_df = self.period.frame(self.activity.sparkSession).select(
            "as_of",
            F.explode(F.lit(list(TABLES))).alias("table_name"),
            F.lit(0).alias("row_count"),
        )
        count_dfs = [
            self[name].select("as_of", F.lit(name), F.lit(1)) for name in TABLES
        ]
        return (
            reduce(DataFrame.union, count_dfs, zero_counts_df)
            .groupBy("as_of", "table_name")
            .agg(F.sum("row_count").alias("row_count"))
        )


def _weekly_users(report: Report, app: str) -> DataFrame:
    lifecycle_df = lifecycle.weekly_lifecycle(report.activity, report.period)
    return lifecycle.pivot_lifecycle(lifecycle_df, app)


TableBuilders = dict[str, Callable[[Report], DataFrame]]

METRICS: TableBuilders = {
    "dau_by_app": lambda r: audience.dau_by_app(r.activity, r.period),
    "new_users_by_source": lambda r: audience.new_users_by_source(r.activity, r.period),
    "retention_curve": lambda r: retention.retention_curve(
        retention.cohort_retention(r.activity, r.period)
    ),
    "lifecycle_wide_feed": lambda r: _weekly_users(r, "feed"),
    "lifecycle_wide_message": lambda r: _weekly_users(r, "message"),
    "daily_actions": lambda r: engagement.daily_actions(r.activity, r.period),
    "actions_per_user": lambda r: engagement.actions_per_user(r.activity, r.period),
    "post_freshness_wide": lambda r: posts.post_freshness_wide(
        posts.post_freshness(r.posts, r.period)
    ),
}

SUMMARIES: TableBuilders = {
    "dau_wow": lambda r: headlines.dau_wow(r["dau_by_app"], r.period),
    "new_users_wow": lambda r: headlines.new_users_wow(
        r["new_users_by_source"], headlines.get_report_dates(r["dau_by_app"], r.period)
    ),
    "retention_milestones": lambda r: headlines.retention_milestones(
        r["retention_curve"], r.period
    ),
    "actions_wow": lambda r: headlines.actions_wow(
        r["daily_actions"], r["actions_per_user"], r.period
    ),
    "audience_chart_series": lambda r: charts.audience_chart_series(
        r["dau_by_app"],
        r["new_users_by_source"],
        r["lifecycle_wide_feed"],
        r["lifecycle_wide_message"],
        r.legends,
    ),
    "activity_chart_series": lambda r: charts.activity_chart_series(
        r["daily_actions"], r["actions_per_user"], r["post_freshness_wide"], r.legends
    ),
}

DIGESTS: TableBuilders = {
    "audience_digest": lambda r: digests.audience_digest(
        r["dau_wow"], r["new_users_wow"], r["retention_milestones"], r.wording
    ),
    "activity_digest": lambda r: digests.activity_digest(r["actions_wow"], r.wording),
}

TABLES: TableBuilders = METRICS | SUMMARIES | DIGESTS


def build_report_from_logs(
    feed: DataFrame, messages: DataFrame, period: ReportPeriod
) -> Report:
    """Build a report from the raw feed and message logs. No data is read until a table is used."""
    return Report(
        events.union_app_events(feed, messages), events.post_events(feed), period
    )


def _prune_activity(activity: DataFrame, period: ReportPeriod) -> DataFrame:
    """Drop events after the period, and coarsen those outside its daily window.

    Outside that window the report only needs activity at user, app and week granularity.
    """
    in_daily_window = period.needs_days("date")
    return events.until(activity, period.latest).withColumns(
        {
            "date": F.when(in_daily_window, F.col("date")).otherwise(week_of("date")),
            "source": F.when(in_daily_window, F.col("source")),
            "action": F.when(in_daily_window, F.col("action")),
        }
    )
