"""Headline report metrics with week-over-week comparisons.

Metrics are computed from the report's daily aggregates, so the cost is independent of log size.
Every output contains all expected rows even without data; unavailable metrics are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.numbers import percent_change, round_half_even, sum_if, value_if
from daybeat.operators.engagement import ACTIONS, RATE_COLUMN_BY_ACTION
from daybeat.operators.retention import mean_basis_points
from daybeat.period import ReportPeriod
from daybeat.sources.schemas import APPS

MILESTONE_DAYS = (1, 7, 14)
# Boundaries of the two compared weeks, in days before the latest reported date.
WEEK_BOUNDARY_OFFSETS = {"week_start": 6, "week_ago": 7, "prev_week_start": 13}


def get_report_dates(daily_df: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return the latest reported ``date`` (not necessarily yesterday) and its week boundaries."""
    dates_df = daily_df.filter(period.covers("date")).select("date").distinct()
    reported_df = _pad_missing_groups(period.windows(dates_df, "date"), period)
    return _add_week_bounds(
        reported_df.groupBy("as_of").agg(F.max("date").alias("last_day"))
    )


def dau_wow(dau_df: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compare each app's active users on the latest reported day with a week earlier."""
    return _week_over_week(dau_df, period, "app", APPS, ["users"]).withColumn(
        "change_pct", percent_change("users", "users_week_ago", 1)
    )


def actions_wow(
    actions_df: DataFrame, per_user_df: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Compare action totals and per-user rates week over week. ``change_pct`` uses the totals."""
    totals_df = actions_df.withColumnRenamed("total_actions", "total")
    rates_df = per_user_df.select(
        "as_of",
        "date",
        *(
            round_half_even(F.col(rate), 1).alias(action)
            for action, rate in RATE_COLUMN_BY_ACTION.items()
        ),
    ).unpivot(["as_of", "date"], ACTIONS, "action", "per_user")
    daily_df = totals_df.unionByName(rates_df, allowMissingColumns=True)
    return _week_over_week(
        daily_df, period, "action", ACTIONS, ["total", "per_user"]
    ).withColumn("change_pct", percent_change("total", "total_week_ago", 1))


def new_users_wow(new_users_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Compare new users across all sources for the two weeks defined by ``get_report_dates``."""
    return _weekly_new_users(dates_df.join(new_users_df, "as_of", "left"))


def cohorts_wow(cohorts_df: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute ``new_users_wow`` from ``audience.reported_cohorts``, using its latest active day."""
    last_day = F.max("last_active").over(Window.partitionBy("as_of"))
    dated_df = _pad_missing_groups(period.spread(cohorts_df), period).withColumn(
        "last_day", last_day
    )
    return _weekly_new_users(_add_week_bounds(dated_df))


def retention_milestones(
    curve_df: DataFrame, period: ReportPeriod, days: Sequence[int] = MILESTONE_DAYS
) -> DataFrame:
    """Return the retention percentage on the given days, as an unweighted mean across sources."""
    return (
        _pad_missing_groups(curve_df, period, F.explode(F.lit(list(days))).alias("day"))
        .filter(F.col("day").isin(*days))
        .groupBy("as_of", "day")
        .agg((F.rint(mean_basis_points("retention") / 10) / 10).alias("retention_pct"))
    )


def _add_week_bounds(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.date_sub("last_day", n) for name, n in WEEK_BOUNDARY_OFFSETS.items()}
    )


def _weekly_new_users(dated_df: DataFrame) -> DataFrame:
    def sum_new_users(start_col: str, end_col: str) -> Column:
        return sum_if(
            F.col("reg_date").between(F.col(start_col), F.col(end_col)), "new_users"
        )

    return (
        dated_df.groupBy("as_of", "last_day", *WEEK_BOUNDARY_OFFSETS)
        .agg(
            sum_new_users("week_start", "last_day").alias("new_users"),
            sum_new_users("prev_week_start", "week_ago").alias("new_users_prev"),
        )
        .withColumn("change_pct", percent_change("new_users", "new_users_prev", 2))
    )


def _pad_missing_groups(
    df: DataFrame, period: ReportPeriod, *keys: Column
) -> DataFrame:
    """Add a row of nulls per report date and key so that every group appears in the output."""
    padding_df = period.frame(df.sparkSession).select("as_of", *keys)
    return df.unionByName(padding_df, allowMissingColumns=True)


def _week_over_week(
    daily_df: DataFrame,
    period: ReportPeriod,
    key: str,
    key_values: list[str],
    metrics: list[str],
) -> DataFrame:
    """Return the metrics for each value of ``key`` on the latest date and a week earlier."""
    is_last_day, is_week_ago = (
        F.col("date") == F.col(day) for day in ("last_day", "week_ago")
    )
    agg_exprs = []
    for metric in metrics:
        agg_exprs.append(value_if(is_last_day, metric).alias(metric))
        agg_exprs.append(value_if(is_week_ago, metric).alias(f"{metric}_week_ago"))
    return (
        _pad_missing_groups(daily_df, period, F.explode(F.lit(key_values)).alias(key))
        .withColumn("last_day", F.max("date").over(Window.partitionBy("as_of")))
        .withColumn("week_ago", F.date_sub("last_day", 7))
        .filter(F.col(key).isin(key_values))
        .groupBy("as_of", key, "last_day", "week_ago")
        .agg(*agg_exprs)
    )
