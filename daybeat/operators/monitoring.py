"""Data quality and anomaly checks that distinguish product changes from logging errors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.numbers import sum_if
from daybeat.functions.times import day_of, floor_to_hour
from daybeat.operators.slices import count_distinct_rows
from daybeat.period import ReportPeriod
from daybeat.sources.schemas import APPS

# Expected values for each categorical log column.
KNOWN_VALUES = {
    "action": ["view", "like"],
    "source": ["organic", "ads"],
    "os": ["Android", "iOS"],
}

BASELINE_DAYS = 7


def log_quality_daily(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Count duplicates, null keys and unknown values per log and date (null for null times)."""
    return _log_quality_metrics(
        feed_df, "feed", "post_id", _is_unknown("action")
    ).unionByName(
        _log_quality_metrics(messages_df, "message", "receiver_id", F.lit(False))
    )


def _is_unknown(column: str) -> Column:
    return F.isnull(column) | ~F.col(column).isin(KNOWN_VALUES[column])


def _log_quality_metrics(
    log_df: DataFrame, app: str, target_col: str, is_unknown_action: Column
) -> DataFrame:
    error_conditions = {
        "null_user": F.isnull("user_id"),
        "null_target": F.isnull(target_col),
        "unknown_action": is_unknown_action,
        "unknown_source": _is_unknown("source"),
        "unknown_os": _is_unknown("os"),
    }
    return (
        count_distinct_rows(log_df)
        .groupBy(F.lit(app).alias("app"), day_of("time").alias("date"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            *(
                sum_if(condition, "count").alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )


def intraday_alerts(
    events_df: DataFrame, as_of: date, days: int = 31, factor: float = 2
) -> DataFrame:
    """Count hourly users per app and flag counts over ``factor`` times above or below baseline.

    The baseline is the median for the same hour over the previous week. Missing hours are filled
    with zero, so a total outage appears as a drop rather than a gap.
    """
    period = ReportPeriod(as_of, days + BASELINE_DAYS)
    hourly_users_df = (
        events_df.filter(period.covers("date"))
        .groupBy("app", floor_to_hour("time").alias("hour_start"))
        .agg(F.count_distinct("user_id").alias("users"))
    )
    start = F.lit(period.first_day).cast("timestamp_ntz")
    hour_spine_df = events_df.sparkSession.range(
        period.days * 24, numPartitions=1
    ).select(
        F.explode(F.lit(APPS)).alias("app"),
        (start + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"),
    )
    baseline_window = (
        Window.partitionBy("app", F.hour("hour_start"))
        .orderBy("hour_start")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    median = F.get(
        F.sort_array(F.collect_list("users").over(baseline_window)), BASELINE_DAYS // 2
    )
    users = F.col("users")
    baseline = F.col("baseline")
    alert = F.when(users * factor < baseline, "drop").when(
        users > baseline * factor, "spike"
    )
    return (
        hour_spine_df.join(hourly_users_df, ["app", "hour_start"], "left")
        .na.fill({"users": 0})
        .withColumn("baseline", median)
        .filter(F.datediff(F.lit(as_of), day_of("hour_start")) <= days)
        .withColumn("alert", alert.otherwise("none"))
    )
