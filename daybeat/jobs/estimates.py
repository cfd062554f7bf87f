"""Jobs that compute approximate metrics from sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.operators import deliveries, sketches
from daybeat.sinks.partitions import save_new
from daybeat.workspace import new_temp_path


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sketch per app and day, and use them to estimate rolling active users."""
    path = f"{output_dir or new_temp_path(spark, 'sketches')}/daily_users"
    sketches_df = save_new(
        sketches.daily_user_sketches(JobInputs(spark, data_dir).events), path
    )
    return sketches.approx_active_users(sketches_df)


def approx_weekly_lifecycle(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one sketch per app and week, and use them to estimate weekly lifecycle counts."""
    path = f"{output_dir or new_temp_path(spark, 'sketches')}/weekly_users"
    sketches_df = save_new(
        sketches.weekly_user_sketches(JobInputs(spark, data_dir).events, as_of), path
    )
    return sketches.approx_weekly_lifecycle(sketches_df, as_of)


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event arrival delay percentiles, used to size the restatement lookback window."""
    return deliveries.approx_delivery_delay(JobInputs(spark, data_dir).deliveries)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent users and posts in the feed log."""
    return sketches.approx_heavy_hitters(JobInputs(spark, data_dir).feed)
