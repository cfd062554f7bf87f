"""Approximate metrics from sketches whose size is bounded regardless of the number of users."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.functions.times import week_of
from daybeat.operators.audience import ACTIVE_USER_WINDOW_DAYS, ALL_APPS
from daybeat.operators.events import until

# Sketch sizes as powers of two. The standard errors are 0.8% and 0.4%.
DAILY_SKETCH_BITS = 14
WEEKLY_SKETCH_BITS = 16

MERGE_BUCKETS = 64


def daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per app and day, each at most 16 kB."""
    return activity.groupBy("app", "date").agg(
        F.hll_sketch_agg("user_id", DAILY_SKETCH_BITS).alias("users")
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate 1-, 7- and 30-day active users per app and overall from ``daily_user_sketches``."""

    def estimate_users(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
        )

    return (
        sketches.withColumn("app", F.explode(F.array("app", F.lit(ALL_APPS))))
        .withColumn(
            "age",
            F.explode(
                F.sequence(F.lit(0), F.lit(max(ACTIVE_USER_WINDOW_DAYS.values()) - 1))
            ),
        )
        .groupBy("app", F.date_add("date", "age").alias("date"))
        .agg(
            *(
                estimate_users(days).alias(name)
                for name, days in ACTIVE_USER_WINDOW_DAYS.items()
            )
        )
        .filter(F.col("dau") > 0)
    )


def weekly_user_sketches(activity: DataFrame, as_of: date) -> DataFrame:
    """Build a theta sketch of users per app and week, each at most 512 kB.

    Unlike HyperLogLog sketches, these support set intersection and difference.
    """
    return (
        until(activity, as_of)
        .select("app", week_of("date").alias("week"), "user_id", _merge_bucket_key())
        .groupBy("app", "week", "merger")
        .agg(F.theta_sketch_agg("user_id", WEEKLY_SKETCH_BITS).alias("users"))
        .groupBy("app", "week")
        .agg(F.theta_union_agg("users", WEEKLY_SKETCH_BITS).alias("users"))
    )


def approx_weekly_lifecycle(sketches: DataFrame, as_of: date) -> DataFrame:
    """Estimate churned, new and retained users per app and week from ``weekly_user_sketches``."""

    def shift_sketches(name: str, offset_days: int) -> DataFrame:
        current_week = F.date_add("week", offset_days).alias("current_week")
        return sketches.select("app", current_week, F.col("users").alias(name))

    def estimate_count(sketch: Column) -> Column:
        return F.zeroifnull(F.theta_sketch_estimate(sketch))

    def estimate_difference(left: str, right: str) -> Column:
        return estimate_count(F.coalesce(F.theta_difference(left, right), left))

    return (
        shift_sketches("now", 0)
        .join(shift_sketches("before", 7), ["app", "current_week"], "full")
        .filter(F.col("current_week") <= as_of)
        .select(
            "app",
            "current_week",
            (-estimate_difference("before", "now")).alias("gone"),
            estimate_difference("now", "before").alias("new"),
            estimate_count(F.theta_intersection("now", "before")).alias("retained"),
        )
    )


def approx_heavy_hitters(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find users and posts with at least ``min_share`` of feed rows, using frequent-item sketches.

    The sketches are sized to keep the count error below a quarter of ``min_share``. A cutoff at
    three quarters of it therefore gives no false negatives, and no false positives below half of it.
    """
    max_tracked = F.lit(math.ceil(20 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("entity_id"), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        feed.select(
            F.col("user_id").alias("user"),
            F.col("post_id").alias("post"),
            _merge_bucket_key(),
        )
        .unpivot("merger", ["user", "post"], "entity", "entity_id")
        .filter(F.isnotnull("entity_id"))
        .groupBy("entity", "merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("entity")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
        .select(
            "entity",
            "rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("rows"))
        .select(
            "entity", F.col("item").alias("entity_id"), F.col("count").alias("events")
        )
    )


def _merge_bucket_key() -> Column:
    """Return a key for two-stage aggregation, so no single task merges all the large sketches."""
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("merger")
