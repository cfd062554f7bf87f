"""Audience segmentation by acquisition source, location and operating system."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.numbers import sum_if
from daybeat.operators.events import get_week_over_week_rows, is_message

SEGMENT_COLUMNS = ["source", "os", "country"]
LOCATION_OS_COLUMNS = ["country", "city", "os"]


def dau_segment_cube(events_df: DataFrame) -> DataFrame:
    """Compute exact daily user and event counts for every subset of app, source, OS and country.

    Distinct counts are not additive, so a plain cube expands every user into all sixteen grouping
    sets. Users who stay in one segment all day cannot be double-counted, so they are pre-aggregated
    and only the few multi-segment users need a distinct count by id.
    """
    user_segments_df = events_df.groupBy("date", "user_id", *SEGMENT_COLUMNS).agg(
        F.count_if(~is_message()).alias("feed"),
        F.count_if(is_message()).alias("message"),
    )
    is_multi_segment = F.count("*").over(Window.partitionBy("date", "user_id")) > 1
    preaggregated_df = (
        user_segments_df.withColumn(
            "changer", F.when(is_multi_segment, F.col("user_id"))
        )
        .groupBy(
            "date", *SEGMENT_COLUMNS, "changer", F.col("feed") > 0, F.col("message") > 0
        )
        .agg(
            F.count("*").alias("users"),
            F.sum("feed").alias("feed"),
            F.sum("message").alias("message"),
        )
        .withColumn("all", F.col("feed") + F.col("message"))
        .unpivot(
            ["date", *SEGMENT_COLUMNS, "changer", "users"],
            ["feed", "message", "all"],
            "app",
            "events",
        )
        .filter(F.col("events") > 0)
        .withColumn("app", F.nullif("app", F.lit("all")))
    )
    grouping_sets = [
        ["date", "app", *subset]
        for size in range(len(SEGMENT_COLUMNS) + 1)
        for subset in combinations(SEGMENT_COLUMNS, size)
    ]
    dimension_names = F.concat_ws(
        ",",
        F.when(F.col("app").isNotNull(), "app"),
        *(F.when(F.grouping(name) == 0, name) for name in SEGMENT_COLUMNS),
    )
    return (
        preaggregated_df.groupingSets(grouping_sets, "date", "app", *SEGMENT_COLUMNS)
        .agg(
            F.when(dimension_names == "", "total")
            .otherwise(dimension_names)
            .alias("dimensions"),
            (sum_if(F.isnull("changer"), "users") + F.count_distinct("changer")).alias(
                "users"
            ),
            F.sum("events").alias("events"),
        )
        .select("date", "dimensions", "app", *SEGMENT_COLUMNS, "users", "events")
    )


def dau_change_drivers(events_df: DataFrame, as_of: date, top_n: int = 20) -> DataFrame:
    """Return each app's location and OS segments with the largest week-over-week DAU change."""
    user_segments_df = events_df.select(
        "app", *LOCATION_OS_COLUMNS, "date", "user_id"
    ).distinct()
    last_day, comparison_df = get_week_over_week_rows(user_segments_df, as_of)
    rank_window = Window.partitionBy("app").orderBy(
        F.abs("change").desc(), *LOCATION_OS_COLUMNS
    )
    return (
        comparison_df.groupBy("app", *LOCATION_OS_COLUMNS)
        .agg(
            F.count_if(F.col("date") == last_day).alias("users"),
            F.count_if(F.col("date") < last_day).alias("users_week_ago"),
        )
        .withColumn("change", F.col("users") - F.col("users_week_ago"))
        .filter(F.col("change") != 0)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "app", "position", *LOCATION_OS_COLUMNS, "users", "users_week_ago", "change"
        )
    )
