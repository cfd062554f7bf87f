"""Like rates by experiment group, analysed per user because a user's views aren't independent."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.numbers import sum_if
from daybeat.functions.times import week_of
from daybeat.operators.events import is_like, is_view
from daybeat.operators.joins import join_lookup
from daybeat.workspace import materialize


def experiment_like_rate(feed: DataFrame, control_group: int = 0) -> DataFrame:
    """Compute each group's weekly mean per-user like rate and Welch's t-statistic vs. the control."""
    rate = F.col("likes") / F.col("views")
    # Force zero variance when all rates are equal, or floating-point error could look like an effect.
    variance = F.var_samp(rate) * (F.min(rate) < F.max(rate)).cast("double")
    group_stats = (
        _aggregate_viewer_counts(
            feed.where(F.isnotnull("time")), week_of("time").alias("week")
        )
        .groupBy("week", "exp_group")
        .agg(
            F.count("*").alias("users"),
            F.avg(rate).alias("mean_rate"),
            variance.alias("rate_variance"),
        )
    )

    is_control = F.col("exp_group") == control_group

    def get_control_value(value: Column) -> Column:
        return F.max(F.when(is_control, value)).over(Window.partitionBy("week"))

    mean = F.col("mean_rate")
    squared_std_error = F.col("rate_variance") / F.col("users")
    t_statistic = F.try_divide(
        mean - get_control_value(mean),
        F.sqrt(squared_std_error + get_control_value(squared_std_error)),
    )
    return group_stats.withColumn("t_statistic", F.when(~is_control, t_statistic))


def experiment_bootstrap(
    feed: DataFrame, resamples: int = 1_000, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Compute each group's pooled like rate with a 95% user-level bootstrap confidence interval.

    Users with the same view and like counts are interchangeable, so each resample is a multinomial
    draw over distinct (views, likes) pairs. Cost scales with the number of pairs rather than users.
    """
    histogram = materialize(
        _aggregate_viewer_counts(feed)
        .groupBy("exp_group", "views", "likes")
        .agg(F.count("*").alias("users"))
        .withColumn("shard", F.pmod(F.xxhash64("views", "likes"), F.lit(shards)))
    )
    users = F.col("users")
    group_stats = histogram.groupBy("exp_group").agg(
        F.sum(users).alias("users"),
        (F.sum(users * F.col("likes")) / F.sum(users * F.col("views"))).alias(
            "like_rate"
        ),
        F.array(*(sum_if(F.col("shard") == n, "users") for n in range(shards))).alias(
            "sizes"
        ),
    )
    bootstrap_stats = (
        join_lookup(histogram, group_stats.select("exp_group", "sizes"), "exp_group")
        .groupBy("exp_group", "shard")
        .applyInPandas(
            _make_resampler(resamples, seed),
            "exp_group int, resample int, views long, likes long",
        )
        .groupBy("exp_group", "resample")
        .agg((F.sum("likes") / F.sum("views")).alias("rate"))
        .groupBy("exp_group")
        .agg(
            F.sort_array(F.collect_list("rate")).alias("rates"),
            F.percentile("rate", 0.025).alias("ci_low"),
            F.percentile("rate", 0.975).alias("ci_high"),
        )
    )
    # Sum the rates in sorted order so floating-point results are identical across runs.
    mean = F.aggregate("rates", F.lit(0.0), lambda acc, rate: acc + rate) / resamples
    sum_of_squares = F.aggregate(
        "rates", F.lit(0.0), lambda acc, rate: acc + (rate - F.col("mean")) ** 2
    )
    return (
        group_stats.join(bootstrap_stats.withColumn("mean", mean), "exp_group")
        .withColumn("std_error", F.sqrt(sum_of_squares / (resamples - 1)))
        .select("exp_group", "users", "like_rate", "std_error", "ci_low", "ci_high")
    )


def _aggregate_viewer_counts(feed: DataFrame, *period_cols: Column) -> DataFrame:
    """Count views and likes per experiment group and user, keeping users with at least one view."""
    return (
        feed.dropna(subset=["user_id", "exp_group"])
        .groupBy(*period_cols, "exp_group", "user_id")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
        .where(F.col("views") > 0)
    )


def _make_resampler(resamples: int, seed: int):
    """Return an ``applyInPandas`` function that totals one shard's views and likes per resample.

    All shards of a group use the same seed to allocate the group's draws across shards, so the
    draws add up to exactly the group's size without any coordination between tasks.
    """

    def resample_shard(key, pdf):
        group, shard = (int(part) for part in key)
        entropy = [seed, group % 2**32]
        shard_sizes = pdf["sizes"].iloc[0]
        draws_per_shard = np.random.default_rng(entropy).multinomial(
            shard_sizes.sum(), shard_sizes / shard_sizes.sum(), resamples
        )
        pdf = pdf.sort_values(["views", "likes"])
        probabilities = pdf["users"].to_numpy() / shard_sizes[shard]
        counts = pdf[["views", "likes"]].to_numpy()
        rng = np.random.default_rng([*entropy, shard + 1])
        totals = [
            rng.multinomial(draws, probabilities) @ counts
            for draws in draws_per_shard[:, shard]
        ]
        return pd.DataFrame(np.array(totals), columns=["views", "likes"]).assign(
            exp_group=group, resample=range(resamples)
        )

    return resample_shard
