"""Predict the probability that a user likes a post they view."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.functions.times import day_of
from daybeat.models.logistic import fit_logistic
from daybeat.operators.events import is_like, is_view
from daybeat.operators.joins import join_lookup
from daybeat.workspace import materialize

# Smoothing strength: views needed before a user's or post's like rate outweighs the global rate.
PRIOR_VIEWS = {"user_id": 8, "post_id": 25}
VALID_AGE_RANGE = (10, 100)


def predict_likes(posts: DataFrame, start: date) -> DataFrame:
    """Return like probabilities and actual outcomes for user-post pairs first viewed from ``start``.

    The model is trained on earlier pairs and excludes likes on or after ``start``. Its features are
    the user's and post's historical like rates and the user's age. Cold-start users and posts fall
    back to the global rate.
    """
    has_valid_age = F.col("age").between(*VALID_AGE_RANGE)
    pairs = materialize(
        posts.groupBy("user_id", "post_id")
        .agg(
            F.min(F.when(is_view(), F.col("time"))).alias("view_time"),
            F.min(F.when(is_view() & has_valid_age, F.col("age"))).alias("age"),
            (F.count_if(is_like()) > 0).alias("liked"),
            (F.count_if(is_like() & (F.col("date") < start)) > 0).alias("liked_early"),
        )
        .filter(F.isnotnull("view_time"))
    )
    is_training = day_of("view_time") < start
    counts = F.struct(
        F.count("*").alias("views"), F.count_if("liked_early").alias("likes")
    )
    training_pairs = pairs.filter(is_training)
    global_counts = training_pairs.agg(counts).first()[0]
    global_rate = (global_counts.likes + 1) / (global_counts.views + 2)

    for key in PRIOR_VIEWS:
        counts_by_key = materialize(
            training_pairs.groupBy(key).agg(counts.alias(f"{key}_record"))
        )
        pairs = join_lookup(pairs, counts_by_key, key, "left")
    features = [
        *(_log_odds_offset(key, global_rate, is_training) for key in PRIOR_VIEWS),
        F.zeroifnull("age"),
        F.isnull("age"),
    ]
    probability = fit_logistic(
        pairs.filter(is_training), features, F.col("liked_early"), grid_step=0.1
    )
    return pairs.filter(~is_training).select(
        "user_id",
        "post_id",
        "view_time",
        "liked",
        probability.alias("like_probability"),
    )


def _log_odds_offset(key: str, global_rate: float, is_training: Column) -> Column:
    """Return a user's or post's smoothed log odds of a like, minus the global log odds.

    Training pairs use leave-one-out counts to prevent target leakage.
    """
    views = F.zeroifnull(f"{key}_record.views") - is_training.cast("int")
    likes = F.zeroifnull(f"{key}_record.likes") - (
        is_training & F.col("liked_early")
    ).cast("int")
    prior_views = PRIOR_VIEWS[key]
    odds = (likes + prior_views * global_rate) / (
        views - likes + prior_views * (1 - global_rate)
    )
    return F.log(odds) - math.log(global_rate / (1 - global_rate))
