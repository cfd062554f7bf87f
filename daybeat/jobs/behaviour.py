"""User behaviour analysis jobs for the feed and the messenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import JobInputs
from daybeat.operators import engagement, experiments, posts, sequences, similarity


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed posts per day."""
    return posts.top_posts_daily(JobInputs(spark, data_dir).post_events)


def post_attention_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views and likes by days since a post was first seen."""
    return posts.post_attention_decay(JobInputs(spark, data_dir).post_events)


def related_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar posts for each post, by overlap in the users who liked them."""
    return similarity.related_posts(JobInputs(spark, data_dir).feed)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events across both apps and summarize the activity per session."""
    return sequences.user_sessions(JobInputs(spark, data_dir).events)


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to the view that led to it and compute the time between them."""
    return sequences.like_attribution(JobInputs(spark, data_dir).post_events)


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bots by event rate and compute their share of total activity."""
    return sequences.automated_accounts(JobInputs(spark, data_dir).events)


def actions_per_user_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of likes, views and messages per user."""
    return engagement.actions_per_user_percentiles(JobInputs(spark, data_dir).events)


def experiment_like_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment group's weekly like rate with the control group's."""
    return experiments.experiment_like_rate(JobInputs(spark, data_dir).feed)


def experiment_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment group's pooled like rate with a bootstrap confidence interval."""
    return experiments.experiment_bootstrap(JobInputs(spark, data_dir).feed)
