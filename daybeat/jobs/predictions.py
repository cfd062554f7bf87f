"""ML jobs. Predictive models use the last full week before the report date as their holdout."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.models import campaigns, churn, forecast, likes, recommendations, segments


def churn_prediction(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict holdout-week churn probability for each user active in the preceding week."""
    feature_week = _get_holdout_week_start(as_of) - timedelta(7)
    return churn.predict_churn(JobInputs(spark, data_dir).events, feature_week)


def like_prediction(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict like probability for user-post pairs first viewed in or after the holdout week."""
    return likes.predict_likes(
        JobInputs(spark, data_dir).post_events, _get_holdout_week_start(as_of)
    )


def post_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten posts to each user who regularly likes posts, holding out their latest like."""
    return recommendations.build_post_recommendations(
        JobInputs(spark, data_dir).post_events
    )


def dau_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return forecast and actual DAU by app and country for the holdout week."""
    return forecast.forecast_dau(
        JobInputs(spark, data_dir).events, _get_holdout_week_start(as_of)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their feed and messenger behaviour."""
    return segments.segment_users(JobInputs(spark, data_dir).events)


def campaign_impact(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Detect spikes in new users and estimate their retained-user lift over the fitted baseline."""
    return campaigns.estimate_campaign_impact(JobInputs(spark, data_dir).events, as_of)


def _get_holdout_week_start(as_of: date) -> date:
    return as_of - timedelta(as_of.weekday() + 7)
