"""Predict which of a week's active users will churn in the following week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.numbers import sum_if
from daybeat.functions.times import week_of
from daybeat.models.logistic import fit_logistic
from daybeat.operators.events import is_like, is_message, until
from daybeat.workspace import materialize


def predict_churn(
    activity: DataFrame, week: date, training_weeks: int = 10
) -> DataFrame:
    """Return churn probabilities and actual outcomes for users active in the week of Monday ``week``.

    The model is trained on earlier weeks, whose labels were all known by the end of ``week``, so
    later data cannot leak into the scores. ``training_weeks`` limits the training set to that many
    recent weeks; features for both training and scoring still use the full history.
    """
    if week.weekday() != 0:
        raise ValueError(f"{week} is not a Monday")
    in_date_range = F.col("week").between(week - timedelta(weeks=training_weeks), week)
    user_weeks = materialize(
        _build_user_weeks(until(activity, week + timedelta(13))).filter(in_date_range)
    )
    probability = fit_logistic(
        user_weeks.filter(F.col("week") < week), _build_features(), F.col("gone")
    )
    return user_weeks.filter(F.col("week") == week).select(
        "user_id", "active_days", "gone", probability.alias("gone_probability")
    )


def _build_user_weeks(activity: DataFrame) -> DataFrame:
    """Return one row per user and active week, with current and past activity and a churn label."""
    user_window = Window.partitionBy("user_id").orderBy(F.unix_date("week"))

    def count_prior_active_days(start_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("active_days").over(user_window.rangeBetween(start_offset, -1))
        )

    weekday_bitmask = F.bit_or(F.expr("shiftleft(1, weekday(date))"))
    return (
        activity.groupBy("user_id", week_of("date").alias("week"))
        .agg(
            F.bit_count(weekday_bitmask).alias("active_days"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.sum("events").alias("events"),
            sum_if(is_like(), "events").alias("likes"),
            sum_if(is_message(), "events").alias("messages"),
            sum_if(F.col("source") == "ads", "events").alias("from_ads"),
        )
        .withColumns(
            {
                "tenure": F.datediff(
                    F.col("week") + 7, F.min("first_day").over(user_window)
                ),
                "days_last_week": count_prior_active_days(-7),
                "days_last_month": count_prior_active_days(-28),
                "days_ever": count_prior_active_days(Window.unboundedPreceding),
                "gone": ~F.lead("week").over(user_window).eqNullSafe(F.col("week") + 7),
            }
        )
    )


def _build_features() -> list[Column]:
    is_new_user = (F.col("days_ever") == 0).cast("int")
    days_since_active = 6 - F.weekday("last_day")
    visit_rate = (F.col("days_ever") + F.col("active_days")) / (F.col("tenure") + 7)
    return [
        F.log("active_days"),
        F.log("tenure"),
        F.log(visit_rate),
        F.log1p("days_last_week"),
        F.log1p("days_last_month"),
        F.log(F.col("events") / F.col("active_days")),
        days_since_active,
        is_new_user,
        is_new_user * days_since_active,
        *(
            F.col(column) / F.col("events")
            for column in ("likes", "messages", "from_ads")
        ),
    ]
