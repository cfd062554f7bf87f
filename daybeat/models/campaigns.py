"""Detect ad campaigns from spikes in new users and estimate their impact on retained users."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybeat.functions.times import day_of
from daybeat.operators.events import first_touch, until
from daybeat.workspace import materialize

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14
# A user is retained if active within this range of days after first being seen (their second week).
RETENTION_DAY_RANGE = (7, 13)
# The fraction of a normal distribution that lies within one standard deviation of the mean.
ONE_SIGMA_QUANTILE = 0.683


def estimate_campaign_impact(
    events: DataFrame,
    as_of: date | None = None,
    min_lift: float = 1.5,
    min_score: float = 4.0,
) -> DataFrame:
    """Return one row per new-user spike in a traffic source, with incremental and retained users.

    A campaign is a run of days on which new users reach at least ``min_lift`` times the baseline
    and exceed it by at least ``min_score`` times the source's noise level. The counterfactual is
    the baseline, retained at the rate of the preceding non-campaign days; ``std_error`` is the
    standard error of that estimate, and therefore of ``added_lasting_users``. Retention metrics are
    null until the second week is complete. An increase sustained for more than two weeks becomes
    the new baseline.

    If ``as_of`` is given, only events before that date are used.
    """
    observed_events = events if as_of is None else until(events, as_of - timedelta(1))
    cohorts = materialize(_build_daily_cohorts(observed_events))
    last_day = (
        _last_consecutive_arrival_day(cohorts)
        if as_of is None
        else F.lit(as_of - timedelta(1))
    )
    scored_days = _with_anomaly_score(_with_baseline(cohorts))
    new_users = F.col("new_users")
    baseline = F.col("baseline")
    is_significant = F.col("surprise") >= min_score * F.col("noise")
    is_spike = F.ifnull(
        is_significant & (new_users >= min_lift * baseline), F.lit(False)
    )

    is_normal_day = ~F.col("is_burst")
    baseline_retention_rate = F.try_divide(
        F.sum(F.when(is_normal_day, F.col("lasting_users"))).over(
            _day_range_window(-BASELINE_DAYS, -1)
        ),
        F.sum(F.when(is_normal_day, new_users)).over(
            _day_range_window(-BASELINE_DAYS, -1)
        ),
    )
    run_id = F.count_if(is_normal_day).over(
        _day_range_window(Window.unboundedPreceding, 0)
    )
    is_cohort_mature = F.max("date") + RETENTION_DAY_RANGE[1] <= F.max("last_day")
    campaigns = (
        scored_days.withColumn("is_burst", is_spike)
        .withColumns(
            {
                "usual_lasting": baseline * F.zeroifnull(baseline_retention_rate),
                "run": run_id,
            }
        )
        .filter("is_burst")
        .withColumn("last_day", last_day)
        .groupBy("source", "noise", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum(new_users).alias("new_users"),
            F.sum(baseline).alias("baseline"),
            F.when(is_cohort_mature, F.sum("lasting_users")).alias("lasting_users"),
            F.when(is_cohort_mature, F.sum("usual_lasting")).alias("usual_lasting"),
        )
    )
    return campaigns.select(
        "source",
        "start_date",
        "end_date",
        "new_users",
        F.round(baseline, 1).alias("baseline_new_users"),
        F.round(new_users - baseline, 1).alias("added_users"),
        "lasting_users",
        F.round("usual_lasting", 1).alias("baseline_lasting_users"),
        F.round(F.col("lasting_users") - F.col("usual_lasting"), 1).alias(
            "added_lasting_users"
        ),
        F.round(F.col("noise") * F.sqrt("usual_lasting"), 1).alias("std_error"),
    )


def _last_consecutive_arrival_day(cohorts: DataFrame) -> Column:
    """Return the latest date with new users on both it and the day before, to skip outlier dates."""
    dates = cohorts.select("date")
    return dates.intersect(dates.select(F.col("date") + 1)).agg(F.max("date")).scalar()


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-source window over a range of calendar days relative to the current row."""
    return (
        Window.partitionBy("source")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def _build_daily_cohorts(events: DataFrame) -> DataFrame:
    """Count new and retained users by first-touch date and source."""
    first_day = day_of("first.time")
    return (
        events.groupBy("user_id", "date", "source")
        .agg(F.min("time").alias("time"))
        .withColumn("first", first_touch("time").over(Window.partitionBy("user_id")))
        .groupBy(
            "user_id",
            F.col("first.source").alias("source"),
            first_day.alias("first_day"),
        )
        .agg(
            F.bool_or(
                F.datediff("date", first_day).between(*RETENTION_DAY_RANGE)
            ).alias("lasted")
        )
        .groupBy("source", F.col("first_day").alias("date"))
        .agg(
            F.count("*").alias("new_users"), F.count_if("lasted").alias("lasting_users")
        )
    )


def _with_baseline(cohorts: DataFrame) -> DataFrame:
    """Add each day's expected new users: a trailing median adjusted for weekly seasonality.

    A day without new users from a source is filled with zero, unless no source had any, which means
    logging was down or had not started. Days with insufficient history get a null baseline.
    """
    lookback_date = F.explode(F.sequence(F.col("date") - BASELINE_DAYS, F.col("date")))
    logged_days = cohorts.select("date")
    date_spine = cohorts.select("source", lookback_date.alias("date")).join(
        logged_days, "date", "semi"
    )
    daily_counts = (
        cohorts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("source", "date")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in ("new_users", "lasting_users")
            )
        )
    )
    week_median = F.percentile("new_users", 0.5).over(_day_range_window(-3, 3))
    seasonal_factor = F.percentile("against_week", 0.5).over(
        Window.partitionBy("source", F.weekday("date"))
    )
    baseline_window = _day_range_window(-BASELINE_DAYS, -1)
    level = F.percentile(F.col("new_users") / F.col("rhythm"), 0.5).over(
        baseline_window
    )
    has_history = F.count("*").over(baseline_window) >= MIN_BASELINE_DAYS
    return (
        daily_counts.withColumn(
            "against_week", (F.col("new_users") + 1) / (week_median + 1)
        )
        .withColumn("rhythm", seasonal_factor)
        .withColumn("baseline", F.when(has_history, level * F.col("rhythm")))
    )


def _with_anomaly_score(daily_counts: DataFrame) -> DataFrame:
    """Add each day's residual from the baseline (``surprise``) and its source's ``noise`` level.

    The Anscombe transform gives Poisson noise a standard deviation of about 1 for both small and
    large counts. Overdispersed sources have more, so noise is estimated from the days below the
    baseline, which campaigns do not inflate.
    """
    residual = 2 * (
        F.sqrt(F.col("new_users") + 3 / 8) - F.sqrt(F.col("baseline") + 3 / 8)
    )
    shortfall = F.when(residual < 0, -residual)
    robust_stddev = F.percentile(shortfall, ONE_SIGMA_QUANTILE).over(
        Window.partitionBy("source")
    )
    return daily_counts.withColumns(
        {"surprise": residual, "noise": F.greatest(robust_stddev, F.lit(1.0))}
    )
