"""Cohort retention and user survival metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.numbers import round_half_even
from daybeat.functions.times import day_of, days_between, week_of
from daybeat.operators.events import first_touch, until, with_first_date
from daybeat.period import ReportPeriod

BASIS_POINTS = 10_000


def mean_basis_points(share_col: str) -> Column:
    """Average four-decimal shares as whole basis points, so that the underlying sum is exact."""
    return F.avg(F.rint(F.col(share_col) * BASIS_POINTS))


def cohort_retention(activity_df: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute daily activity for each recent daily cohort as a share of the cohort's peak day.

    This definition is specific to the daily report: a user active in both apps counts twice that
    day, the denominator is the peak rather than day 0, the incomplete report date is included, and
    days without activity have no row. See ``weekly_cohort_retention`` for the standard metric.
    """
    is_recent = F.col("date") >= period.first_cohort
    # Earlier history only shows that a user isn't new, so collapse it to one row per user.
    user_days_df = (
        until(activity_df, period.latest)
        .select(
            "user_id",
            F.greatest("date", F.lit(period.first_cohort - timedelta(1))).alias("date"),
            F.when(is_recent, F.col("app")).alias("app"),
            F.when(is_recent, F.col("source")).alias("source"),
        )
        .distinct()
    )
    counts_df = (
        with_first_date(user_days_df, "user_id", name="reg_date")
        .filter(F.col("reg_date") >= period.first_cohort)
        .groupBy(
            "reg_date", "source", "date", days_between("reg_date", "date").alias("day")
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_window = Window.partitionBy("as_of", "reg_date", "source")
    share = F.col("active_users") / F.col("max_users")
    return (
        period.spread(counts_df)
        .filter(F.col("date") <= F.col("as_of"))
        .filter(F.datediff("as_of", "reg_date") <= period.cohort_days)
        .withColumn("max_users", F.max("active_users").over(cohort_window))
        .withColumn("cohort_retention", round_half_even(share, 4))
    )


def retention_curve(cohorts_df: DataFrame) -> DataFrame:
    """Return the unweighted mean of ``cohort_retention`` by cohort age in days and source."""
    return cohorts_df.groupBy("as_of", "day", "source").agg(
        (F.rint(mean_basis_points("cohort_retention")) / BASIS_POINTS).alias(
            "retention"
        )
    )


def retention_decay_fit(
    curve_df: DataFrame, horizons: Sequence[int] = (30, 90)
) -> DataFrame:
    """Fit a power law to each source's retention curve and extrapolate to the given horizons."""
    log_retention = F.log("retention")
    log_day = F.log("day")
    fits_df = (
        curve_df.filter((F.col("day") >= 1) & (F.col("retention") > 0))
        .groupBy("as_of", "source")
        .agg(
            F.count("*").alias("points"),
            F.regr_intercept(log_retention, log_day).alias("intercept"),
            F.regr_slope(log_retention, log_day).alias("slope"),
            (F.min("retention") == F.max("retention")).alias("flat"),
        )
        .filter(F.col("points") >= 2)
        .withColumn("slope", F.when(F.col("flat"), 0.0).otherwise(F.col("slope")))
        .drop("flat")
    )
    return fits_df.withColumns(
        {
            f"retention_d{day}": F.exp(
                F.col("intercept") + F.col("slope") * F.log(F.lit(day))
            )
            for day in horizons
        }
    )


def weekly_cohort_retention(events_df: DataFrame, as_of: date) -> DataFrame:
    """Compute the share of users active each week, per weekly cohort and first-touch source."""
    user_weeks_df = (
        until(events_df, as_of)
        .groupBy("user_id", week_of("date").alias("week"), "source")
        .agg(F.min("time").alias("time"))
        .withColumn("first", first_touch("time").over(Window.partitionBy("user_id")))
        .select(
            "user_id",
            week_of("first.time").alias("cohort_week"),
            "first.source",
            "week",
        )
        .distinct()
    )
    cohort_window = Window.partitionBy("cohort_week", "source").orderBy("week")
    # Fill gaps by exploding each active week into rows for the inactive weeks that follow it.
    gap_end = F.coalesce(
        F.date_sub(F.lead("week").over(cohort_window), 1), F.lit(as_of)
    )
    filled_df = (
        user_weeks_df.groupBy("cohort_week", "source", "week")
        .count()
        .withColumns(
            {"cohort_users": F.first("count").over(cohort_window), "until": gap_end}
        )
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.datediff("until", "week"), F.lit(7))),
        )
    )
    return filled_df.select(
        "cohort_week",
        "source",
        ((F.datediff("week", "cohort_week") + F.col("offset")) / 7)
        .cast("int")
        .alias("week_no"),
        "cohort_users",
        F.when(F.col("offset") == 0, F.col("count")).otherwise(0).alias("active_users"),
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def user_survival(
    events_df: DataFrame, as_of: date, churn_after_days: int = 14
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of user lifetimes per first-touch source.

    Users active within ``churn_after_days`` of ``as_of`` may still return, so they are treated as
    right-censored rather than churned.
    """
    users_df = (
        until(events_df, as_of)
        .groupBy("user_id", "source")
        .agg(F.min("time").alias("time"), F.max("date").alias("date"))
        .groupBy("user_id")
        .agg(first_touch("time").alias("first"), F.max("date").alias("last_date"))
    )
    is_churned = F.col("last_date") <= as_of - timedelta(churn_after_days)
    lifetimes_df = users_df.groupBy(
        F.col("first.source").alias("source"),
        days_between(day_of("first.time"), "last_date").alias("lifetime_days"),
    ).agg(
        F.count_if(is_churned).alias("gone"), F.count_if(~is_churned).alias("censored")
    )

    source_window = Window.partitionBy("source")
    at_risk = F.sum(F.col("gone") + F.col("censored")).over(
        source_window.orderBy(F.desc("lifetime_days"))
    )
    survival = F.product(1 - F.col("gone") / F.col("at_risk")).over(
        source_window.orderBy("lifetime_days")
    )
    return lifetimes_df.select(
        "source", "lifetime_days", at_risk.alias("at_risk"), "gone", "censored"
    ).withColumn("survival", survival)
