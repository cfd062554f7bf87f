"""Forecast next week's daily active users (DAU) per app and country."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybeat.operators.events import until
from daybeat.workspace import materialize

HORIZON_DAYS = 7
# Exponential decay half-lives in days: one for the current level, one for trend and seasonality.
LEVEL_HALF_LIFE = 10
SHAPE_HALF_LIFE = 14
# A day off from its weekday's rolling median by more than this factor is a campaign or an outage.
OUTLIER_FACTOR = 1.3
# A weekday with less than this fraction of the total weight falls back to the app-wide mean.
EPSILON = 1e-9


def forecast_dau(events: DataFrame, start: date) -> DataFrame:
    """Forecast DAU for the week from ``start`` using all earlier events, alongside the actuals.

    Most countries are too small and noisy to estimate trend or weekly seasonality, so these are
    fitted per app and the forecast is allocated by each country's share. Weights decay
    exponentially with age and days without events have no row, so a bad timestamp adds one
    low-weight day rather than years of zeros.
    """
    day, users = F.col("day"), F.col("users")
    daily_users = materialize(
        until(events, start + timedelta(HORIZON_DAYS - 1))
        .groupBy("app", "country", F.datediff("date", F.lit(start)).alias("day"))
        .agg(F.count_distinct("user_id").alias("users"))
    )
    normal_days = materialize(_exclude_outlier_days(daily_users))
    recent_actuals = F.collect_list(F.when(day >= -7, F.struct(day, users)))
    return (
        daily_users.join(normal_days.drop("users"), ["app", "day"], "left")
        .groupBy("app", "country")
        .agg(
            F.min(day).alias("first_day"),
            F.sum(F.col("share_per_user") * users).alias("share"),
            F.map_from_entries(recent_actuals).alias("by_day"),
        )
        .filter(F.col("first_day") < 0)
        .withColumn("day", _explode_horizon_days())
        .join(_forecast_app_totals(normal_days), ["app", "day"], "left")
        .select(
            "app",
            "country",
            F.date_add(F.lit(start), day).alias("date"),
            F.zeroifnull(F.col("by_day")[day]).alias("users"),
            F.zeroifnull(F.col("by_day")[day - 7]).alias("users_week_ago"),
            F.round(F.zeroifnull(F.col("share") * F.col("audience")), 3).alias(
                "forecast"
            ),
        )
    )


def _explode_horizon_days() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))


def _decay_weight(half_life: int) -> Column:
    return F.pow(2.0, F.col("day") / half_life)


def _exclude_outlier_days(daily_users: DataFrame) -> DataFrame:
    """Return each app's past daily totals without outliers, with a normalized per-user weight."""
    weekday_window = Window.partitionBy("app", F.pmod("day", F.lit(7))).orderBy("day")
    rolling_median = F.percentile("users", 0.5).over(weekday_window.rowsBetween(-3, 3))
    weight = _decay_weight(LEVEL_HALF_LIFE)
    weighted_total = F.sum(weight * F.col("users")).over(Window.partitionBy("app"))
    return (
        daily_users.filter(F.col("day") < 0)
        .groupBy("app", "day")
        .agg(F.sum("users").alias("users"))
        .repartition("app")
        .withColumn("ratio", F.col("users") / rolling_median)
        .filter(F.col("ratio").between(1 / OUTLIER_FACTOR, OUTLIER_FACTOR))
        .select(
            "app",
            "day",
            "users",
            F.try_divide(weight, weighted_total).alias("share_per_user"),
        )
    )


def _forecast_app_totals(normal_days: DataFrame) -> DataFrame:
    """Forecast each app's total DAU (``audience``) over the horizon.

    Fits weighted least squares to log DAU, with one intercept per weekday and a shared slope, then
    adds the recency-weighted mean residual as a bias correction.
    """
    app_window = Window.partitionBy("app")
    weekday_window = Window.partitionBy("app", F.pmod("day", F.lit(7)))
    day, y = F.col("day"), F.log("users")

    def weighted_sum(
        value: Column, window: WindowSpec, half_life: int = SHAPE_HALF_LIFE
    ) -> Column:
        return F.zeroifnull(
            F.sum(F.when(day < 0, _decay_weight(half_life) * value)).over(window)
        )

    def weekday_mean(value: Column) -> Column:
        sums = (
            weighted_sum(term, weekday_window)
            + EPSILON * weighted_sum(term, app_window)
            for term in (value, F.lit(1))
        )
        return F.try_divide(*sums)

    dx = day - F.col("mean_x")
    dy = y - F.col("mean_y")
    # The +1 is a ridge penalty that shrinks the slope toward zero when data is sparse or stale.
    slope = weighted_sum(dx * dy, app_window) / (weighted_sum(dx * dx, app_window) + 1)
    residual_sums = (
        weighted_sum(term, app_window, LEVEL_HALF_LIFE)
        for term in (y - F.col("fitted"), F.lit(1))
    )
    bias_correction = F.try_divide(*residual_sums)
    future_days = (
        normal_days.select("app").distinct().withColumn("day", _explode_horizon_days())
    )
    return (
        normal_days.unionByName(future_days, allowMissingColumns=True)
        .repartition("app")
        .withColumns({"mean_x": weekday_mean(day), "mean_y": weekday_mean(y)})
        .withColumn("fitted", F.col("mean_y") + slope * dx)
        .select(
            "app", "day", F.exp(F.col("fitted") + bias_correction).alias("audience")
        )
        .filter(day >= 0)
    )
