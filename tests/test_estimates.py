"""Tests that compare sketch, sampling and bootstrap estimates with exact results."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from daybeat.jobs import audience, behaviour, estimates
from daybeat.jobs.inputs import JobInputs
from daybeat.jobs.sql import load_sql
from daybeat.operators import experiments, sketches, users
from daybeat.sources.schemas import FEED
from tests.support import day, collect_sorted, sample_dir, sql_rows, table


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def test_active_users_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:5]
        for row in sql_rows(load_sql("rolling_active_users"), data_dir)
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(estimates.approx_active_users(spark, data_dir))
    }
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }


def test_lifecycle_is_within_three_percent(spark, data_dir):
    exact = defaultdict(lambda: {"gone": 0, "new": 0, "retained": 0})
    for app, week, _, status, count in sql_rows(load_sql("weekly_lifecycle"), data_dir):
        exact[app, week][status] = count
    actual = collect_sorted(estimates.approx_weekly_lifecycle(spark, data_dir))
    assert {row[:2]: row[2:] for row in actual} == {
        key: pytest.approx(
            tuple(counts.values()), abs=0.03 * sum(map(abs, counts.values()))
        )
        for key, counts in exact.items()
    }


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    def make_activity(week_start, start_id, end_id):
        user_ids_df = spark.range(start_id, end_id).withColumnRenamed("id", "user_id")
        return user_ids_df.withColumns(
            {"app": F.lit("feed"), "date": F.lit(day(week_start))}
        )

    activity_df = make_activity("04-01", 0, 600_000).union(
        make_activity("04-08", 400_000, 900_000)
    )
    weekly_df = sketches.weekly_user_sketches(activity_df, day("04-08"))
    daily_df = sketches.daily_user_sketches(activity_df)
    assert weekly_df.agg(F.max(F.length("users"))).first()[0] < 520 * 1024
    assert daily_df.agg(F.max(F.length("users"))).first()[0] < 17 * 1024

    status_counts = collect_sorted(
        sketches.approx_weekly_lifecycle(weekly_df, day("04-08"))
    )[-1][2:]
    assert status_counts == pytest.approx(
        (-400_000, 300_000, 200_000), abs=0.03 * 900_000
    )
    active_user_counts = collect_sorted(sketches.approx_active_users(daily_df))[-1][2:]
    assert active_user_counts == pytest.approx((500_000, 500_000, 900_000), rel=0.05)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    query = f"SELECT app, received_at, time FROM ({load_sql('first_deliveries')})"
    for app, received_at, time in sql_rows(query, data_dir):
        if app in ("feed", "message") and time:
            bisect.insort(
                delays[app, received_at.date()], (received_at - time).total_seconds()
            )

    actual = collect_sorted(estimates.approx_delivery_delay(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(values) for key, values in delays.items()
    }
    for app, received_date, count, *percentiles in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = [
                n
                for n, delay in enumerate(delays[app, received_date], 1)
                if delay == value
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_heavy_hitters_have_no_false_negatives_or_positives(spark, data_dir):
    rows = collect_sorted(estimates.approx_heavy_hitters(spark, data_dir))
    for entity in ("user", "post"):
        ids = sql_rows(f"SELECT {entity}_id FROM feed_actions", data_dir)
        exact = Counter(key for (key,) in ids if key is not None)
        actual = {
            key: count for entity_type, key, count in rows if entity_type == entity
        }
        max_error = 0.001 * exact.total()
        assert {
            key for key, count in exact.items() if count >= 2 * max_error
        } <= actual.keys()
        assert all(
            abs(actual[key] - exact[key]) <= max_error <= exact[key] for key in actual
        )


def test_panel_samples_about_ten_percent_of_users_with_all_events(
    spark, data_dir, tmp_path
):
    select_list = "user_id, min(date), count(*) FILTER (app = 'feed'), count(*) FILTER (app = 'message')"
    all_users = sql_rows(
        f"SELECT {select_list} FROM ({load_sql('usable_events')}) GROUP BY 1", data_dir
    )
    panel = collect_sorted(audience.user_panel_sample(spark, data_dir, str(tmp_path)))
    assert set(panel) <= set(all_users)
    assert abs(len(panel) - len(all_users) / 10) <= 1.2 * math.sqrt(len(all_users)) + 1

    is_sampled = F.col("user_id").isin([row[0] for row in panel]) & F.isnotnull("time")
    messages_df = JobInputs(spark, data_dir).messages
    assert collect_sorted(JobInputs(spark, str(tmp_path)).messages) == collect_sorted(
        messages_df.filter(is_sampled)
    )
    assert (
        users.sample_by_user(messages_df.filter("gender = 1").repartition(3))
        .filter(~is_sampled)
        .isEmpty()
    )


def test_panel_does_not_overwrite_source_logs(spark, empty_dir):
    with pytest.raises(AnalysisException, match="already exists"):
        audience.user_panel_sample(spark, empty_dir, output_dir=empty_dir)


def test_bootstrap_matches_delta_method_and_is_deterministic(spark):
    data_dir = sample_dir("sf0.1")
    actual = collect_sorted(behaviour.experiment_bootstrap(spark, data_dir))
    assert [row[0] for row in actual] == [0, 1, 2, 3, 4]
    for group, user_count, rate, std_error, ci_low, ci_high in actual:
        per_user_query = f"""
            SELECT count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like')
            FROM feed_actions WHERE exp_group = {group} AND user_id IS NOT NULL
            GROUP BY user_id HAVING views > 0
        """
        views, likes = np.array(sql_rows(per_user_query, data_dir)).T
        delta_std_error = np.linalg.norm(likes - rate * views) / views.sum()
        assert (user_count, rate) == (len(views), likes.sum() / views.sum())
        assert std_error == pytest.approx(delta_std_error, rel=0.2)
        expected_ci = (rate - 1.96 * delta_std_error, rate + 1.96 * delta_std_error)
        assert (ci_low, ci_high) == pytest.approx(
            expected_ci, abs=0.75 * delta_std_error
        )

    repartitioned_df = JobInputs(spark, data_dir).feed.repartition(5)
    assert collect_sorted(experiments.experiment_bootstrap(repartitioned_df)) == actual


def test_bootstrap_of_single_user_has_zero_variance(spark):
    rows = [
        {"user_id": 1, "exp_group": -3, "action": action}
        for action in ("view", "view", "like")
    ]
    rows += [
        {"user_id": 2, "exp_group": -3, "action": "like"},
        {"user_id": 3, "action": "view"},
    ]
    result_df = experiments.experiment_bootstrap(table(spark, FEED, rows))
    assert collect_sorted(result_df) == [(-3, 1, 0.5, 0.0, 0.5, 0.5)]


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_active_users,
        estimates.approx_weekly_lifecycle,
        estimates.approx_delivery_delay,
        estimates.approx_heavy_hitters,
        audience.user_panel_sample,
        behaviour.experiment_bootstrap,
    ],
)
def test_empty_logs_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
