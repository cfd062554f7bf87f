"""Evaluate the models on held-out data: baseline comparisons, data leakage and determinism."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybeat.jobs import predictions
from daybeat.jobs.inputs import JobInputs
from daybeat.jobs.sql import load_sql
from daybeat.models import campaigns, churn, forecast, likes, recommendations, segments
from daybeat.operators import events
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_feed_log,
    sort_rows,
    collect_sorted,
    sample_dir,
    sql_rows,
)

HOLDOUT_DATE = day("04-29")
EVENTS_SUBQUERY = f"({load_sql('usable_events')})"


@pytest.fixture(scope="module")
def sample(spark):
    return JobInputs(spark, sample_dir("sf0.01"))


def area_under_curve(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def log_loss(probabilities, labels) -> float:
    return -np.log(np.where(labels, probabilities, 1 - np.array(probabilities))).mean()


def test_churn_model_beats_active_days_baseline_without_leakage(spark, sample):
    rows = collect_sorted(predictions.churn_prediction(spark, sample.data_dir))
    expected_sql = f"""
        SELECT user_id, count(DISTINCT date) FILTER (date < '{HOLDOUT_DATE}') AS days,
               max(date) < '{HOLDOUT_DATE}'
        FROM {EVENTS_SUBQUERY} WHERE date BETWEEN '2024-04-22' AND '2024-05-05' GROUP BY 1 HAVING days > 0
    """
    assert [row[:3] for row in rows] == sorted(sql_rows(expected_sql, sample.data_dir))

    _, active_days, churned, probs = zip(*rows, strict=True)
    assert (
        area_under_curve(probs, churned)
        > area_under_curve(-np.array(active_days), churned) + 0.02
    )
    assert np.mean(probs) == pytest.approx(np.mean(churned), abs=0.1)

    train_df = sample.events.filter(F.col("date") < HOLDOUT_DATE).repartition(3)
    without_holdout_df = churn.predict_churn(train_df, day("04-22"))
    assert tuple(row[3] for row in collect_sorted(without_holdout_df)) == probs


def test_like_model_beats_base_rate_without_leakage(spark, sample):
    rows = collect_sorted(predictions.like_prediction(spark, sample.data_dir))
    expected_sql = f"""
        SELECT user_id, post_id, min(time) FILTER (action = 'view') AS seen,
               count(*) FILTER (action = 'like') > 0
        FROM {EVENTS_SUBQUERY} WHERE post_id IS NOT NULL GROUP BY 1, 2 HAVING seen >= '{HOLDOUT_DATE}'
    """
    assert [row[:4] for row in rows] == sorted(sql_rows(expected_sql, sample.data_dir))

    *_, liked, probs = zip(*rows, strict=True)
    assert log_loss(probs, liked) < 0.96 * log_loss(np.mean(liked), liked)

    is_holdout_like = events.is_like().eqNullSafe(True) & (
        F.col("date") >= HOLDOUT_DATE
    )
    without_holdout_df = likes.predict_likes(
        sample.post_events.filter(~is_holdout_like).repartition(3), HOLDOUT_DATE
    )
    assert tuple(row[4] for row in collect_sorted(without_holdout_df)) == probs


def split_likes(data_dir: str) -> tuple[dict, dict]:
    """Return training and held-out posts by user, holding out the latest of five or more likes."""
    posts_by_user = defaultdict(list)
    likes_sql = f"""
        SELECT user_id, post_id FROM {EVENTS_SUBQUERY} WHERE action = 'like' AND post_id IS NOT NULL
        GROUP BY user_id, post_id ORDER BY min(time), post_id
    """
    for user, post in sql_rows(likes_sql, data_dir):
        posts_by_user[user].append(post)
    return posts_by_user, {
        user: posts.pop() for user, posts in posts_by_user.items() if len(posts) >= 5
    }


def validate_recommendations(rows: list[tuple], training: dict, held_out: dict) -> dict:
    """Assert each list is complete, unseen and sorted by score; return the posts by user."""
    all_posts = set().union(*training.values())
    recs_by_user = {user: [] for user in held_out}
    for row in rows:
        recs_by_user[row[0]].append(row)
    for user, recs in recs_by_user.items():
        unseen = all_posts - set(training[user])
        assert [row[1] for row in recs] == list(range(1, min(10, len(unseen)) + 1))
        assert len({row[2] for row in recs} & unseen) == len(recs)
        assert recs == sorted(recs, key=lambda row: -row[3])
    return {user: [row[2] for row in recs] for user, recs in recs_by_user.items()}


def test_recommendations_beat_popularity_baseline_and_are_deterministic(spark, sample):
    rows = collect_sorted(predictions.post_recommendations(spark, sample.data_dir))
    training, held_out = split_likes(sample.data_dir)
    recs_by_user = validate_recommendations(rows, training, held_out)

    like_counts = Counter(post for posts in training.values() for post in posts)
    popular_posts = sorted(like_counts, key=lambda post: (-like_counts[post], post))
    hits = sum(post in recs_by_user[user] for user, post in held_out.items())
    baseline_hits = sum(
        post
        in [
            candidate for candidate in popular_posts if candidate not in training[user]
        ][:10]
        for user, post in held_out.items()
    )
    assert hits > 4 * baseline_hits
    assert (
        collect_sorted(
            recommendations.build_post_recommendations(
                sample.post_events.repartition(3)
            )
        )
        == rows
    )


def test_recommendation_lists_are_short_only_when_candidates_run_out(
    spark, awkward_dir
):
    rows = collect_sorted(predictions.post_recommendations(spark, awkward_dir))
    lengths = set(
        map(len, validate_recommendations(rows, *split_likes(awkward_dir)).values())
    )
    assert min(lengths) < max(lengths) == 10


def test_candidate_pruning_matches_brute_force_scores(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_TILE", 16)
    rng, num_topics = random.Random(2), 3
    like_dates = {
        (user, post): day("04-01") + timedelta(post // 20 + rng.randrange(3))
        for user in range(30)
        for post in rng.sample(range(150), rng.choice([3, 20, 135]))
    }
    weights = Counter()
    for (_, post), date in like_dates.items():
        for days_back, weight in enumerate(recommendations.DAY_WEIGHTS):
            weights[date - timedelta(days_back), post] += weight
    likes_per_post = Counter(post for _, post in like_dates)
    likes_per_topic = Counter(post % num_topics for _, post in like_dates)

    expected = []
    for user in range(30):
        user_likes = {
            post: date for (liker, post), date in like_dates.items() if liker == user
        }
        user_topic_counts = Counter(post % num_topics for post in user_likes)
        prior = recommendations.PRIOR_LIKES
        scores = []
        for post in likes_per_post.keys() - user_likes.keys():
            share = likes_per_topic[post % num_topics] / len(like_dates)
            affinity = (
                (user_topic_counts[post % num_topics] + prior * share)
                / (len(user_likes) + prior)
                / share
            )
            scores.append(
                max(
                    affinity * weights[max(user_likes.values()), post],
                    likes_per_post[post] / len(like_dates),
                )
            )
        expected += [
            (user, *entry) for entry in enumerate(sorted(scores, reverse=True)[:10], 1)
        ]

    rows = [(*pair, date) for pair, date in like_dates.items()]
    likes_df = spark.createDataFrame(rows, "user_id long, post_id long, date date")
    topics_df = spark.range(150).selectExpr(
        "id AS post_id", f"int(id % {num_topics}) AS topic"
    )
    with mock.patch.object(recommendations, "_post_topics", return_value=topics_df):
        result_df = recommendations.recommend_posts(
            likes_df, likes_df.select("user_id")
        )
    assert_same_rows(
        collect_sorted(result_df, "user_id", "position", "score"), expected
    )


def test_typical_users_get_same_recommendations_without_exploding_candidates(
    spark, monkeypatch
):
    rng = random.Random(3)
    rows = [
        (user, post, day("04-01") + timedelta(rng.randrange(2)))
        for user in range(40)
        for post in rng.sample(range(200), 8 if user else 150)
    ]
    likes_df = spark.createDataFrame(rows, "user_id long, post_id long, date date")
    topics_df = spark.range(200).selectExpr("id AS post_id", "int(id % 3) AS topic")
    monkeypatch.setattr(recommendations, "_post_topics", lambda *_: topics_df)
    with mock.patch.object(
        recommendations, "_unseen", wraps=recommendations._unseen
    ) as unseen_spy:
        recs = collect_sorted(
            recommendations.recommend_posts(likes_df, likes_df.select("user_id"))
        )
    searched_users = {
        row
        for call in unseen_spy.call_args_list
        for row in collect_sorted(call.args[0], "user_id")
    }
    assert searched_users == {(0,)} and len(recs) == 400

    monkeypatch.setattr(recommendations, "HEAD_LIKES", 0)
    assert (
        collect_sorted(
            recommendations.recommend_posts(likes_df, likes_df.select("user_id"))
        )
        == recs
    )


def test_salted_post_topic_aggregates_factors_from_all_shards(spark, monkeypatch):
    def fake_fit(_, ratings_df):
        """Return factors where the first shard strongly favours topic 0 and the rest topic 1."""
        is_first_shard = F.col("item") == F.hash(
            F.lit(7).cast("long"), F.lit(0).cast("long")
        )
        factor_vectors = [[2.0, 0.0] + [0.0] * 10, [0.0, 1.0] + [0.0] * 10]
        factors = F.when(is_first_shard, F.lit(factor_vectors[0])).otherwise(
            F.lit(factor_vectors[1])
        )
        item_factors_df = ratings_df.select(
            F.col("item").alias("id"), factors.alias("features")
        ).distinct()
        assert item_factors_df.count() == 5
        return mock.Mock(itemFactors=item_factors_df)

    monkeypatch.setattr(recommendations, "LIKES_PER_FACTOR", 20)
    monkeypatch.setattr(recommendations.ALS, "fit", fake_fit)
    likes_df = spark.range(100).selectExpr("id AS user_id", "7L AS post_id")
    assert collect_sorted(recommendations._post_topics(likes_df, 100, 0)) == [(7, 1)]


def test_segments_are_compact_and_deterministic(spark, sample):
    rows = collect_sorted(predictions.user_segments(spark, sample.data_dir))
    summary_sql = load_sql("user_activity_summary")
    totals_sql = (
        f"SELECT user_id, active_days, views, likes, messages_sent FROM ({summary_sql})"
    )
    assert [row[:5] for row in rows] == sorted(sql_rows(totals_sql, sample.data_dir))

    points = np.log1p(np.array(rows)[:, 1:5])
    labels = np.array(rows)[:, 5]
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    assert collect_sorted(segments.segment_users(sample.events.repartition(3))) == rows


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    rows = collect_sorted(predictions.dau_forecast(spark, sample.data_dir))
    dau_sql = f"SELECT app, country, date, count(DISTINCT user_id) FROM {EVENTS_SUBQUERY} GROUP BY ALL"
    actual_dau = Counter(
        {row[:3]: row[3] for row in sql_rows(dau_sql, sample.data_dir)}
    )
    series_keys = {key[:2] for key in actual_dau if key[2] < HOLDOUT_DATE}
    forecast_dates = [HOLDOUT_DATE + timedelta(days) for days in range(7)]
    assert [row[:5] for row in rows] == sort_rows(
        (*key, date, actual_dau[(*key, date)], actual_dau[(*key, date - timedelta(7))])
        for key in series_keys
        for date in forecast_dates
    )

    actual, week_ago, predicted = np.array([row[3:] for row in rows]).T
    assert abs(predicted - actual).sum() < abs(week_ago - actual).sum()
    without_holdout_df = forecast.forecast_dau(
        sample.events.filter(F.col("date") < HOLDOUT_DATE), HOLDOUT_DATE
    )
    assert [row[5] for row in collect_sorted(without_holdout_df)] == list(predicted)


def test_forecast_is_robust_to_outage_and_campaign_outliers(spark):
    rows = []
    for days_back in range(1, 43):
        baseline_dau = 30 if days_back % 7 in (1, 2) else 10
        users = range({4: 0, 10: 200}.get(days_back, baseline_dau))
        rows += [
            (user, 1, "view", at("04-29 12:00") - timedelta(days_back))
            for user in users
        ]
    result_df = forecast.forecast_dau(
        events.to_app_events(make_feed_log(spark, rows), "feed"), HOLDOUT_DATE
    )
    assert [row[5] for row in collect_sorted(result_df)] == [10, 10, 10, 10, 10, 30, 30]


def test_forecast_uses_older_history_and_tolerates_outlier_timestamps(spark):
    sundays = [at("04-28 12:00") - timedelta(weeks=weeks) for weeks in range(10, 14)]
    mondays = [at("04-22 12:00") - timedelta(weeks=weeks) for weeks in range(14)]
    rows = [(user, 1, "view", time) for time in sundays for user in range(30)]
    rows += [(user, 1, "view", time) for time in mondays for user in range(10)]
    rows += [
        (1, 1, "view", at("01-01 12:00").replace(year=year)) for year in (1, 2020, 9999)
    ]
    events_df = events.to_app_events(make_feed_log(spark, rows), "feed")
    actual = collect_sorted(forecast.forecast_dau(events_df, HOLDOUT_DATE))
    assert (actual[0][5], actual[6][5]) == (10, 30)
    assert all(10 <= row[5] < 12 for row in actual[1:6])


def test_detects_campaigns_and_attributes_incremental_users(spark):
    """The baseline is 10 new users a day, 5 retained. A campaign day adds 90, 9 retained."""
    campaign_days, rows = {30, 31, 57}, []
    for offset in range(60):
        first_seen = at("03-01 12:00") + timedelta(offset)
        for source, first_id in (("ads", 0), (None, 500)):
            for i in range(100 if source and offset in campaign_days else 10):
                user = offset * 1_000 + first_id + i
                is_retained = i < 5 or i % 10 == 0
                rows.append((user, 1, "view", first_seen, source))
                rows.append(
                    (
                        user,
                        1,
                        "view",
                        first_seen + timedelta(8 if is_retained else 2),
                        "organic",
                    )
                )

    events_df = events.to_app_events(make_feed_log(spark, rows), "feed")
    assert [
        row[:9]
        for row in collect_sorted(
            campaigns.estimate_campaign_impact(events_df, day("04-30"))
        )
    ] == [
        ("ads", day("03-31"), day("04-01"), 200, 20.0, 180.0, 28, 10.0, 18.0),
        ("ads", day("04-27"), day("04-27"), 100, 10.0, 90.0, None, None, None),
    ]
    next_year_df = events_df.withColumn("time", F.col("time") + timedelta(364)).drop(
        "date"
    )
    no_cutoff_rows = collect_sorted(
        campaigns.estimate_campaign_impact(events.to_app_events(next_year_df, "feed"))
    )
    assert [(row[1].year, row[5], row[8]) for row in no_cutoff_rows] == [
        (2025, 180, 18),
        (2025, 90, None),
    ]


def test_launch_is_not_detected_as_campaign(spark, sample):
    result_df = predictions.campaign_impact(spark, sample.data_dir)
    assert [row[:3] for row in collect_sorted(result_df)] == [
        ("ads", day("04-18"), day("04-18"))
    ]


def test_models_handle_single_user_without_history(spark):
    rows = [(1, 1, "view", "04-23 10:00"), (1, 2, "view", "04-30 10:00")]
    events_df = events.post_events(make_feed_log(spark, rows))
    assert collect_sorted(churn.predict_churn(events_df, day("04-22"))) == [
        (1, 1, False, 0.5)
    ]
    assert 0 < likes.predict_likes(events_df, HOLDOUT_DATE).first().like_probability < 1
    assert collect_sorted(segments.segment_users(events_df)) == [(1, 2, 2, 0, 0, 0)]


@pytest.mark.parametrize(
    "job",
    [
        predictions.churn_prediction,
        predictions.like_prediction,
        predictions.post_recommendations,
        predictions.user_segments,
        predictions.dau_forecast,
        predictions.campaign_impact,
    ],
)
def test_empty_logs_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
