"""Test job boundary conditions on small inputs with hand-calculated expected results."""

import math

import pytest

from daybeat.jobs import audience, behaviour, loading, network, reports
from tests.support import (
    assert_same_rows,
    at,
    day,
    rows_to_dicts,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on feed and message tuples and returns its sorted rows."""

    def run_job(job, feed=(), messages=(), extra_cols="source", **tables):
        data_dir = write_tables(
            tmp_path,
            feed_actions=rows_to_dicts(
                feed, f"user_id post_id action time {extra_cols}"
            ),
            message_actions=rows_to_dicts(
                messages, f"user_id receiver_id time {extra_cols}"
            ),
            **tables,
        )
        return collect_sorted(job(spark, data_dir))

    return run_job


def test_gap_of_exactly_thirty_minutes_continues_session(run):
    feed = [(1, 5, "view", "04-01 23:45")] * 2 + [(1, 5, "like", "04-02 00:45:01")]
    feed += [(1, None, "Like", "04-02 01:15:01"), (1, 5, "view", None)]
    assert run(behaviour.user_sessions, feed, [(1, 2, "04-02 00:15")]) == [
        (1, 1, at("04-01 23:45"), at("04-02 00:15"), 3, 2, 0, 1),
        (1, 2, at("04-02 00:45:01"), at("04-02 01:15:01"), 2, 0, 1, 0),
    ]


def test_like_is_attributed_to_latest_view_at_or_before_it(run):
    views = ["03-01 10:00", "04-01 10:00:00.500", "04-01 12:00", "04-01 12:00:01"]
    likes = ["03-31 10:00", "04-01 10:00:02", "04-01 12:00", "04-01 12:00"]
    feed = [(1, 5, "view", time) for time in views] + [
        (1, 5, "like", time) for time in likes
    ]
    feed += [(1, 6, "like", "04-01 12:00"), (2, 5, "like", "04-01 12:00")]
    assert run(behaviour.like_attribution, feed) == [
        (1, 5, at("03-31 10:00"), 1, at("03-01 10:00"), 30 * 86_400.0),
        (1, 5, at("04-01 10:00:02"), 1, at("04-01 10:00:00.500"), 1.5),
        (1, 5, at("04-01 12:00"), 2, at("04-01 12:00"), 0.0),
        (1, 6, at("04-01 12:00"), 1, None, None),
        (2, 5, at("04-01 12:00"), 1, None, None),
    ]


def test_burst_window_excludes_events_exactly_sixty_seconds_earlier(run):
    feed = [(user, 5, None, "04-01 23:59:30") for user in (1, 2)] * 10
    messages = [(1, 9, "04-02 00:00:30"), (2, 9, "04-02 00:00:29.999")] * 10
    messages += [(2, 9, "04-03 08:00")] * 20
    flagged_accounts = run(behaviour.automated_accounts, feed, messages)
    assert flagged_accounts == [(2, 20, at("04-02 00:00:29.999"), 40, 40 / 60)]


def test_sender_change_counts_as_reply_with_ties_ordered_by_sender_id(run):
    conversation = [(2, 1, "04-01 10:00"), (2, 1, "04-01 10:01"), (1, 2, "04-01 10:01")]
    conversation += [(1, 2, "04-03 10:01"), (1, 2, "04-03 10:01")]
    other_messages = [(4, 3, "04-01 10:00"), (5, 5, "04-01 10:00"), (3, 4, None)]
    assert run(
        network.message_conversations, messages=conversation + other_messages
    ) == [
        (
            1,
            2,
            3,
            2,
            at("04-01 10:00"),
            at("04-03 10:01"),
            3,
            (60 + 0 + 2 * 86_400) / 3,
        ),
        (3, 4, 0, 1, at("04-01 10:00"), at("04-01 10:00"), 0, None),
    ]


def test_funnel_requires_ordered_steps_within_168_hours(run):
    sunday, week_later = "04-07 12:00", "04-14 12:00"
    feed = [(user, 5, "view", sunday, "ads") for user in (1, 2, 3)]
    feed += [(1, 6, "like", sunday, None), (2, 5, "like", week_later, "organic")]
    feed += [(3, 5, "like", "04-14 11:59:59", "ads")]
    feed += [(4, 5, "like", "04-08 00:00", None), (4, 5, "view", "04-08 00:01", "ads")]
    messages = [(1, 9, sunday, "organic"), (3, 9, "04-08 12:00"), (3, 9, week_later)]
    assert run(audience.new_user_funnel, feed, messages) == [
        (day("04-01"), "ads", 3, 3, 2, 1),
        (day("04-08"), None, 1, 1, 0, 0),
    ]


def test_user_churns_after_exactly_fourteen_inactive_days(run):
    dates = {
        1: ["04-22"],
        2: ["04-23"],
        3: ["04-01", "04-03", "05-07"],
        4: ["04-01", "05-06"],
    }
    feed = [
        (user, 5, "view", f"{date} 23:00", "ads")
        for user in dates
        for date in dates[user]
    ]
    expected = [
        ("ads", 0, 4, 1, 1, 3 / 4),
        ("ads", 2, 2, 1, 0, 3 / 8),
        ("ads", 35, 1, 0, 1, 3 / 8),
    ]
    assert_same_rows(run(audience.user_survival, feed), expected)


def test_cube_counts_user_in_each_segment_but_once_per_subtotal(run):
    feed = [
        (1, 5, "view", "04-01 10:00", "ads", os_name, "NL")
        for os_name in ("iOS", "iOS", None)
    ]
    messages = [(2, 1, "04-01 23:59:59", "ads", "iOS", "NL")]
    rows = run(
        audience.dau_segment_cube, feed, messages, extra_cols="source os country"
    )
    counts_by_segment = {row[1:6]: row[6:] for row in rows}
    assert len(rows) == 4 * (1 + 2 + 2 + 3)
    assert counts_by_segment["total", None, None, None, None] == (2, 4)
    assert counts_by_segment["os", None, None, "iOS", None] == (2, 3)
    assert counts_by_segment["os", None, None, None, None] == (1, 1)
    assert counts_by_segment["app,country", "feed", None, None, "NL"] == (1, 3)
    assert counts_by_segment["app,source,os,country", "feed", "ads", "iOS", "NL"] == (
        1,
        2,
    )


def test_welch_statistic_uses_per_user_like_rates(run):
    users = [
        (1, 0, 1, 0),
        (2, 0, 4, 2),
        (3, 1, 1, 1),
        (1, 1, 1, 2),
        (4, 1, 0, 3),
        (5, 2, 2, 1),
    ]
    feed = [
        (user, 5, action, "04-07 23:59", group)
        for user, group, views, likes in users
        for action in ["view"] * views + ["like"] * likes
    ]
    assert_same_rows(
        run(behaviour.experiment_like_rate, feed, extra_cols="exp_group"),
        [
            (day("04-01"), 0, 2, 0.25, 0.125, None),
            (day("04-01"), 1, 2, 1.5, 0.5, 1.25 / math.sqrt(0.125 / 2 + 0.5 / 2)),
            (day("04-01"), 2, 1, 0.5, None, None),
        ],
    )


def test_no_alert_at_exactly_half_or_twice_the_baseline(run):
    baseline_dates = ["03-29", "03-30", "03-31", "04-01"]
    hourly_users = {
        (date, hour): 4 for date in baseline_dates for hour in range(10, 15)
    }
    hourly_users |= {
        ("04-05", 10): 2,
        ("04-05", 11): 1,
        ("04-05", 12): 8,
        ("04-05", 13): 9,
    }
    feed = [
        (user, 5, "view", f"{date} {hour}:59:59")
        for (date, hour), user_count in hourly_users.items()
        for user in range(user_count)
    ]
    rows = run(loading.intraday_alerts, feed * 2)
    assert len(rows) == 1488
    assert [row[2:] for row in rows[10:16]] == [
        *[(2, 4, "none"), (1, 4, "drop"), (8, 4, "none")],
        *[(9, 4, "spike"), (0, 4, "drop"), (0, 0, "none")],
    ]


def test_late_event_restates_affected_metrics(run):
    event = {
        "event_key": 1,
        "app": "feed",
        "user_id": 1,
        "post_id": 5,
        "action": "like",
    }
    deliveries = [
        event
        | {
            "delivery_id": 2,
            "received_at": at("05-02 10:00"),
            "time": at("04-20 10:00"),
        },
        event
        | {
            "delivery_id": 1,
            "received_at": at("05-03 10:00"),
            "time": at("04-10 10:00"),
        },
    ]
    feed = [(1, 5, "view", "05-01 10:00")]
    assert run(reports.daily_report_restate, feed, event_deliveries=deliveries) == [
        ("daily_actions", day("04-20"), "like", None, 1),
        ("dau_by_app", day("04-20"), "feed", None, 1),
        ("new_users_by_source", day("04-20"), None, None, 1),
        ("new_users_by_source", day("05-01"), None, 1, None),
        ("post_freshness_wide", day("04-20"), "new", None, 1),
        ("post_freshness_wide", day("04-20"), "old", None, 0),
        ("post_freshness_wide", day("05-01"), "new", 1, 0),
        ("post_freshness_wide", day("05-01"), "old", 0, 1),
    ]
