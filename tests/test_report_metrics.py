"""Test the report's metric definitions on logs small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybeat import ReportPeriod
from daybeat.functions.numbers import percent_change
from daybeat.functions.text import fill, format_decimal
from daybeat.operators import charts, digests, events, headlines, lifecycle, retention
from daybeat.plans.report import Report
from tests.support import day, make_feed_log, make_message_log, collect_sorted

PERIOD = ReportPeriod(day("05-06"))

FEED = [
    (1, 10, "view", "04-04 23:59:59", "organic"),  # just before the daily series begins
    (
        1,
        10,
        "view",
        "04-05 00:00:00",
        "organic",
    ),  # so neither this user nor this post is new
    (
        1,
        11,
        "view",
        "04-28 10:00:00",
        "organic",
    ),  # reactivated user counts as new that week
    (2, 11, "view", "04-28 11:00:00", "ads"),
    (2, 11, "like", "04-28 11:01:00", "ads"),
    (2, 11, "view", "04-29 00:00:00", "ads"),  # exactly on a week boundary
    (3, 12, "view", "04-29 09:00:00", "ads"),  # first seen in the messenger
    (2, 12, "view", "05-05 08:00:00", "ads"),
    (2, 12, "view", "05-05 08:00:00", "ads"),  # duplicate rows are counted
    (4, 13, "view", "05-05 12:00:00", "organic"),
    (5, 13, "view", "05-05 13:00:00", "ads"),
    (4, 13, "like", "05-05 23:59:59", "organic"),
    (
        4,
        13,
        "view",
        "05-06 09:00:00",
        "ads",
    ),  # on the report date, with a second source
    (6, 14, "view", "05-07 00:00:00", "organic"),  # after the report date
    (None, 15, "view", "05-05 10:00:00", "ads"),
    (9, 15, "view", None, "ads"),
]
MESSAGES = [
    (3, 9, "04-28 12:00:00", "ads"),  # receiving a message doesn't make user 9 active
    (3, 2, "04-28 12:05:00", "ads"),
    (
        2,
        3,
        "04-29 10:00:00",
        "ads",
    ),  # active in both apps, so the cohort peaks on day 1
    (7, 1, "05-01 10:00:00", "organic"),  # a day without feed events
    (3, 2, "05-05 10:00:00", "ads"),
]

EXPECTED = {
    "dau_by_app": [
        (day("04-05"), "feed", 1),
        (day("04-28"), "feed", 2),
        (day("04-28"), "message", 1),
        (day("04-29"), "feed", 2),
        (day("04-29"), "message", 1),
        (day("05-01"), "message", 1),
        (day("05-05"), "feed", 3),
        (day("05-05"), "message", 1),
    ],
    "new_users_by_source": [
        (day("04-28"), "ads", 2),
        (day("05-01"), "organic", 1),
        (day("05-05"), "ads", 2),
        (day("05-05"), "organic", 1),
    ],
    "retention_curve": [
        (0, "ads", 0.8334),
        (0, "organic", 1),
        (1, "ads", 1),
        (7, "ads", 0.6667),
    ],
    "lifecycle_wide_feed": [
        ("2024-04-01", 0, 1, 0),
        ("2024-04-08", -1, 0, 0),
        ("2024-04-22", 0, 2, 0),
        ("2024-04-29", -1, 3, 1),
        ("2024-05-06", -3, 0, 1),
    ],
    "lifecycle_wide_message": [
        ("2024-04-22", 0, 1, 0),
        ("2024-04-29", 0, 2, 1),
        ("2024-05-06", -3, 0, 0),
    ],
    "actions_per_user": [
        (day("04-05"), 0, 1, 0),
        (day("04-28"), 0.5, 1, 2),
        (day("04-29"), 0, 1, 1),
        (day("05-05"), 1 / 3, 4 / 3, 1),
    ],
    "post_freshness_wide": [
        ("2024-04-05", 0, 1),
        ("2024-04-28", 1, 0),
        ("2024-04-29", 1, 1),
        ("2024-05-05", 1, 1),
    ],
    "dau_wow": [
        ("feed", day("05-05"), day("04-28"), 3, 2, 50.0),
        ("message", day("05-05"), day("04-28"), 1, 1, 0.0),
    ],
    "new_users_wow": [
        (day("05-05"), day("04-29"), day("04-28"), day("04-22"), 4, 2, 100.0)
    ],
    "retention_milestones": [(1, 100.0), (7, 66.7), (14, None)],
    "actions_wow": [
        ("like", day("05-05"), day("04-28"), 1, 1, 0.3, 0.5, 0.0),
        ("message", day("05-05"), day("04-28"), 1, 2, 1.0, 2.0, -50.0),
        ("view", day("05-05"), day("04-28"), 4, 2, 1.3, 1.0, 100.0),
    ],
}


@pytest.fixture(scope="module")
def report(spark):
    feed_df = make_feed_log(spark, FEED)
    messages_df = make_message_log(spark, MESSAGES)
    return Report(
        events.union_app_events(feed_df, messages_df),
        events.post_events(feed_df),
        PERIOD,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_table_matches_hand_calculation(report, name):
    assert collect_sorted(report[name].drop("as_of")) == EXPECTED[name]


def test_retention_is_relative_to_cohort_peak_and_counts_both_apps(report):
    cohorts_df = retention.cohort_retention(report.activity, PERIOD)
    oldest_cohort_df = cohorts_df.filter(F.col("reg_date") == day("04-28"))
    actual = collect_sorted(
        oldest_cohort_df, "day", "active_users", "max_users", "cohort_retention"
    )
    assert actual == [(0, 2, 3, 0.6667), (1, 3, 3, 1.0), (7, 2, 3, 0.6667)]


def test_audience_digest_formats_metrics_and_missing_values(report):
    lines = [
        text for _, text in collect_sorted(report["audience_digest"], "line_no", "text")
    ]
    assert lines[2:6] == [
        "News feed",
        "DAU 05-05-2024: 3",
        "DAU 28-04-2024: 2",
        "Change: 50.0%",
    ]
    assert lines[13] == "From 29-04-2024 to 05-05-2024: 4"
    assert lines[-3:] == ["Day 1: 100.0%", "Day 7: 66.7%", "Day 14: n/a"]


def test_templates_and_legends_can_be_overridden(report):
    templates = digests.DigestTemplates(
        activity="{like_last_day}: {like_total} ❤", date_format="d.M."
    )
    digest_df = digests.activity_digest(report["actions_wow"], templates)
    assert collect_sorted(digest_df, "text") == [("5.5.: 1 ❤",)]

    legends = charts.Legends(posts=charts.Legend({"new": "Neu"}, "Alt"))
    translated_report = Report(report.activity, report.posts, PERIOD, legends=legends)
    labels_df = (
        translated_report["activity_chart_series"]
        .filter("panel = 3")
        .select("series", "label")
    )
    assert collect_sorted(labels_df.distinct()) == [("new", "Neu"), ("old", "Alt")]


def test_template_with_unknown_placeholder_raises(spark):
    with pytest.raises(ValueError, match="unknown figure 'userz'"):
        fill("{userz}", ["users"])


@pytest.mark.parametrize(
    ("current", "previous", "decimals", "printed"),
    [
        (17, 16, 1, "6.2"),  # round half to even
        (9_999, 10_000, 1, "0.0"),  # not -0.0
        (19_175, 19_017, 1, "0.8"),
        (12_890, 12_901, 1, "-0.1"),
        (6_864, 7_248, 2, "-5.3"),
        (411, 400, 2, "2.75"),
        (477, 500, 2, "-4.6"),
        (2_000_001, 1, 1, "200000000.0"),  # no scientific notation
        (5, 0, 1, None),
    ],
)
def test_percent_change_is_formatted_as_plain_decimal(
    spark, current, previous, decimals, printed
):
    change = percent_change(F.lit(current), F.lit(previous), decimals)
    assert spark.range(1).select(format_decimal(change)).first()[0] == printed


def test_dau_wow_uses_latest_date_across_apps(spark):
    as_of = day("05-06")
    rows = [
        (as_of, day("05-03"), "message", 3),
        (as_of, day("05-02"), "feed", 8),
        (as_of, day("04-26"), "feed", 4),
    ]
    dau_df = spark.createDataFrame(
        rows, "as_of date, date date, app string, users long"
    )
    assert collect_sorted(headlines.dau_wow(dau_df, PERIOD).drop("as_of")) == [
        ("feed", day("05-03"), day("04-26"), None, 4, None),
        ("message", day("05-03"), day("04-26"), 3, None, None),
    ]


def test_report_period_requires_at_least_one_date():
    with pytest.raises(ValueError, match="at least one date"):
        ReportPeriod([])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    visits=st.lists(
        st.tuples(st.integers(1, 4), st.integers(0, 40)), min_size=5, max_size=30
    ),
    report_days=st.sets(st.integers(0, 45), min_size=1, max_size=4),
)
def test_weekly_lifecycle_matches_set_based_reference(spark, visits, report_days):
    monday = datetime(2024, 4, 1)
    feed_df = make_feed_log(
        spark, [(user, 1, "view", monday + timedelta(n)) for user, n in visits]
    )
    period = ReportPeriod(monday.date() + timedelta(n) for n in report_days)

    expected = []
    for report_day in report_days:
        previous_users = set()
        for week in range(report_day // 7 + 1):
            current_users = {
                user for user, n in visits if n // 7 == week and n <= report_day
            }
            counts = {
                "new": len(current_users - previous_users),
                "retained": len(current_users & previous_users),
            }
            counts["gone"] = -len(previous_users - current_users)
            dates = (
                monday.date() + timedelta(report_day),
                monday.date() + timedelta(weeks=week),
            )
            expected += [
                (*dates, status, count) for status, count in counts.items() if count
            ]
            previous_users = current_users

    lifecycle_df = lifecycle.weekly_lifecycle(
        events.to_app_events(feed_df, "feed"), period
    )
    assert collect_sorted(
        lifecycle_df, "as_of", "current_week", "status", "users"
    ) == sorted(expected)
