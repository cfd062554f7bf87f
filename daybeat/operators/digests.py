"""Render the report's two text digests, with one row per line.

Template placeholders in braces refer to columns of the headline tables, prefixed with the row's
app, action or day. Pass a custom ``DigestTemplates`` to localize or rearrange a digest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.functions.numbers import value_if
from daybeat.functions.text import fill, format_decimal
from daybeat.operators.engagement import ACTIONS
from daybeat.operators.headlines import MILESTONE_DAYS
from daybeat.sources.schemas import APPS

AUDIENCE_TEMPLATE = """\
Audience

News feed
DAU {feed_last_day}: {feed_users}
DAU {feed_week_ago}: {feed_users_week_ago}
Change: {feed_change_pct}

Messenger
DAU {message_last_day}: {message_users}
DAU {message_week_ago}: {message_users_week_ago}
Change: {message_change_pct}

New users
From {week_start} to {last_day}: {new_users}
From {prev_week_start} to {week_ago}: {new_users_prev}
Change: {change_pct}

Retention
Day 1: {day1_retention_pct}
Day 7: {day7_retention_pct}
Day 14: {day14_retention_pct}
"""

ACTIVITY_TEMPLATE = """\
Activity

Likes on {like_last_day}: {like_total} ({like_per_user} per user)
Likes on {like_week_ago}: {like_total_week_ago} ({like_per_user_week_ago} per user)
Change: {like_change_pct}

Views on {view_last_day}: {view_total} ({view_per_user} per user)
Views on {view_week_ago}: {view_total_week_ago} ({view_per_user_week_ago} per user)
Change: {view_change_pct}

Messages on {message_last_day}: {message_total} ({message_per_user} per user)
Messages on {message_week_ago}: {message_total_week_ago} ({message_per_user_week_ago} per user)
Change: {message_change_pct}
"""


@dataclass(frozen=True)
class DigestTemplates:
    """Templates for both digests, plus the date format and the text shown for null values."""

    audience: str = AUDIENCE_TEMPLATE
    activity: str = ACTIVITY_TEMPLATE
    date_format: str = "dd-MM-yyyy"
    missing: str = "n/a"


ENGLISH_TEMPLATES = DigestTemplates()


def audience_digest(
    dau_wow: DataFrame,
    new_users_wow: DataFrame,
    milestones: DataFrame,
    templates: DigestTemplates = ENGLISH_TEMPLATES,
) -> DataFrame:
    """Render week-over-week DAU per app and new users, along with retention milestones."""
    labelled_milestones = milestones.withColumn(
        "day", F.concat(F.lit("day"), F.col("day").cast("string"))
    )
    metrics = new_users_wow.join(_pivot_headlines(dau_wow, "app", APPS), "as_of").join(
        _pivot_headlines(
            labelled_milestones, "day", [f"day{day}" for day in MILESTONE_DAYS]
        ),
        "as_of",
    )
    return _render_lines(metrics, "audience", templates.audience, templates)


def activity_digest(
    actions_wow: DataFrame, templates: DigestTemplates = ENGLISH_TEMPLATES
) -> DataFrame:
    """Render week-over-week likes, views and messages, in total and per user."""
    return _render_lines(
        _pivot_headlines(actions_wow, "action", ACTIONS),
        "activity",
        templates.activity,
        templates,
    )


def _pivot_headlines(df: DataFrame, pivot_col: str, values: list[str]) -> DataFrame:
    """Pivot a headline table to one row per report date, with columns named ``<value>_<metric>``."""
    metric_cols = [
        column for column in df.columns if column not in ("as_of", pivot_col)
    ]
    return df.groupBy("as_of").agg(
        *(
            value_if(F.col(pivot_col) == value, metric).alias(f"{value}_{metric}")
            for value in values
            for metric in metric_cols
        )
    )


def _render_lines(
    metrics: DataFrame, report: str, template: str, templates: DigestTemplates
) -> DataFrame:
    formatted_cols = {
        name: _format_value(name, dtype, templates)
        for name, dtype in metrics.dtypes
        if name != "as_of"
    }
    lines = F.posexplode(
        F.array(*(fill(line, formatted_cols) for line in template.splitlines()))
    )
    numbered_lines = metrics.withColumns(formatted_cols).select(
        "as_of", lines.alias("offset", "text")
    )
    return numbered_lines.select(
        "as_of",
        F.lit(report).alias("report"),
        (F.col("offset") + 1).alias("line_no"),
        "text",
    )


def _format_value(name: str, dtype: str, templates: DigestTemplates) -> Column:
    if dtype == "date":
        text = F.date_format(name, templates.date_format)
    elif dtype == "double":
        text = F.concat(
            format_decimal(F.col(name)), F.lit("%" if name.endswith("_pct") else "")
        )
    else:
        text = F.col(name).cast("string")
    return F.coalesce(text, F.lit(templates.missing))
