"""Labelled data series for the report's two figures, usable with any charting tool."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.text import recode
from daybeat.operators.engagement import RATE_COLUMN_BY_ACTION
from daybeat.operators.lifecycle import STATUSES
from daybeat.operators.posts import POST_TYPES


class Legend(NamedTuple):
    """Display labels by series name, with a default label for unmapped series."""

    names: Mapping[str, str]
    default: str


@dataclass(frozen=True)
class Legends:
    """Legends for all panels. Override them to localize the figures."""

    apps: Legend = Legend({"feed": "News feed"}, "Messenger")
    sources: Legend = Legend({"ads": "Ads"}, "Organic")
    statuses: Legend = Legend({"gone": "Gone", "new": "New"}, "Old")
    actions: Legend = Legend({"like": "Like", "message": "Message"}, "View")
    rates: Legend = Legend(
        {
            "likes_per_user": "Likes per feed user",
            "views_per_user": "Views per feed user",
        },
        "Messages sent per messenger user",
    )
    posts: Legend = Legend({"new": "New"}, "Old")


ENGLISH_LEGENDS = Legends()


class _Panel(NamedTuple):
    kind: str
    points: DataFrame
    legend: Legend


def audience_chart_series(
    dau: DataFrame,
    new_users: DataFrame,
    feed_lifecycle: DataFrame,
    message_lifecycle: DataFrame,
    legends: Legends = ENGLISH_LEGENDS,
) -> DataFrame:
    """Build the series for four panels: DAU, new users, and each app's weekly lifecycle."""
    return _build_figure(
        "audience",
        _Panel("line", _series_from_long(dau, "date", "app", "users"), legends.apps),
        _Panel(
            "line",
            _series_from_long(new_users, "reg_date", "source", "new_users"),
            legends.sources,
        ),
        *(
            _Panel(
                "stacked_bar",
                _series_from_wide(lifecycle, "current_week", STATUSES),
                legends.statuses,
            )
            for lifecycle in (feed_lifecycle, message_lifecycle)
        ),
    )


def activity_chart_series(
    actions: DataFrame,
    per_user: DataFrame,
    posts: DataFrame,
    legends: Legends = ENGLISH_LEGENDS,
) -> DataFrame:
    """Build the series for three panels: action totals, actions per user, and new vs. old posts."""
    return _build_figure(
        "activity",
        _Panel(
            "line",
            _series_from_long(actions, "date", "action", "total_actions"),
            legends.actions,
        ),
        _Panel(
            "line",
            _series_from_wide(per_user, "date", list(RATE_COLUMN_BY_ACTION.values())),
            legends.rates,
        ),
        _Panel(
            "stacked_bar", _series_from_wide(posts, "date", POST_TYPES), legends.posts
        ),
    )


def _series_from_long(
    df: DataFrame, x_col: str, series_col: str, value_col: str
) -> DataFrame:
    return df.select(
        "as_of",
        F.col(x_col).cast("date").alias("x"),
        F.col(series_col).alias("series"),
        F.col(value_col).cast("double").alias("value"),
    )


def _series_from_wide(df: DataFrame, x_col: str, series_cols: list[str]) -> DataFrame:
    return _series_from_long(
        df.unpivot(["as_of", x_col], series_cols, "series", "value"),
        x_col,
        "series",
        "value",
    )


def _build_figure(report: str, *panels: _Panel) -> DataFrame:
    panel_dfs = [
        panel.points.select(
            "as_of",
            F.lit(report).alias("report"),
            F.lit(panel_number).alias("panel"),
            F.lit(panel.kind).alias("kind"),
            "x",
            "series",
            recode(F.col("series"), *panel.legend).alias("label"),
            "value",
        )
        for panel_number, panel in enumerate(panels, start=1)
    ]
    panel_window = Window.partitionBy("as_of", "panel")
    return reduce(DataFrame.unionByName, panel_dfs).withColumns(
        {"x_min": F.min("x").over(panel_window), "x_max": F.max("x").over(panel_window)}
    )
