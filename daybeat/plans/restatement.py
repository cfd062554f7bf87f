"""Restate a published report and diff it against the previous version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.operators.posts import POST_TYPES
from daybeat.plans.report import Report
from daybeat.sinks.reports import ReportStore
from daybeat.workspace import materialize

# Maps each compared table to its (date, series, value) columns.
COMPARED_TABLES = {
    "dau_by_app": ("date", "app", "users"),
    "new_users_by_source": ("reg_date", "source", "new_users"),
    "daily_actions": ("date", "action", "total_actions"),
    "post_freshness_wide": ("date", "type", "posts"),
}


def restate_report(report: Report, store: ReportStore) -> DataFrame:
    """Republish a report and return the values that were changed, added or removed."""
    before_df = materialize(
        _read_published_values(store, report.period.dates, "value_before")
    )
    report.publish(store)
    after_df = _read_published_values(store, report.period.dates, "value_after")
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("as_of", "table_name", "date", "series")
        .agg(
            *(F.max(column).alias(column) for column in ("value_before", "value_after"))
        )
        .filter(~F.col("value_before").eqNullSafe(F.col("value_after")))
    )


def _read_published_values(
    store: ReportStore, dates: Sequence[date], value_name: str
) -> DataFrame:
    """Read the compared tables into a single long-format DataFrame."""
    tables = {name: store.read(name, dates) for name in COMPARED_TABLES}
    wide_df = tables["post_freshness_wide"]
    tables["post_freshness_wide"] = wide_df.unpivot(
        ["as_of", "date"], POST_TYPES, "type", "posts"
    )
    long_dfs = [
        tables[name].select(
            "as_of", F.lit(name), F.col(date_col).cast("date"), series_col, value_col
        )
        for name, (date_col, series_col, value_col) in COMPARED_TABLES.items()
    ]
    return reduce(DataFrame.union, long_dfs).toDF(
        "as_of", "table_name", "date", "series", value_name
    )
