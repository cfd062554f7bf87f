"""Report dates and their lookback windows."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class ReportPeriod:
    """One or more report dates, called ``as_of``.

    A report includes events dated up to its ``as_of``. Its daily series cover the ``days`` full
    days before that date, and its retention tracks the cohorts of the last ``cohort_days`` days.

    Report metrics aggregate the logs to daily counts before replicating those counts per report
    date, so a backfill of many dates scans the logs no more than a single run does.
    """

    def __init__(
        self, as_of: date | Iterable[date], days: int = 31, cohort_days: int = 20
    ):
        self.dates = [as_of] if isinstance(as_of, date) else sorted(set(as_of))
        if not self.dates:
            raise ValueError("a report period needs at least one date")
        self.days = days
        self.cohort_days = cohort_days

    @property
    def latest(self) -> date:
        """The latest report date. No report includes events after it."""
        return self.dates[-1]

    @property
    def first_day(self) -> date:
        """The first day that appears in any daily series."""
        return self.dates[0] - timedelta(self.days)

    @property
    def last_day(self) -> date:
        """The last day that appears in any daily series."""
        return self.latest - timedelta(1)

    @property
    def first_cohort(self) -> date:
        """The earliest cohort date tracked by any report."""
        return self.dates[0] - timedelta(self.cohort_days)

    def covers(self, column: str) -> Column:
        """Return a date filter spanning all daily series, using literals for predicate pushdown."""
        return F.col(column).between(self.first_day, self.last_day)

    def needs_days(self, column: str) -> Column:
        """Match dates that a report needs at daily granularity, individually or in a partial week."""
        date_ranges: list[list[date]] = []
        for as_of in self.dates:
            start = as_of - timedelta(max(self.days, self.cohort_days))
            if not date_ranges or start > date_ranges[-1][1]:
                date_ranges.append([start, as_of])
            date_ranges[-1][1] = as_of + timedelta(6 - as_of.weekday())
        return reduce(
            operator.or_, (F.col(column).between(*bounds) for bounds in date_ranges)
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``as_of``."""
        return self.spread(spark.range(1, numPartitions=1)).select("as_of")

    def spread(self, summary: DataFrame) -> DataFrame:
        """Replicate a pre-aggregated table once per report date, adding an ``as_of`` column."""
        date_literals = ", ".join(f"DATE '{day}'" for day in self.dates)
        return summary.selectExpr(f"explode(array({date_literals})) AS as_of", "*")

    def windows(self, summary: DataFrame, column: str) -> DataFrame:
        """For each report date, return the rows whose ``column`` falls in its lookback window."""
        return self.spread(summary).filter(
            F.datediff("as_of", column).between(1, self.days)
        )
