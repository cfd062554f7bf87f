"""Access to the input tables in a data directory."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daybeat.operators.events import (
    to_app_events,
    get_week_over_week_rows,
    daily_rollup,
    post_events,
    union_app_events,
)
from daybeat.sources.readers import read_files
from daybeat.sources.schemas import DELIVERIES, FEED, MESSAGES, TableSchema

# Report date of the sample tables, used when a Python caller omits ``as_of``. Jobs never read the
# system clock, which keeps results reproducible. The CLI always requires an explicit date.
DEFAULT_AS_OF = date(2024, 5, 6)


class JobInputs:
    """Lazily reads and validates the input tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, schema: TableSchema) -> str:
        return f"{self.data_dir}/{schema.name}.parquet"

    def table(self, schema: TableSchema) -> DataFrame:
        return read_files(self.spark, schema, self.path(schema))

    @cached_property
    def feed(self) -> DataFrame:
        return self.table(FEED)

    @cached_property
    def messages(self) -> DataFrame:
        return self.table(MESSAGES)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table(DELIVERIES)

    @property
    def events(self) -> DataFrame:
        return union_app_events(self.feed, self.messages)

    @property
    def feed_events(self) -> DataFrame:
        return to_app_events(self.feed, "feed")

    @property
    def message_events(self) -> DataFrame:
        return to_app_events(self.messages, "message")

    @property
    def post_events(self) -> DataFrame:
        return post_events(self.feed)

    def compared_activity(self, as_of: date) -> DataFrame:
        """Return the daily rollup for the two days the ``as_of`` report compares week over week."""
        _, activity_df = get_week_over_week_rows(daily_rollup(self.events), as_of)
        return activity_df
