"""Incremental sessionization of feed events, where late events can extend or merge sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeat.operators.events import to_app_events
from daybeat.operators.sequences import merge_sessions, build_partial_sessions
from daybeat.sinks.layers import LayeredTable
from daybeat.sinks.merged import add_up
from daybeat.sources.schemas import FEED
from daybeat.streaming.live import LiveTable
from daybeat.workspace import materialize, new_temp_path


class LiveSessions(LiveTable):
    """Feed sessions, including those that are still open.

    Spark's session windows emit a session only after the watermark closes it, so the result table
    serves as the state instead. Each batch re-merges the sessions of its own users and writes only
    the changes: new sessions, plus retractions (negative counts) for the sessions they replace.
    """

    SOURCES = (FEED,)
    SCHEMA = (
        "user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, events bigint,"
        " likes bigint"
    )
    COUNTS = ("events", "likes")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._scratch = new_temp_path(spark, "batch")
        sum_counts = partial(add_up, counts=self.COUNTS)
        self._table = LayeredTable(
            spark, f"{folder}/result", self.SCHEMA, sum_counts, "user_id"
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return to_app_events(feed, "feed").select("app", "user_id", "action", "time")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partial_sessions = materialize(
            build_partial_sessions(batch).drop("views", "messages"), self._scratch
        )
        stored_sessions = add_up(self._table.changes_for(partial_sessions), self.COUNTS)
        merged_sessions = merge_sessions(
            stored_sessions.unionByName(partial_sessions)
        ).drop("session_no")
        retractions = stored_sessions.withColumns(
            {column: -F.col(column) for column in self.COUNTS}
        )
        self._table.add(
            add_up(merged_sessions.unionByName(retractions), self.COUNTS), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()
