"""Live tables that consume the delivery queue. Queue files must appear in arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeat.operators.deliveries import delivered_events
from daybeat.plans.late_events import StoredLogs
from daybeat.sinks.ledger import DeliveryLedger
from daybeat.sources.schemas import DELIVERIES
from daybeat.streaming.live import LiveCounts, LiveTable

# Each daily report first runs at 11:00 on the following day.
REPORT_DEADLINE = timedelta(days=1, hours=11)


class LiveIngest(LiveTable):
    """Writes each event exactly once: to its app's log if valid, otherwise to quarantine."""

    SOURCES = (DELIVERIES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.logs = StoredLogs(spark, folder)

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.logs.merge(batch)

    def read(self) -> DataFrame:
        delivery_columns = ["event_key", "delivery_id", "received_at", "status", "app"]
        event_columns = [
            "user_id",
            "post_id",
            "receiver_id",
            "action",
            "time",
            "source",
        ]
        return self.logs.deliveries().select(*delivery_columns, *event_columns)


class LiveDailyActions(LiveCounts):
    """Delivered actions per day, split into on-time and late by that day's report deadline."""

    SOURCES = (DELIVERIES,)
    SCHEMA = (
        "date date, action string, total_actions bigint, on_time bigint, late bigint"
    )
    DATED_BY = "date"
    COUNTS = ("total_actions", "on_time", "late")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = DeliveryLedger(spark, f"{folder}/ledger", self._add)

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.select(*DELIVERIES.required, "action")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._ledger.process(batch)

    def _add(self, deliveries: DataFrame, entry_id: int) -> None:
        on_time = (
            F.col("received_at") < F.col("date").cast("timestamp_ntz") + REPORT_DEADLINE
        )
        counts = (
            delivered_events(deliveries)
            .groupBy("date", "action")
            .agg(
                F.count("*").alias("total_actions"),
                F.count_if(on_time).alias("on_time"),
                F.count_if(~on_time).alias("late"),
            )
        )
        self._table.merge(counts, entry_id)
