"""Base classes for live tables.

These streams use no watermark: devices can upload events weeks late, and none may be dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybeat.session import STATE_SETTINGS, apply_default_settings
from daybeat.sinks.merged import MergedTable, add_up, monthly_partition_spec
from daybeat.sources.schemas import TableSchema


class LiveTable(ABC):
    """A result table in ``folder`` that a streaming query updates after every micro-batch.

    Spark retries the last batch after a failure, so ``apply`` must be idempotent.
    """

    SOURCES: tuple[TableSchema, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with one stream per entry of ``SOURCES``, resuming from its checkpoint.

        ``trigger`` is passed to ``DataStreamWriter.trigger``. By default the query processes all
        available data and stops. The state store is RocksDB unless the session configures another.
        """
        apply_default_settings(self.spark, STATE_SETTINGS)
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger or {"availableNow": True})
            .start()
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the input streams."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of ``prepare``'s output into the result table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result table."""


class LiveCounts(LiveTable):
    """A live table of incrementally updated ``COUNTS``, partitioned by month of ``DATED_BY``."""

    SCHEMA: str
    DATED_BY: str
    COUNTS: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        partition_spec = monthly_partition_spec(self.DATED_BY)
        self._table = MergedTable(
            spark, f"{folder}/result", self.SCHEMA, partition_spec, self._combine
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _combine(self, rows: DataFrame) -> DataFrame:
        return add_up(rows, self.COUNTS)
