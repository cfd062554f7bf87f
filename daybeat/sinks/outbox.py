"""An outbox that delivers each report output atomically and exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybeat.sinks.folders import HadoopFolder

log = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Raised when an output is still undelivered after the maximum number of attempts."""


class Outbox:
    """Outputs of one report date, stored under ``<root>/as_of=<date>/<output>/``.

    Each attempt writes to its own staging directory, hidden from readers by a leading underscore.
    A single rename then both exposes the output and commits it, so a run can safely fail at any
    point. Like Spark's streaming checkpoints, this requires atomic renames.
    """

    def __init__(
        self, spark: SparkSession, root: str, as_of: date, max_attempts: int = 3
    ):
        self.spark = spark
        self.as_of = as_of
        self.max_attempts = max_attempts
        self._folder = HadoopFolder(spark, f"{root.rstrip('/')}/as_of={as_of}")

    def copies(self, name: str) -> int:
        """Return the number of committed copies of an output."""
        return self._folder.count(f"{name}/attempt=*")

    def attempts(self, name: str) -> int:
        """Return the number of delivery attempts for an output, including earlier runs."""
        return self._folder.count(f"{name}/_attempt-*")

    def read(self, name: str) -> DataFrame:
        """Read a delivered output, including its ``attempt`` partition column."""
        return self.spark.read.parquet(f"{self._folder.path}/{name}")

    def deliver(self, name: str, build_fn: Callable[[], DataFrame]) -> None:
        """Build and deliver an output unless it is already delivered, retrying on failure."""
        last_error = None
        for attempt in range(self.attempts(name) + 1, self.max_attempts + 1):
            if self.copies(name):
                return
            try:
                self._try_delivery(name, build_fn, attempt)
            except Exception as error:
                log.warning("attempt %d to deliver %s failed: %s", attempt, name, error)
                last_error = error
        if not self.copies(name):
            raise DeliveryError(
                f"{name} failed in {self.max_attempts} attempts"
            ) from last_error

    def _try_delivery(
        self, name: str, build_fn: Callable[[], DataFrame], attempt: int
    ) -> None:
        staging_dir = f"{name}/_attempt-{attempt}"
        self._folder.make(staging_dir)
        build_fn().write.parquet(f"{self._folder.path}/{staging_dir}/rows")
        self._folder.move(f"{staging_dir}/rows", f"{name}/attempt={attempt}")
