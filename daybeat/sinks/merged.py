"""Upserts into small partitioned tables that stay readable as plain Parquet."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeat.sinks.folders import HadoopFolder
from daybeat.sinks.partitions import (
    PartitionTracker,
    read_partitions,
    read_table_or_empty,
    overwrite_partitions,
    list_partitions,
)
from daybeat.workspace import materialize, new_temp_path


class PartitionSpec(NamedTuple):
    """A partition column's name, data type and the expression that computes it."""

    name: str
    kind: str
    value: Column


def monthly_partition_spec(column: str) -> PartitionSpec:
    """Partition by month, for low-volume tables where daily partitions would create small files."""
    return PartitionSpec("month", "date", F.trunc(F.col(column).cast("date"), "month"))


def add_up(rows: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Sum ``counts`` grouped by all other columns, dropping rows whose sums are all zero."""
    return (
        rows.groupBy(*(column for column in rows.columns if column not in counts))
        .agg(*(F.sum(count_col).alias(count_col) for count_col in counts))
        .filter(reduce(operator.or_, (F.col(count_col) != 0 for count_col in counts)))
    )


class MergedTable:
    """A single-writer table that applies each batch of changes exactly once, by batch ID.

    ``merge_fn`` receives the existing rows of the affected partitions unioned with the changes,
    and returns the new contents of those partitions. The result is staged before the overwrite,
    so retrying the batch recovers from a failure between the two steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_spec: PartitionSpec,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self._partitioning = partition_spec
        self._combine = merge_fn
        self._columns = StructType.fromDDL(schema).fieldNames()
        is_derived = partition_spec.name not in self._columns
        self._schema = (
            f"{schema}, {partition_spec.name} {partition_spec.kind}"
            if is_derived
            else schema
        )
        self._progress = HadoopFolder(spark, f"{path}/_merges")
        self._scratch = new_temp_path(spark, "changes")

    def read(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.path, self._schema).select(
            *self._columns
        )

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch of changes, rewriting only the affected partitions."""
        partition_col, _, partition_expr = self._partitioning
        staging_path = f"{self._progress.path}/staged"
        # Materialize replayed batches too: a stream only commits state when its batch is consumed.
        tracker = PartitionTracker(changes, F.array(partition_expr))
        changes = materialize(tracker.rows, self._scratch)
        affected_partitions = tracker.touched()
        if not affected_partitions or self._progress.has(f"{batch_id}.done"):
            return
        if not self._progress.has(f"{batch_id}.staged"):
            existing_df = read_partitions(
                self.spark, self.path, self._schema, partition_col, affected_partitions
            )
            union_df = existing_df.select(*self._columns).unionByName(
                changes, allowMissingColumns=True
            )
            self._combine(union_df).write.parquet(staging_path, mode="overwrite")
            self._progress.mark(f"{batch_id}.staged")
        self._replace(
            self.spark.read.schema(self._schema).parquet(staging_path),
            affected_partitions,
        )
        self._progress.mark(f"{batch_id}.done")

    def _replace(self, rows: DataFrame, affected_partitions: set[str]) -> None:
        partition_col = self._partitioning.name
        partition_expr = self._partitioning.value
        rebalanced_df = rows.withColumn(partition_col, partition_expr).hint(
            "rebalance", partition_col
        )
        stale_partitions = affected_partitions & list_partitions(
            self.spark, self.path, partition_col
        )
        overwrite_partitions(rebalanced_df, self.path, partition_col, stale_partitions)
