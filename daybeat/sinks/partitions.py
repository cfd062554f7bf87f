"""Write, overwrite and read individual partitions of a Parquet table.

Partition values are handled as strings, as they appear in directory names, because a bad clock
can produce dates outside the range of Python's ``date`` type.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeat.sinks.folders import HadoopFolder
from daybeat.workspace import empty_dataframe


class PartitionTracker:
    """Collects the partition values of ``rows`` during a write, without an extra scan.

    ``partitions_expr`` maps each row to an array of low-cardinality values, such as days, months
    or buckets.
    """

    def __init__(self, rows: DataFrame, partitions_expr: Column):
        self._seen = Observation()
        partition_values = F.flatten(F.collect_set(partitions_expr)).cast(
            "array<string>"
        )
        self.rows = rows.observe(self._seen, partition_values.alias("names"))

    def touched(self) -> set[str]:
        """Return the observed partition values. Call this after ``rows`` have been written."""
        return set(self._seen.get["names"])


def by_day(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer partitioned by ``date``.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    return rows.hint("rebalance", "date").write.format("parquet").partitionBy("date")


def save_new(rows: DataFrame, path: str) -> DataFrame:
    """Write a table to a path that must not exist yet, and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, column: str, values: Collection[str]
) -> None:
    """Overwrite the partitions present in ``rows``, and truncate any others listed in ``values``.

    The old files stay in place until the new ones are written. Spark's dynamic partition overwrite
    skips partitions that receive no rows, so those are overwritten with an empty file afterwards.
    """
    tracker = PartitionTracker(rows, F.array(column))
    writer = tracker.rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    )
    writer.parquet(path, mode="overwrite")
    for value in set(values) - tracker.touched():
        rows.drop(column).limit(0).write.parquet(
            f"{path}/{column}={value}", mode="overwrite"
        )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table managed by this library, creating an empty directory if it doesn't exist yet."""
    HadoopFolder(spark, path).make()
    return spark.read.schema(schema).parquet(path)


def list_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Return a table's existing partition values."""
    return {
        name.removeprefix(f"{column}=")
        for name in HadoopFolder(spark, path).names(f"{column}=*")
    }


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, values: Collection[str]
) -> DataFrame:
    """Read the given partitions, skipping missing ones, without listing files in any others."""
    existing_values = sorted(list_partitions(spark, path, column).intersection(values))
    if not existing_values:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{column}={value}" for value in existing_values))
