"""Log ingestion and data quality jobs."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.operators import monitoring
from daybeat.plans import loading
from daybeat.sources import exports
from daybeat.sources.schemas import FEED_EXPORT, MESSAGE_EXPORT, TableSchema
from daybeat.workspace import new_temp_path


def read_events(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Load both logs into date-partitioned catalog tables and return a summary of those tables.

    ``namespace`` must name an existing database. If omitted, one is created in shared storage.
    """
    inputs = JobInputs(spark, data_dir)
    logs = {"feed": inputs.feed, "message": inputs.messages}
    if namespace is None:
        namespace = f"daybeat_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE {namespace} LOCATION {{at}}",
            at=new_temp_path(spark, "catalog"),
        )
    loading.load_logs(spark, logs, namespace)
    return loading.load_summary(spark, namespace)


def load_feed_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV feed exports into the typed log and quarantine malformed lines."""
    parsed_df = exports.parse_feed_export(_read_raw_lines(spark, data_dir, FEED_EXPORT))
    return loading.load_export(
        parsed_df, output_dir or new_temp_path(spark, "feed-export")
    )


def load_message_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse JSON Lines messenger exports into the typed log and quarantine malformed lines."""
    parsed_df = exports.parse_message_export(
        _read_raw_lines(spark, data_dir, MESSAGE_EXPORT)
    )
    return loading.load_export(
        parsed_df, output_dir or new_temp_path(spark, "message-export")
    )


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing keys and unknown values per log and day."""
    inputs = JobInputs(spark, data_dir)
    return monitoring.log_quality_daily(inputs.feed, inputs.messages)


def intraday_alerts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag hours in which an app's active users dropped or spiked relative to the previous week."""
    return monitoring.intraday_alerts(JobInputs(spark, data_dir).events, as_of)


def _read_raw_lines(
    spark: SparkSession, data_dir: str, schema: TableSchema
) -> DataFrame:
    """Read an export, repartitioning if it has few files, as parsing costs far more than a shuffle."""
    lines_df = JobInputs(spark, data_dir).table(schema)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        lines_df.repartition(parallelism, "line_id")
        if len(lines_df.inputFiles()) < parallelism
        else lines_df
    )
