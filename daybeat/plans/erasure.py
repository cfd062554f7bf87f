"""Erase users from the stored logs while preserving all other users' activity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.operators.joins import join_lookup
from daybeat.sinks.partitions import read_table_or_empty
from daybeat.sinks.versions import VersionedLog, date_partition_value, read_all_logs
from daybeat.workspace import run_concurrently, materialize


class IncompleteErasureError(RuntimeError):
    """Erased users are no longer visible to readers, but may remain in files from earlier runs."""


def find_users_in_age_range(rows: DataFrame, min_age: int, max_age: int) -> DataFrame:
    """Return the distinct users with at least one row in the inclusive age range."""
    return (
        rows.filter(F.col("age").between(min_age, max_age))
        .select("user_id")
        .dropna()
        .distinct()
    )


def record_erasure_requests(users: DataFrame, path: str) -> DataFrame:
    """Append new users to the erasure registry and return the full registry.

    Erasure deletes the rows that identified these users, so a restart depends on the registry.
    It also covers their late-arriving events.
    """
    spark = users.sparkSession
    schema = "user_id bigint"
    requested_ids = users.select(F.col("user_id").cast("bigint")).dropna()
    requested_ids.subtract(read_table_or_empty(spark, path, schema)).write.parquet(
        path, mode="append"
    )
    return read_table_or_empty(spark, path, schema)


def erase_users(logs: Mapping[str, VersionedLog], users: DataFrame) -> DataFrame:
    """Delete the users' rows and set ``receiver_id`` to null on other users' messages to them.

    Returns ``deleted_rows`` and ``masked_rows`` for every ``app`` and ``date`` that had rows.
    Only affected date partitions are rewritten, so the call is idempotent and a rerun completes
    an interrupted one. The logs are shuffled only if the user list is too large to broadcast.
    """
    user_ids = materialize(users.select("user_id").dropna().distinct())

    def erase_from_log(app: str) -> DataFrame:
        log = logs[app]
        change_counts = materialize(
            _flag_rows_for_erasure(log.read(), user_ids)
            .groupBy(F.lit(app).alias("app"), "date")
            .agg(
                *(
                    F.count_if(flag).alias(f"{flag}_rows")
                    for flag in ("deleted", "masked")
                )
            )
        )
        affected = change_counts.filter(
            F.col("deleted_rows") + F.col("masked_rows") > 0
        )
        days = {day for (day,) in affected.select(date_partition_value()).collect()}
        log.rewrite(days, lambda rows: _apply_erasure(rows, user_ids))
        log.tidy()
        return change_counts

    return reduce(
        DataFrame.union, run_concurrently(users.sparkSession, erase_from_log, logs)
    )


def require_no_stale_versions(logs: Iterable[VersionedLog]) -> None:
    """Raise an error listing any stale folders from earlier runs, which only their owner may delete."""
    if stale_paths := [path for log in logs for path in log.leftovers()]:
        raise IncompleteErasureError(
            "\n".join(["delete these to finish the erasure:", *stale_paths])
        )


def with_remaining_counts(
    change_counts: DataFrame, logs: Mapping[str, VersionedLog]
) -> DataFrame:
    """Add the logs' current row, user and receiver counts to the result of ``erase_users``."""
    remaining_counts = (
        read_all_logs(logs)
        .groupBy("app", "date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("receiver_id").alias("receivers"),
        )
    )
    combined = change_counts.unionByName(remaining_counts, allowMissingColumns=True)
    count_columns = combined.drop("app", "date").columns
    return combined.groupBy("app", "date").agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in count_columns)
    )


def _flag_rows_for_erasure(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Flag rows to remove as ``deleted``, and retained rows with an erased receiver as ``masked``."""

    def add_flag(df: DataFrame, join_key: str, flag: str) -> DataFrame:
        if join_key not in df.columns:
            return df.withColumn(flag, F.lit(False))
        lookup = users.select(F.col("user_id").alias(join_key), F.lit(True).alias(flag))
        return join_lookup(df, lookup, join_key, "left").withColumn(
            flag, F.isnotnull(flag)
        )

    flagged = add_flag(add_flag(rows, "user_id", "deleted"), "receiver_id", "masked")
    return flagged.withColumn("masked", F.col("masked") & ~F.col("deleted"))


def _apply_erasure(rows: DataFrame, users: DataFrame) -> DataFrame:
    retained = _flag_rows_for_erasure(rows, users).filter(~F.col("deleted"))
    if "receiver_id" in rows.columns:
        retained = retained.withColumn(
            "receiver_id", F.when(~F.col("masked"), F.col("receiver_id"))
        )
    return retained.select(rows.columns)
