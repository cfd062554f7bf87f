"""Compact a stored log: merge the small files left by frequent appends and split oversized ones."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from daybeat.operators.joins import join_lookup
from daybeat.sinks.versions import NULL_PARTITION, VersionedLog, date_partition_value
from daybeat.workspace import SPLIT_BYTES, empty_dataframe

TARGET_BYTES = 128 << 20
# Each coalesced day adds a scan to the query plan, so shuffle tiny days and cap scans per commit.
TINY_DAY_BYTES = 256 << 10
MERGES_PER_COMMIT = 128


class _FileTarget(NamedTuple):
    """A date partition's target file count, and whether to coalesce it instead of shuffling."""

    number: int
    merged: bool


def compact(
    log: VersionedLog, target_bytes: int = TARGET_BYTES, files_per_commit: int = 4096
) -> set[str]:
    """Rewrite date partitions whose file sizes are far from ``target_bytes`` and return their dates.

    A partition is skipped if it has no more files than it would need at half the target size, and
    no multi-row file exceeds twice the target. Row contents are unchanged. Partitions are committed
    in batches of about ``files_per_commit`` files, which bounds both the shuffle size and the work
    lost to an interruption. Small files are coalesced on read; only partitions that are tiny or
    need splitting are shuffled.
    """
    if min(target_bytes, files_per_commit) < 1:
        raise ValueError("target_bytes and files_per_commit must be positive")
    log.tidy()
    attempted: set[tuple[str, _FileTarget]] = set()
    days = log.days()
    # Per-file overhead inflates the size of small files, so recheck partitions after a rewrite.
    while targets := dict(_plan_compaction(log, days, target_bytes) - attempted):
        for batch in _commits(targets, files_per_commit):
            log.rewrite(batch, writer=partial(_build_compaction_writer, files=batch))
        attempted |= targets.items()
        days = set(targets)
    return {day for day, _ in attempted}


def get_daily_file_stats(
    log: VersionedLog, days: Collection[str] | None = None
) -> DataFrame:
    """Return the file count, total bytes and largest multi-row file size per ``date``.

    Only the file footers are read.
    """
    rows = log.read(days)
    if not rows.inputFiles():
        return empty_dataframe(
            log.spark, "date date, files bigint, bytes bigint, largest bigint"
        )
    return (
        rows.select("date", "_metadata.file_path", "_metadata.file_size")
        .groupBy("date", "file_path", "file_size")
        .count()
        .groupBy("date")
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.max(F.when(F.col("count") > 1, F.col("file_size"))).alias("largest"),
        )
    )


def _plan_compaction(
    log: VersionedLog, days: set[str], target_bytes: int
) -> set[tuple[str, _FileTarget]]:
    """Return the date partitions that need compaction, each with its file target."""
    too_many_files = F.col("files") > F.ceil(2 * F.col("bytes") / target_bytes)
    needs_split = F.zeroifnull("largest") > 2 * target_bytes
    to_compact = get_daily_file_stats(log, days).filter(too_many_files | needs_split)
    sizes = to_compact.select(
        date_partition_value(),
        "bytes",
        ~needs_split & (F.col("bytes") > TINY_DAY_BYTES),
    )
    return {
        (day, _FileTarget(math.ceil(total_bytes / target_bytes), use_coalesce))
        for day, total_bytes, use_coalesce in sizes.collect()
    }


def _commits(
    targets: dict[str, _FileTarget], files_per_commit: int
) -> Iterator[dict[str, _FileTarget]]:
    batch: dict[str, _FileTarget] = {}
    for day, target in sorted(targets.items()):
        num_files, num_merges = map(sum, zip(target, *batch.values(), strict=True))
        if batch and (num_files > files_per_commit or num_merges > MERGES_PER_COMMIT):
            yield batch
            batch = {}
        batch[day] = target
    yield batch


def _build_compaction_writer(
    rows: DataFrame, files: dict[str, _FileTarget]
) -> DataFrameWriter:
    """Build a writer that uses one task per output file and sorts each file by time.

    Row groups are kept small because each is buffered in full and later read by a single task.
    """
    dfs = [
        rows.filter(date_partition_value() == day).coalesce(num_files)
        for day, (num_files, use_coalesce) in files.items()
        if use_coalesce
    ]
    if to_shuffle := {
        day: num_files
        for day, (num_files, use_coalesce) in files.items()
        if not use_coalesce
    }:
        dfs.append(
            _repartition_by_file(
                rows.filter(date_partition_value().isin(*to_shuffle)), to_shuffle
            )
        )
    # Spark runs a union of single-partition inputs in one task. Adding an empty scan prevents that.
    empty_scan = rows.filter(~date_partition_value().isin(*files))
    return (
        reduce(DataFrame.union, dfs, empty_scan)
        .sortWithinPartitions("date", "time")
        .write.format("parquet")
        .option("parquet.block.size", SPLIT_BYTES)
        .partitionBy("date")
    )


def _repartition_by_file(rows: DataFrame, files: dict[str, int]) -> DataFrame:
    """Hash-partition each day's rows into one partition per output file."""
    file_counts = list(files.values())
    partition_ranges = {
        "day": list(files),
        "files": file_counts,
        "first_task": [0, *accumulate(file_counts[:-1])],
    }
    lookup = rows.sparkSession.createDataFrame(pa.table(partition_ranges))
    partition_id = F.col("first_task") + F.pmod(
        F.xxhash64(*rows.columns), F.col("files")
    )
    return (
        join_lookup(rows.withColumn("day", date_partition_value()), lookup, "day")
        .repartitionById(sum(file_counts), partition_id.cast("int"))
        .select(rows.columns)
    )
