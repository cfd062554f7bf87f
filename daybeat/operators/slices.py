"""High-cardinality aggregation, where nearly every row has a distinct grouping key.

Spark runs a partial aggregation before the shuffle. With few rows per group that saves nothing,
and each task holds its entire input in memory, at roughly twenty times its size on disk.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.functions.times import day_of

ROWS_PER_TASK = 250_000
NUM_HASH_BUCKETS = 1 << 16


def count_rows_per_bucket(rows: DataFrame, key: Sequence[str]) -> Counter[int]:
    """Count rows per hash bucket of ``key``, returning at most ``NUM_HASH_BUCKETS`` counts."""
    return Counter(dict(rows.groupBy(_hash_bucket(key)).count().collect()))


def apply_by_key_bucket(
    rows: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    bucket_sizes: Counter[int] | None = None,
) -> DataFrame:
    """Repartition once by ``key`` and apply ``transform``, whose groups and windows must not span keys.

    A first pass counts rows per hash bucket, and one task is allocated per ``ROWS_PER_TASK`` rows.
    Skewed buckets too large for one task skip the repartition and rely on the shuffles in
    ``transform``, which pre-aggregate duplicates and distribute the rest. Pass the result of
    ``count_rows_per_bucket`` as ``bucket_sizes`` to skip the first pass.
    """
    bucket, count = _hash_bucket(key), F.col("count")
    if bucket_sizes is None:
        total_rows, skewed_buckets = (
            rows.groupBy(bucket.alias("slice"))
            .count()
            .agg(
                F.sum(count),
                F.collect_list(F.when(count > ROWS_PER_TASK, F.col("slice"))),
            )
            .first()
        )
    else:
        total_rows = bucket_sizes.total()
        skewed_buckets = [b for b in bucket_sizes if bucket_sizes[b] > ROWS_PER_TASK]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil((total_rows or 0) / ROWS_PER_TASK))
    if not skewed_buckets:
        return transform(rows.repartition(num_partitions, *key))
    unskewed_rows = rows.filter(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *key
    )
    return transform(unskewed_rows).unionByName(
        transform(rows.filter(bucket.isin(skewed_buckets)))
    )


def count_distinct_rows(log: DataFrame) -> DataFrame:
    """Return each distinct row of a log with its ``count``, treating nulls as equal.

    Rows are partitioned by user and hour, because similar rows compress well in the shuffle.
    """
    epoch_hour = F.unix_date(day_of("time")).cast("long") * 24 + F.hour("time")
    return apply_by_key_bucket(
        log.withColumn("_hour", epoch_hour),
        ["user_id", "_hour"],
        lambda rows: rows.groupBy(*rows.columns).count().drop("_hour"),
    )


def _hash_bucket(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(NUM_HASH_BUCKETS))
