"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second loads
one bucket at a time and applies a Fisher-Yates shuffle. Concatenating the buckets gives a uniformly
random permutation, which is split into equal contiguous shards.
"""

from __future__ import annotations

import math
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeat.llm.documents import text_size
from daybeat.llm.tasks import Batches, map_partitions, rebatch_by_key
from daybeat.operators.joins import join_lookup
from daybeat.workspace import materialize, materialize_with_metrics

MAX_TASKS = 100_000
ROWS_PER_BATCH = 1024


def shuffle_into_shards(
    docs: DataFrame, num_shards: int = 16, seed: int = 42, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, leaving its data unchanged.

    Shard row counts differ by at most one. Rows with nulls and duplicate rows are treated like any
    other, and empty input gives empty output. The order depends only on the rows and the seed, not
    on the input partitioning, unless a row has so many exact duplicates that they must be salted by
    input position. Empty and long texts each remain one row, and existing ``shard`` or ``slot``
    columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records, shuffle_keys, total_bytes = _assign_shuffle_keys(
        docs.drop("shard", "slot"), seed, bucket_bytes
    )
    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    buckets_per_task = math.ceil(num_buckets / MAX_TASKS)
    num_tasks = math.ceil(num_buckets / buckets_per_task)
    bucket = F.pmod("draw", F.lit(num_buckets))
    task = F.floor(bucket / buckets_per_task).cast("int")
    task_counts = dict(shuffle_keys.groupBy(task).count().collect())
    task_offsets = [
        0,
        *accumulate(task_counts.get(task_id, 0) for task_id in range(num_tasks)),
    ]
    shard_starts = np.array(
        [task_offsets[-1] * shard // num_shards for shard in range(num_shards)]
    )

    def shuffle_partition(batches: Batches) -> Batches:
        rows_emitted = 0
        for table in rebatch_by_key(batches, "bucket"):
            bucket_ids = table["bucket"].to_numpy()
            permutation = _shuffle_within_buckets(bucket_ids, seed)
            record_array = table["record"].combine_chunks()
            for offset in range(0, len(permutation), ROWS_PER_BATCH):
                indices = permutation[offset : offset + ROWS_PER_BATCH]
                positions = (
                    task_offsets[bucket_ids[0] // buckets_per_task]
                    + rows_emitted
                    + np.arange(len(indices))
                )
                shard = (shard_starts.searchsorted(positions, "right") - 1).astype(
                    np.int32
                )
                columns = [
                    record_array.take(indices),
                    shard,
                    positions - shard_starts[shard],
                ]
                yield pa.record_batch(columns, names=["record", "shard", "slot"])
                rows_emitted += len(indices)

    partitioned = (
        records.withColumn("bucket", bucket)
        .repartitionById(num_tasks, task)
        .sortWithinPartitions("bucket", "draw")
    )
    schema = (
        StructType([records.schema["record"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    return map_partitions(partitioned, shuffle_partition, schema).select(
        "record.*", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int = 16,
    seed: int = 42,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new directory, partitioned by shard, and read it back.

    Reading a shard's files in filename order yields its rows in ``slot`` order.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates_shuffle(items: list, rng: random.Random) -> list:
    """Shuffle in place using only ``random()``, whose seeded output is stable across Python versions."""
    for i in range(len(items) - 1, 0, -1):
        j = int(rng.random() * (i + 1))
        items[i], items[j] = items[j], items[i]
    return items


def _shuffle_within_buckets(bucket_ids: np.ndarray, seed: int) -> list[int]:
    permutation: list[int] = []
    for bucket, count in zip(*np.unique(bucket_ids, return_counts=True)):
        indices = list(range(len(permutation), len(permutation) + count))
        permutation += fisher_yates_shuffle(indices, random.Random(f"{seed}/{bucket}"))
    return permutation


def _assign_shuffle_keys(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the records with their shuffle key (``draw``), the keys alone, and the total bytes.

    Duplicate rows share a key. Where they would skew a bucket, they are salted with a row id and
    materialized so that task retries see the same keys.
    """
    record = F.struct("*")
    other_columns = F.to_json(
        record.withField("text", F.isnull("text")), {"timeZone": "UTC"}
    )
    hashed = docs.select(
        record.alias("record"),
        F.xxhash64(F.lit(seed), other_columns, "text").alias("draw"),
        (text_size() + F.octet_length(other_columns)).alias("size"),
    )
    sizes, metrics = materialize_with_metrics(
        hashed.drop("record"), total=F.sum("size")
    )
    hot_keys = materialize(
        sizes.groupBy("draw")
        .agg((F.sum("size") - F.max("size")).alias("copied"))
        .filter(F.col("copied") > bucket_bytes / 8)
    )
    records = hashed.drop("size")
    shuffle_keys = sizes.drop("size")
    if not hot_keys.isEmpty():
        salted_key = F.xxhash64("draw", F.monotonically_increasing_id())
        salted_records = materialize(
            join_lookup(records, hot_keys, "draw", "semi").withColumn(
                "draw", salted_key
            )
        )
        records = join_lookup(records, hot_keys, "draw", "anti").unionByName(
            salted_records
        )
        shuffle_keys = join_lookup(shuffle_keys, hot_keys, "draw", "anti").union(
            salted_records.select("draw")
        )
    return records, shuffle_keys, metrics["total"] or 0
