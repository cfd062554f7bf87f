"""Helpers for materializing intermediate results on shared storage that survives executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
# Maximum Parquet bytes for a task that buffers its rows, which are about 20x larger in memory.
SPLIT_BYTES = 8 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="daybeat-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/daybeat-{app_id}/{purpose}-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(array() AS array<struct<{schema}>>))")
        .limit(0)
    )


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet and reading them back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics, so Spark broadcasts the
    result only if it is under the broadcast threshold and shuffles it otherwise. A recurring step
    can pass a ``path`` from ``new_temp_path`` to reuse the same location.
    """
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "step")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def write_and_count(rows: DataFrame, path: str, condition: Column | None = None) -> int:
    """Write ``rows`` to Parquet and count them, or those matching ``condition``, in one pass."""
    observation = Observation()
    count = F.count("*") if condition is None else F.count_if(condition)
    rows.observe(observation, count.alias("rows")).write.mode("overwrite").parquet(path)
    return observation.get["rows"]


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], not_converged: Column
) -> DataFrame:
    """Apply ``step`` repeatedly until no row of its result matches ``not_converged``.

    Each iteration is materialized, so losing an executor costs at most one iteration, and
    unconverged rows are counted during that write. Writes alternate between two paths, so storage
    doesn't grow with the number of iterations.
    """
    spark = state.sparkSession
    temp_dir = new_temp_path(spark, "passes")
    for path in itertools.cycle([f"{temp_dir}/odd", f"{temp_dir}/even"]):
        next_state = step(state)
        unconverged_count = write_and_count(next_state, path, not_converged)
        state = spark.read.schema(next_state.schema).parquet(path)
        if not unconverged_count:
            break
    return state


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Limit file splits to ``SPLIT_BYTES`` for actions run within the context.

    A task that writes to a shuffle with many partitions buffers all the rows it reads. The setting
    is session-wide, so use this around ``run_concurrently`` rather than inside it.
    """
    key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, min(SPLIT_BYTES, spark._jconf.filesMaxPartitionBytes()))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent actions in a thread pool so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
