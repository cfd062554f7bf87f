"""Helpers for running Python functions on Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add an uninstalled checkout to the workers' ``PYTHONPATH``. They must see it at the same path."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_rows(func: Callable, return_type: str, *input_cols: Column) -> Column:
    """Apply ``func`` as an Arrow UDF, converting only one row at a time to Python values."""
    add_package_to_worker_path(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, return_type)(*input_cols)


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. Its output must match ``schema``."""
    add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows without splitting a group."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        continues_group = (
            not last_group_start and buffer and buffer[-1][key][-1].as_py() == keys[0]
        )
        if not continues_group and buffered_rows + last_group_start >= rows:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
            buffered_rows = 0
            batch = batch.slice(last_group_start)
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
