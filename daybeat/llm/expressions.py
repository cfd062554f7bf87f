"""Expression helpers for row-level operators that use only built-in SQL functions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dicts to a single literal column."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def create_literal_table(
    spark: SparkSession, rows: list[dict], fields: str
) -> DataFrame:
    """Create a DataFrame of constants that executors can read without starting Python workers."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, f"array<struct<{fields}>>"))
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers in O(n log n).

    Each step combines every element with an earlier one, at twice the previous step's offset.
    """

    def step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - offset)))
        )

    def scan(array: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), array, step)

    return let(values, scan)
