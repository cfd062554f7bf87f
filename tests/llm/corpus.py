"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"document finding salt row bucket draw record size segment fingerprint".split(),
    *"cuts cuts_key edit leaks leaks_key label turn window band a.b".split(),
]


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, using each list index as the ``doc_id``."""
    return frame(spark, list(enumerate(texts))).repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(F.lit("mine").alias(n) for n in CONFLICTING_COLUMNS if n not in rows.columns),
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    rows = result.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def words(chance: random.Random, count: int) -> list[str]:
    return ["".join(chance.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def prose(chance: random.Random, count: int) -> str:
    """Generate ``count`` random words, split into sentences."""
    return " ".join(
        word + "." * (chance.random() < 0.1) for word in words(chance, count)
    )


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow")
        if node in get_executed_plan(result)
    ]
