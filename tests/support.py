"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.sql import load_sql
from daybeat.sinks.folders import HadoopFolder
from daybeat.sources import schemas

TABLE_SCHEMAS = [
    schemas.FEED,
    schemas.MESSAGES,
    schemas.DELIVERIES,
    schemas.FEED_EXPORT,
    schemas.MESSAGE_EXPORT,
    schemas.REPORT_REQUESTS,
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def day(text: str) -> date:
    """Parse ``MM-DD`` as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def at(text: str) -> datetime:
    """Parse ``MM-DD HH:MM``, with optional seconds, as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def table(
    spark: SparkSession, table_schema: schemas.TableSchema, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from the given rows, filling omitted columns with null."""
    return spark.createDataFrame(
        make_arrow_table(table_schema, rows), table_schema.schema
    )


def make_feed_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a feed log from tuples of user, post, action, time and, optionally, source."""
    return table(
        spark, schemas.FEED, rows_to_dicts(rows, "user_id post_id action time source")
    )


def make_message_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a message log from tuples of sender, receiver and, optionally, time and source."""
    return table(
        spark, schemas.MESSAGES, rows_to_dicts(rows, "user_id receiver_id time source")
    )


def rows_to_dicts(rows: list[tuple], column_names: str) -> list[dict]:
    records = [dict(zip(column_names.split(), row, strict=False)) for row in rows]
    for row in records:
        if isinstance(row.get("time"), str):
            row["time"] = at(row["time"])
    return records


def list_data_files(table_dir: Path) -> set[Path]:
    """Return the relative paths of a table's non-hidden data files.

    Every write uses new file names, so an unchanged set means the table was not rewritten.
    """
    files = (file.relative_to(table_dir) for file in table_dir.rglob("part-*.parquet"))
    return {file for file in files if not any(part[0] in "._" for part in file.parts)}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(BaseException):
    """Simulates a process crash, which ``except Exception`` cannot catch."""


@contextmanager
def crash_before_mark(suffix: str, folder_name: str) -> Iterator[None]:
    """Simulate a crash just before a marker ending in ``suffix`` is written to ``folder_name``."""
    original_mark = HadoopFolder.mark

    def failing_mark(folder: HadoopFolder, name: str) -> None:
        if name.endswith(suffix) and folder.path.endswith(folder_name):
            raise InterruptedError(name)
        original_mark(folder, name)

    with mock.patch.object(HadoopFolder, "mark", failing_mark):
        yield


def make_arrow_table(table_schema: schemas.TableSchema, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in table_schema.types.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write each table as Parquet from the rows given for its name; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_schema in TABLE_SCHEMAS:
        arrow_table = make_arrow_table(table_schema, rows.get(table_schema.name, []))
        pq.write_table(arrow_table, data_dir / f"{table_schema.name}.parquet")
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> Path:
    """Write the rows as a new Parquet file in the table's directory and return its path."""
    table_schema = next(schema for schema in TABLE_SCHEMAS if schema.name == table_name)
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_schema, rows), path)
    return path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for schema in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{schema.name}.parquet").create_view(
            schema.name
        )
    return connection


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, tolerating floating-point error from summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert all(map(_values_match, left, right)), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the named SQL query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql(query_name))
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(collect_sorted(df), expected.fetchall())


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
