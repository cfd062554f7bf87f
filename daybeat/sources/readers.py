"""Read tables from files, the catalog or a file stream, applying their declared schemas."""

from __future__ import annotations

import operator
import warnings
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeat.sources.exports import PARSERS, normalize_timestamp
from daybeat.sources.schemas import TableSchema
from daybeat.workspace import materialize

CORRUPT_RECORD_COLUMN = "_broken_line"
# Quotes are escaped by doubling, and a header mismatch between files is an error.
# Column pruning is disabled so that the parser detects lines with too few or too many fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "columnPruning": "false",
}


def read_files(
    spark: SparkSession,
    table_schema: TableSchema,
    path: str,
    file_format: str = "parquet",
    stored_by_day: bool = False,
    quarantine: Callable[[DataFrame], DataFrame] = materialize,
    **options: str,
) -> DataFrame:
    """Read Parquet, ORC, JSON lines, CSV with a header, or the collectors' raw ``export`` files.

    A missing required column is an error. With ``stored_by_day`` the table's ``date`` partition
    column is kept, so that the metrics can use it for partition pruning.

    Strings are cast to the schema's types, and timestamps may be year-first or ``dd/MM/yy HH:mm``.
    Invalid lines never fail the job. They are passed, with their file name and a ``status`` such
    as ``malformed`` or ``bad_value``, to ``quarantine``, which writes them and returns the stored
    rows. By default they go to a new table in the shared directory. A warning reports their count
    and location.
    """
    if file_format == "export":
        parsed_df = _read_export_lines(spark, table_schema, path)
    elif file_format in ("csv", "json"):
        parsed_df = _read_text_records(spark, table_schema, path, file_format, options)
    else:
        return _conform(
            spark.read.load(path, file_format, **options), table_schema, stored_by_day
        )
    is_invalid = ~F.col("status").isin("ok", "skipped")
    quarantined_df = quarantine(
        parsed_df.filter(is_invalid).select("file_name", "raw_line", "status")
    )
    if invalid_count := quarantined_df.count():
        quarantine_path = quarantined_df.inputFiles()[0].rpartition("/")[0]
        warnings.warn(
            f"{invalid_count} bad lines of {path} were set aside in {quarantine_path}",
            stacklevel=2,
        )
    return _conform(
        parsed_df.filter(F.col("status") == "ok"), table_schema, stored_by_day
    )


def read_catalog(
    spark: SparkSession,
    table_schema: TableSchema,
    table_name: str,
    stored_by_day: bool = False,
) -> DataFrame:
    """Read a catalog table or view by name, conforming it to the schema as ``read_files`` does."""
    return _conform(spark.table(table_name), table_schema, stored_by_day)


def read_stream(
    spark: SparkSession,
    table_schema: TableSchema,
    path: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files as they arrive under a directory. ``maxBytesPerTrigger`` limits batch size."""
    reader = spark.readStream.format(file_format).schema(table_schema.schema)
    return reader.options(recursiveFileLookup="true", **options).load(path)


def _read_export_lines(
    spark: SparkSession, table_schema: TableSchema, path: str
) -> DataFrame:
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw_line"),
    )
    # The generator blocks predicate pushdown, which would copy the parser into any status filter.
    return PARSERS[table_schema.name](lines).select(F.inline(F.array(F.struct("*"))))


def _read_text_records(
    spark: SparkSession,
    table_schema: TableSchema,
    path: str,
    file_format: str,
    options: dict[str, str],
) -> DataFrame:
    """Read CSV or JSON into typed rows with a ``status``.

    For a well-formed record, ``raw_line`` holds its fields serialized as JSON.
    """
    is_csv = file_format == "csv"
    defaults = {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        **(CSV_OPTIONS if is_csv else {}),
    }
    reader = spark.read.format(file_format).options(**{**defaults, **options})
    columns = reader.load(path).columns if is_csv else table_schema.columns
    string_schema = reduce(
        lambda schema, name: schema.add(name, "string"), columns, StructType()
    )
    rows = reader.schema(string_schema.add(CORRUPT_RECORD_COLUMN, "string")).load(path)
    # JSON has no header, so a column exists if it has a non-null value; the scan stops at the first.
    if not is_csv and not rows.dropna(how="all", subset=columns).isEmpty():
        columns = [
            name
            for name in columns
            if name not in table_schema.required or _has_non_null_values(rows, name)
        ]
    table_schema.check(columns)
    typed_cols = {
        name: _cast_column(name, data_type)
        for name, data_type in table_schema.types.items()
        if name in columns
    }
    cast_failed = reduce(
        operator.or_,
        (F.isnotnull(name) & F.isnull(typed_cols[name]) for name in typed_cols),
    )
    status = F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "malformed").when(
        cast_failed, "bad_value"
    )
    audit_cols = {
        "status": status.otherwise("ok"),
        "raw_line": F.coalesce(CORRUPT_RECORD_COLUMN, F.to_json(F.struct(*typed_cols))),
        "file_name": F.col("_metadata.file_path"),
    }
    partition_cols = (
        {"date": F.col("date").try_cast("date")} if "date" in rows.columns else {}
    )
    return rows.withColumns({**typed_cols, **audit_cols, **partition_cols})


def _has_non_null_values(rows: DataFrame, column: str) -> bool:
    return not rows.dropna(subset=column).isEmpty()


def _cast_column(column: str, data_type: str) -> Column:
    return (
        normalize_timestamp(F.col(column))
        if data_type == "timestamp_ntz"
        else F.col(column)
    ).try_cast(data_type)


def _conform(
    rows: DataFrame, table_schema: TableSchema, stored_by_day: bool
) -> DataFrame:
    return (
        table_schema.conform(rows, "date")
        if stored_by_day
        else table_schema.conform(rows)
    )
