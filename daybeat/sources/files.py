"""Track a table's source files so that incremental jobs can detect new or modified ones."""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.workspace import empty_dataframe

FILE_SCHEMA = "file struct<path: string, size: bigint, changed: bigint>"


class FileVersion(NamedTuple):
    """A version of a file. Rewriting the file changes its size or modification time."""

    path: str
    size: int
    changed: int


def source_file() -> Column:
    """Return a row's source file metadata as a ``file`` struct matching ``FileVersion``."""
    return F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_micros("_metadata.file_modification_time").alias("changed"),
    ).alias("file")


def list_source_files(df: DataFrame) -> DataFrame:
    """Return one ``file`` row per input file, without opening any of them."""
    spark, paths = df.sparkSession, df.inputFiles()
    if not paths:
        return empty_dataframe(spark, FILE_SCHEMA)
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths]
    return spark.read.format("binaryFile").load(escaped_paths).select(source_file())


def collect_file_versions(files_df: DataFrame) -> set[FileVersion]:
    """Collect the distinct ``file`` values. The result is no larger than Spark's own file index."""
    return {
        FileVersion(*row.file) for row in files_df.select("file").distinct().collect()
    }


def filter_by_files(df: DataFrame, files: Collection[FileVersion]) -> DataFrame:
    """Keep only rows from the given files. Spark prunes the other files without opening them."""
    return df.filter(F.col("_metadata.file_path").isin([file.path for file in files]))
