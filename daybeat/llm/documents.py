"""Document keys and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.operators.joins import join_lookup

DOCUMENT_KEY_SCHEMA = "struct<unnamed: boolean, doc_id: long, version: long>"


def document_key() -> Column:
    """Return a key that identifies a document and sorts the corpus by id, with null ids last.

    Duplicate rows share a key. Rows with the same id (or a null id) but different text are
    distinct documents, ordered by a hash of the text. The key itself is never null.
    """
    return F.struct(F.isnull("doc_id"), F.col("doc_id"), F.xxhash64("text")).cast(
        DOCUMENT_KEY_SCHEMA
    )


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def text_size() -> Column:
    """Return the size of the text in bytes, plus one for a trailing separator."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``results`` on its ``document`` key, adding its ``finding`` as ``output_col``."""
    join_key = get_unique_column_name(docs, f"{output_col}_key")
    lookup_df = results.select(
        F.col("document").alias(join_key), F.col("finding").alias(output_col)
    )
    return join_lookup(
        docs.withColumn(join_key, document_key()), lookup_df, join_key, "left"
    ).drop(join_key)
