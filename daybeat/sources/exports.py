"""Parse the collectors' raw export lines into typed log rows.

Spark's built-in CSV and JSON parsers are permissive: they accept unterminated quotes, coerce
numbers to strings and ignore trailing content after an object. These parsers are strict, but never
raise on a bad line. Each line is assigned the first matching ``status``:

``skipped``      empty line or header
``malformed``    not exactly one well-formed record
``bad_value``    a value cannot be cast to its column's type
``missing_key``  ``user_id`` or ``time`` is missing
``ok``           valid; the log's typed columns are null for every other status
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.sources.schemas import FEED, MESSAGES

LINE_COLUMNS = ["line_id", "file_name", "raw_line"]
INTEGER_TYPES = ("int", "bigint")

# One RFC 4180 field. The quantifiers are possessive, so matching is linear in the line's length.
CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
INTEGER = r"\A-?[0-9]+\z"
YEAR_FIRST_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
DAY_FIRST_TIME_PATTERN = r"\A(\d\d)/(\d\d)/(\d\d) (\d\d:\d\d)\z"


def parse_feed_export(lines: DataFrame) -> DataFrame:
    """Parse CSV feed lines with day-first or year-first timestamps."""
    line = F.col("raw_line")
    raw_cols = {
        column: F.nullif(F.get("fields", index), F.lit(""))
        for index, column in enumerate(FEED.columns)
    }
    typed_cols = {
        column: _cast_text_value(F.col(column), data_type)
        for column, data_type in FEED.types.items()
    }
    typed_cols["time"] = _parse_timestamp(normalize_timestamp(F.col("time")))
    is_well_formed = F.size("fields").eqNullSafe(len(FEED.columns))
    reject_reason = F.when(line.startswith("user_id,"), "skipped").when(
        ~is_well_formed, "malformed"
    )
    split_df = lines.withColumn("fields", _split_csv_line(line))
    return _add_parse_status(
        split_df.withColumns({**raw_cols, "problem": reject_reason}), typed_cols
    )


def parse_message_export(lines: DataFrame) -> DataFrame:
    """Parse messenger lines, each a single JSON object. Unknown keys are ignored."""
    # To detect trailing content, wrap the line in an array followed by its own hash as a sentinel.
    # The sentinel ends up at index 1 only if the line is exactly one JSON value.
    line = F.col("raw_line")
    sentinel = F.xxhash64(line)
    json_array = F.try_parse_json(F.format_string("[%s,%s]", line, sentinel))
    is_well_formed = F.try_variant_get("items", "$[1]", "bigint").eqNullSafe(
        sentinel
    ) & line.rlike(r"\A\s*\{")

    raw_cols = {
        name: F.try_variant_get("items", f"$[0].{name}", "variant")
        for name in MESSAGES.types
    }
    null_normalized_cols = {
        name: F.when(~F.is_variant_null(name), F.col(name)) for name in raw_cols
    }
    typed_cols = {
        column: _cast_json_value(F.col(column), data_type)
        for column, data_type in MESSAGES.types.items()
    }
    parsed_df = lines.withColumn("items", json_array).withColumns(
        {**raw_cols, "problem": F.when(~is_well_formed, "malformed")}
    )
    return _add_parse_status(parsed_df.withColumns(null_normalized_cols), typed_cols)


PARSERS = {FEED.name: parse_feed_export, MESSAGES.name: parse_message_export}


def normalize_timestamp(time: Column) -> Column:
    """Reformat ``dd/MM/yy HH:mm`` as ``yyyy-MM-dd HH:mm:ss``, leaving other strings unchanged."""
    return F.regexp_replace(time, DAY_FIRST_TIME_PATTERN, "20$3-$2-$1 $4:00")


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is invalid."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    record = F.concat(F.lit(","), line)
    fields = F.transform(
        F.regexp_extract_all(record, F.lit(f",({CSV_FIELD_PATTERN})")), unquote
    )
    has_valid_quoting = record.rlike(rf"\A(?:,(?:{CSV_FIELD_PATTERN}))*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def _cast_text_value(text: Column, data_type: str) -> Column:
    return (
        F.when(text.rlike(INTEGER), text.try_cast(data_type))
        if data_type in INTEGER_TYPES
        else text
    )


def _cast_json_value(value: Column, data_type: str) -> Column:
    if data_type in INTEGER_TYPES:
        return F.when(
            F.schema_of_variant(value) == "BIGINT",
            value.cast("bigint").try_cast(data_type),
        )
    text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return text if data_type == "string" else _parse_timestamp(text)


def _parse_timestamp(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(YEAR_FIRST_TIME_PATTERN)).try_cast(
        "timestamp_ntz"
    )


def _add_parse_status(raw_df: DataFrame, typed_cols: Mapping[str, Column]) -> DataFrame:
    """Add each line's ``status``. A non-null value that casts to null is a ``bad_value``."""
    cast_failures = [
        F.isnotnull(column) & F.isnull(f"typed_{column}") for column in typed_cols
    ]
    status = (
        F.when(F.isnull("raw_line") | (F.col("raw_line") == ""), "skipped")
        .when(F.isnotnull("problem"), F.col("problem"))
        .when(reduce(operator.or_, cast_failures), "bad_value")
        .when(F.isnull("user_id") | F.isnull("time"), "missing_key")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return (
        raw_df.withColumns(
            {f"typed_{column}": value for column, value in typed_cols.items()}
        )
        .withColumn("status", status)
        .select(
            *LINE_COLUMNS,
            "status",
            *(
                F.when(is_ok, F.col(f"typed_{column}")).alias(column)
                for column in typed_cols
            ),
        )
    )
