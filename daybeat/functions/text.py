"""String formatting expressions for metrics and labels."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_decimal(value: Column) -> Column:
    """Format a double with one or two decimals and no exponent: ``17.0``, ``-4.6``, ``2.75``."""
    return F.regexp_replace(value.cast("decimal(38, 2)").cast("string"), "0$", "")


def fill(template: str, allowed_fields: Collection[str]) -> Column:
    """Substitute string columns for ``{placeholders}``, which must be in ``allowed_fields``."""
    pattern, column_names = "", []
    for literal, field_name, _, _ in Formatter().parse(template):
        pattern += literal.replace("%", "%%")
        if field_name is None:
            continue
        if field_name not in allowed_fields:
            raise ValueError(
                f"unknown figure {field_name!r}; choose from {', '.join(allowed_fields)}"
            )
        pattern += "%s"
        column_names.append(field_name)
    return F.format_string(pattern, *column_names)


def recode(value: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map values to labels, using ``default`` for nulls and unmapped values."""
    cases = [F.when(value == key, label) for key, label in mapping.items()]
    return F.coalesce(*cases, F.lit(default))
