"""Validate VARIANT values against the subset of JSON Schema used by tool definitions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybeat.llm.expressions import let

# Maps each JSON type to a regex matching the prefix of Spark's VARIANT type name.
VARIANT_TYPE_PATTERNS = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "null": "VOID",
}
# Maps each limit keyword to the JSON type it applies to and the comparison for the value or size.
LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Recursively check a value against the schema. Unsupported keywords raise ``ValueError``."""
    if isinstance(schema, bool):
        return F.lit(schema)
    keywords = [keyword for keyword in schema if keyword not in ANNOTATION_KEYWORDS]
    return let(
        value,
        lambda bound: _all_of(
            _satisfies_keyword(bound, keyword, schema) for keyword in keywords
        ),
    )


def _satisfies_keyword(value: Column, keyword: str, schema: Mapping) -> Column:
    rule = schema[keyword]
    members = value.try_cast("map<string, variant>")
    elements = value.try_cast("array<variant>")
    if keyword == "type":
        return _any_of(
            _has_type(value, name)
            for name in ([rule] if isinstance(rule, str) else rule)
        )
    if keyword in ("enum", "const"):
        allowed_values = map(json.dumps, rule if keyword == "enum" else [rule])
        return F.to_json(value).isin(
            [F.to_json(F.parse_json(F.lit(text))) for text in allowed_values]
        )
    if keyword in ("anyOf", "allOf"):
        return (_any_of if keyword == "anyOf" else _all_of)(
            conforms_to_schema(value, subschema) for subschema in rule
        )
    if keyword == "oneOf":
        return sum(
            conforms_to_schema(value, subschema).cast("int") for subschema in rule
        ) == F.lit(1)
    if keyword in LIMIT_KEYWORDS:
        json_type, compare = LIMIT_KEYWORDS[keyword]
        sizes = {"string": F.length(value.cast("string")), "array": F.size(elements)}
        return ~_has_type(value, json_type) | compare(
            sizes.get(json_type, value.try_cast("double")), rule
        )
    if keyword == "pattern":
        return ~_has_type(value, "string") | value.cast("string").rlike(rule)
    if keyword == "items":
        return ~_has_type(value, "array") | F.forall(
            elements, lambda item: conforms_to_schema(item, rule)
        )
    if keyword == "required":
        return ~_has_type(value, "object") | _all_of(
            F.map_contains_key(members, name) for name in rule
        )
    if keyword == "properties":
        return ~_has_type(value, "object") | _all_of(
            ~F.map_contains_key(members, name)
            | conforms_to_schema(members[name], subschema)
            for name, subschema in rule.items()
        )
    if keyword == "additionalProperties":
        declared_names = list(schema.get("properties", ()))
        extra_values = F.map_values(
            F.map_filter(members, lambda name, _: ~name.isin(declared_names))
        )
        return ~_has_type(value, "object") | F.forall(
            extra_values, lambda item: conforms_to_schema(item, rule)
        )
    raise ValueError(f"the schema keyword {keyword!r} is not supported")


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).rlike(
        f"^(?:{VARIANT_TYPE_PATTERNS[json_type]})"
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
