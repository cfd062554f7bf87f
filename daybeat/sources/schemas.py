"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name, ordered column types and required columns."""

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    def check(self, input_columns: Collection[str]) -> None:
        """Raise ``MissingColumnError`` if any required column is not in ``input_columns``."""
        missing = [column for column in self.required if column not in input_columns]
        if missing:
            raise MissingColumnError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )

    def conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast to this schema, null-fill missing optional columns and keep ``extra_columns``."""
        input_columns = set(rows.columns)
        self.check(input_columns)
        exprs = {
            column: f"`{column}`" if column in input_columns else "NULL"
            for column in self.types
        }
        casts = [
            f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in self.types.items()
        ]
        return rows.selectExpr(*casts, *extra_columns)


FEED = TableSchema(
    "feed_actions",
    {
        "user_id": "bigint",
        "post_id": "bigint",
        "action": "string",
        "time": "timestamp_ntz",
        "gender": "int",
        "age": "int",
        "country": "string",
        "city": "string",
        "os": "string",
        "source": "string",
        "exp_group": "int",
    },
    required=("user_id", "post_id", "action", "time", "source"),
)

MESSAGES = TableSchema(
    "message_actions",
    {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "time": "timestamp_ntz",
        "source": "string",
        "exp_group": "int",
        "gender": "int",
        "age": "int",
        "country": "string",
        "city": "string",
        "os": "string",
    },
    required=("user_id", "time", "source"),
)

DELIVERIES = TableSchema(
    "event_deliveries",
    {
        "delivery_id": "bigint",
        "event_key": "bigint",
        "received_at": "timestamp_ntz",
        "app": "string",
        **FEED.types,
        **MESSAGES.types,
    },
    required=("delivery_id", "event_key", "received_at", "app", "user_id", "time"),
)

# An event log that ingests deliveries. Delivery metadata is set only on rows from a delivery.
STORED_EVENTS = TableSchema(
    "stored_events",
    {column: dtype for column, dtype in DELIVERIES.types.items() if column != "app"},
    required=("user_id", "time"),
)
QUARANTINED_DELIVERIES = TableSchema(
    "quarantined_deliveries",
    {**DELIVERIES.types, "status": "string"},
    required=("status",),
)

_EXPORT_LINE_TYPES = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
FEED_EXPORT = TableSchema(
    "feed_export_lines", _EXPORT_LINE_TYPES, required=tuple(_EXPORT_LINE_TYPES)
)
MESSAGE_EXPORT = TableSchema(
    "message_export_lines", _EXPORT_LINE_TYPES, required=tuple(_EXPORT_LINE_TYPES)
)

REPORT_REQUESTS = TableSchema(
    "report_requests",
    {
        "request_id": "bigint",
        "as_of": "date",
        "attempt": "int",
        "requested_at": "timestamp_ntz",
        "reason": "string",
    },
    required=("as_of",),
)

# Maps each app name, as it appears in results and deliveries, to its event log schema.
LOGS = {"feed": FEED, "message": MESSAGES}
APPS = list(LOGS)
