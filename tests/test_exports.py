"""Tests that compare the export parsers with Python's standard CSV and JSON readers.

The invalid lines in this file are synthetic test data.
"""

import csv
import json
import re
from datetime import datetime

import pytest

from daybeat.jobs.loading import load_feed_export, load_message_export
from daybeat.sources.schemas import FEED, MESSAGES
from tests.support import collect_sorted, sample_dir, sql_rows, write_tables

CSV_LINE_SUFFIX = "1,30,Norland,Bél,iOS,ads,2"
FEED_LINES = {
    None: "skipped",
    "": "skipped",
    "user_id,post_id": "skipped",
    " ": "malformed",
    f"1,2,view,03/05/24 10:15,{CSV_LINE_SUFFIX}": "ok",
    f"1,2,view,29/02/96 00:00,{CSV_LINE_SUFFIX}": "ok",
    f"-0,007,,2024-03-10 02:30:00,{CSV_LINE_SUFFIX}": "ok",
    '"1","","a ""b"", c","03/05/24 10:15",,, x ,"\r\n",\\,#,': "ok",
    '1,2,view,03/05/24 10:15,,,,"' + '""x,' * 20_000 + '",,,': "ok",
    f"{2**63 - 1},{-(2**63)},view,03/05/24 10:15,{CSV_LINE_SUFFIX}": "ok",
    f"1,2,view,03/05/24 10:15,{CSV_LINE_SUFFIX},": "malformed",
    f"1,2,03/05/24 10:15,{CSV_LINE_SUFFIX}": "malformed",
    '1,2,view,03/05/24 10:15,1,30,Norland,Bél,iOS,ads,"2': "malformed",
    '1,2,view,03/05/24 10:15,1,30,Norland,"Bél"",iOS,ads,2': "malformed",
    f"{2**63},2,view,03/05/24 10:15,{CSV_LINE_SUFFIX}": "bad_value",
    f"1,2,view,03/05/24 10:15,{CSV_LINE_SUFFIX}147483648": "bad_value",
    f"+1,2,view,03/05/24 10:15,{CSV_LINE_SUFFIX}": "bad_value",
    f"1, 2,view,03/05/24 10:15,{CSV_LINE_SUFFIX}": "bad_value",
    f"١,2,view,03/05/24 10:15,{CSV_LINE_SUFFIX}": "bad_value",
    f'"1\n",2,view,03/05/24 10:15,{CSV_LINE_SUFFIX}': "bad_value",
    f",2.0,view,03/05/24 10:15,{CSV_LINE_SUFFIX}": "bad_value",
    f"1,2,view,31/04/24 10:15,{CSV_LINE_SUFFIX}": "bad_value",
    f"1,2,view,3/5/24 10:15,{CSV_LINE_SUFFIX}": "bad_value",
    f"1,2,view,2024-05-03 24:00:00,{CSV_LINE_SUFFIX}": "bad_value",
    f"1,2,view,2024-05-03 10:15:60,{CSV_LINE_SUFFIX}": "bad_value",
    f"1,2,view,0000-05-03 10:15:00,{CSV_LINE_SUFFIX}": "bad_value",
    f'"",2,view,03/05/24 10:15,{CSV_LINE_SUFFIX}': "missing_key",
    ",,,,,,,,,,": "missing_key",
}

REQUIRED_JSON_FIELDS = '"user_id": 1, "time": "2024-03-10 02:30:00"'
MESSAGE_LINES = {
    None: "skipped",
    "": "skipped",
    " \t{" + REQUIRED_JSON_FIELDS + "} ": "ok",
    "{"
    + REQUIRED_JSON_FIELDS
    + ', "city": "\\u00e9\\ud83c\\udfd9\\"\\n", "os": "", "age": null}': "ok",
    "{"
    + REQUIRED_JSON_FIELDS
    + ', "source": "null", "client": {"user_id": "x", "n": [1e400]}, "Age": "x"}': "ok",
    "{" + REQUIRED_JSON_FIELDS + f', "receiver_id": {-(2**63)}, "age": -0}}': "ok",
    " ": "malformed",
    "null": "malformed",
    '"{}"': "malformed",
    "[{" + REQUIRED_JSON_FIELDS + "}]": "malformed",
    "{" + REQUIRED_JSON_FIELDS: "malformed",
    "{" + REQUIRED_JSON_FIELDS + ",}": "malformed",
    "{" + REQUIRED_JSON_FIELDS + "} x": "malformed",
    "{" + REQUIRED_JSON_FIELDS + "}]": "malformed",
    "{" + REQUIRED_JSON_FIELDS + "}{}": "malformed",
    "{" + REQUIRED_JSON_FIELDS + '}, "x"': "malformed",
    "{'user_id': 1}": "malformed",
    "{" + REQUIRED_JSON_FIELDS + ', "age": 01}': "malformed",
    "{" + REQUIRED_JSON_FIELDS + ', "age": NaN}': "malformed",
    "{" + REQUIRED_JSON_FIELDS + ', "age": 30.0}': "bad_value",
    "{" + REQUIRED_JSON_FIELDS + ', "age": 3e1}': "bad_value",
    "{" + REQUIRED_JSON_FIELDS + ', "age": "30"}': "bad_value",
    "{" + REQUIRED_JSON_FIELDS + ', "age": true}': "bad_value",
    "{" + REQUIRED_JSON_FIELDS + f', "age": {2**31}}}': "bad_value",
    "{" + REQUIRED_JSON_FIELDS + f', "receiver_id": {2**63}}}': "bad_value",
    "{" + REQUIRED_JSON_FIELDS + ', "city": 5}': "bad_value",
    "{" + REQUIRED_JSON_FIELDS + ', "city": {}}': "bad_value",
    '{"time": "2024-03-10T02:30:00"}': "bad_value",
    '{"USER_ID": 1, "time": "2024-03-10 02:30:00"}': "missing_key",
    "{}": "missing_key",
}


def read_feed_line(line: str) -> dict:
    [fields] = csv.reader([line], strict=True)
    values = {
        name: field or None for name, field in zip(FEED.columns, fields, strict=True)
    }
    for name, value in values.items():
        if "int" in FEED.types[name] and re.fullmatch("-?[0-9]+", value or ""):
            values[name] = int(value)
    if time_match := re.fullmatch(r"(\d\d)/(\d\d)/(\d\d) (.{5})", values["time"] or ""):
        values["time"] = time_match.expand(r"20\3-\2-\1 \4:00")
    return values


def read_message_line(line: str) -> dict:
    values = json.loads(line, parse_constant=int)
    return {name: values.get(name) for name in MESSAGES.columns}


def parse_value(value, dtype: str):
    if value is None or (dtype == "string" and isinstance(value, str)):
        return value
    if dtype == "timestamp_ntz" and len(str(value)) == 19:
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    limit = {"int": 2**31, "bigint": 2**63}.get(dtype, 0)
    if type(value) is int and -limit <= value < limit:
        return value
    raise ValueError(value)


def expected_row(line, table_schema, read_line) -> tuple:
    nulls = [None] * len(table_schema.columns)
    if not line or (table_schema is FEED and line.startswith("user_id,")):
        return ("skipped", *nulls)
    try:
        raw_values = read_line(line)
    except (ValueError, AttributeError, csv.Error):
        return ("malformed", *nulls)
    try:
        row = {
            name: parse_value(raw_values[name], dtype)
            for name, dtype in table_schema.types.items()
        }
    except ValueError:
        return ("bad_value", *nulls)
    if row["user_id"] is None or row["time"] is None:
        return ("missing_key", *nulls)
    return ("ok", *row.values())


parametrize_exports = pytest.mark.parametrize(
    ("load", "name", "layout", "read", "statuses"),
    [
        (load_feed_export, "feed_export_lines", FEED, read_feed_line, FEED_LINES),
        (
            load_message_export,
            "message_export_lines",
            MESSAGES,
            read_message_line,
            MESSAGE_LINES,
        ),
    ],
    ids=["feed", "messages"],
)


@parametrize_exports
def test_edge_case_lines_are_parsed_or_quarantined(
    spark, tmp_path, load, name, layout, read, statuses
):
    lines = [
        {"line_id": n, "file_name": "f", "raw_line": line}
        for n, line in enumerate(statuses)
    ]
    result = collect_sorted(
        load(spark, write_tables(tmp_path / "in", **{name: lines}), f"{tmp_path}/out")
    )

    assert dict(zip(statuses, (row[1] for row in result), strict=True)) == statuses
    assert result == [
        (n, *expected_row(line, layout, read)) for n, line in enumerate(statuses)
    ]
    assert (tmp_path / "out/log/date=2024-03-10").is_dir()
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        (n, "f", line, status)
        for n, (line, status) in enumerate(statuses.items())
        if status != "ok"
    ]


@parametrize_exports
def test_loads_sample_and_empty_exports(
    spark, empty_dir, load, name, layout, read, statuses
):
    data_dir = sample_dir("sf0.1")
    lines = sql_rows(f"SELECT line_id, raw_line FROM {name} ORDER BY line_id", data_dir)
    result = collect_sorted(load(spark, data_dir))
    assert result == [(n, *expected_row(line, layout, read)) for n, line in lines]
    assert {row[1] for row in result} == set(statuses.values())
    assert load(spark, empty_dir).isEmpty()
