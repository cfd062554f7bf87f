"""Test reading logs from files, the catalog and a database."""

import json
import uuid
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from daybeat import cli
from daybeat.jobs import loading
from daybeat.jobs.inputs import JobInputs
from daybeat.operators.events import has_user_and_time
from daybeat.sinks.partitions import save_new
from daybeat.sources.readers import read_catalog, read_files
from daybeat.sources.schemas import FEED, MESSAGES, MissingColumnError
from tests.support import at, collect_sorted, table


@pytest.fixture(scope="module")
def messages(spark, awkward_dir):
    long_text_df = table(spark, MESSAGES, [{"user_id": 1, "city": "é" * 40_000}])
    return JobInputs(spark, awkward_dir).messages.union(long_text_df)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_every_format_is_read_with_declared_schema(spark, tmp_path, file_format):
    rows = [
        {
            "user_id": 2**40,
            "time": at("03-10 02:30"),
            "source": "007",
            "city": 'Port "A", North',
        },
        {"user_id": None, "receiver_id": -1, "age": 30},
    ]
    expected_df = table(spark, MESSAGES, rows)
    path = str(tmp_path / "log")
    drifted_df = (
        expected_df.select(sorted(expected_df.columns))
        .drop("os")
        .withColumn("extra", F.lit(1))
    )
    drifted_df.write.save(path, file_format, header=True, escape='"')

    result_df = read_files(spark, MESSAGES, path, file_format)
    assert result_df.dtypes == list(MESSAGES.types.items())
    assert collect_sorted(result_df) == collect_sorted(expected_df)


# Deliberately corrupted lines: one truncated and one with an invalid timestamp.
TEXT_LOGS = {
    "csv": [
        "user_id,time,source",
        "1,03/05/24 10:15,ads",
        "2,2024-05",
        "3,31/02/24 10:15,ads",
        "4,2024-05-04 10:15:00,ads",
    ],
    "json": [
        '{"user_id": 1, "time": "03/05/24 10:15", "source": "ads"}',
        '{"user_id": 2, "time": "2024-05',
        '{"user_id": 3, "time": "31/02/24 10:15", "source": "ads"}',
        '{"user_id": 4, "time": "2024-05-04 10:15:00", "source": "ads"}',
    ],
}


@pytest.mark.parametrize("file_format", TEXT_LOGS)
def test_parses_day_first_timestamps_and_quarantines_bad_lines(
    spark, tmp_path, file_format
):
    lines = TEXT_LOGS[file_format]
    quarantine_path = f"{tmp_path}/bad"
    (tmp_path / "log").write_text("\n".join(lines))
    with pytest.warns(UserWarning, match="2 bad lines"):
        write_quarantine = partial(save_new, path=quarantine_path)
        valid_df = read_files(
            spark, MESSAGES, f"{tmp_path}/log", file_format, quarantine=write_quarantine
        )
    assert collect_sorted(valid_df, "user_id", "time") == [
        (1, at("05-03 10:15")),
        (4, at("05-04 10:15")),
    ]
    assert valid_df.count() == 2
    (status, raw_line), truncated_row = collect_sorted(
        spark.read.parquet(quarantine_path), "status", "raw_line"
    )
    assert (
        status == "bad_value"
        and "31/02/24" in raw_line
        and truncated_row == ("malformed", lines[-3])
    )


def test_cli_builds_report_from_exports_with_custom_templates(spark, tmp_path):
    (tmp_path / "feed").write_text(
        "1,5,view,05/05/24 10:15,1,30,NL,Delft,iOS,ads,0\n1,5,vi"
    )
    (tmp_path / "messages").write_text('{"user_id": 2, "time": "2024-05-05 10:15:00"}')
    phrases = {"News feed": "Лента", "New": "Новые", "feed": "лента"}
    templates = {
        "activity": "feed: {view_total}",
        "date_format": "dd.MM",
        "phrases": phrases,
    }
    (tmp_path / "words.json").write_text(json.dumps(templates))
    input_args = (
        f"--format export --feed {tmp_path}/feed --messages {tmp_path}/messages"
    )
    path_args = f"--wording {tmp_path}/words.json --summaries {tmp_path}/kept --output {tmp_path}/out"
    with pytest.warns(UserWarning, match="1 bad lines"):
        cli.main(f"report --as-of 2024-05-06 {input_args} {path_args}".split())

    def read_published_values(table_name, column):
        return {
            value
            for (value,) in collect_sorted(
                spark.read.parquet(f"{tmp_path}/out/{table_name}"), column
            )
        }

    assert {"Лента", "DAU 05.05: 1", "Messenger"} <= read_published_values(
        "audience_digest", "text"
    )
    assert read_published_values("activity_digest", "text") == {"лента: 1"}
    assert {"Лента", "Новые"} <= read_published_values("audience_chart_series", "label")
    assert read_published_values("feed_quarantine", "raw_line") == {"1,5,vi"}


def test_error_lists_missing_required_columns(spark, messages):
    with pytest.raises(MissingColumnError, match="feed_actions .* post_id, action"):
        FEED.conform(messages)


def test_catalog_load_is_idempotent(spark, awkward_dir):
    spark.sql("CREATE DATABASE loaded_twice")
    first_load = collect_sorted(loading.read_events(spark, awkward_dir, "loaded_twice"))
    assert (
        collect_sorted(loading.read_events(spark, awkward_dir, "loaded_twice"))
        == first_load
    )

    valid_df = JobInputs(spark, awkward_dir).feed.filter(has_user_and_time())
    assert collect_sorted(
        read_catalog(spark, FEED, "loaded_twice.feed_actions")
    ) == collect_sorted(valid_df)
    assert ("date=2024-03-10",) in collect_sorted(
        spark.sql("SHOW PARTITIONS loaded_twice.feed_actions")
    )


def test_json_missing_required_column_in_every_line_raises(spark, tmp_path):
    (tmp_path / "log.json").write_text('{"user_id": 1, "source": "ads"}\n')
    with pytest.raises(MissingColumnError, match="time"):
        read_files(spark, MESSAGES, str(tmp_path), "json")
