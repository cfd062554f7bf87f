"""Tests for stored tables with redelivered events, replayed batches and mid-run crashes."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from daybeat import cli
from daybeat.operators import events
from daybeat.sinks.merged import MergedTable, add_up, monthly_partition_spec
from daybeat.sources.schemas import DELIVERIES
from tests.support import (
    at,
    crash_before_mark,
    day,
    make_feed_log,
    make_message_log,
    collect_sorted,
    table,
)

FIELDS = ["delivery_id", "event_key", "received_at", "app", "user_id", "action", "time"]
FIRST_BATCH = [
    (
        5,
        1,
        at("05-01 10:00"),
        "feed",
        1,
        "view",
        at("04-02 09:00"),
    ),  # matches an existing log row
    (
        7,
        2,
        at("05-01 11:00"),
        "feed",
        1,
        "like",
        at("04-09 09:00"),
    ),  # loses the received_at tie
    (6, 2, at("05-01 11:00"), "feed", 1, "like", at("04-01 09:00")),
    (8, 3, at("05-01 12:00"), "stories", 3, "view", at("04-02 09:00")),
]
SECOND_BATCH = [
    (
        1,
        1,
        at("05-02 10:00"),
        "feed",
        1,
        "view",
        at("04-20 09:00"),
    ),  # redelivered with a new time
    (
        2,
        3,
        at("05-02 11:00"),
        "feed",
        3,
        "view",
        at("04-02 09:00"),
    ),  # first delivery was invalid
    (3, 4, at("05-02 12:00"), "message", 4, None, at("04-02 10:00")),
    (4, 5, at("05-02 13:00"), "message", None, None, at("04-02 10:00")),
]
ROLLUP = [
    ("feed", day("04-01"), 1, None, "like", 1),
    ("feed", day("04-02"), 1, None, "view", 2),
    ("message", day("04-02"), 4, None, "message", 1),
    ("message", day("04-03"), 2, None, "message", 1),
]


@pytest.fixture
def batches(spark):
    return [
        table(spark, DELIVERIES, [dict(zip(FIELDS, row, strict=True)) for row in batch])
        for batch in (FIRST_BATCH, SECOND_BATCH)
    ]


def create_table(table_cls, spark, table_dir):
    stored_table = table_cls(spark, str(table_dir))
    feed_df = make_feed_log(
        spark, [(1, None, "view", "04-02 09:00"), (9, 1, "view", None)]
    )
    stored_table.create(feed_df, make_message_log(spark, [(2, 1, "04-03 09:00")]))
    return stored_table


def test_cli_rejects_invalid_store_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no stored logs"):
        cli.main(["erase", "--store", str(tmp_path), "--users", "unread"])
    input_args = f"--format stored --feed {tmp_path} --messages {tmp_path}"
    with pytest.raises(SystemExit, match="is no stored log"):
        cli.main(
            f"report --as-of 2024-04-03 {input_args} --output {tmp_path}/report".split()
        )


def test_merge_clears_partition_when_all_counts_reach_zero(spark, tmp_path):
    schema = "date date, users bigint"
    merge_fn = partial(add_up, counts=["users"])
    counts_table = MergedTable(
        spark, str(tmp_path), schema, monthly_partition_spec("date"), merge_fn
    )
    counts_table.merge(
        spark.createDataFrame([(day("03-01"), 2), (day("04-01"), 1)], schema), 0
    )
    counts_table.merge(spark.createDataFrame([(day("04-01"), -1)], schema), 1)
    assert collect_sorted(counts_table.read()) == [(day("03-01"), 2)]


@pytest.mark.parametrize("step", ["staged", "done"])
def test_merge_retry_is_idempotent_after_crash_at_any_step(spark, tmp_path, step):
    schema = "date date, users bigint"
    merge_fn = partial(add_up, counts=["users"])
    counts_table = MergedTable(
        spark, str(tmp_path), schema, monthly_partition_spec("date"), merge_fn
    )
    increment_df = spark.createDataFrame([(day("03-01"), 1)], schema)
    counts_table.merge(increment_df, 0)
    with crash_before_mark(step, "_merges"), pytest.raises(InterruptedError):
        counts_table.merge(increment_df, 1)
    counts_table.merge(increment_df, 1)
    assert collect_sorted(counts_table.read()) == [(day("03-01"), 2)]
