"""Tests for per-batch write cost and the state left by many batches in layered tables."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from daybeat.sources.schemas import DELIVERIES
from daybeat.streaming.revisions import LiveNewUsers
from daybeat.streaming.sessions import LiveSessions
from tests.support import at, make_feed_log, make_message_log, table


def make_unit_counts(spark, start, end):
    return spark.range(start, end, 1, 1).selectExpr("id AS key", "1L AS n")


def count_rows_written(output_dir, write_fn):
    files_before = set(output_dir.rglob("part-*.parquet"))
    write_fn()
    return sum(
        pq.read_metadata(f).num_rows
        for f in set(output_dir.rglob("part-*.parquet")) - files_before
    )


def make_feed_history(spark, num_users):
    return make_feed_log(
        spark, [(user_id, 1, "view", "04-02 09:00") for user_id in range(num_users)]
    )


@pytest.mark.parametrize(("kind", "expected"), [(LiveSessions, 40), (LiveNewUsers, 24)])
def test_rows_written_per_batch_are_independent_of_table_size(
    spark, tmp_path, kind, expected
):
    late_df = make_feed_log(
        spark, [(user_id, 1, "view", "04-02 08:45", "ads") for user_id in range(20)]
    )
    for num_users in (200, 2000):
        live_table = kind(spark, f"{tmp_path}/{num_users}")
        other_sources = [make_message_log(spark, [])] * (len(kind.SOURCES) - 1)
        live_table.apply(
            live_table.prepare(make_feed_history(spark, num_users), *other_sources), 0
        )
        batch_df = live_table.prepare(late_df, *other_sources)
        assert (
            count_rows_written(tmp_path, partial(live_table.apply, batch_df, 1))
            == expected
        )
