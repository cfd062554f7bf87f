"""Test streaming tables across micro-batches, including late-data corrections and retries."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from daybeat.jobs import streams
from daybeat.jobs.inputs import JobInputs
from daybeat.operators import slices
from daybeat.session import STATE_SETTINGS
from daybeat.sources.readers import read_stream
from daybeat.sources.schemas import FEED
from daybeat.streaming.counters import LiveDailyUsers, LiveLifecycle
from daybeat.streaming.replay import replay
from daybeat.streaming.revisions import LiveConversion, LiveNewUsers, LivePostFreshness
from daybeat.streaming.sessions import LiveSessions
from tests.support import (
    assert_matches_sql,
    at,
    day,
    make_feed_log,
    collect_sorted,
    settings,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends feed rows, runs a new table instance and returns its rows."""

    def append_and_process(table_cls, rows):
        sources = []
        for spec in table_cls.SOURCES:
            (tmp_path / spec.name).mkdir(exist_ok=True)
            sources.append(read_stream(spark, spec, f"{tmp_path}/{spec.name}"))
        make_feed_log(spark, rows).write.parquet(
            f"{tmp_path}/feed_actions", mode="append"
        )
        table = table_cls(spark, f"{tmp_path}/live")
        table.start(*sources).awaitTermination()
        return collect_sorted(table.read())

    return append_and_process


def test_daily_users_are_deduplicated_across_batches(arrive):
    first_batch = [(1, 1, "view", "04-02 10:00")] * 2
    assert arrive(LiveDailyUsers, first_batch) == [(day("04-02"), "feed", 1)]
    second_batch = [(1, 1, "view", "04-02 11:00"), (2, 1, "view", "04-02 11:00")]
    assert arrive(LiveDailyUsers, second_batch) == [(day("04-02"), "feed", 2)]


def test_late_event_updates_first_seen_date_for_all_sources(arrive):
    initial = [
        (1, 1, "view", "04-02 10:00", "ads"),
        (1, 1, "view", "04-03 10:00", None),
    ]
    assert arrive(LiveNewUsers, initial) == [
        (day("04-02"), None, 1),
        (day("04-02"), "ads", 1),
    ]
    late = [(1, 1, "view", "03-30 10:00", None)]
    assert arrive(LiveNewUsers, late) == [
        (day("03-30"), None, 1),
        (day("03-30"), "ads", 1),
    ]


def test_late_event_reclassifies_new_post_as_old(arrive):
    assert arrive(LivePostFreshness, [(1, 5, "view", "04-02 10:00")]) == [
        (day("04-02"), "new", 1)
    ]
    corrected = arrive(LivePostFreshness, [(2, 5, None, "04-01 10:00")])
    assert corrected == [(day("04-01"), "new", 1), (day("04-02"), "old", 1)]


def test_late_event_updates_lifecycle_status_for_two_weeks(arrive):
    def ingest_and_get_statuses(*times):
        rows = arrive(LiveLifecycle, [(1, 1, "view", time) for time in times])
        return [status for _, _, _, status, _ in rows]

    assert ingest_and_get_statuses("04-01 10:00", "04-15 10:00") == [
        "new",
        "gone",
        "new",
        "gone",
    ]
    assert ingest_and_get_statuses("04-14 23:59") == [
        "new",
        "retained",
        "retained",
        "gone",
    ]


def test_like_converts_view_regardless_of_arrival_order(arrive):
    batch_1 = [(1, 5, "like", "04-03 00:05"), (2, 5, "view", "04-02 23:55")]
    assert arrive(LiveConversion, batch_1) == [(at("04-02 23:00"), 1, 0, 0.0)]
    batch_2 = [(2, 5, "like", "04-03 00:05"), (2, 5, "like", "04-03 00:04")]
    assert arrive(LiveConversion, batch_2) == [(at("04-02 23:00"), 1, 1, 1.0)]
    batch_3 = [
        (1, 5, "view", "04-02 23:55"),
        (1, 5, "view", "04-02 23:54:59"),
        batch_1[1],
    ]
    assert arrive(LiveConversion, batch_3) == [(at("04-02 23:00"), 3, 2, 2 / 3)]


def test_stored_view_converts_once_despite_duplicate_likes(arrive):
    view = (1, 5, "view", "04-02 10:00")
    like = (1, 5, "like", "04-02 10:00")
    for rows in ([view, like, like], [like, (1, 5, "like", "04-02 10:10")], [view]):
        assert arrive(LiveConversion, rows) == [(at("04-02 10:00"), 1, 1, 1.0)]


def test_conversion_batch_is_shuffled_by_user_once(arrive, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    rows = [(1, 5, "view", "04-02 10:55"), (1, 5, "like", "04-02 11:05")]
    assert arrive(LiveConversion, rows) == [(at("04-02 10:00"), 1, 1, 1.0)]
    assert capsys.readouterr().out.count("Exchange hashpartitioning(user_id") == 1


def test_batch_size_and_dates_are_computed_in_one_scan(spark, tmp_path):
    table = LiveConversion(spark, f"{tmp_path}/live")
    for action, expected_scans in [("view", 2), ("like", 3)]:
        rows = [(user, 5, action, "04-02 10:00") for user in range(4)]
        make_feed_log(spark, rows).write.parquet(f"{tmp_path}/feed", mode="append")
        query = table.start(read_stream(spark, FEED, f"{tmp_path}/feed"))
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == expected_scans * len(rows)
    assert collect_sorted(table.read()) == [(at("04-02 10:00"), 4, 4, 1.0)]


def test_conversion_handles_invalid_batches_and_skewed_hours(arrive, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 3)
    ts = "04-02 23:55"
    invalid_rows = [
        (None, 5, "view", ts),
        (1, None, "like", ts),
        (1, 5, None, ts),
        (1, 5, "like"),
    ]
    views = [(1, post, "view", ts) for post in (5, 6, 6)]
    assert arrive(LiveConversion, invalid_rows) == []
    for rows in (views, invalid_rows):
        assert arrive(LiveConversion, rows) == [(at("04-02 23:00"), 2, 0, 0.0)]
    likes = [(1, 5, "like", "04-03 00:05"), (1, 6, "like", "04-03 00:06")]
    assert arrive(LiveConversion, likes) == [(at("04-02 23:00"), 2, 1, 0.5)]


def test_late_events_merge_sessions_of_any_length(arrive):
    start = at("04-01 23:00")
    times = [start + timedelta(minutes=30 * step) for step in range(200)]
    rows = [(1, 5, "like", time) for time in times]
    assert len(arrive(LiveSessions, rows[1:40] + rows[41:150] + rows[151:])) == 3
    assert len(arrive(LiveSessions, [rows[150]])) == 2
    assert arrive(LiveSessions, [rows[0], rows[40]]) == [
        (1, start, times[-1], 200, 200)
    ]


# Streams to crash before they commit a batch to their counts (_merges) or layers (_layers).
STREAMS_BY_CRASH_POINT = {
    "_merges": [
        streams.stream_dau_by_app,
        streams.stream_new_users,
        streams.stream_daily_actions,
        streams.stream_view_like_match,
    ],
    "_layers": [
        streams.stream_post_freshness,
        streams.stream_user_sessions,
        streams.stream_delivery_ingest,
    ],
}


def test_uses_rocksdb_state_store_when_session_config_is_unset(spark, arrive, tmp_path):
    with settings(spark, STATE_SETTINGS):
        for key in STATE_SETTINGS:
            spark.conf.unset(key)
        arrive(LiveDailyUsers, [(1, 1, "view", "04-02 10:00")])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "live/checkpoint/offsets/0").read_text()
    )


def test_replay_limits_batch_size(spark, awkward_dir, tmp_path):
    input_bytes = Path(awkward_dir, "feed_actions.parquet").stat().st_size
    table = LiveSessions(spark, str(tmp_path))
    result = replay(
        table, JobInputs(spark, awkward_dir).feed, batch_bytes=input_bytes // 4
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) >= 4
    assert_matches_sql(result, "feed_sessions", awkward_dir)


def test_batch_retry_is_idempotent_after_failure_before_checkpoint(arrive):
    class FailingDailyUsers(LiveDailyUsers):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise OSError("lost before the checkpoint")

    row = (1, 1, "view", "04-02 10:00")
    with pytest.raises(StreamingQueryException):
        arrive(FailingDailyUsers, [row])
    assert arrive(LiveDailyUsers, [row]) == [(day("04-02"), "feed", 1)]
    assert arrive(LiveDailyUsers, [row, (2, *row[1:])]) == [(day("04-02"), "feed", 2)]
