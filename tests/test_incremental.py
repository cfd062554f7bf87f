"""Tests that the incremental report stays exact as log files are added, rewritten or deleted."""

import os

import pyarrow.parquet as pq
import pytest

from daybeat.jobs import reports
from daybeat.jobs.inputs import JobInputs
from daybeat.operators import events
from daybeat.plans.incremental import DailySummaries
from daybeat.plans.report import TABLES
from daybeat.sources.schemas import FEED
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    make_arrow_table,
    crash_before_mark,
    list_data_files,
    day,
    rows_to_dicts,
    collect_sorted,
)

FIELDS = "user_id post_id action time source"


def test_late_rows_update_all_tables_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    logs_dir = tmp_path / "the logs"
    for name in ("feed_actions", "message_actions"):
        add_file(logs_dir, name, generate_edge_case_tables()[name])
    add_file(
        logs_dir,
        "feed_actions",
        rows_to_dicts([(777, 777, "view", "05-04 10:00", "ads")], FIELDS),
    )
    reports.daily_report_incremental(
        spark, str(logs_dir), day("05-05"), f"{tmp_path}/stepwise"
    )
    files_before = list_data_files(tmp_path / "stepwise/summaries")

    # These rows arrive 11 and 60 days late.
    late_rows = [
        (777, 777, "like", "04-25 10:00", "organic"),
        (778, 777, "view", "03-07 10:00", None),
    ]
    add_file(logs_dir, "feed_actions", rows_to_dicts(late_rows, FIELDS))
    reports.daily_report_incremental(
        spark, str(logs_dir), day("05-06"), f"{tmp_path}/stepwise"
    )
    reports.daily_report(spark, str(logs_dir), day("05-06"), f"{tmp_path}/whole")

    for name in TABLES:
        incremental_rows, full_refresh_rows = (
            collect_sorted(
                spark.read.parquet(f"{tmp_path}/{mode}/{name}/as_of=2024-05-06")
            )
            for mode in ("stepwise", "whole")
        )
        assert incremental_rows == full_refresh_rows
    changed_partitions = {
        file.parts[1]
        for file in files_before ^ list_data_files(tmp_path / "stepwise/summaries")
    }
    assert changed_partitions == {
        "date=2024-03-07",
        "date=2024-04-25",
        "date=2024-05-06",
    }


def test_refresh_handles_rewritten_and_deleted_files_after_crash(spark, tmp_path):
    def refresh_and_collect():
        inputs = JobInputs(spark, str(tmp_path))
        summaries = DailySummaries(spark, f"{tmp_path}/kept")
        summaries.refresh(inputs.feed, inputs.messages, day("05-06"))
        rollup_df = spark.read.schema(events.ROLLUP_SCHEMA).parquet(
            f"{tmp_path}/kept/rollup"
        )
        return collect_sorted(rollup_df, "user_id", "date")

    def make_view_rows(user_id, time):
        return rows_to_dicts([(user_id, 1, "view", time)], FIELDS)

    add_file(tmp_path, "message_actions", [])
    times = ["01-01 10:00", "02-01 10:00", "02-01 11:00", "03-01 10:00"]
    files = [
        add_file(tmp_path, "feed_actions", make_view_rows(*pair))
        for pair in enumerate(times)
    ]
    assert len(refresh_and_collect()) == 4

    files[0].unlink()
    pq.write_table(
        make_arrow_table(FEED, make_view_rows(9, "02-02 10:00") * 2), files[1]
    )
    with crash_before_mark("done", "_contents"), pytest.raises(InterruptedError):
        refresh_and_collect()
    # Corrupt the file but preserve its size and mtime to verify that unchanged files are not read.
    file_stat = files[3].stat()
    files[3].write_bytes(b"?" * file_stat.st_size)
    os.utime(files[3], ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert refresh_and_collect() == [
        (2, day("02-01")),
        (3, day("03-01")),
        (9, day("02-02")),
    ]
