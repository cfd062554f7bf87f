"""Test key bucketing: rows per task stay bounded and skewed buckets are pre-aggregated."""

import pytest
from pyspark.sql import functions as F

from daybeat.operators import slices
from daybeat.operators.monitoring import log_quality_daily
from tests.support import day, make_feed_log, make_message_log, collect_sorted
from tests.test_plans import get_explain_output


@pytest.mark.parametrize("size", [4_000, 16_000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 500)
    tasks_df = slices.apply_by_key_bucket(
        spark.range(size),
        ["id"],
        lambda df: df.select(F.spark_partition_id().alias("task")),
    )
    counts = [count for _, count in collect_sorted(tasks_df.groupBy("task").count())]
    assert sum(counts) == size and max(counts) < 750


@pytest.mark.parametrize(("copies", "scans"), [(5, 2), (6, 4)])
def test_precomputed_bucket_sizes_are_summed_to_detect_skew(
    spark, monkeypatch, capsys, copies, scans
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 10)
    feed_df = make_feed_log(spark, [(None,)] * copies + [(1,)])
    bucket_sizes = slices.count_rows_per_bucket(feed_df, ["user_id"])
    user_counts_df = slices.apply_by_key_bucket(
        feed_df.union(feed_df),
        ["user_id"],
        lambda df: df.groupBy("user_id").count(),
        bucket_sizes + bucket_sizes,
    )
    assert get_explain_output(user_counts_df, capsys).count("Scan ") == scans
    assert collect_sorted(user_counts_df) == [(None, 2 * copies), (1, 2)]


@pytest.mark.parametrize(("copies", "combined_scans"), [(2, 0), (50, 1)])
def test_only_skewed_buckets_are_aggregated_map_side(
    spark, monkeypatch, capsys, copies, combined_scans
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 10)
    views = [(user % 4, 5, "view", "04-02 10:00") for user in range(6)]
    feed_df = make_feed_log(
        spark, views + [(None, 5, "view", None)] * copies + [(None, 6, "view", None)]
    )
    quality_df = log_quality_daily(
        feed_df, make_message_log(spark, [(1, 2, "04-02 10:00")])
    )
    stages = [
        stage.partition("Scan ")
        for stage in get_explain_output(quality_df, capsys).split("Exchange ")
    ]
    assert (
        sum(
            "Aggregate(" in before_scan
            for before_scan, scan_match, _ in stages
            if scan_match
        )
        == combined_scans
    )
    assert set(
        collect_sorted(
            quality_df, "app", "date", "row_count", "repeated_rows", "null_user"
        )
    ) == {
        ("feed", None, copies + 1, copies - 1, copies + 1),
        ("feed", day("04-02"), 6, 2, 0),
        ("message", day("04-02"), 1, 0, 0),
    }
