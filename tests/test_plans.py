"""Test the physical plan properties that jobs need to scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daybeat import ReportPeriod
from daybeat.jobs import audience, behaviour, metrics, network
from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.operators import engagement, events, slices, users
from daybeat.operators.joins import join_lookup
from daybeat.sinks.partitions import by_day
from daybeat.sources.readers import read_files
from daybeat.sources.schemas import FEED
from daybeat.workspace import get_checkpoint_dir
from tests.support import assert_matches_sql, list_data_files, day, settings

# Make Spark plan a few megabytes of test data as it would plan terabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


def get_explain_output(df, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (metrics.dau_by_app, {"user_id", "time"}),
        (metrics.daily_actions, {"user_id", "time", "action"}),
        (metrics.actions_per_user, {"user_id", "time", "action"}),
    ],
)
def test_daily_metrics_push_down_time_filters_and_prune_columns(
    spark, awkward_dir, capsys, job, columns
):
    plan = get_explain_output(job(spark, awkward_dir), capsys)
    assert plan.count("GreaterThanOrEqual(time,2024-04-05T00:00)") == 2
    assert plan.count("LessThan(time,2024-05-06T00:00)") == 2
    assert (
        set(re.findall(r"(\w+):", ",".join(re.findall("ReadSchema: (.*)", plan))))
        == columns
    )


def test_date_partitioned_log_uses_partition_pruning(
    spark, awkward_dir, tmp_path, capsys
):
    recent_df = JobInputs(spark, awkward_dir).feed_events.where(
        F.col("date") > day("05-03")
    )
    by_day(recent_df).save(f"{tmp_path}/feed")
    feed_df = read_files(spark, FEED, f"{tmp_path}/feed", stored_by_day=True)
    totals_df = engagement.daily_actions(
        events.to_app_events(feed_df, "feed"), ReportPeriod(DEFAULT_AS_OF)
    )
    assert re.search(
        r"PartitionFilters: [^\]]*>= 2024-04-05", get_explain_output(totals_df, capsys)
    )


@pytest.mark.parametrize(
    "job",
    [
        metrics.first_seen,
        metrics.new_users_wow,
        metrics.retention_milestones,
        metrics.lifecycle_wide_feed,
        metrics.post_freshness_wide,
        audience.rolling_active_users,
        audience.dau_segment_cube,
        audience.weekly_cohort_retention,
        audience.new_user_funnel,
        audience.user_activity_summary,
        behaviour.user_sessions,
        behaviour.like_attribution,
        network.message_conversations,
    ],
)
def test_log_rows_are_partially_aggregated_before_first_shuffle(
    spark, awkward_dir, capsys, job
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_explain_output(job(spark, awkward_dir), capsys)
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|Python|Pandas", plan
    )
    for stage in plan.split("Exchange ")[1:]:
        before_scan, scan_match, _ = stage.partition("FileScan")
        assert not scan_match or "Aggregate(" in before_scan


def test_new_users_wow_scans_each_log_once(spark, awkward_dir, capsys):
    assert (
        get_explain_output(metrics.new_users_wow(spark, awkward_dir), capsys).count(
            "FileScan"
        )
        == 2
    )


def test_profile_history_does_not_sort_in_scan_stage(
    spark, awkward_dir, monkeypatch, capsys
):
    events_df = JobInputs(spark, awkward_dir).events
    max_events_per_user = (
        events_df.groupBy("user_id").count().agg(F.max("count")).first()[0]
    )
    monkeypatch.setattr(slices, "ROWS_PER_TASK", max_events_per_user - 1)
    history_df = users.user_profile_history(events_df)
    for stage in get_explain_output(history_df, capsys).split("Exchange ")[1:]:
        before_scan, scan_match, _ = stage.partition("FileScan")
        assert not scan_match or "Sort" not in before_scan
    assert_matches_sql(history_df, "user_profile_history", awkward_dir)


def test_join_lookup_on_own_aggregate_splits_skewed_key(spark, capsys):
    facts_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        totals_df = facts_df.groupBy("key").count()
        joined_df = join_lookup(facts_df, totals_df, "key").agg(
            F.max("id"), F.max("count")
        )
        assert [tuple(row) for row in joined_df.collect()] == [(149_999, 50_000)]
        assert "skew=true" in get_explain_output(joined_df, capsys)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    date_expr = "date_add(DATE '2024-04-01', if(id % 100 = 0, 1, 0)) AS date"
    with settings(spark, LARGE_DATA_SETTINGS):
        by_day(spark.range(0, 150_000, 1, 8).selectExpr("id", date_expr)).save(
            f"{tmp_path}/log"
        )
    partition_dirs = [file.parts[0] for file in list_data_files(tmp_path / "log")]
    assert (
        partition_dirs.count("date=2024-04-01") > 4
        and partition_dirs.count("date=2024-04-02") == 1
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
