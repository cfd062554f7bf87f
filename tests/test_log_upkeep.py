"""Tests for log compaction and user erasure, including crash recovery."""

import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, Observation
from pyspark.sql import functions as F

from daybeat import workspace
from daybeat.jobs import privacy
from daybeat.plans import compaction, erasure
from daybeat.plans.compaction import compact, get_daily_file_stats
from daybeat.sinks.partitions import by_day
from daybeat.sinks.versions import NULL_PARTITION, RewriteMismatchError, VersionedLog
from daybeat.sources.schemas import FEED, MESSAGES
from tests.support import (
    at,
    crash_before_mark,
    list_data_files,
    day,
    make_message_log,
    rows_to_dicts,
    collect_sorted,
    settings,
    table,
    write_tables,
)

MESSAGE_ROWS = [
    (1, 2, "05-01 10:00"),
    (2, 1, "05-02 10:00"),
    (None, 3, "05-02 11:00"),
    (3, None, None),
]


@pytest.fixture
def log(spark, tmp_path):
    """Create a log from two batches that are identical except for an extra date in the first."""
    versioned_log = VersionedLog(spark, MESSAGES, str(tmp_path))
    versioned_log.append(
        make_message_log(spark, [*MESSAGE_ROWS, (4, 5, "05-03 09:00")]), 0
    )
    versioned_log.append(make_message_log(spark, MESSAGE_ROWS), 1)
    return versioned_log


def list_partition_files(table_dir, partition_value):
    return {
        file
        for file in list_data_files(table_dir)
        if file.parent.name == f"date={partition_value}"
    }


def simulate_new_process():
    return mock.patch.object(VersionedLog, "_written_here", set())


def test_compaction_preserves_rows_and_skips_compact_partitions(spark, log, tmp_path):
    rows = collect_sorted(log.read())
    untouched_files = list_partition_files(tmp_path, "2024-05-03")
    assert compact(log, files_per_commit=2) == {
        "2024-05-01",
        "2024-05-02",
        NULL_PARTITION,
    }
    files = list_data_files(tmp_path)
    assert len(files) == 4 and untouched_files < files and log.leftovers() == []

    log.append(make_message_log(spark, MESSAGE_ROWS), 1)
    assert compact(log) == set() and list_data_files(tmp_path) == files
    assert collect_sorted(log.read()) == rows
    log.append(make_message_log(spark, MESSAGE_ROWS), 2)
    assert log.read().count() == len(rows) + len(MESSAGE_ROWS)
    with pytest.raises(ValueError, match="older than a rewrite"):
        log.append(make_message_log(spark, MESSAGE_ROWS), -1)


def test_compaction_splits_oversized_file(spark, tmp_path):
    rng, target_bytes = random.Random(1), 30_000
    rows = [
        {"time": at("05-01 10:00"), "city": rng.randbytes(50).hex()}
        for _ in range(2000)
    ]
    log = VersionedLog(spark, FEED, str(tmp_path))
    log.append(table(spark, FEED, rows), 0)
    assert compact(log, target_bytes) == {"2024-05-01"}
    [(_, num_files, total_bytes, max_file_bytes)] = collect_sorted(
        get_daily_file_stats(log)
    )
    assert (
        1 < num_files <= 2 * total_bytes / target_bytes
        and max_file_bytes <= 2 * target_bytes
    )
    assert compact(log, target_bytes) == set() and log.read().count() == len(rows)


@pytest.fixture
def bulky_log(spark, tmp_path):
    """Create a log with two batches across two date partitions of about 600 kB each.

    City values are random so that they compress poorly.
    """
    rng = random.Random(1)
    versioned_log = VersionedLog(spark, FEED, str(tmp_path))
    times = [at(f"05-0{1 + n % 2} {n % 23:02}:00") for n in range(600)]
    for batch_id in range(2):
        rows = [{"time": time, "city": rng.randbytes(500).hex()} for time in times]
        versioned_log.append(table(spark, FEED, rows), batch_id)
    return versioned_log


def test_compaction_merges_small_files_without_shuffle_in_one_task_per_day(
    bulky_log, tmp_path, capsys
):
    rows = collect_sorted(bulky_log.read())
    original_save = DataFrameWriter.save
    with mock.patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=original_save
    ) as mock_save:
        assert compact(bulky_log) == {"2024-05-01", "2024-05-02"}
    mock_save.call_args.args[0]._df.explain()
    assert "Exchange" not in capsys.readouterr().out
    files = list_data_files(tmp_path)
    assert len(files) == len({file.name.split("-")[1] for file in files}) == 2
    for file in files:
        times = pq.ParquetFile(tmp_path / file).read()["time"].to_pylist()
        assert times == sorted(times)
    assert collect_sorted(bulky_log.read()) == rows and compact(bulky_log) == set()


def test_compaction_splits_oversized_file_produced_by_merge(spark, bulky_log):
    compact(bulky_log, 20_000)
    rows = collect_sorted(bulky_log.read())
    target_bytes = 100_000
    single_task_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, single_task_conf):
        assert compact(bulky_log, target_bytes) == {"2024-05-01", "2024-05-02"}
    for _, num_files, total_bytes, max_file_bytes in collect_sorted(
        get_daily_file_stats(bulky_log)
    ):
        assert (
            1 < num_files <= 2 * total_bytes / target_bytes
            and max_file_bytes <= 2 * target_bytes
        )
    assert (
        collect_sorted(bulky_log.read()) == rows
        and compact(bulky_log, target_bytes) == set()
    )


def test_large_compacted_file_is_read_by_multiple_tasks(
    spark, bulky_log, tmp_path, monkeypatch
):
    for module in (compaction, workspace):
        monkeypatch.setattr(module, "SPLIT_BYTES", 100_000)
    bulky_log.append(table(spark, FEED, [{"time": at("05-01 09:00")}, {}] * 2), 2)
    rows = collect_sorted(bulky_log.read())
    compact(bulky_log)
    with workspace.small_splits(spark):
        task_ids_df = bulky_log.read({"2024-05-01"}).selectExpr(
            "spark_partition_id() AS task"
        )
        rows_per_task = [
            count for _, count in collect_sorted(task_ids_df.groupBy("task").count())
        ]
        assert collect_sorted(bulky_log.read()) == rows
    assert sum(rows_per_task) == 602 and max(rows_per_task) < 250
    [file] = list_partition_files(tmp_path, "2024-05-01")
    times = pq.ParquetFile(tmp_path / file).read()["time"].to_pylist()
    assert times == sorted(times)


def test_small_splits_respects_lower_limit_and_restores_session_config(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with pytest.raises(InterruptedError), workspace.small_splits(spark):
        raise InterruptedError
    assert spark.conf.get(key, None) is None
    with settings(spark, {key: "1k"}):
        with workspace.small_splits(spark):
            assert spark.conf.get(key) == "1024"
        assert spark.conf.get(key) == "1k"


def test_interrupted_or_invalid_rewrite_leaves_log_unchanged(log, tmp_path):
    rows = collect_sorted(log.read())
    with crash_before_mark("", "_commits"), pytest.raises(InterruptedError):
        compact(log)
    with pytest.raises(RewriteMismatchError, match="2024-05-01"):
        log.rewrite({"2024-05-01"}, writer=lambda df: by_day(df.distinct()))
    assert collect_sorted(log.read()) == rows
    compact(log)
    assert collect_sorted(log.read()) == rows and len(list_data_files(tmp_path)) == 4


def test_rewrite_evaluates_each_row_once(spark, log):
    rows = collect_sorted(log.read())
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_calls(user_id):
        call_count.add(1)
        return user_id

    log.rewrite(log.days(), lambda df: df.withColumn("user_id", count_calls("user_id")))
    assert call_count.value == len(rows) and collect_sorted(log.read()) == rows


def test_erasure_aborts_when_file_is_in_wrong_partition(spark, log):
    rows = collect_sorted(log.read())
    original_save = DataFrameWriter.save

    def save_to_wrong_partition(writer, path):
        original_save(writer, path)
        Path(path, "date=2024-05-02").rename(Path(path, "date=2024-05-01"))

    with mock.patch.object(DataFrameWriter, "save", save_to_wrong_partition):
        with pytest.raises(RewriteMismatchError, match="2024-05-01.*2024-05-02"):
            erasure.erase_users({"message": log}, spark.range(1, 2).toDF("user_id"))
    assert collect_sorted(log.read()) == rows


def test_rewrite_tolerates_incorrect_observed_metrics_and_empty_output(spark, log):
    rows = collect_sorted(log.read())
    with mock.patch.object(Observation, "get", {"rows": 2 * len(rows), "hashes": 0}):
        log.rewrite(log.days())
    assert collect_sorted(log.read()) == rows
    erasure.erase_users({"message": log}, spark.range(4, 5).toDF("user_id"))
    assert collect_sorted(log.read()) == [row for row in rows if row[0] != 4]


def test_rewrite_preserves_concurrent_append(spark, log):
    def append_during_rewrite(df):
        log.append(make_message_log(spark, [(7, 8, "05-01 23:00")]), 2)
        return df

    log.rewrite({"2024-05-01"}, append_during_rewrite)
    assert collect_sorted(log.read({"2024-05-01"}), "user_id") == [(1,), (1,), (7,)]


def test_file_listing_is_cached_until_log_changes(spark, log, tmp_path):
    original_read = DataFrameReader.parquet
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=original_read
    ) as mock_read:
        assert log.read().union(log.read()).count() == 18 and mock_read.call_count == 1
        VersionedLog(spark, MESSAGES, str(tmp_path)).append(
            make_message_log(spark, MESSAGE_ROWS), 2
        )
        assert log.read().count() == 13 and mock_read.call_count == 2


def test_stale_files_from_previous_run_are_reported_but_not_deleted(
    spark, log, tmp_path
):
    files_before = list_data_files(tmp_path)
    with simulate_new_process():
        erasure.erase_users({"message": log}, spark.range(1, 2).toDF("user_id"))
    assert files_before < list_data_files(tmp_path)
    assert log.read().filter("user_id = 1 OR receiver_id = 1").isEmpty()
    stale_partitions = [Path(path).name for path in log.leftovers()]
    assert stale_partitions == ["date=2024-05-01", "date=2024-05-02"] * 2
    with pytest.raises(erasure.IncompleteErasureError, match="date=2024-05-02"):
        erasure.require_no_stale_versions([log])


def test_erasure_purges_user_from_all_files_and_skips_unaffected_partitions(
    spark, log, tmp_path
):
    users_df = make_message_log(spark, [(1,), (1,), (None,), (99,)])
    untouched_files = list_partition_files(
        tmp_path, "2024-05-03"
    ) | list_partition_files(tmp_path, NULL_PARTITION)
    changes_df = erasure.erase_users({"message": log}, users_df)
    assert collect_sorted(
        erasure.with_remaining_counts(changes_df, {"message": log}).drop("app")
    ) == [
        (None, 0, 0, 2, 1, 0),
        (day("05-01"), 2, 0, 0, 0, 0),
        (day("05-02"), 0, 2, 4, 1, 1),
        (day("05-03"), 0, 0, 1, 1, 1),
    ]
    files = list_data_files(tmp_path)
    stored_rows = [
        row
        for file in files
        for row in pq.ParquetFile(tmp_path / file).read().to_pylist()
    ]
    assert len(stored_rows) == 7 and all(
        1 not in (row["user_id"], row["receiver_id"]) for row in stored_rows
    )
    erasure.erase_users({"message": log}, users_df)
    assert untouched_files < files == list_data_files(tmp_path)


def test_erasure_resumes_for_users_whose_age_was_already_erased(spark, tmp_path):
    feed_rows = [(1, 15, "05-05 10:00"), (2, 16, "05-05 10:00")]
    message_rows = [(1, 2, 30, "05-05 11:00"), (3, 1, 0, "05-05 12:00")]
    data_dir = write_tables(
        tmp_path / "tables",
        feed_actions=rows_to_dicts(feed_rows, "user_id age time"),
        message_actions=rows_to_dicts(message_rows, "user_id receiver_id age time"),
    )
    output_dir = f"{tmp_path}/output"
    original_rewrite = VersionedLog.rewrite

    def fail_on_message_log(log, *args):
        if log.layout is MESSAGES:
            raise InterruptedError
        original_rewrite(log, *args)

    def read_published_dau():
        return collect_sorted(
            spark.read.parquet(f"{output_dir}/report/dau_by_app"), "app", "users"
        )

    with mock.patch.object(VersionedLog, "rewrite", fail_on_message_log), pytest.raises(
        InterruptedError
    ):
        privacy.user_erasure(spark, data_dir, output_dir=output_dir)
    assert read_published_dau() == [("feed", 2), ("message", 2)]
    assert collect_sorted(
        privacy.user_erasure(spark, data_dir, output_dir=output_dir)
    ) == [
        ("feed", day("05-05"), 0, 0, 1, 1, 0),
        ("message", day("05-05"), 1, 1, 1, 1, 0),
    ]
    assert read_published_dau() == [("feed", 1), ("message", 1)]
