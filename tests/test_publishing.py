"""Test report publishing, backfill and delivery."""

from datetime import date
from unittest import mock

import pytest

from daybeat import cli
from daybeat.jobs import reports
from daybeat.jobs.inputs import DEFAULT_AS_OF, JobInputs
from daybeat.jobs.sql import load_sql
from daybeat.sinks.folders import HadoopFolder
from daybeat.sinks.outbox import DeliveryError, Outbox
from daybeat.sources.schemas import MissingColumnError
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    day,
    collect_sorted,
    sql_rows,
)

REQUESTED_DATES = [date(2019, 1, 1), day("04-24"), day("05-06")]


def expected_rows(
    query_name: str, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> list[tuple]:
    return sql_rows(
        load_sql(query_name).replace(str(DEFAULT_AS_OF), str(as_of)), data_dir
    )


@pytest.fixture(scope="module")
def backfill(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("backfill"))
    return output_dir, reports.daily_report_backfill(spark, awkward_dir, output_dir)


def test_backfill_returns_headline_metrics_per_date(backfill, awkward_dir):
    expected = []
    for as_of in REQUESTED_DATES:
        dau = {row[0]: row[3] for row in expected_rows("dau_wow", awkward_dir, as_of)}
        totals = {
            row[0]: row[3] for row in expected_rows("actions_wow", awkward_dir, as_of)
        }
        retention = dict(expected_rows("retention_milestones", awkward_dir, as_of))
        [(last_day, *_, new_users, prev_new_users, _)] = expected_rows(
            "new_users_wow", awkward_dir, as_of
        )
        expected.append(
            (as_of, last_day, dau["feed"], dau["message"], new_users, prev_new_users)
            + (retention[1], retention[7], retention[14])
            + (totals["like"], totals["view"], totals["message"])
        )
    assert collect_sorted(backfill[1]) == expected


def test_backfill_without_requests_publishes_nothing(
    spark, backfill, empty_dir, tmp_path
):
    history_df = reports.daily_report_backfill(spark, empty_dir, str(tmp_path))
    assert history_df.dtypes == backfill[1].dtypes
    assert history_df.isEmpty() and not list_data_files(tmp_path)


def test_missing_column_fails_report_before_writing(spark, awkward_dir, tmp_path):
    JobInputs(spark, awkward_dir).messages.drop("source").write.parquet(
        str(tmp_path / "messages")
    )
    command = f"report --as-of 2024-05-06 --feed {awkward_dir}/feed_actions.parquet"
    with pytest.raises(MissingColumnError, match="source"):
        cli.main(
            f"{command} --messages {tmp_path}/messages --output {tmp_path}/report".split()
        )
    assert not (tmp_path / "report").exists()


def test_cli_runs_job_for_as_of_date(spark, awkward_dir, tmp_path):
    cli.main(
        f"run dau_wow --data {awkward_dir} --as-of 2024-04-24 --save {tmp_path}/wow".split()
    )
    saved_df = spark.read.parquet(f"{tmp_path}/wow")
    assert_same_rows(
        collect_sorted(saved_df), expected_rows("dau_wow", awkward_dir, day("04-24"))
    )
    with pytest.raises(SystemExit, match="needs --as-of"):
        cli.main(f"run dau_wow --data {awkward_dir}".split())
    with pytest.raises(SystemExit, match="takes no as_of"):
        cli.main(f"run user_sessions --data {awkward_dir} --as-of 2024-04-24".split())


def test_uncommitted_output_is_not_visible(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path), DEFAULT_AS_OF)
    with mock.patch.object(
        HadoopFolder, "move", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        outbox.deliver("figures", lambda: spark.range(5))
    assert outbox.copies("figures") == 0 and not list_data_files(tmp_path)

    outbox.deliver("figures", lambda: spark.range(5))
    assert (outbox.copies("figures"), outbox.attempts("figures")) == (1, 2)
    assert outbox.read("figures").count() == 5


def test_failed_delivery_is_retried_twice(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path), DEFAULT_AS_OF)
    partial_failure_df = spark.range(0, 4, 1, 4).selectExpr("1 / (3 - id) AS id")

    outbox.deliver(
        "flaky", mock.Mock(side_effect=[partial_failure_df, OSError, spark.range(2)])
    )
    assert (outbox.attempts("flaky"), collect_sorted(outbox.read("flaky"), "id")) == (
        3,
        [(0,), (1,)],
    )

    failing_builder = mock.Mock(side_effect=OSError)
    with pytest.raises(DeliveryError):
        outbox.deliver("broken", failing_builder)
    assert (failing_builder.call_count, outbox.copies("broken")) == (3, 0)


def test_increasing_max_attempts_retries_exhausted_delivery(spark, empty_dir, tmp_path):
    outbox = Outbox(spark, str(tmp_path), DEFAULT_AS_OF)
    with pytest.raises(DeliveryError):
        outbox.deliver("activity_digest", mock.Mock(side_effect=OSError))

    input_args = f"--feed {empty_dir}/feed_actions.parquet --messages {empty_dir}/message_actions.parquet"
    cli.main(
        f"deliver --as-of 2024-05-06 {input_args} --output {tmp_path} --max-attempts 4".split()
    )
    assert (outbox.attempts("activity_digest"), outbox.copies("activity_digest")) == (
        4,
        1,
    )
