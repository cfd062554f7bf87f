"""Run a corpus job and save its result: ``python -m daybeat.llm JOB --data IN --save OUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daybeat.llm import jobs
from daybeat.session import build_session
from daybeat.sinks.partitions import save_new

JOBS = (
    jobs.deduplicated_lines,
    jobs.quality_scores,
    jobs.near_duplicates,
    jobs.benchmark_leaks,
    jobs.packed_pieces,
    jobs.shuffled_shards,
    jobs.personal_data,
    jobs.nearest_vectors,
    jobs.license_notices,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "daybeat.llm", description="Prepare training data on Spark."
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB", help="%(choices)s")
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--save", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    save_new(jobs_by_name[args.job](spark, args.data), args.save).show(truncate=60)


if __name__ == "__main__":
    main()
