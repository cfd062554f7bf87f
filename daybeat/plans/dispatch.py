"""Deliver the report's two charts and two digests to the outbox for a downstream sender."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.plans.report import DIGESTS, Report
from daybeat.sinks.outbox import Outbox
from daybeat.workspace import run_concurrently

OUTPUTS = [
    "audience_chart_series",
    "audience_digest",
    "activity_chart_series",
    "activity_digest",
]


def deliver_report(
    report: Report, outbox: Outbox, stop_after: int | None = None
) -> None:
    """Deliver the outputs not yet in the outbox, so a rerun resumes an interrupted run.

    ``stop_after`` ends the run after that many deliveries and leaves the rest to the next run.
    """
    if report.period.dates != [outbox.as_of]:
        raise ValueError(f"the outbox takes the report of {outbox.as_of} only")
    pending = [name for name in OUTPUTS if not outbox.copies(name)][:stop_after]
    if not pending:
        return
    with report.sharing_rollup() as shared_report:

        def deliver(name: str) -> None:
            outbox.deliver(name, lambda: shared_report[name].drop("as_of"))

        run_concurrently(outbox.spark, deliver, pending)


def summarize_outbox(outbox: Outbox) -> DataFrame:
    """Return one row per output of a completed run, with the digest text or chart checksum."""
    return reduce(
        DataFrame.unionByName, (_summarize_output(outbox, name) for name in OUTPUTS)
    )


def _summarize_output(outbox: Outbox, name: str) -> DataFrame:
    value_sum, body = F.lit(None), F.lit(None)
    if name in DIGESTS:
        body = F.array_join(
            F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
        )
    else:
        value_sum = F.sum("value")
    return outbox.read(name).agg(
        F.lit(outbox.as_of).alias("as_of"),
        F.lit(name).alias("output_name"),
        F.lit(outbox.copies(name)).cast("long").alias("deliveries"),
        F.count("*").alias("row_count"),
        value_sum.cast("double").alias("value_sum"),
        body.cast("string").alias("body"),
        F.lit(outbox.attempts(name)).alias("attempts"),
    )
