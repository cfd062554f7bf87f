"""Test size-bounded sampling."""

from daybeat.llm.sampling import bounded_sample
from tests.support import collect_sorted


def test_sample_has_requested_size_and_is_partition_independent(spark):
    baseline_df, repartitioned_df = (
        bounded_sample(spark.range(0, 9000, 1, n), 50, "id") for n in (1, 7)
    )
    assert (
        collect_sorted(baseline_df) == collect_sorted(repartitioned_df)
        and baseline_df.count() == 50
    )


def test_small_table_returns_all_distinct_rows(spark):
    duplicated_df = spark.range(3).union(spark.range(3))
    assert collect_sorted(bounded_sample(duplicated_df, 50, "id")) == [(0,), (1,), (2,)]
