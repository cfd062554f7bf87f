"""Join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.session import SKEW_SETTINGS, apply_default_settings
from daybeat.workspace import get_shuffle_partitions


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, letting AQE split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A lookup table just grouped by the join key would skip its shuffle and disable that
    optimization. The ``coalesce`` moves no rows but forces Spark to plan the shuffle.
    """
    apply_default_settings(facts_df.sparkSession, SKEW_SETTINGS)
    return facts_df.join(
        lookup_df.coalesce(max(get_shuffle_partitions(facts_df.sparkSession), 2)),
        join_key,
        how,
    )


def filter_by_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Semi-join a large table to a batch, returning the rows whose key occurs in the batch.

    The large table is not shuffled as long as the batch's keys are small enough to broadcast.
    """
    return join_lookup(
        history_df, batch_df.select(*join_keys).distinct(), list(join_keys), "semi"
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, salting to spread keys across tasks.

    The salt is a hash of ``salt_cols``, which should vary within a join key. Lookup rows are
    replicated only to the salt buckets in which their key occurs, so rare keys add no overhead.
    """
    salted_df = _add_salt(facts_df, salt_cols)
    replicated_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def with_group_aggregate(
    rows: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add the per-group sum, minimum or maximum of ``value`` to each row, handling skewed groups.

    Rows are aggregated and joined per salt bucket; only partial aggregates are merged per group.
    """
    salted_df = _add_salt(rows, salt_cols)
    partial_df = salted_df.groupBy(*group_cols, "salt").agg(
        agg_func(value).alias(output_col)
    )
    totals_df = partial_df.withColumn(
        output_col, agg_func(F.col(output_col)).over(Window.partitionBy(*group_cols))
    )
    return salted_df.join(totals_df, [*group_cols, "salt"]).select(
        *rows.columns, output_col
    )


def with_group_size(
    members_df: DataFrame, member_col: str, group_col: str, output_col: str
) -> DataFrame:
    """Add the size of each member's group, handling heavily skewed groups."""
    return with_group_aggregate(
        members_df, [group_col], [member_col], output_col, F.sum, F.lit(1)
    )


def _add_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    num_buckets = F.lit(get_shuffle_partitions(rows.sparkSession))
    return rows.withColumn("salt", F.pmod(F.xxhash64(*salt_cols), num_buckets))
