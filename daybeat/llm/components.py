"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.llm.tasks import Batches, map_partitions, rebatch_by_key
from daybeat.operators.joins import salted_join
from daybeat.workspace import iterate_until_converged, materialize

INITIAL_SALT_BUCKETS = 32


def find_connected_components(edges: DataFrame, batch_size: int = 500_000) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``root``. Edges must have ``high > low``.

    Roots themselves are omitted. Each iteration replaces every edge's low endpoint with that
    node's minimum neighbour (pointer jumping), then contracts batches of ``batch_size`` edges into
    star graphs. Neither step increases the edge count, and the number of iterations is logarithmic
    in the path length.
    """

    def contract_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "high", batch_size):
            high, low, moved = (column.to_numpy() for column in batch.columns)
            has_multiple_parents = (high[1:] == high[:-1]) & (low[1:] != low[:-1])
            high, low = compute_star_edges(high, low)
            changed = np.full(len(high), moved.any() or has_multiple_parents.any())
            yield pa.record_batch({"high": high, "low": low, "moved": changed})

    def contract_edges(df: DataFrame, *salt: Column) -> DataFrame:
        partitioned_df = df.repartition("high", *salt).sortWithinPartitions("high")
        return map_partitions(
            partitioned_df, contract_partition, "high long, low long, moved boolean"
        )

    # Salt the first pass against skew: a node can start with any number of lower neighbours, but
    # afterwards has only one per task.
    flagged_df = edges.select("high", "low", F.lit(True).alias("moved"))
    initial_df = materialize(
        contract_edges(
            flagged_df, F.pmod(F.xxhash64("low"), F.lit(INITIAL_SALT_BUCKETS))
        )
    )
    converged_df = iterate_until_converged(
        initial_df, lambda df: contract_edges(_pointer_jump(df)), F.col("moved")
    )
    return converged_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that links each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _pointer_jump(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return salted_join(edges, min_neighbours, ["low"], ["high"], "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )
