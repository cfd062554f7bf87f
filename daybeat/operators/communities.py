"""Community detection on the messaging graph."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.functions.numbers import sum_if
from daybeat.operators.joins import join_lookup
from daybeat.operators.network import message_links
from daybeat.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    new_temp_path,
)

# Edge weights are scaled to integers so that summation order cannot affect merge decisions.
WEIGHT_PER_MESSAGE = 1_000


def detect_message_communities(
    messages: DataFrame, min_share: float = 0.08, hub_degree: int = 30
) -> DataFrame:
    """Assign each user a community, identified by its lowest user id, and count messages within it.

    Each user starts as a singleton community. In each iteration a community proposes a merge with
    the neighbour that gives the largest modularity gain, among those holding at least ``min_share``
    of its edge weight; this threshold keeps communities separate however large the graph is. Merged
    communities are contracted into one node. Each iteration accepts a roughly constant fraction of
    the proposals, so the algorithm converges in a logarithmic number of iterations.

    Edges are smoothly down-weighted as an account's degree grows past ``hub_degree``, so that hubs
    such as support desks or spammers don't merge unrelated communities.
    """
    contacts = materialize(_contacts(messages))
    edges, metrics = materialize_with_metrics(
        _build_weighted_edges(contacts, hub_degree), total=F.sum("strength")
    )
    members = contacts.select("user_id", F.col("user_id").alias("group")).distinct()
    temp_path = new_temp_path(messages.sparkSession, "passes")
    for iteration in itertools.count():
        iteration_path = f"{temp_path}/{iteration % 2}"
        proposals = materialize(
            _propose_merges(edges, metrics["total"] or 1, min_share),
            f"{iteration_path}/wishes",
        )
        if proposals.isEmpty():
            return _summarize_communities(members, contacts)
        merges = materialize(_moves(proposals, iteration), f"{iteration_path}/moves")
        merged_edges = _apply_merges(
            _apply_merges(edges, merges, "group"), merges, "other"
        ).groupBy("group", "other")
        next_state_by_path = {
            f"{iteration_path}/members": _apply_merges(members, merges, "group"),
            f"{iteration_path}/ties": merged_edges.agg(
                F.sum("strength").alias("strength")
            ),
        }
        members, edges = run_concurrently(
            messages.sparkSession,
            lambda item: materialize(item[1], item[0]),
            next_state_by_path.items(),
        )


def _contacts(messages: DataFrame) -> DataFrame:
    """Count messages sent and received per user and contact. Self-messages are counted once."""
    directions = [("user_id", "receiver_id"), ("receiver_id", "user_id")]
    contact_pairs = [
        F.struct(F.col(src).alias("user_id"), F.col(dst).alias("contact_id"))
        for src, dst in directions
    ]
    return (
        message_links(messages)
        .select(F.inline(F.array_distinct(F.array(*contact_pairs))), "messages")
        .groupBy("user_id", "contact_id")
        .agg(F.sum("messages").alias("messages"))
    )


def _build_weighted_edges(contacts: DataFrame, hub_degree: int) -> DataFrame:
    """Build symmetric edges without self-loops, with a degree-damped weight in ``strength``."""
    edges = contacts.filter(F.col("user_id") != F.col("contact_id"))
    degrees = edges.groupBy("user_id").count()
    for endpoint in ("user_id", "contact_id"):
        edges = join_lookup(
            edges, degrees.toDF(endpoint, f"{endpoint}_contacts"), endpoint
        )
    max_degree = F.greatest("user_id_contacts", "contact_id_contacts")
    damping = F.hypot(F.lit(1), max_degree / hub_degree)
    weight = F.ceil(F.col("messages") * WEIGHT_PER_MESSAGE / damping)
    return edges.select("user_id", "contact_id", weight).toDF(
        "group", "other", "strength"
    )


def _propose_merges(edges: DataFrame, total: int, min_share: float) -> DataFrame:
    """Propose each community's best merge target, only if the target is larger, to prevent cycles."""
    volumes = edges.groupBy("group").agg(F.sum("strength").alias("volume"))
    candidate_edges = join_lookup(
        edges.filter(F.col("group") != F.col("other")), volumes, "group"
    ).filter(F.col("strength") >= min_share * F.col("volume"))
    modularity_gain = F.col("strength") - F.col("volume") / total * F.col(
        "other_volume"
    )
    # Break volume ties by hash: by id, a long chain of equal weights would merge one node at a time.
    own_size, other_size = (
        F.array(volume_col, F.xxhash64(id_col), id_col)
        for volume_col, id_col in [("volume", "group"), ("other_volume", "other")]
    )
    candidate = F.struct(
        modularity_gain, other_size, "other", (other_size > own_size).alias("is_larger")
    )
    return (
        join_lookup(candidate_edges, volumes.toDF("other", "other_volume"), "other")
        .filter(modularity_gain > 0)
        .groupBy("group")
        .agg(F.max(candidate).alias("best"))
        .filter("best.is_larger")
        .select("group", F.col("best.other").alias("target"))
    )


def _moves(wishes: DataFrame, turn: int) -> DataFrame:
    """Follow each merge proposal for up to two hops, accepting it if the final target isn't moving.

    Among proposals whose target also has a proposal, a third are selected by hash and deferred for
    this iteration, which splits long chains of proposals into short ones.
    """
    is_sampled = F.pmod(F.xxhash64("group", F.lit(turn)), F.lit(3)) == 0
    active_proposals = join_lookup(
        wishes, wishes.toDF("target", "beyond"), "target", "left"
    )
    active_proposals = active_proposals.filter(F.isnull("beyond") | ~is_sampled).select(
        "group", "target"
    )
    next_hops = active_proposals.toDF("target", "beyond")
    resolved_proposals = join_lookup(
        active_proposals, next_hops, "target", "left"
    ).select("group", F.coalesce("beyond", "target").alias("target"))
    return join_lookup(resolved_proposals, next_hops, "target", "anti")


def _apply_merges(rows: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = join_lookup(
        rows, merges.withColumnRenamed("group", column), column, "left"
    )
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def _summarize_communities(members: DataFrame, contacts: DataFrame) -> DataFrame:
    communities = members.groupBy("group").agg(
        F.min("user_id").alias("community_id"), F.count("*").alias("community_size")
    )
    contact_groups = members.withColumnsRenamed(
        {"user_id": "contact_id", "group": "other"}
    )
    message_counts = (
        join_lookup(
            join_lookup(contacts, contact_groups, "contact_id"), members, "user_id"
        )
        .groupBy("user_id", "group")
        .agg(
            F.sum("messages").alias("messages"),
            sum_if(F.col("group") == F.col("other"), "messages").alias(
                "messages_inside"
            ),
        )
    )
    return join_lookup(message_counts, communities, "group").select(
        "user_id", "community_id", "community_size", "messages", "messages_inside"
    )
