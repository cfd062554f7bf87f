"""Graph algorithms on the messenger's sender-receiver graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.operators.events import is_message
from daybeat.operators.joins import join_lookup, with_group_size
from daybeat.workspace import iterate_until_converged, materialize

RANK_ITERATIONS_PER_PASS = 7


def message_links(messages_df: DataFrame) -> DataFrame:
    """Count messages per sender and receiver, regardless of timestamp."""
    endpoint_cols = ["user_id", "receiver_id"]
    return (
        messages_df.dropna(subset=endpoint_cols)
        .groupBy(*endpoint_cols)
        .agg(F.count("*").alias("messages"))
    )


def get_linked_users(links_df: DataFrame) -> DataFrame:
    """Return the distinct users that appear as a sender or receiver."""
    return links_df.select(
        F.explode(F.array("user_id", "receiver_id")).alias("user_id")
    ).distinct()


def message_components(messages_df: DataFrame) -> DataFrame:
    """Assign each user to a connected component, identified by its minimum user id.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) reduce each component to a star graph. The edge count never grows, and even
    a long chain converges in a roughly logarithmic number of passes.
    """
    links_df = materialize(message_links(messages_df))
    edges_df = links_df.select(
        F.greatest("user_id", "receiver_id").alias("high"),
        F.least("user_id", "receiver_id").alias("low"),
    ).filter(F.col("high") != F.col("low"))
    stars_df = iterate_until_converged(
        edges_df, lambda df: _small_star(_large_star(df)), F.col("moved")
    )
    members_df = (
        get_linked_users(links_df)
        .join(stars_df.withColumnRenamed("high", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("low", "user_id").alias("component_id"))
    )
    return with_group_size(members_df, "user_id", "component_id", "component_size")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` vertex with that vertex's minimum lower-id neighbour, if any."""
    min_neighbour_df = edges_df.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return (
        join_lookup(edges_df, min_neighbour_df, "low", "left")
        .groupBy("high", F.coalesce("lowest", "low").alias("low"))
        .agg(F.bool_or(F.isnotnull("lowest")).alias("moved"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each vertex and its other lower-id neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    is_rewired = F.col("low") != F.col("lowest")
    return (
        join_lookup(edges_df, min_neighbour_df, "high")
        .groupBy(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
        )
        .agg(F.bool_or(is_rewired | F.col("moved")).alias("moved"))
    )


def message_influence_rank(
    messages_df: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute weighted PageRank with mean 1, each score within ``tolerance`` of the exact value.

    Dangling nodes (users who send nothing) distribute their score uniformly. This only rescales
    the solution, so it is handled by the final normalization. Scores increase monotonically from
    zero and the recurrence is linear: once no score increases by more than ``tolerance`` times its
    first-pass gain, all remaining passes combined add at most ``tolerance`` times that score.
    """
    counts_df = materialize(
        message_links(messages_df).filter(F.col("user_id") != F.col("receiver_id"))
    )
    sent_totals_df = counts_df.groupBy("user_id").agg(F.sum("messages").alias("sent"))
    weights_df = join_lookup(counts_df, sent_totals_df, "user_id").select(
        "user_id", "receiver_id", (F.col("messages") / F.col("sent")).alias("share")
    )
    # Zero-weight self-loops keep users with no incoming edges in every iteration.
    users_df = get_linked_users(counts_df)
    links_df = materialize(
        weights_df.union(users_df.select("user_id", "user_id", F.lit(0.0)))
    )

    def update_scores(state_df: DataFrame) -> DataFrame:
        scores_df = state_df.select("user_id", "score")
        for _ in range(RANK_ITERATIONS_PER_PASS):
            scores_df = (
                join_lookup(links_df, scores_df, "user_id")
                .groupBy(F.col("receiver_id").alias("user_id"))
                .agg(
                    (1 + damping * F.sum(F.col("score") * F.col("share"))).alias(
                        "score"
                    )
                )
            )
        previous_df = state_df.select(
            "user_id", "first_gain", F.col("score").alias("before")
        )
        return scores_df.join(previous_df, "user_id").withColumn(
            "first_gain", F.coalesce("first_gain", "score")
        )

    initial_df = users_df.withColumns(
        {"score": F.lit(0.0), "first_gain": F.lit(None).cast("double")}
    )
    not_converged = F.col("score") - F.col("before") > tolerance * F.col("first_gain")
    scores_df = iterate_until_converged(initial_df, update_scores, not_converged)
    in_degree_df = counts_df.groupBy(F.col("receiver_id").alias("user_id")).count()
    return scores_df.join(in_degree_df, "user_id", "left").select(
        "user_id",
        (F.col("score") / scores_df.agg(F.avg("score")).scalar()).alias("score"),
        F.zeroifnull("count").alias("senders"),
    )


def invite_chains(events_df: DataFrame) -> DataFrame:
    """Find each user's inviter and the root of their invite chain.

    The inviter is the sender of the first message a user received, if it precedes their first
    event. Roots are found by pointer jumping: each pass doubles the distance to the furthest known
    ancestor, so chains of any length resolve in a logarithmic number of passes.
    """
    first_seen_df = events_df.groupBy("user_id").agg(F.min("time").alias("first_time"))
    first_received_df = (
        events_df.filter(is_message())
        .groupBy(F.col("receiver_id").alias("user_id"))
        .agg(F.min(F.struct("time", F.col("user_id").alias("sender"))).alias("message"))
    )
    inviter = F.when(
        F.col("message.time") < F.col("first_time"), F.col("message.sender")
    )
    users_df = first_seen_df.join(first_received_df, "user_id", "left").select(
        "user_id",
        inviter.alias("inviter_id"),
        F.coalesce(inviter, "user_id").alias("root_id"),
        inviter.isNotNull().cast("int").alias("depth"),
        inviter.isNotNull().alias("climbing"),
    )
    chains_df = iterate_until_converged(
        materialize(users_df), _jump_to_ancestors, F.col("climbing")
    )
    return with_group_size(
        chains_df.drop("climbing"), "user_id", "root_id", "tree_size"
    )


def _jump_to_ancestors(users: DataFrame) -> DataFrame:
    ancestors_df = users.select(
        F.col("user_id").alias("root_id"),
        F.struct("root_id", "depth", "climbing").alias("above"),
    )
    updated_df = join_lookup(users.filter("climbing"), ancestors_df, "root_id").select(
        "user_id",
        "inviter_id",
        "above.root_id",
        (F.col("depth") + F.col("above.depth")).alias("depth"),
        "above.climbing",
    )
    return users.filter(~F.col("climbing")).unionByName(updated_df)
