"""Graph analysis jobs for the messenger's user network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybeat.jobs.inputs import JobInputs
from daybeat.operators import communities, network, sequences


def message_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message counts in each direction, replies and reply time for each user pair."""
    return sequences.message_conversations(JobInputs(spark, data_dir).messages)


def message_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the message graph."""
    return network.message_components(JobInputs(spark, data_dir).messages)


def message_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a community of users who mostly message each other."""
    return communities.detect_message_communities(JobInputs(spark, data_dir).messages)


def message_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's centrality, giving more weight to messages from well-connected users."""
    return network.message_influence_rank(JobInputs(spark, data_dir).messages)


def invite_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's inviter and the root user of their invite chain."""
    return network.invite_chains(JobInputs(spark, data_dir).events)
