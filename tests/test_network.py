"""Test graph and similarity operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest

from daybeat.jobs import network as jobs
from daybeat.operators import communities, events, network, similarity
from tests.support import (
    assert_same_rows,
    at,
    make_feed_log,
    make_message_log,
    collect_sorted,
    sample_dir,
    sql_rows,
)


def make_edge_case_graph() -> list[tuple]:
    """Return edges with a shuffled path, hub, directed cycle, random pairs, self-loop and nulls."""
    rng = random.Random(3)
    return [
        *pairwise(rng.sample(range(1_000, 2_000), 120)),
        *((user, 2**40) for user in range(-20, 200)),
        (2**40, 5),
        *[(300, 301), (301, 302), (302, 303), (303, 300), (304, 300)] * 2,
        *((rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(70)),
        (500, 500),
        (501, None),
        (None, 502),
    ]


def test_connected_components_match_brute_force(spark):
    components = {}
    for edge in make_edge_case_graph():
        if None not in edge:
            merged = set(edge).union(*(components.get(user, ()) for user in edge))
            components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (user, min(members), len(members)) for user, members in components.items()
    )
    assert (
        collect_sorted(
            network.message_components(make_message_log(spark, make_edge_case_graph()))
        )
        == expected
    )


def test_influence_rank_is_within_one_percent_of_exact_pagerank(spark):
    edges = [
        edge
        for edge in make_edge_case_graph()
        if None not in edge and edge[0] != edge[1]
    ]
    users = sorted({user for edge in edges for user in edge})
    adjacency = np.zeros((len(users), len(users)))
    for sender, receiver in edges:
        adjacency[users.index(sender), users.index(receiver)] += 1
    in_degrees = (adjacency > 0).sum(axis=0)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    exact_scores = np.linalg.solve(
        np.eye(len(users)) - 0.85 * transition, np.full(len(users), 0.15)
    )

    actual = collect_sorted(
        network.message_influence_rank(make_message_log(spark, make_edge_case_graph()))
    )
    assert [(user, count) for user, _, count in actual] == list(
        zip(users, in_degrees, strict=True)
    )
    assert [score for _, score, _ in actual] == pytest.approx(exact_scores, rel=0.01)


def test_long_invite_chain_resolves_to_root(spark):
    rows = [
        (user, user + 1, at("04-01 00:00") + timedelta(minutes=user))
        for user in range(70)
    ]
    chains_df = network.invite_chains(
        events.union_app_events(make_feed_log(spark, []), make_message_log(spark, rows))
    )
    assert collect_sorted(chains_df) == [
        (n, n - 1 if n else None, 0, n, 70) for n in range(70)
    ]


def test_recovers_planted_communities_despite_hub_and_bridges(spark):
    rng, hub = random.Random(5), 999
    clusters = [range(start, start + 8) for start in range(0, 160, 8)]
    edges = [tuple(rng.sample(cluster, 2)) for cluster in clusters for _ in range(150)]
    edges += [(cluster[0], cluster[0] - 1) for cluster in clusters[1:]]
    edges += [(user, hub) for cluster in clusters for user in cluster] * 10 + [
        (500, 500),
        (1, None),
    ]

    result_df = communities.detect_message_communities(make_message_log(spark, edges))
    expected = [(user, cluster[0], 8) for cluster in clusters for user in cluster]
    expected += [(500, 500, 1), (hub, hub, 1)]
    assert (
        collect_sorted(result_df, "user_id", "community_id", "community_size")
        == expected
    )


def test_sample_communities_have_high_coverage_and_modularity(spark):
    data_dir = sample_dir("sf0.01")
    rows = collect_sorted(jobs.message_communities(spark, data_dir))
    membership = {user: community for user, community, *_ in rows}
    total_counts = Counter()
    internal_counts = Counter()
    for edge in sql_rows("SELECT user_id, receiver_id FROM message_actions", data_dir):
        if None not in edge:
            total_counts.update(set(edge))
            internal_counts.update(
                set(edge) if membership[edge[0]] == membership[edge[1]] else ()
            )

    assert [(row[0], *row[3:]) for row in rows] == [
        (u, total_counts[u], internal_counts[u]) for u in sorted(total_counts)
    ]
    assert internal_counts.total() > 0.8 * total_counts.total()
    assert max(Counter(membership.values()).values()) < 0.1 * len(membership)

    edges_sql = (
        "SELECT user_id, receiver_id FROM message_actions WHERE user_id <> receiver_id"
    )
    community_pairs = [
        (membership[sender], membership[receiver])
        for sender, receiver in sql_rows(edges_sql, data_dir)
    ]
    volumes = Counter(community for pair in community_pairs for community in pair)
    null_model_share = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    modularity = (
        np.mean([sender == receiver for sender, receiver in community_pairs])
        - null_model_share
    )
    assert modularity > 0.8


@pytest.mark.thorough
def test_path_with_increasing_edge_weights_converges_in_few_iterations(spark):
    iterations = []
    for num_users in (201, 2001):
        edges_df = spark.range(1, num_users).selectExpr(
            "id - 1 user_id", "id receiver_id", "id messages"
        )
        with (
            mock.patch.object(communities, "message_links", return_value=edges_df),
            mock.patch.object(
                communities, "_moves", wraps=communities._moves
            ) as moves_spy,
        ):
            sizes = collect_sorted(
                communities.detect_message_communities(edges_df), "community_size"
            )
        assert len(sizes) == num_users and min(sizes) > (1,)
        iterations.append(moves_spy.call_count)
    assert iterations[1] <= iterations[0] + 8 <= 24


@pytest.mark.parametrize(
    "job",
    [jobs.message_components, jobs.message_communities, jobs.message_influence_rank],
)
def test_empty_graph_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("prolific_after", [0, 6, 25, 1_000])
def test_related_posts_are_exact_for_any_prolific_threshold(spark, prolific_after):
    rng = random.Random(11)
    likers_by_post = defaultdict(set)
    like_counts = [90, 90, 60, 45, 30] + [rng.randint(1, 12) for _ in range(40)]
    for user, like_count in enumerate(like_counts):
        for post in rng.sample(range(90 if like_count > 12 else 50), like_count):
            likers_by_post[post].add(user)

    expected = []
    for post, likers in likers_by_post.items():
        candidates = [
            (
                -len(likers & other_likers) / len(likers | other_likers),
                other_post,
                len(likers & other_likers),
            )
            for other_post, other_likers in likers_by_post.items()
            if other_post != post and len(likers & other_likers) >= 2
        ]
        for rank, (neg_jaccard, other_post, overlap) in enumerate(
            sorted(candidates)[:5], start=1
        ):
            expected.append((post, rank, other_post, overlap, -neg_jaccard))

    rows = [
        (user, post, "like", None)
        for post, users in likers_by_post.items()
        for user in users
    ]
    result_df = similarity.related_posts(
        make_feed_log(spark, rows * 2), prolific_after=prolific_after
    )
    assert_same_rows(collect_sorted(result_df), expected)


def test_dense_likes_generate_far_fewer_candidates_than_all_pairs(spark):
    rng, num_posts = random.Random(12), 1500
    like_matrix = np.array(
        [[rng.random() < 0.5 for _ in range(20)] for _ in range(num_posts)], int
    )
    rows = [
        (int(user), int(post), "like", None) for post, user in np.argwhere(like_matrix)
    ]
    with mock.patch.object(
        similarity, "_counted", wraps=similarity._counted
    ) as counted_spy:
        actual = collect_sorted(similarity.related_posts(make_feed_log(spark, rows)))
    assert (
        sum(call.args[0].count() for call in counted_spy.call_args_list)
        < 0.15 * num_posts**2
    )

    overlap = like_matrix @ like_matrix.T
    liker_counts = like_matrix.sum(axis=1)
    jaccard = overlap / (liker_counts[:, None] + liker_counts - overlap) - np.eye(
        num_posts
    )
    top_posts = np.argsort(-jaccard, axis=1, kind="stable")[:, :5]
    assert [row[2] for row in actual] == top_posts.ravel().tolist()
