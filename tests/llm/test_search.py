"""Test pivot-based top-k search against brute-force pairwise scoring."""

import duckdb
import numpy as np
import pytest

from daybeat.llm import jobs
from daybeat.llm.search import (
    EMPTY_TOP_K,
    PivotTable,
    select_farthest_first_pivots,
    grid,
    compute_pivot_distances,
    quantize,
    find_top_inner_products,
)
from tests.llm.corpus import frame, with_conflicting_columns
from tests.support import collect_sorted, sample_dir

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-int(v @ vectors[query_id]), vec_id)
            for vec_id, v in enumerate(vectors)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(("width", "spread"), [(2, 3), (3, 400), (40, 100), (4, 2**22)])
def test_multi_block_search_with_ties_matches_brute_force(spark, width, spread):
    vectors = np.random.default_rng(width).integers(-spread, spread, (1500, width))
    vectors[::3] = vectors[0]
    vectors_df = quantize(
        frame(spark, [*enumerate(vectors.tolist())], EMBEDDING_SCHEMA)
    )
    result = find_top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, 8, 120 * (width + 8)
    )
    assert collect_sorted(result) == brute_force(vectors * 256, range(0, 1500, 10), 5)


def test_multiple_query_groups_match_brute_force(spark):
    vectors = np.random.default_rng(7).integers(-9, 9, (150, 3))
    vectors_df = quantize(
        frame(spark, [*enumerate(vectors.tolist())], EMBEDDING_SCHEMA)
    )
    assert grid(150, 150, block_rows=3, tasks=8) == (4, 2)
    result = find_top_inner_products(vectors_df, vectors_df, 5, 4, 3 * (3 + 4))
    assert collect_sorted(result) == brute_force(vectors * 256, range(150), 5)


def test_candidates_are_replicated_only_to_bound_memory():
    assert grid(80_000, 4_000_000, block_rows=5_000, tasks=400) == (1, 400)
    assert grid(1_600_000, 80_000_000, block_rows=5_000, tasks=400) == (20, 250)
    assert grid(0, 0, block_rows=5_000, tasks=400) == (1, 1)


@pytest.mark.parametrize("large", [4095, 4097, 94_906_265, 94_906_267, 2**30 + 1])
def test_scores_are_exact_at_float_precision_limits(large):
    vectors = np.array([[large, small] for small in (1, 0, 1, 2, 3)])
    distances = compute_pivot_distances(
        vectors, select_farthest_first_pivots(vectors, 2)
    )
    ids, scores = PivotTable(np.arange(5), vectors, distances).best(
        0, vectors[0], distances[0], 3
    )
    assert ids.tolist() == [4, 3, 2]
    assert scores.tolist() == [large**2 + 3, large**2 + 2, large**2 + 1]


def test_top_k_from_earlier_block_prunes_distant_block():
    cluster = np.random.default_rng(2).integers(-3, 4, (100, 8)) + 90
    pivots = select_farthest_first_pivots(np.vstack([cluster, -cluster]), 4)
    query = 0, cluster[0], compute_pivot_distances(cluster, pivots)[0]
    top_k = EMPTY_TOP_K
    for first_id, block in [(0, cluster), (100, -cluster)]:
        table = PivotTable(
            first_id + np.arange(100), block, compute_pivot_distances(block, pivots)
        )
        top_k = table.best(*query, 5, top_k)
    assert table.evaluated == 0
    assert top_k[0].tolist() == [
        neighbor_id for _, _, neighbor_id, _ in brute_force(cluster, [0], 5)
    ]


def test_most_clustered_candidates_are_pruned():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 64))
    centroids *= 256 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (centroids[np.arange(4000) % 20] + rng.normal(0, 2, (4000, 64))).astype(
        np.int64
    )
    distances = compute_pivot_distances(
        vectors, select_farthest_first_pivots(vectors[:500], 32)
    )
    table = PivotTable(np.arange(4000), vectors, distances)
    for query_id in range(20):
        ids, _ = table.best(query_id, vectors[query_id], distances[query_id], 5)
        assert ids.tolist() == [
            neighbor_id for _, _, neighbor_id, _ in brute_force(vectors, [query_id], 5)
        ]
    assert table.evaluated < 0.1 * 20 * 4000


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(jobs.NEAREST_VECTORS_SQL).fetchall()
    assert collect_sorted(jobs.nearest_vectors(spark, data_dir)) == sorted(expected)


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [float("nan")],
        [float("inf"), 0.0],
        [3e38],
    ]
    rows = [(0, [1.0, -0.001]), (0, [1.0, -0.001]), (1, [0.5]), (1, [0.5]), (2, [])]
    rows += [
        (3, [0.0, 1.0] + [9.0] * 5000),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, 4),
    ]
    vectors_df = quantize(
        with_conflicting_columns(frame(spark, rows, EMBEDDING_SCHEMA))
    )
    assert collect_sorted(
        find_top_inner_products(vectors_df.filter("vec_id % 4 = 0"), vectors_df)
    ) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 1, 256 * 128),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]


def test_empty_or_single_row_input(spark):
    for rows in ([], [(0, [1.0])]):
        vectors_df = quantize(frame(spark, rows, EMBEDDING_SCHEMA))
        assert find_top_inner_products(vectors_df, vectors_df).collect() == []
