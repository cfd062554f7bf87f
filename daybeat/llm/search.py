"""Exact maximum inner product search with pivot-based pruning.

Distances from every vector to a set of pivots are precomputed. By the triangle inequality, the
largest difference between two vectors' pivot distances is a lower bound on their distance. Combined
with their norms, this gives an upper bound on their inner product. Candidates are scored in
descending order of upper bound until all remaining bounds are below the k-th best score (Micó,
Oncina and Vidal's LAESA, 1994).

Pruning depends on the data: it skips most of the work when vectors are clustered or have low
intrinsic dimensionality, and little when they are spread across many dimensions.
"""

from __future__ import annotations

import math
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.llm.sampling import bounded_sample
from daybeat.llm.tasks import Batches, map_partitions
from daybeat.workspace import materialize_with_metrics, get_shuffle_partitions

# Vectors with a squared norm below this have inner products that fit in 64 bits.
MAX_SQUARED_LENGTH = 2.0**62
# Well above the float32 relative error of the pivot table, so upper bounds are never too low.
ROUNDING_TOLERANCE = 2.0**-20
INITIAL_BATCH_SIZE = 64
# Query blocks held in memory per task, and candidate blocks streamed per task.
BLOCKS_PER_GROUP, BLOCKS_PER_SLICE = 16, 64
INDEXED_VECTORS_SCHEMA = (
    "vec_id long, vector array<long>, draw long, distances array<float>"
)

# The ids and scores of a query's top candidates, in descending score order.
TopK = tuple[np.ndarray, np.ndarray]
EMPTY_TOP_K = (np.empty(0, np.int64), np.empty(0, np.int64))


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``embedding`` component.

    Rows are dropped if their id or embedding is null, if a component is null or not finite, or if
    the norm is so large that a score could overflow.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_length = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return embeddings.filter(
        F.isnotnull("vec_id") & (squared_length < MAX_SQUARED_LENGTH)
    ).select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    pivots: int = 32,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs come from ``quantize``. A query never matches its own id, and ties are broken by the
    lower id. Shorter vectors are zero-padded. Duplicate candidates are ranked separately; distinct
    query vectors with the same id share one ranking. No other column is read, and the result is
    empty if either input is.

    Each task holds a group of queries in memory and streams a slice of the candidates in blocks of
    about ``block_values`` values. A query's running top-k scores prune candidates in later blocks.
    Pivots are selected from a hash-based sample of 16 rows per pivot and only affect performance.
    """
    if min(k, pivots) < 1:
        raise ValueError("k and pivots must be positive")
    vectors, vector_metrics = _materialize_with_random_keys(
        vectors.select("vec_id", "vector")
    )
    queries, query_metrics = _materialize_with_random_keys(
        queries.select("vec_id", "vector").distinct()
    )
    width = max(vector_metrics["width"] or 1, query_metrics["width"] or 1)
    block_rows = max(block_values // (width + pivots), 1)
    sample = bounded_sample(
        vectors.drop("draw"), min(block_rows, 16 * pivots), "vec_id"
    )
    pivot_vectors = select_farthest_first_pivots(
        _to_matrix(sample.toArrow()["vector"].combine_chunks(), width), pivots
    )
    tasks = get_shuffle_partitions(vectors.sparkSession)
    num_groups, num_slices = grid(
        query_metrics["count"], vector_metrics["count"], block_rows, tasks
    )

    def assign_tiles(
        rows: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        indexed = map_partitions(
            rows,
            partial(_measure, pivots=pivot_vectors, rows=block_rows),
            INDEXED_VECTORS_SCHEMA,
        )
        return indexed.select(
            "vec_id",
            "vector",
            "distances",
            F.lit(rows is queries).alias("asks"),
            F.pmod("draw", F.lit(num_partitions)).cast("int").alias(partition_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
        )

    tiles = (
        assign_tiles(queries, "group", num_groups, "slice", num_slices)
        .unionByName(assign_tiles(vectors, "slice", num_slices, "group", num_groups))
        .repartitionById(
            num_groups * num_slices, F.col("group") * num_slices + F.col("slice")
        )
        .sortWithinPartitions(F.desc("asks"))
    )
    search = partial(_search_tile, width=width, k=k, block_rows=block_rows)
    top_k_per_tile = map_partitions(
        tiles, search, "query_id long, vec_id long, score long"
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    )
    ranked = top_k_per_tile.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def grid(
    num_queries: int, num_candidates: int, block_rows: int, tasks: int
) -> tuple[int, int]:
    """Return the number of query groups and the number of candidate slices.

    All candidates are replicated to every group, so the group count is as low as memory allows.
    Slices provide the remaining parallelism up to ``tasks``, as long as each gets at least one block.
    """
    num_groups = max(1, math.ceil(num_queries / (BLOCKS_PER_GROUP * block_rows)))
    num_blocks = max(1, math.ceil(num_candidates / block_rows))
    return num_groups, max(
        math.ceil(num_blocks / BLOCKS_PER_SLICE), min(num_blocks, tasks // num_groups)
    )


def select_farthest_first_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select well-separated pivots by farthest-first traversal, starting from the origin."""
    pivots = np.zeros((1, sample.shape[1]), np.int64)
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, compute_pivot_distances(sample, pivots[-1:])[:, 0]
        )
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
    return pivots


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    columns = [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    return np.stack(columns, axis=1).astype(np.float32)


class PivotTable:
    """A pivot index over one block of candidates. ``evaluated`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors_as = cache(vectors.astype)
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.gaps = np.empty_like(self.by_pivot)
        self.farthest = float(distances.max())
        self.squared_lengths = np.einsum("ij,ij->i", vectors, vectors).astype(float)
        self.longest = float(self.squared_lengths.max())
        self.evaluated = 0

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        current_top_k: TopK = EMPTY_TOP_K,
    ) -> TopK:
        """Return the top ``k`` of this block and ``current_top_k``, scoring in growing batches."""
        ids, scores = current_top_k
        upper_bounds = self._caps(query, distances)
        pending = np.flatnonzero(
            (upper_bounds >= _get_kth_score(scores, k)) & (self.ids != query_id)
        )
        pending = pending[np.argsort(-upper_bounds[pending])]
        dtype = _choose_exact_dtype(max(self.longest, float(query @ query)))
        vectors = self.vectors_as(dtype)
        query = query.astype(dtype)
        batch_size = max(INITIAL_BATCH_SIZE, k)
        while len(pending) and upper_bounds[pending[0]] >= (
            threshold := _get_kth_score(scores, k)
        ):
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            rows = rows[upper_bounds[rows] >= threshold]
            batch_scores = (vectors.take(rows, axis=0) @ query).astype(np.int64)
            if (meets_threshold := batch_scores >= threshold).any():
                ids = np.concatenate([ids, self.ids[rows[meets_threshold]]])
                scores = np.concatenate([scores, batch_scores[meets_threshold]])
                top_indices = np.lexsort((ids, -scores))[:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
            batch_size *= 4
            self.evaluated += len(rows)
        return ids, scores

    def _caps(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        np.subtract(self.by_pivot, distances[:, None], out=self.gaps)
        max_gaps = np.abs(self.gaps, out=self.gaps).max(axis=0).astype(float)
        min_distances = np.maximum(
            max_gaps - ROUNDING_TOLERANCE * (self.farthest + float(distances.max())), 0
        )
        return (
            (self.squared_lengths + float(query @ query)) * (1 + ROUNDING_TOLERANCE)
            - min_distances**2
        ) / 2


def _get_kth_score(scores: np.ndarray, k: int) -> int:
    return scores[-1] if len(scores) == k else -(1 << 63)


def _choose_exact_dtype(squared_length: float) -> type:
    """Return the fastest dtype that represents every partial sum of an inner product exactly.

    By the Cauchy-Schwarz inequality, no partial sum exceeds the larger of the two squared norms.
    """
    if squared_length < 2**24:
        return np.float32
    return np.float64 if squared_length < 2**53 else np.int64


def _search_tile(batches: Batches, width: int, k: int, block_rows: int) -> Batches:
    """Buffer the queries, which are sorted first, and search each candidate block for their top k."""

    def to_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distances = np.array(rows["distances"].flatten()).reshape(len(rows), -1)
        return np.array(rows["vec_id"]), _to_matrix(rows["vector"], width), distances

    query_blocks, top_k = [], []
    for block in _split_batches(batches, block_rows):
        if num_queries := block["asks"].true_count:
            query_blocks.append(to_arrays(block.slice(0, num_queries)))
            top_k += [EMPTY_TOP_K] * num_queries
        if num_queries < len(block):
            table = PivotTable(*to_arrays(block.slice(num_queries)))
            for i, query in enumerate(
                chain.from_iterable(zip(*arrays) for arrays in query_blocks)
            ):
                top_k[i] = table.best(*query, k, top_k[i])
    if top_k:
        query_ids = np.concatenate([ids for ids, _, _ in query_blocks])
        columns = [query_ids.repeat([len(ids) for ids, _ in top_k])]
        columns += map(np.concatenate, zip(*top_k))
        yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _materialize_with_random_keys(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the rows with a random key, ``draw``, and collect their count and maximum width.

    Hashing the row position also spreads duplicate rows, and materializing keeps the keys stable
    across task retries.
    """
    keyed = rows.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    return materialize_with_metrics(
        keyed, count=F.count("*"), width=F.max(F.size("vector"))
    )


def _measure(batches: Batches, pivots: np.ndarray, rows: int) -> Batches:
    for block in _split_batches(batches, rows):
        distances = compute_pivot_distances(
            _to_matrix(block["vector"], pivots.shape[1]), pivots
        )
        offsets = np.arange(0, distances.size + 1, len(pivots), dtype=np.int32)
        yield block.append_column(
            "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
        )


def _split_batches(batches: Batches, rows: int) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), rows):
            yield batch.slice(offset, rows)


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix
