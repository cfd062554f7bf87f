"""Item-to-item similarity of posts, based on the users who liked them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.operators.events import is_like
from daybeat.operators.joins import join_lookup
from daybeat.workspace import materialize, get_shuffle_partitions

PAIR = ["post_id", "likers", "related_post_id", "related_likers"]


def related_posts(
    feed: DataFrame, top_k: int = 5, min_shared: int = 2, prolific_after: int = 500
) -> DataFrame:
    """Return the ``top_k`` most similar posts for each post, by Jaccard similarity of their likers.

    The result is exact and counts every liker. ``prolific_after`` only selects the algorithm: users
    with at most that many liked posts generate all their pairs, at a bounded cost per like. Users
    above it generate only pairs that could still rank in the top k, pruned by prefix, position and
    bitmap filters against thresholds from a few precomputed neighbours.
    """
    likes = _candidate_likes(feed, min_shared)
    pairs = _count_regular_pairs(likes.filter(F.col("liked") <= prolific_after))
    prolific = likes.filter(F.col("liked") > prolific_after).withColumn(
        "tiles", F.ceil(F.col("liked") / max(prolific_after, 1))
    )
    if not prolific.isEmpty():
        pairs = _with_prolific_likers(materialize(pairs), prolific, top_k, min_shared)
    return _top_similar_pairs(pairs, top_k, min_shared).select(
        "post_id", "position", "related_post_id", "shared_likers", "similarity"
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("likers") + F.col("related_likers") - overlap)


def _top_similar_pairs(pairs: DataFrame, top_k: int, min_shared: int) -> DataFrame:
    rank_window = Window.partitionBy("post_id").orderBy(
        F.desc("similarity"), "related_post_id"
    )
    return (
        pairs.filter(F.col("shared_likers") >= min_shared)
        .withColumn("similarity", _jaccard(F.col("shared_likers")))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_k)
    )


def _candidate_likes(feed: DataFrame, min_shared: int) -> DataFrame:
    """Return likes that can form a pair, with per-post ``likers`` and per-user ``liked`` counts."""
    likes = feed.filter(is_like()).select("user_id", "post_id").dropna().distinct()
    post_counts = likes.groupBy("post_id").agg(F.count("*").alias("likers"))
    user_counts = likes.groupBy("user_id").agg(F.count("*").alias("liked"))
    likes = join_lookup(
        likes, post_counts.filter(F.col("likers") >= min_shared), "post_id"
    )
    return materialize(
        join_lookup(likes, user_counts.filter(F.col("liked") > 1), "user_id")
    )


def _count_regular_pairs(likes: DataFrame) -> DataFrame:
    """Count shared likers once per pair of posts, then emit the pair in both directions."""
    posts_by_user = (
        likes.repartition(get_shuffle_partitions(likes.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("post_id", "likers"))).alias("posts"))
    )
    pair_counts = (
        posts_by_user.select("posts", F.posexplode("posts").alias("index", "post"))
        .select(
            "post.*", F.inline(F.slice("posts", 1, F.col("index"))).alias(*PAIR[2:])
        )
        .groupBy(*PAIR)
        .agg(F.count("*").alias("shared_likers"))
    )
    renames = zip(PAIR[2:] + PAIR[:2], PAIR, strict=True)
    swapped = [F.col(source).alias(target) for source, target in renames]
    return pair_counts.select(
        F.inline(F.array(F.struct(*PAIR), F.struct(*swapped))), "shared_likers"
    )


def _with_prolific_likers(
    pairs: DataFrame, prolific: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Add pairs that share only prolific likers, and include those likers in every pair's count.

    The best regular pairs and some likely neighbours give each post a threshold, ``bar``: a lower
    bound on its k-th highest similarity. Pairs that cannot reach it are pruned before counting.
    """
    user_bit = F.expr("shiftleft(1L, int(pmod(xxhash64(user_id), 64)))")
    posts = prolific.groupBy("post_id").agg(
        F.count("*").alias("prolific"), F.bit_xor(user_bit).alias("bitmap")
    )
    ranked_likes = materialize(_rank_prolific_likers(prolific, posts, min_shared))
    seed_pairs = _top_similar_pairs(pairs, top_k, min_shared).select(pairs.columns)
    seed_pairs = seed_pairs.unionByName(_candidate_neighbours(ranked_likes, top_k))
    top_seeds = _top_similar_pairs(_counted(seed_pairs, prolific), top_k, min_shared)
    thresholds = top_seeds.filter(F.col("position") == top_k).select(
        "post_id", F.col("similarity").alias("bar")
    )
    bounds = materialize(posts.join(thresholds, "post_id", "full").na.fill(0))
    max_overlap = F.least(F.col("shared_likers") + F.col("prolific"), "related_likers")
    candidates = (
        join_lookup(pairs, bounds, "post_id", "left")
        .na.fill(0)
        .filter((max_overlap >= min_shared) & (_jaccard(max_overlap) >= F.col("bar")))
        .select(pairs.columns)
    )
    return _counted(
        candidates.unionByName(
            _prolific_pairs(ranked_likes, bounds, top_k, min_shared)
        ),
        prolific,
    )


def _counted(candidates: DataFrame, prolific: DataFrame) -> DataFrame:
    """Deduplicate candidate pairs and add their shared prolific likers to ``shared_likers``."""
    overlap = F.col("shared_likers")
    pairs = materialize(
        candidates.groupBy(*PAIR).agg(F.max(overlap).alias("shared_likers"))
    )
    related_likes = prolific.select(
        F.col("post_id").alias("related_post_id"), "user_id"
    )
    matches = (
        pairs.join(prolific.select("post_id", "user_id"), "post_id")
        .join(related_likes, ["related_post_id", "user_id"], "semi")
        .withColumn("shared_likers", F.lit(1))
    )
    return (
        pairs.unionByName(matches.drop("user_id"))
        .groupBy(*PAIR)
        .agg(F.sum(overlap).alias("shared_likers"))
    )


def _rank_prolific_likers(
    prolific: DataFrame, posts: DataFrame, min_shared: int
) -> DataFrame:
    """Rank each post's prolific likers by descending like count, storing the rank as ``depth``.

    A pair is generated at its last shared liker, so ``depth`` is an upper bound on its overlap.
    Ranks below ``min_shared``, which hold a post's most active likers, generate no candidates.
    """
    rank_window = Window.partitionBy("post_id").orderBy(F.desc("liked"), "user_id")
    prefix_hash = [
        F.bit_xor(F.xxhash64(F.lit(seed), "user_id")).over(rank_window)
        for seed in (0, 1)
    ]
    rank_columns = {
        "depth": F.row_number().over(rank_window),
        "likers_so_far": F.struct(*prefix_hash),
    }
    return (
        prolific.withColumns(rank_columns)
        .filter(F.col("depth") >= min_shared)
        .join(posts, "post_id")
    )


def _candidate_neighbours(ranked_likes: DataFrame, top_k: int) -> DataFrame:
    """Pair each post with its neighbours in bitmap order, within each salt bucket of a user's posts.

    Bitmaps are rotated by a per-user offset, so different users yield different neighbours.
    """
    offset = "int(pmod(xxhash64(user_id), 64))"
    rotated_bitmap = F.expr(
        f"shiftleft(bitmap, {offset}) | shiftrightunsigned(bitmap, 64 - {offset})"
    )
    salted_window = Window.partitionBy(
        "user_id", F.pmod(F.xxhash64("post_id", "user_id"), "tiles")
    )
    neighbour_window = salted_window.orderBy(
        rotated_bitmap, "likers", "post_id"
    ).rowsBetween(-top_k, top_k)
    neighbour = F.struct(
        F.col("post_id").alias(PAIR[2]), F.col("likers").alias(PAIR[3])
    )
    return (
        ranked_likes.withColumn(
            "partners", F.collect_list(neighbour).over(neighbour_window)
        )
        .select(
            "post_id", "likers", F.inline("partners"), F.lit(0).alias("shared_likers")
        )
        .filter(F.col("post_id") != F.col("related_post_id"))
    )


def _prolific_pairs(
    ranked_likes: DataFrame, bounds: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Return every pair that could rank in a post's top k without sharing a regular liker.

    Posts with the same prefix of likers differ as candidates only in liker count and id, so only
    the ``top_k + 1`` smallest are retained: none of the others can outrank them. Likers outside a
    candidate's prefix only lower the similarity, so a post probes only candidates with few enough
    of them. Each bit that differs between two bitmaps implies at least one unshared liker.
    """

    def size_bucket(suffix_size: Column) -> Column:
        return F.floor(2 * F.log2(suffix_size + 1))

    prefix_window = Window.partitionBy("user_id", "likers_so_far").orderBy(
        "likers", "post_id"
    )
    post_columns = ["post_id", "likers", "depth", "prolific", "bitmap"]
    representatives = materialize(
        ranked_likes.withColumn("place", F.row_number().over(prefix_window))
        .filter(F.col("place") <= top_k + 1)
        .withColumn("further", size_bucket(F.col("likers") - F.col("depth")))
        .select(
            "user_id",
            "tiles",
            "further",
            *(F.col(c).alias(f"related_{c}") for c in post_columns),
        )
    )
    max_suffix_size = F.floor(F.try_divide("depth", "bar") + 1e-6) - F.col("likers")
    max_size_bucket = F.least(
        size_bucket(max_suffix_size), representatives.agg(F.max("further")).scalar()
    )
    # Salt the join key with ``tile`` so that a prolific user's posts are spread across tasks.
    join_keys = ["user_id", "tile", "further"]
    probes = (
        ranked_likes.join(bounds.select("post_id", "bar"), "post_id")
        .filter(F.col("depth") / F.col("likers") >= F.col("bar"))
        .withColumn("tile", F.pmod(F.xxhash64("post_id"), "tiles"))
        .withColumn("last_class", max_size_bucket)
        .withColumn("further", F.explode(F.sequence(F.lit(0), "last_class")))
        .repartition(get_shuffle_partitions(ranked_likes.sparkSession), *join_keys)
    )
    replicated = representatives.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    hamming_distance = F.bit_count(F.col("bitmap").bitwiseXOR(F.col("related_bitmap")))
    bitmap_bound = F.shiftright(
        F.col("prolific") + F.col("related_prolific") - hamming_distance, 1
    )
    max_overlap = F.least("depth", "related_depth", bitmap_bound)
    return (
        probes.join(replicated, join_keys)
        .filter(F.col("post_id") != F.col("related_post_id"))
        .filter((max_overlap >= min_shared) & (_jaccard(max_overlap) >= F.col("bar")))
        .select(*PAIR, F.lit(0).alias("shared_likers"))
    )
