"""Per-user post recommendations.

Posts are only read for a few days, so recommendations must reflect recency as well as user
preference. Matrix factorization of the likes assigns each post a topic. A *candidate pool* holds
one topic's posts, weighted by their likes in the week starting on a given date. A post's score for
a user is its weight in the pool for the date of the user's latest like, multiplied by the user's
*affinity* for its topic (the ``taste`` column): the topic's share of the user's likes divided by
its share of all likes.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.functions.times import day_of
from daybeat.operators.events import is_like
from daybeat.operators.joins import join_lookup, salted_join
from daybeat.workspace import (
    run_concurrently,
    materialize,
    empty_dataframe,
    get_shuffle_partitions,
)

NUM_TOPICS = 12
# Weight a like contributes to the pool for its own date and to those for the six preceding days.
DAY_WEIGHTS = [10, 2, 1, 1, 1, 1, 1]
# Smoothing prior: each user gets this many pseudo-likes, following the global topic distribution.
PRIOR_LIKES = 4

# A fallback pool of all posts, weighted by all-time likes, backfills short recommendation lists.
# It uses topic index NUM_TOPICS, with an affinity low enough that it ranks last.
ALL_TIME_DATE = date.max
CANDIDATE_POOL_KEY = ["date", "topic"]

# Partitioning settings: likes per ALS block, likes per split of a skewed user or post, shards per
# group of equally weighted posts, and pool ranks per tile of a user's candidate search.
LIKES_PER_BLOCK = 5_000_000
LIKES_PER_FACTOR = 100_000
TIE_BREAK_SHARDS = 64
PLACES_PER_TILE = 10_000
# Users with at most this many likes per topic only need each pool's *head* (its top-ranked posts).
HEAD_LIKES = 40


def build_post_recommendations(
    posts: DataFrame, top_k: int = 10, min_likes: int = 5
) -> DataFrame:
    """Recommend posts to users with at least ``min_likes`` likes, holding out their latest like."""
    likes = materialize(hold_out_latest(posts, min_likes).filter(~F.col("held_out")))
    return recommend_posts(likes, likes.filter("tested").select("user_id"), top_k)


def hold_out_latest(posts: DataFrame, min_likes: int = 5) -> DataFrame:
    """Return deduplicated likes, flagging ``tested`` users and their latest like as ``held_out``."""
    likes = (
        posts.filter(is_like())
        .groupBy("user_id", "post_id")
        .agg(F.min("time").alias("time"))
    )
    latest_likes = likes.groupBy("user_id").agg(
        (F.count("*") >= min_likes).alias("tested"),
        F.max(F.struct("time", "post_id")).post_id.alias("latest_post"),
    )
    return join_lookup(likes, latest_likes, "user_id").select(
        "user_id",
        "post_id",
        day_of("time").alias("date"),
        "tested",
        (F.col("tested") & (F.col("post_id") == F.col("latest_post"))).alias(
            "held_out"
        ),
    )


def recommend_posts(
    likes: DataFrame, users: DataFrame, top_k: int = 10, seed: int = 0
) -> DataFrame:
    """Return each user's highest-scoring posts, excluding those they have already liked.

    ``likes`` has one row per user and post, with its ``date``. Posts within a pool rank the same for
    all users, so the search depth is ``top_k`` plus the user's number of likes in that topic.
    Searching only to that depth gives exact results and avoids a cross join of users and posts.
    """
    num_likes = likes.count()
    if not num_likes:
        return empty_dataframe(
            likes.sparkSession, "user_id long, position int, post_id long, score double"
        )
    topic_likes = materialize(
        join_lookup(likes, _post_topics(likes, num_likes, seed), "post_id")
    )
    affinities, pools = run_concurrently(
        likes.sparkSession,
        materialize,
        [
            _compute_topic_affinities(topic_likes, users, top_k),
            _build_candidate_pools(topic_likes),
        ],
    )
    is_all_time = F.col("topic") == NUM_TOPICS
    is_heavy_user = F.array_max(F.slice("places", 1, NUM_TOPICS)) > top_k + HEAD_LIKES
    heavy_user_scores = _unseen(
        _expand_to_candidate_pools(affinities.filter(is_heavy_user)).filter(
            ~is_all_time
        ),
        pools,
        likes,
    )
    light_user_recs = _recommend_from_pool_heads(
        affinities.filter(~is_heavy_user), pools.filter(~is_all_time), likes, top_k
    )
    topic_recs = materialize(
        _select_top_posts(heavy_user_scores, top_k).unionByName(light_user_recs)
    )
    max_fallback_score = (
        pools.filter(is_all_time).agg(F.max("weight") / num_likes).scalar()
    )
    complete_users = topic_recs.filter(
        (F.col("position") == top_k) & (F.col("score") > max_fallback_score)
    )
    fallback_affinities = _expand_to_candidate_pools(
        affinities.join(complete_users, "user_id", "anti")
    ).filter(is_all_time)
    return _select_top_posts(
        topic_recs.drop("position").unionByName(
            _unseen(fallback_affinities, pools, likes)
        ),
        top_k,
    )


def _recommend_from_pool_heads(
    tastes: DataFrame, shelves: DataFrame, likes: DataFrame, top_k: int
) -> DataFrame:
    """Recommend posts to users whose search depths (``places``) all fit within the pool heads.

    The heads for a user's date and the user's likes fit in one row, so candidates are never
    shuffled. A full pool has at least ``top_k`` unseen posts within the search depth, so anything
    scoring below its post at that depth is pruned before sorting.
    """
    entries = F.sort_array(F.collect_list(F.struct("place", "post_id", "weight")))
    head = F.struct(
        "topic", *(F.col("entries")[key].alias(key) for key in ("post_id", "weight"))
    )
    pool_heads = (
        shelves.filter(F.col("place") <= top_k + HEAD_LIKES)
        .groupBy(*CANDIDATE_POOL_KEY)
        .agg(entries.alias("entries"))
        .groupBy("date")
        .agg(F.collect_list(head).alias("heads"))
    )
    liked_posts = (
        join_lookup(likes, tastes.select("user_id"), "user_id", "semi")
        .groupBy("user_id")
        .agg(F.collect_list("post_id").alias("liked"))
    )

    def score_head(head: Column, threshold: Column) -> Column:
        affinity = F.col("taste")[head.topic]
        weights = F.slice(head.weight, 1, F.col("places")[head.topic])
        return F.transform(
            F.filter(weights, lambda weight: affinity * weight >= threshold),
            lambda weight, i: F.struct(
                (-affinity * weight).alias("rank"), head.post_id[i].alias("post_id")
            ),
        )

    def get_cutoff_score(head: Column) -> Column:
        weight = F.get(head.weight, F.col("places")[head.topic] - 1)
        return F.col("taste")[head.topic] * F.zeroifnull(weight)

    def rank_candidates(threshold: Column) -> Column:
        return F.sort_array(
            F.flatten(F.transform("heads", lambda head: score_head(head, threshold)))
        )

    # Pass the threshold as a lambda argument so it is evaluated once rather than for every post.
    candidates = F.transform(
        F.array(F.array_max(F.transform("heads", get_cutoff_score))), rank_candidates
    )[0]
    top_candidates = F.slice(candidates, 1, F.size("liked") + top_k)
    unseen = F.filter(
        top_candidates, lambda post: ~F.array_contains("liked", post.post_id)
    )
    top_posts = F.posexplode(F.slice(unseen, 1, top_k)).alias("ahead", "post")
    position = F.col("ahead") + 1
    score = -F.col("post.rank")
    return (
        salted_join(
            materialize(tastes.join(liked_posts, "user_id")),
            pool_heads,
            ["date"],
            ["user_id"],
        )
        .select("user_id", top_posts)
        .select(
            "user_id", position.alias("position"), "post.post_id", score.alias("score")
        )
    )


def _expand_to_candidate_pools(tastes: DataFrame) -> DataFrame:
    """Explode to one row per user and pool, with search depth (``places``) and affinity (``taste``)."""
    pools = F.posexplode(F.arrays_zip("places", "taste")).alias("topic", "shelf")
    pool_date = F.when(F.col("topic") == NUM_TOPICS, ALL_TIME_DATE).otherwise(
        F.col("date")
    )
    return tastes.select("*", pools).select(
        "user_id", pool_date.alias("date"), "topic", "shelf.*"
    )


def _unseen(tastes: DataFrame, shelves: DataFrame, likes: DataFrame) -> DataFrame:
    """Score the top ``places`` posts in each user's pools, excluding those already liked.

    To limit skew, a heavy user's rank range is repartitioned in tiles, and the join is salted
    because every user looks up the same top ranks.
    """
    tile_starts = F.sequence(F.lit(1), "places", F.lit(PLACES_PER_TILE))
    tile_ranks = F.sequence(
        "first", F.least(F.col("first") + PLACES_PER_TILE - 1, "places")
    )
    candidate_ranks = (
        tastes.withColumn("first", F.explode(tile_starts))
        .repartition(
            get_shuffle_partitions(likes.sparkSession), "user_id", "topic", "first"
        )
        .withColumn("place", F.explode(tile_ranks))
    )
    return (
        salted_join(
            candidate_ranks, shelves, [*CANDIDATE_POOL_KEY, "place"], ["user_id"]
        )
        .join(likes, ["user_id", "post_id"], "anti")
        .select("user_id", "post_id", (F.col("taste") * F.col("weight")).alias("score"))
    )


def _select_top_posts(scores: DataFrame, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "post_id")
    return (
        scores.groupBy("user_id", "post_id")
        .agg(F.max("score").alias("score"))
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("position"),
            "post_id",
            "score",
        )
        .filter(F.col("position") <= top_k)
    )


def _post_topics(likes: DataFrame, size: int, seed: int) -> DataFrame:
    """Assign each post a topic: its largest factor in a non-negative factorization of the likes.

    ALS processes all likes of a user or post in one task, so skewed keys are split across several
    salted ids. A post's factors are the sum of its splits' factors, weighted by like count.
    """

    def build_salted_id(key: str, salt_col: str) -> Column:
        num_splits = F.coalesce(F.col(f"{key}_parts"), F.lit(1))
        return F.hash(key, F.pmod(F.xxhash64(salt_col), num_splits))

    def find_skewed_keys(key: str) -> DataFrame:
        num_splits = F.ceil(F.count("*") / LIKES_PER_FACTOR).alias(f"{key}_parts")
        return materialize(
            likes.groupBy(key).agg(num_splits).filter(F.col(f"{key}_parts") > 1)
        )

    keys = ["user_id", "post_id"]
    for key, split_counts in zip(
        keys, run_concurrently(likes.sparkSession, find_skewed_keys, keys), strict=True
    ):
        likes = join_lookup(likes, split_counts, key, "left")
    ratings = likes.select(
        build_salted_id("user_id", "post_id").alias("user"),
        build_salted_id("post_id", "user_id").alias("item"),
        F.lit(1.0).alias("rating"),
        "post_id",
    )
    als = ALS(
        rank=NUM_TOPICS, maxIter=6, implicitPrefs=True, alpha=10.0, nonnegative=True
    )
    # Random initialization depends only on the user blocks, so item blocks can scale to idle cores.
    num_blocks = max(4, size // LIKES_PER_BLOCK)
    num_cores = min(
        likes.sparkSession.sparkContext.defaultParallelism, size // LIKES_PER_FACTOR
    )
    als.setNumUserBlocks(num_blocks).setNumItemBlocks(max(num_blocks, num_cores))
    model = als.setSeed(seed).fit(ratings)
    weighted_factors = [
        F.sum(F.col("features")[topic] * F.col("count")) for topic in range(NUM_TOPICS)
    ]
    dominant_topic = F.array_position("factors", F.array_max("factors")) - 1
    return (
        ratings.groupBy("post_id", F.col("item").alias("id"))
        .count()
        .join(model.itemFactors, "id", "left")
        .groupBy("post_id")
        .agg(F.array(*weighted_factors).alias("factors"))
        .select("post_id", F.zeroifnull(dominant_topic).cast("int").alias("topic"))
    )


def _compute_topic_affinities(
    likes: DataFrame, users: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's latest like date, topic affinities (``taste``) and search depths (``places``)."""
    topic_totals = Counter(dict(likes.groupBy("topic").count().collect()))
    global_shares = [
        topic_totals[topic] / topic_totals.total() for topic in range(NUM_TOPICS)
    ]
    like_counts = [
        *(F.count_if(F.col("topic") == topic) for topic in range(NUM_TOPICS)),
        F.count("*"),
    ]

    def compute_affinity(like_count: Column, global_share: float) -> Column:
        user_share = (like_count + PRIOR_LIKES * global_share) / (
            F.count("*") + PRIOR_LIKES
        )
        return (
            user_share / global_share
            if global_share
            else F.lit(1 / topic_totals.total())
        )

    return (
        likes.groupBy("user_id")
        .agg(
            F.max("date").alias("date"),
            F.array(*(like_count + top_k for like_count in like_counts)).alias(
                "places"
            ),
            F.array(*map(compute_affinity, like_counts, [*global_shares, 0])).alias(
                "taste"
            ),
        )
        .join(users.distinct(), "user_id", "semi")
    )


def _build_candidate_pools(likes: DataFrame) -> DataFrame:
    """Compute each post's ``weight`` and rank (``place``) in its pools, by descending weight.

    A pool can contain every post, so it is not sorted in a single task. Posts are numbered within
    shards of equal weight, then offset by a running total of the pool's shard sizes.
    """
    contributions = [
        (F.col("date") - days_back, F.col("topic"), weight)
        for days_back, weight in enumerate(DAY_WEIGHTS)
    ] + [(F.lit(ALL_TIME_DATE), F.lit(NUM_TOPICS), 1)]
    pool_entries = [
        F.struct(
            day.alias("date"),
            topic.alias("topic"),
            (F.col("count") * weight).alias("weight"),
        )
        for day, topic, weight in contributions
    ]
    posts = materialize(
        likes.groupBy("post_id", *CANDIDATE_POOL_KEY)
        .count()
        .select("post_id", F.inline(F.array(*pool_entries)))
        .groupBy("post_id", *CANDIDATE_POOL_KEY)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("shard", F.pmod(F.hash("post_id"), F.lit(TIE_BREAK_SHARDS)))
    )
    shard_key = [*CANDIDATE_POOL_KEY, "weight", "shard"]
    pool_window = Window.partitionBy(*CANDIDATE_POOL_KEY)
    offset = F.sum("count").over(
        pool_window.orderBy(F.desc("weight"), "shard")
    ) - F.col("count")
    shard_offsets = posts.groupBy(*shard_key).count().withColumn("ahead", offset)
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy(*shard_key).orderBy("post_id")
    )
    return posts.join(shard_offsets, shard_key).select(
        *CANDIDATE_POOL_KEY, rank.alias("place"), "post_id", "weight"
    )
