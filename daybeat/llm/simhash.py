"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Distinct fingerprints are compared within the buckets assigned by ``golay``, which guarantee that
every close pair shares a bucket. Tasks verify the distances and emit only enough edges to preserve
the connected components they find.

A large group of near duplicates skews its buckets. A sorted-neighbourhood pass connects most of the
group in a linear number of comparisons, and only the remaining fingerprints are compared with the
rest of their bucket.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from daybeat.llm import golay
from daybeat.llm.components import find_connected_components, compute_star_edges
from daybeat.llm.documents import document_key, text_bytes, get_unique_column_name
from daybeat.llm.tasks import Batches, map_partitions, map_rows, rebatch_by_key
from daybeat.operators.joins import join_lookup, salted_join, with_group_aggregate
from daybeat.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

BUCKET_ENTRIES_SCHEMA = "fingerprint long, key int, home boolean"
SEED = 42
SHINGLES_PER_BATCH = 50_000
ENTRIES_PER_BATCH = 100_000
# Fingerprints in skewed buckets are sorted under each rotation and compared in runs of this length.
BIT_ROTATIONS = range(0, 64, 8)
SORTED_RUN_ROWS = 128


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Fingerprints match at a Hamming distance of at most ``max_distance``, and grouping is transitive.
    Null, empty and blank texts have fingerprint 0, which matches like any other. Duplicate rows are
    preserved. Rows with a null id are grouped too but never supply the ``component_id``, which is
    null if every id in the group is. Long texts are hashed in full, no other column is read, and
    empty input gives empty output. ``tile_rows`` only affects performance.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, tile_rows
    ).select(
        "document.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each ``find_near_duplicate_groups`` group.

    Exact duplicates are reduced to one row, and ties between texts with the same id are broken by
    hash. All other columns pass through. The lookup table holds only the documents to drop and the
    exact duplicates, so the texts are not shuffled as long as Spark finds it small enough.
    """
    key_col = get_unique_column_name(docs, "document")
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, tile_rows)
    is_canonical = (F.col("document") == F.col("keeper")).alias("stays")
    doc_counts = grouped.groupBy(F.col("document").alias(key_col), is_canonical).count()
    duplicates, metrics = materialize_with_metrics(
        doc_counts.filter(~F.col("stays") | (F.col("count") > 1)),
        repeated=F.count_if("stays"),
    )
    keyed = docs.withColumn(key_col, document_key())
    deduplicated = join_lookup(keyed, duplicates, key_col, "anti")
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            join_lookup(
                keyed, duplicates.filter("stays"), key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's shingles, as a signed integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while block := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, tile_rows: int = 2048
) -> DataFrame:
    """Return ``high, low`` edges with the same connected components as an all-pairs comparison."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the buckets cover distances from 0 to {golay.MAX_DISTANCE}")
    # Each fingerprint fans out to many bucket entries, so these partitions must not be coalesced.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct = fingerprints.select("fingerprint").distinct()
    repartitioned = distinct.repartition(num_partitions, F.xxhash64("fingerprint"))
    entries = materialize(
        map_partitions(repartitioned, _generate_bucket_entries, BUCKET_ENTRIES_SCHEMA)
    )
    hot_keys = materialize(
        entries.groupBy("key").count().filter(F.col("count") > tile_rows)
    )
    small_buckets = join_lookup(entries, hot_keys, "key", "anti").select(
        F.col("key").alias("tile"),
        "fingerprint",
        *_alias_pair_sides(F.col("home"), F.lit(True)),
    )
    edges = _find_edges_in_tiles(_partition_by_tile(small_buckets), max_distance)
    if hot_keys.isEmpty():
        return edges
    hot_entries = join_lookup(entries, hot_keys, "key", "semi")
    roots = find_connected_components(
        _find_edges_in_tiles(
            _build_sorted_run_tiles(hot_entries, min(SORTED_RUN_ROWS, tile_rows)),
            max_distance,
        )
    )
    remaining_edges = _find_edges_in_tiles(
        _partition_by_tile(build_pending_tiles(hot_entries, roots, tile_rows)),
        max_distance,
    )
    return edges.union(roots.select("node", "root")).union(remaining_edges)


def build_pending_tiles(
    entries: DataFrame, roots: DataFrame, tile_rows: int
) -> DataFrame:
    """Build tiles for the comparisons that could still merge components, given the known ``roots``.

    Pairs within a bucket's largest component can be skipped, so each bucket gets two grids.
    Build-side (``host``) entries outside that component are compared with all entries, and those
    inside it only with entries outside it.
    """
    with_roots = materialize(
        entries.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    component_sizes = with_roots.groupBy("key", "root").count()
    largest_components = component_sizes.groupBy("key").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    in_largest = F.col("root") == F.col("largest")

    def assign_grid(build_in_largest: Column, is_build: bool) -> Column:
        return F.struct(
            F.xxhash64("key", build_in_largest).alias("grid"),
            F.lit(is_build).alias("host"),
        )

    assignments = F.array(
        F.when(F.col("home"), assign_grid(in_largest, is_build=True)),
        assign_grid(F.lit(False), is_build=False),
        F.when(~in_largest, assign_grid(F.lit(True), is_build=False)),
    )
    grid_entries = join_lookup(
        with_roots, materialize(largest_components), "key"
    ).select("fingerprint", F.inline(assignments))
    return _split_grids_into_tiles(grid_entries.dropna(subset="grid"), tile_rows)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    fingerprint = map_rows(
        partial(simhash, shingle_words=shingle_words), "long", text_bytes()
    )
    hashed = materialize(
        docs.select(
            document_key().alias("document"), fingerprint.alias("fingerprint")
        ).withColumn("row", F.monotonically_increasing_id())
    )
    roots = find_connected_components(
        build_fingerprint_edges(hashed, max_distance, tile_rows)
    )
    with_roots = salted_join(
        hashed,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        ["row"],
        "left",
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    return with_group_aggregate(
        materialize(with_roots), ["root"], ["row"], "keeper", F.min, F.col("document")
    )


def _generate_bucket_entries(batches: Batches) -> Batches:
    for batch in batches:
        columns = golay.compute_bucket_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch(list(columns), names=["fingerprint", "key", "home"])


def _build_sorted_run_tiles(entries: DataFrame, run_rows: int) -> DataFrame:
    """Build tiles of fingerprints that are adjacent when sorted under each bit rotation.

    In denser groups, neighbours share more leading bits and are more likely to match.
    """
    rotated = F.expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    run_id = F.expr(f"monotonically_increasing_id() DIV {run_rows}")
    return (
        entries.select("fingerprint")
        .distinct()
        .withColumn("turn", F.explode(F.lit(list(BIT_ROTATIONS))))
        .orderBy("turn", rotated)
        .select(
            run_id.alias("tile"),
            "fingerprint",
            *_alias_pair_sides(F.lit(True), F.lit(True)),
        )
    )


def _split_grids_into_tiles(grid_entries: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each grid's build side into rows and probe side into columns, replicating along the other axis."""
    is_build = F.col("host")
    shapes = grid_entries.groupBy("grid").agg(
        F.ceil(F.count_if(is_build) / tile_rows).alias("rows"),
        F.ceil(F.count_if(~is_build) / tile_rows).alias("columns"),
    )

    def explode_axis(count_col: str, is_partitioned: Column) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("fingerprint"), count_col))
        return F.explode(
            F.when(is_partitioned, hashed_index).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        join_lookup(
            grid_entries,
            materialize(shapes.filter(F.least("rows", "columns") > 0)),
            "grid",
        )
        .withColumn("row", explode_axis("rows", is_build))
        .withColumn("column", explode_axis("columns", ~is_build))
        .withColumn("tile", F.xxhash64("grid", "row", "column"))
        .select("tile", "fingerprint", *_alias_pair_sides(is_build, ~is_build))
    )


def _alias_pair_sides(is_build: Column, is_probe: Column) -> tuple[Column, Column]:
    return is_build.alias("host"), is_probe.alias("guest")


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition("tile").sortWithinPartitions("tile")


def _find_edges_in_tiles(sorted_tiles: DataFrame, max_distance: int) -> DataFrame:
    """Compare every probe-side (``guest``) row with every build-side (``host``) row in its tile."""
    verify = partial(_verify, max_distance=max_distance)
    return map_partitions(sorted_tiles, verify, "high long, low long")


def _verify(batches: Batches, max_distance: int) -> Batches:
    """Merge-join the two sides by tile: step n compares all probe rows with their tile's nth build row."""
    for table in rebatch_by_key(batches, "tile", ENTRIES_PER_BATCH):
        tile, fingerprint, is_build, is_probe = (
            column.to_numpy() for column in table.columns
        )
        build_side = fingerprint[is_build]
        probe_side = fingerprint[is_probe]
        cursor = np.searchsorted(tile[is_build], tile[is_probe], "left")
        end = np.searchsorted(tile[is_build], tile[is_probe], "right")
        edges = [(probe_side[:0], probe_side[:0])]
        num_unmerged = 0
        while (is_active := cursor < end).any():
            probe_side = probe_side[is_active]
            cursor = cursor[is_active]
            end = end[is_active]
            for _ in range((end - cursor).min()):
                candidates = build_side[cursor]
                is_match = (
                    np.bitwise_count((probe_side ^ candidates).view(np.uint64))
                    <= max_distance
                )
                edges.append((probe_side[is_match], candidates[is_match]))
                num_unmerged += len(edges[-1][0])
                if num_unmerged > 2 * ENTRIES_PER_BATCH:
                    edges = [compute_star_edges(*map(np.concatenate, zip(*edges)))]
                    num_unmerged = 0
                cursor += 1
        yield pa.record_batch(
            list(compute_star_edges(*map(np.concatenate, zip(*edges)))),
            names=["high", "low"],
        )
