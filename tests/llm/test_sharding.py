"""Test that the external shuffle preserves all rows, balances shards and is deterministic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from daybeat.llm import jobs
from daybeat.llm.sharding import fisher_yates_shuffle, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    frame,
    make_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted, sample_dir


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = collect_sorted(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert np.ptp([counts[shard] for shard in range(num_shards)]) <= 1


def test_permutations_are_uniformly_distributed():
    rng = random.Random(1)
    permutation_counts = Counter(
        tuple(fisher_yates_shuffle([1, 2, 3], rng)) for _ in range(30_000)
    )
    assert len(permutation_counts) == 6 and all(
        4750 < count < 5250 for count in permutation_counts.values()
    )


def test_order_is_random_and_determined_by_seed(spark):
    docs = make_documents(spark, ["same text"] * 2003)

    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 5, seed, bucket_bytes=4000)
        return [
            doc_id
            for _, _, doc_id in collect_sorted(sharded_df, "shard", "slot", "doc_id")
        ]

    seed1_ids = get_shuffled_ids(docs, 1)
    seed2_ids = get_shuffled_ids(docs, 2)
    assert seed1_ids == get_shuffled_ids(docs.repartition(7), 1) and sorted(
        seed1_ids
    ) == list(range(2003))
    assert (
        np.abs(np.corrcoef([seed1_ids, seed2_ids, sorted(seed1_ids)]) - np.eye(3)).max()
        < 0.08
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    written_df = write_shards(
        make_documents(spark, ["text"] * 500), f"{tmp_path}/out", 3, bucket_bytes=2000
    )
    assert_balanced_and_contiguous(written_df, 3)
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(167))


def test_duplicate_rows_do_not_cause_bucket_skew(spark):
    docs = frame(
        spark, [(7, "copy")] * 1000 + [(doc_id, "other") for doc_id in range(1000)]
    )
    sharded_df = shuffle_into_shards(docs, 4, bucket_bytes=5000)
    assert_balanced_and_contiguous(sharded_df, 4)
    duplicates_per_shard = Counter(
        row.shard for row in sharded_df.filter("text = 'copy'").collect()
    )
    assert duplicates_per_shard.total() == 1000 and all(
        200 < count < 300 for count in duplicates_per_shard.values()
    )


def test_job_manifest_lists_every_document(spark):
    data_dir = sample_dir("sf0.001")
    manifest_df = jobs.shuffled_shards(spark, data_dir)
    texts = collect_sorted(
        jobs.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert collect_sorted(manifest_df.drop("shard", "slot")) == expected
    assert_balanced_and_contiguous(manifest_df, 16)


def test_edge_case_rows(spark, tmp_path):
    rows = [(None, None), (None, "no id"), (1, ""), (2, "twice"), (2, "twice")]
    rows += [(3, "é" * 2_000_000)]
    docs = with_conflicting_columns(frame(spark, rows)).selectExpr(
        "*", "'old' AS shard", "1 AS slot"
    )
    written_df = write_shards(docs, f"{tmp_path}/out")
    assert collect_sorted(written_df, "doc_id", "text") == sort_rows(rows)
    assert_balanced_and_contiguous(written_df, 16)
    assert_conflicting_columns_preserved(written_df)


def test_empty_input(spark, tmp_path):
    assert write_shards(frame(spark, []), f"{tmp_path}/out").collect() == []
