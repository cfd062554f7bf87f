"""Test that sequence packing round-trips token IDs and chooses optimal split points."""

import os
import random
import zlib
from itertools import accumulate, combinations, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybeat.llm import jobs
from daybeat.llm.packing import (
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from daybeat.llm.tokens import TOKEN_ID_DTYPE, SentenceEncoder
from tests.llm.corpus import frame, make_documents, prose, with_conflicting_columns
from tests.support import collect_sorted, sample_dir

EDGE_CASE_STRINGS = [
    *"aZé1.,!?'<|> \n\t\x1c\xa0̌JİΣß漢😀",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


def tokenizer_file(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    names = (jobs.TOKENIZER_FILE, "byte_bpe_50k.json")
    return [
        SentenceEncoder(Path(tokenizer_file(name)).read_text("utf-8")) for name in names
    ]


def reference_token_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_valid_packing(chunks, documents, window):
    """Assert that the ordered chunks reproduce each document's token IDs and sequences have no gaps."""
    chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    for _, sequence in groupby(chunks, lambda chunk: chunk.sequence_id):
        offsets, lengths = zip(*((chunk.offset, chunk.length) for chunk in sequence))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= window
    reconstructed = []
    for chunk in chunks:
        if not chunk.start:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (
            chunk.start == len(reconstructed[-1][2])
            and 4 * chunk.length == len(chunk.ids) > 0
        )
        reconstructed[-1][2].extend(np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist())
    assert reconstructed == [
        (doc_id, len(ids) + 1, [*ids, 2]) for doc_id, ids in documents
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join)
)
def test_token_ids_match_full_text_tokenization(encoders, text):
    for encoder in encoders:
        ids = reference_token_ids(encoder, text)
        tokens = encoder.encode(pa.array([text, "", text]))
        assert tokens.ids.tolist() == 2 * ids
        assert tokens.text_ends.tolist() == [len(ids), len(ids), 2 * len(ids)]


def test_sentences_end_at_terminal_punctuation_and_newlines(encoders):
    assert [encoder.words is None for encoder in encoders] == [False, True]
    prefixes = list(accumulate(["It costs 3.50 now.", " Really?", " Yes"]))
    for encoder in encoders:
        tokens = encoder.encode(pa.array([f"{prefixes[-1]}\nand no"]))
        inner_boundaries = set(tokens.sentence_ends) - {0, len(tokens.ids)}
        assert inner_boundaries == {
            len(reference_token_ids(encoder, prefix)) for prefix in prefixes
        }


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_splits_minimize_cost(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(splits):
        padding = [10 - (end - start) for start, end in zip(splits, splits[1:])]
        return (
            sum(padding) + sum(map(penalties.get, splits))
            if min(padding) >= 0
            else float("inf")
        )

    inner_positions = positions[1:-1]
    subsets = [
        subset
        for count in range(len(inner_positions) + 1)
        for subset in combinations(inner_positions, count)
    ]
    actual = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (actual[0], actual[-1]) == (0, positions[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in subsets
    )


def test_documents_are_split_only_to_reduce_sequence_count(spark):
    def get_chunk_starts(sentence_counts):
        texts = [" ".join(["a " * 8 + "b."] * count) for count in sentence_counts]
        return collect_sorted(
            pack_documents(make_documents(spark, texts), tokenizer_file(), 2, 100),
            "start",
        )

    assert get_chunk_starts([6, 6]) == [(0,), (0,)]
    assert get_chunk_starts([6, 6, 6]) == [(0,), (0,), (0,), (30,)]


def test_order_is_preserved_across_segments_regardless_of_partitioning(spark, encoders):
    rng = random.Random(1)
    rows = sorted((rng.getrandbits(62) - 2**61, prose(rng, 60)) for _ in range(300))
    baseline_df, repartitioned_df = (
        pack_documents(docs, tokenizer_file(), 2, 256, segment_bytes=20_000)
        for docs in (frame(spark, rows), frame(spark, rows).repartition(7))
    )
    chunks = baseline_df.collect()
    assert_valid_packing(
        chunks,
        [(doc_id, reference_token_ids(encoders[0], text)) for doc_id, text in rows],
        256,
    )
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) > 3
    assert sorted(chunks) == sorted(repartitioned_df.collect())


def test_documents_with_same_id_are_distributed_across_segments(spark):
    docs = frame(spark, [(None, f"Text number {i}.") for i in range(3000)])
    chunks = pack_documents(docs, tokenizer_file(), 2, segment_bytes=10_000).collect()
    assert (
        len(chunks) == 3000 and len({chunk.sequence_id >> 32 for chunk in chunks}) > 3
    )


def test_oversized_segment_is_packed_in_batches(spark):
    docs = spark.range(30).selectExpr(
        "id AS doc_id", "repeat('information. ', 40000) AS text"
    )
    chunks = (
        pack_documents(docs, tokenizer_file(), 2, segment_bytes=1 << 40)
        .drop("ids")
        .collect()
    )
    assert sum(chunk.length for chunk in chunks) == 30 * 80_001
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)


def test_sample_corpus_has_low_padding_overhead(spark, encoders):
    docs = jobs.read_table(spark, sample_dir("sf0.001"), "documents")
    chunks = jobs.pack_with_checksums(docs).collect()
    texts = collect_sorted(docs, "doc_id", "text")
    assert_valid_packing(
        chunks,
        [(doc_id, reference_token_ids(encoders[0], text)) for doc_id, text in texts],
        4096,
    )
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)
    num_sequences = len({chunk.sequence_id for chunk in chunks})
    assert sum(chunk.length for chunk in chunks) > 0.98 * 4096 * (num_sequences - 1)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    chunks_df = pack_documents(
        make_documents(spark, ["a a a", "a a a a a a", ""]), tokenizer_file(), 2, 7
    )
    sequences = collect_sorted(build_padded_sequences(chunks_df, pad_id=9, window=7))
    assert [(num_tokens, doc_ids) for _, num_tokens, doc_ids, _ in sequences] == [
        (4, [0]),
        (7, [1]),
        (1, [2]),
    ]
    assert [len(ids) // 4 for *_, ids in sequences] == [4, 7, 1]
    chunks_df = pack_documents(
        make_documents(spark, ["", None, ""]), tokenizer_file(), 2, 5
    )
    assert np.frombuffer(
        build_padded_sequences(chunks_df, 9, 5).first().ids, TOKEN_ID_DTYPE
    ).tolist() == [2, 2, 2, 9, 9]


def test_edge_case_rows(spark, encoders):
    long_sentence = " ".join(["word"] * 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Same."),
        (3, "Same."),
        (4, long_sentence),
        (None, "No id."),
    ]
    chunks = jobs.pack_with_checksums(
        with_conflicting_columns(frame(spark, rows))
    ).collect()
    assert_valid_packing(
        chunks,
        [(doc_id, reference_token_ids(encoders[0], text)) for doc_id, text in rows],
        4096,
    )
    assert len({chunk.sequence_id for chunk in chunks}) == 13


def test_empty_input(spark):
    assert jobs.pack_with_checksums(frame(spark, [])).collect() == []
