"""Detect benchmark contamination in documents by approximate word-level matching.

An item that allows k word edits is split into k + 1 chunks. By the pigeonhole principle, any match
contains at least one chunk exactly. Each exact hit is then verified by computing the edit distance
around it with the bit-parallel algorithm of Myers ("A Fast Bit-Vector Algorithm for Approximate
String Matching Based on Dynamic Programming", 1999).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.llm.documents import (
    document_key,
    text_bytes,
    get_unique_column_name,
    join_document_results,
)
from daybeat.llm.tasks import map_rows
from daybeat.llm.words import hash_ngrams, split_words
from daybeat.operators.joins import salted_join
from daybeat.workspace import materialize, materialize_with_metrics

MATCHES_SCHEMA = (
    "array<struct<wording: long, item_words: int, distance: int, start: int, end: int>>"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    A passage matches if its word-level edit distance is at most ``error_rate`` times the item's
    ``item_words``, ignoring case, whitespace and punctuation. ``distance``, ``start`` and ``end``
    describe the best match, with ties going to the earliest. Offsets are in code points.

    Items shorter than ``min_words`` words, including null and empty ones, are not evidence of
    contamination and never match. Neither do null or empty documents. Null ids are preserved,
    duplicate rows are reported once, and the result is empty if either input is. Long texts are
    not truncated, and no other columns are read.

    Items are broadcast in batches of about ``index_bytes`` of text. Each batch requires one scan
    of the documents; document text is never shuffled.
    """
    matches = _matches(docs, benchmark, error_rate, min_words, index_bytes).distinct()
    items = benchmark.select(
        F.xxhash64(text_bytes()).alias("wording"), "item_id"
    ).distinct()
    return salted_join(matches, items, ["wording"], ["document"]).select(
        "document.doc_id", "item_id", "item_words", "distance", "start", "end"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Return, unchanged, the rows for which ``find_benchmark_matches`` finds no match."""
    matches = _matches(docs, benchmark, error_rate, min_words, index_bytes)
    match_counts = materialize(
        matches.groupBy("document").agg(F.count("*").alias("finding"))
    )
    count_col = get_unique_column_name(docs, "leaks")
    return (
        join_document_results(docs, match_counts, count_col)
        .filter(F.isnull(count_col))
        .drop(count_col)
    )


def find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    The bit vectors ``vp`` and ``vn`` mark the positive and negative vertical deltas in a column of
    the dynamic programming matrix. ``hp`` and ``hn`` mark the horizontal deltas, and ``d0`` the
    zero diagonal deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        xv = symbol_masks.get(symbol, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = ((hn << 1) | ~(d0 | (hp << 1))) & full_mask
        vn = (hp << 1) & d0 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class BenchmarkChunkIndex:
    """An index of benchmark item chunks, stored in flat arrays to cut broadcast and memory cost."""

    def __init__(self, texts: dict[int, bytes], error_rate: float, min_words: int):
        items = {
            text_hash: split_words(text).hashes for text_hash, text in texts.items()
        }
        items = {
            text_hash: words
            for text_hash, words in items.items()
            if len(words) >= min_words
        }
        self.wordings = list(items)
        self.words = list(items.values())
        self.budgets = [
            math.floor(round(len(words) * error_rate, 9)) for words in self.words
        ]
        dtype = [("hash", "u8"), ("item", "i4"), ("start", "i4"), ("length", "i4")]
        chunks = np.sort(np.fromiter(self._cut(), dtype), order="hash")
        self.hashes = chunks["hash"].copy()
        self.origins = chunks[["item", "start"]]
        self.lengths = np.unique(chunks["length"]).tolist()
        # Prefilter: a sparse bitmap of chunk hash prefixes rejects most n-grams in one lookup.
        prefix_bits = min(len(chunks).bit_length() + 8, 24)
        self.shift = np.uint64(64 - prefix_bits)
        self.occupied = np.zeros(1 << prefix_bits, bool)
        self.occupied[self.hashes >> self.shift] = True

    def search(self, text: bytes) -> list[tuple]:
        """Return the best match for each item that occurs within its maximum edit distance."""
        words = split_words(text)
        matches = []
        for item, candidate_starts in self._hits(words.hashes).items():
            pattern = self.words[item].tolist()
            max_edits = self.budgets[item]
            candidates = []
            for low, high in _merge_candidate_ranges(
                candidate_starts, len(pattern), max_edits
            ):
                distance, end = find_best_match_end(
                    pattern, words.hashes[low:high].tolist()
                )
                candidates.append((distance, low + end))
            distance, end = min(candidates)
            if distance <= max_edits:
                passage = words.hashes[
                    max(end - len(pattern) - distance, 0) : end
                ].tolist()
                _, length = find_best_match_end(pattern[::-1], passage[::-1])
                span = int(words.starts[end - length]), int(words.ends[end - 1])
                matches.append((self.wordings[item], len(pattern), distance, *span))
        return matches

    def _cut(self) -> Iterator[tuple]:
        for item, (words, max_edits) in enumerate(zip(self.words, self.budgets)):
            num_chunks = max_edits + 1
            ngrams = hash_ngrams(words, math.ceil(len(words) / num_chunks))
            boundaries = [len(words) * i // num_chunks for i in range(num_chunks + 1)]
            for start, end in zip(boundaries, boundaries[1:]):
                yield ngrams[end - start - 1][start], item, start, end - start

    def _hits(self, word_hashes: np.ndarray) -> dict[int, set[int]]:
        """Map each item with an exact chunk match to its candidate start offsets, in words."""
        hits: dict[int, set[int]] = defaultdict(set)
        ngrams = hash_ngrams(word_hashes, max(self.lengths, default=1))
        for length in self.lengths:
            hashes = ngrams[length - 1]
            positions = self.occupied[(hashes >> self.shift).view(np.int64)].nonzero()[
                0
            ]
            lower_bounds = self.hashes.searchsorted(hashes[positions], "left")
            upper_bounds = self.hashes.searchsorted(hashes[positions], "right")
            for hit in (lower_bounds < upper_bounds).nonzero()[0]:
                for item, start in self.origins[
                    lower_bounds[hit] : upper_bounds[hit]
                ].tolist():
                    hits[item].add(int(positions[hit]) - start)
        return hits


def _merge_candidate_ranges(
    starts: set[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return the word ranges that could contain a match, merging overlaps to avoid rescanning."""
    merged: list[list[int]] = []
    for start in sorted(starts):
        low = max(start - max_edits, 0)
        high = start + length + max_edits
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    index_bytes: int,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("error_rate must be from 0 to below 1, and min_words positive")
    distinct_texts, metrics = materialize_with_metrics(
        benchmark.select(text_bytes().alias("text")).distinct(),
        size=F.sum(F.length("text") + 100),
    )
    distinct_texts = distinct_texts.select(F.xxhash64("text").alias("wording"), "text")
    num_batches = max(1, math.ceil((metrics["size"] or 0) / index_bytes))

    def match_batch(batch_id: int) -> DataFrame:
        texts = dict(
            distinct_texts.filter(
                F.pmod("wording", F.lit(num_batches)) == batch_id
            ).collect()
        )
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkChunkIndex(texts, error_rate, min_words)
        )
        match_array = map_rows(
            lambda text: index.value.search(text), MATCHES_SCHEMA, text_bytes()
        )
        matches = materialize(
            docs.select(document_key().alias("document"), F.inline(match_array))
        )
        index.unpersist()
        return matches

    return reduce(DataFrame.union, map(match_batch, range(num_batches)))
