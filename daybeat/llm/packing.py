"""Pack documents, in order, into training sequences using dynamic programming.

The token stream can be split between documents at no cost, after a sentence with a penalty, or
inside a long sentence with a higher penalty. Splits minimise padding plus penalties. The sorted
corpus is range-partitioned into segments, which tasks solve exactly and independently.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.llm.documents import DOCUMENT_KEY_SCHEMA, document_key, text_size
from daybeat.llm.expressions import nested_literal, let
from daybeat.llm.tasks import Batches, map_partitions
from daybeat.llm.tokens import TOKEN_ID_DTYPE, TokenizedBatch, sentence_encoder
from daybeat.workspace import materialize_with_metrics

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
MAX_SEGMENTS = 50_000
SAMPLES_PER_SEGMENT = 16
SEQUENCES_PER_SEGMENT = 1 << 32
MAX_BATCH_BYTES = 10 << 20


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, measured in padding tokens.

    Splits inside a sentence are allowed only every ``stride`` tokens.
    """

    after_sentence: int = 32
    inside_sentence: int = 128
    stride: int = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    separator_id: int,
    window: int = 4096,
    penalties: SplitPenalties = SplitPenalties(),
    segment_bytes: int = 6 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, with one row per document piece.

    A document has ``doc_tokens`` token ids, ending with ``separator_id``. A piece stores ``length``
    of them, beginning at ``start``, as little-endian 32-bit integers in ``ids``, and is placed at
    ``offset`` in its sequence. ``sequence_id`` follows document id order but is not consecutive.
    The result is deterministic and independent of the input partitioning.

    A null or empty text produces only the separator, and a long text spans multiple sequences. Null
    ids sort last. Duplicate rows and ids are all packed, ordered by text hash. Only ``doc_id`` and
    ``text`` are read, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a sequence needs room for a token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_partition(batches: Batches) -> Batches:
        encoder = sentence_encoder(tokenizer_broadcast.value)
        next_id = 0
        for batch in _batch_by_segment(batches):
            tokens = _append_separators(encoder.encode(batch["text"]), separator_id)
            next_id = max(next_id, batch["segment"][0].as_py() * SEQUENCES_PER_SEGMENT)
            splits = find_optimal_splits(
                *_get_split_candidates(tokens, window, penalties), window
            )
            yield _pieces(batch["doc_id"], tokens, np.array(splits), next_id)
            next_id += len(splits) - 1

    boundaries = _compute_segment_boundaries(docs, segment_bytes)
    sorted_docs = (
        docs.select(
            document_key().alias("document"), F.ifnull("text", F.lit("")).alias("text")
        )
        .withColumn(
            "segment",
            let(F.col("document"), lambda key: _find_segment_index(key, boundaries)),
        )
        .repartitionById(len(boundaries) + 1, "segment")
        .sortWithinPartitions("document")
        .select("segment", "document.doc_id", "text")
    )
    return map_partitions(sorted_docs, pack_partition, PIECES_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Concatenate pieces into sequences with ``ids``, ``doc_ids`` and an unpadded ``tokens`` count.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("tokens")
    )
    pad_length = F.when(F.bit_count("tokens") == 1, 0).otherwise(
        window - F.col("tokens")
    )
    pad_buffer = F.lit(np.full(window, pad_id, TOKEN_ID_DTYPE).tobytes())
    padding = F.substring(
        pad_buffer, 1, (pad_length * TOKEN_ID_DTYPE.itemsize).cast("int")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.concat(ids, padding).alias("ids"),
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost splits among sorted ``positions``, at most ``window`` apart.

    The first and last positions are always included. Padding is total capacity minus a fixed token
    count, so it is enough to charge a full window per sequence. A split's total cost is then its
    own cost plus the minimum over the preceding window, which a monotonic queue keeps at its head.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > window:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _batch_by_segment(batches: Batches) -> Batches:
    """Coalesce a segment into one batch, splitting at ``MAX_BATCH_BYTES`` to bound worker memory."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        while len(batch):
            cumulative_bytes = buffered_bytes + np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 1
            )
            cumulative_bytes = cumulative_bytes[
                : cumulative_bytes.searchsorted(MAX_BATCH_BYTES) + 1
            ]
            buffered.append(batch.slice(0, len(cumulative_bytes)))
            buffered_bytes = cumulative_bytes[-1]
            batch = batch.slice(len(cumulative_bytes))
            if buffered_bytes >= MAX_BATCH_BYTES:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _append_separators(tokens: TokenizedBatch, separator_id: int) -> TokenizedBatch:
    """Append a separator to each text's last sentence and prepend 0 to both arrays of end offsets."""
    ids, text_ends, sentence_ends = tokens
    doc_offsets = np.append(0, text_ends) + np.arange(len(text_ends) + 1)
    sentence_offsets = sentence_ends + text_ends.searchsorted(sentence_ends, "right")
    return TokenizedBatch(
        np.insert(ids, text_ends, separator_id),
        doc_offsets,
        _sorted_union(doc_offsets, sentence_offsets),
    )


def _get_split_candidates(
    tokens: TokenizedBatch, window: int, penalties: SplitPenalties
) -> tuple[list[int], list[int]]:
    sentence_ends = tokens.sentence_ends
    stride = min(penalties.stride, window)
    inner_counts = (np.diff(sentence_ends) - 1) // stride
    inner_ranks = np.arange(1, inner_counts.sum() + 1) - np.repeat(
        inner_counts.cumsum() - inner_counts, inner_counts
    )
    positions = _sorted_union(
        sentence_ends,
        np.repeat(sentence_ends[:-1], inner_counts) + inner_ranks * stride,
    )
    costs = np.full(len(positions), penalties.inside_sentence)
    costs[positions.searchsorted(sentence_ends)] = penalties.after_sentence
    costs[positions.searchsorted(tokens.text_ends)] = 0
    return positions.tolist(), costs.tolist()


def _pieces(
    doc_ids: pa.Array,
    tokens: TokenizedBatch,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_offsets = tokens.text_ends
    boundaries = _sorted_union(doc_offsets, splits)
    starts = boundaries[:-1]
    doc_indices = doc_offsets.searchsorted(starts, "right") - 1
    sequence_indices = splits.searchsorted(starts, "right") - 1
    byte_offsets = (boundaries * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens.ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _sorted_union(*arrays: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate(arrays))
    return merged[np.diff(merged, prepend=-1) > 0]


def _compute_segment_boundaries(docs: DataFrame, segment_bytes: int) -> list[dict]:
    """Return the document keys at which new segments start.

    Documents are sampled by hash with probability proportional to size, and every
    ``SAMPLES_PER_SEGMENT``-th sampled key becomes a boundary. The segment size is increased if the
    corpus would otherwise need more than ``MAX_SEGMENTS`` segments.
    """
    doc_sizes, metrics = materialize_with_metrics(
        docs.select(document_key().alias("key"), text_size().alias("size")),
        total=F.sum("size"),
    )
    segment_bytes = max(segment_bytes, (metrics["total"] or 0) / MAX_SEGMENTS)
    bytes_per_sample = math.ceil(segment_bytes / SAMPLES_PER_SEGMENT)
    sampled_docs = doc_sizes.filter(
        F.pmod(F.xxhash64("key"), F.lit(bytes_per_sample)) < F.col("size")
    )
    sampled_keys = sampled_docs.select("key").distinct().orderBy("key").toArrow()["key"]
    return [
        sampled_keys[i].as_py()
        for i in range(SAMPLES_PER_SEGMENT, len(sampled_keys), SAMPLES_PER_SEGMENT)
    ]


def _find_segment_index(key: Column, boundaries: list[dict]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    boundary_array = nested_literal(boundaries, f"array<{DOCUMENT_KEY_SCHEMA}>")

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(nested_literal(steps, "array<int>"), F.lit(0), advance)
