"""Deduplicate runs of lines across the corpus using winnowing.

A *window* is the shortest run starting or ending at a given line that has ``min_lines`` lines or
``min_words`` words. The minimum line hash in each window is a fingerprint (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). Identical windows select the same line, so every duplicate run of
that size is guaranteed to share a fingerprint with its earlier occurrence.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import partial
from itertools import accumulate, compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from daybeat.llm.documents import (
    document_key,
    text_bytes,
    get_unique_column_name,
    join_document_results,
)
from daybeat.llm.tasks import map_rows
from daybeat.operators.joins import with_group_aggregate
from daybeat.workspace import materialize

FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: long, line: int, neighbours: array<long>,
    reaches: array<struct<skip: int, lines: int, first_line: int, last_line: int>>>>"""
LOW_63_BITS = (1 << 63) - 1


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    count: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate runs from ``text`` and store the number of removed lines in column ``count``.

    A run is removed if it has at least ``min_lines`` lines or ``min_words`` words and also starts
    earlier, in the same document or one with a lower id. The first occurrence of a line is always
    kept. Lines are compared without leading and trailing whitespace. Blank lines are ignored when
    matching and removed only between deleted lines.

    No rows are dropped. Null and empty texts are unchanged, and a fully duplicated text becomes
    empty. Null ids sort last. Duplicate rows count as one document and all get the same result. Long
    texts are searched in full, other columns pass through, and empty input gives empty output.
    """
    duplicate_runs = find_repeated_runs(docs, min_lines, min_words)
    ranges_by_doc = duplicate_runs.groupBy("document").agg(
        F.collect_set(F.array("first_line", "last_line")).alias("finding")
    )
    ranges_col = get_unique_column_name(docs, "cuts")
    result_col = get_unique_column_name(docs, "edit")
    affected_text = F.when(F.isnotnull(ranges_col), text_bytes())
    dedup_result = map_rows(
        _delete_line_ranges,
        "struct<text: binary, lines: int>",
        affected_text,
        F.col(ranges_col),
    )
    # Wrap the UDF in explode() so that a downstream filter on its result does not evaluate it twice.
    return (
        join_document_results(docs, ranges_by_doc, ranges_col)
        .withColumn(result_col, F.explode(F.array(dedup_result)))
        .withColumn(
            "text", F.coalesce(F.col(result_col)["text"].cast("string"), "text")
        )
        .withColumn(count, F.col(result_col)["lines"])
        .drop(ranges_col, result_col)
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return overlapping, zero-based line ranges covering every repeat after the first occurrence."""
    if min(min_lines, min_words) < 1:
        raise ValueError("a run needs at least one line and one word")
    winnow_fn = partial(winnow, min_lines=min_lines, min_words=min_words)
    fingerprint_cols = F.inline(map_rows(winnow_fn, FINGERPRINTS_SCHEMA, text_bytes()))
    fingerprints = materialize(
        docs.select(document_key().alias("document"), fingerprint_cols)
    )
    extended_matches = materialize(_extend_matches(_matches(fingerprints)))
    position = F.struct("document", "first_line")
    with_earliest = with_group_aggregate(
        extended_matches,
        ["fingerprint", "extension"],
        ["document", "first_line"],
        "earliest",
        F.min,
        position,
    )
    return with_earliest.filter(position > F.col("earliest")).select(
        "document", "first_line", "last_line"
    )


def winnow(text: bytes, min_lines: int, min_words: int) -> list[tuple]:
    """Return a fingerprint for each line that has the rightmost minimum hash of some window.

    Each entry includes the neighbouring line hashes and the bounds of the windows that selected
    it, so that matches can be extended without rereading the text.
    """
    line_numbers, hashes, word_counts = [], [], []
    for line_number, line in enumerate(text.split(b"\n")):
        if line := line.strip():
            line_numbers.append(line_number)
            hashes.append(xxh3_128_intdigest(line))
            word_counts.append(len(line.split(None, min_words)))
    windows_by_line: dict[int, list[tuple[int, int]]] = {}
    for start, end in _find_minimal_windows(word_counts, min_lines, min_words):
        min_index = min(range(end - 1, start - 1, -1), key=hashes.__getitem__)
        windows_by_line.setdefault(min_index, []).append((start, end))
    fingerprints = []
    for line, windows in windows_by_line.items():
        low, high = min(start for start, _ in windows), max(end for _, end in windows)
        window_bounds = [
            (a - low, b - a, line_numbers[a], line_numbers[b - 1]) for a, b in windows
        ]
        neighbours = [line_hash & LOW_63_BITS for line_hash in hashes[low:high]]
        fingerprints.append(
            (hashes[line] >> 65, line_numbers[line], neighbours, window_bounds)
        )
    return fingerprints


def _find_minimal_windows(
    word_counts: list[int], min_lines: int, min_words: int
) -> list[tuple[int, int]]:
    """Return the shortest runs that meet either minimum, before and after each line boundary."""
    prefix_sums = [0, *accumulate(word_counts)]
    windows = set()
    for i, count in enumerate(prefix_sums):
        windows.add(
            (i, min(i + min_lines, bisect_left(prefix_sums, count + min_words)))
        )
        windows.add(
            (max(i - min_lines, bisect_right(prefix_sums, count - min_words) - 1), i)
        )
    return sorted(
        (start, end) for start, end in windows if start >= 0 and end <= len(word_counts)
    )


def _matches(fingerprints: DataFrame) -> DataFrame:
    """Keep the rows whose fingerprint occurs at more than one position."""
    with_counts = with_group_aggregate(
        fingerprints,
        ["fingerprint"],
        ["document", "line"],
        "positions",
        F.sum,
        F.lit(1),
    )
    return with_counts.filter(F.col("positions") > 1)


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match in both directions to the bounds of the windows that selected it.

    Positions that still match share an ``extension`` hash. Grouping by it avoids pairwise
    comparison, which would be quadratic for common lines. A longer run continues in the next
    window, which has its own fingerprint.
    """
    windows = matches.select(
        "document", "fingerprint", "neighbours", F.inline("reaches")
    )
    window_hash = F.xxhash64(F.slice("neighbours", F.col("skip") + 1, F.col("lines")))
    return windows.select(
        "document",
        "fingerprint",
        window_hash.alias("extension"),
        "first_line",
        "last_line",
    )


def _delete_line_ranges(
    text: bytes | None, cuts: list[list[int]] | None
) -> tuple[bytes | None, int]:
    if not cuts:
        return None, 0
    lines = text.split(b"\n")
    keep_mask, end = [True] * len(lines), 0
    for first, last in sorted(cuts):
        if end and not any(map(bytes.strip, lines[end:first])):
            first = end
        end = max(end, last + 1)
        keep_mask[first:end] = [False] * (end - first)
    remaining_text = b"\n".join(compress(lines, keep_mask))
    return (
        (remaining_text, keep_mask.count(False))
        if remaining_text.strip()
        else (b"", len(lines))
    )
