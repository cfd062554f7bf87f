"""Bounded, deterministic sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest hashes of ``key_cols``.

    The input is prefiltered to about twice ``max_rows``. Otherwise every task would emit its own
    top ``max_rows``, and the combined output would grow with the table.
    """
    key_hash = F.xxhash64(*key_cols)
    fraction = 2 * max_rows / max(rows.count(), 1)
    candidates = rows.filter(key_hash / 2.0**64 + 0.5 <= fraction).distinct()
    return candidates.orderBy(key_hash, *rows.columns).limit(max_rows)
