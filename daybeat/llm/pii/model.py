"""Train the PII span classifier and calibrate a decision threshold for each PII type."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeat.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from daybeat.llm.expressions import nested_literal
from daybeat.llm.pii.candidates import PII_TYPES, extract_candidates
from daybeat.llm.pii.features import extract_span_features
from daybeat.llm.sampling import bounded_sample
from daybeat.workspace import materialize

HOLDOUT_INTERVAL = 4
UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII type."""

    trees: BoostedTrees
    slope: float
    shift: float
    thresholds: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        margin = (
            self.trees.margin(extract_span_features(candidate)) * self.slope
            + self.shift
        )
        return 1 / (1 + F.exp(-margin))

    def threshold(self, kind: Column) -> Column:
        return nested_literal(self.thresholds, "map<string, double>")[kind]


def train_span_model(
    examples: DataFrame, precision: float = 0.97, max_examples: int = 20_000
) -> SpanModel:
    """Train on rows with a short ``text`` and all its ground-truth ``spans`` (kind, start and end).

    A candidate is labelled positive if it exactly matches one of those spans. At most
    ``max_examples`` texts are sampled by hash. A quarter are held out to calibrate probabilities
    and to find each PII type's lowest threshold that meets ``precision``, with a minimum of 0.5.
    """
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        field_matches = [
            span[field] == candidate[field] for field in ("kind", "start", "end")
        ]
        return field_matches[0] & field_matches[1] & field_matches[2]

    sample = materialize(
        bounded_sample(examples.select("text", "spans"), max_examples, "text")
    )
    rows = (
        sample.withColumn("candidate", F.explode(extract_candidates(F.col("text"))))
        .select(
            candidate["kind"],
            extract_span_features(candidate),
            F.coalesce(F.exists("spans", matches_candidate), F.lit(False)),
            F.pmod(F.crc32(F.col("text").cast("binary")), F.lit(HOLDOUT_INTERVAL)) == 0,
        )
        .collect()
    )
    if not rows:
        raise ValueError("the examples hold no candidate to learn from")
    kinds, features, labels, is_holdout = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        trees.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, shift = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(margins * slope + shift)
    thresholds = {
        kind: find_threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_TYPES
    }
    return SpanModel(trees, slope, shift, thresholds)


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets ``precision``, or ``UNREACHABLE_THRESHOLD``."""
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5])]:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return UNREACHABLE_THRESHOLD
