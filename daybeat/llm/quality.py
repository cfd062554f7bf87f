"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Each task trains on its own partition of the examples, and the weights are averaged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.llm.documents import text_bytes, get_unique_column_name
from daybeat.llm.sampling import bounded_sample
from daybeat.llm.tasks import map_rows, add_package_to_worker_path
from daybeat.llm.words import hash_ngrams, split_words
from daybeat.workspace import materialize, materialize_with_metrics

SparseVector = tuple[np.ndarray, np.ndarray]
# Replaces a token equal to the previous one, so repetition maps to the same feature for any word.
REPEAT_MARKER = 1


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of up to ``longest`` words or punctuation runs, hashed to ``2 ** bits`` features."""

    longest: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        """The number of features, including the intercept at the last index."""
        return (1 << self.bits) + 1

    def of(self, text: bytes) -> SparseVector:
        """Return indices and values. N-gram values are square roots of relative frequencies (unit L2 norm)."""
        tokens = split_words(text, signs=True).hashes
        tokens[1:][tokens[1:] == tokens[:-1]] = REPEAT_MARKER
        ngrams = np.concatenate(hash_ngrams(tokens, self.longest))
        indices, counts = np.unique(
            (ngrams >> np.uint64(64 - self.bits)).astype(np.int32), return_counts=True
        )
        return np.append(indices, self.size - 1), np.append(
            np.sqrt(counts / len(ngrams)), 1.0
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-feature learning rate of ``alpha / (beta + norm(gradients))``."""

    alpha: float = 3.0
    beta: float = 0.2
    l1: float = 0.3
    l2: float = 0.01
    epochs: int = 4

    def fit(
        self, vectors: list[SparseVector], labels: list[float], num_features: int
    ) -> np.ndarray:
        """Run one online update per example per epoch and return the weights."""
        linear_accum = np.zeros(num_features)
        squared_accum = np.zeros(num_features)
        for _ in range(self.epochs):
            for (indices, values), label in zip(vectors, labels):
                z = linear_accum[indices]
                n = squared_accum[indices]
                weights = self._leader(z, n)
                gradient = (_sigmoid(weights @ values) - label) * values
                new_n = n + gradient**2
                linear_accum[indices] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
                squared_accum[indices] = new_n
        return self._leader(linear_accum, squared_accum)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per feature, so its size is independent of the corpus."""

    features: NgramFeatures
    weights: np.ndarray

    def probability(self, text: bytes) -> float:
        indices, values = self.features.of(text)
        return _sigmoid(self.weights[indices] @ values)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability of label 1, computed only from each row's full text.

        Null text is scored as an empty string, identical texts get identical scores, and empty
        input gives empty output. Other columns pass through, but an existing ``output_col`` is
        overwritten. No shuffle is needed.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        probability = map_rows(
            lambda text: broadcast_model.value.probability(text), "double", text_bytes()
        )
        return docs.withColumn(output_col, probability)

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        score_col = get_unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) >= threshold)
            .drop(score_col)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    max_examples: int = 40_000,
    bytes_per_task: int = 8 << 20,
) -> QualityModel:
    """Train on the texts in ``docs`` and the binary ``labels.quality``, joined on ``doc_id``.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, which keeps their
    labels small enough to broadcast. Labels with a null id, a null value or no matching document
    are ignored, multiple labels for one id are averaged, and documents are deduplicated. With no
    training examples, every text scores 0.5.
    """
    matched_labels = materialize(
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = bounded_sample(matched_labels, max_examples, "doc_id")
    labelled_docs = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples, metrics = materialize_with_metrics(
        labelled_docs.select(
            F.xxhash64("doc_id", "text").alias("turn"), "text", "label"
        ).distinct(),
        size=F.sum(F.length("text") + 100),
    )
    num_tasks = max(1, math.ceil((metrics["size"] or 0) / bytes_per_task))

    def fit_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("turn")
        vectors = [features.of(text.as_py()) for text in partition["text"]]
        weights = optimizer.fit(vectors, partition["label"].to_pylist(), features.size)
        indices = weights.nonzero()[0]
        return pa.table({"place": indices, "weight": weights[indices]})

    add_package_to_worker_path(docs.sparkSession)
    # Sum as decimals so the result is order-independent and the model is reproducible.
    weight_sum = F.sum(F.col("weight").cast("decimal(18, 12)")).cast("double")
    averaged_weights = (
        examples.groupBy(F.pmod("turn", F.lit(num_tasks)).alias("task"))
        .applyInArrow(fit_partition, "place long, weight double")
        .groupBy("place")
        .agg((weight_sum / num_tasks).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(features.size)
    weights[averaged_weights["place"].to_numpy()] = averaged_weights[
        "weight"
    ].to_numpy()
    return QualityModel(features, weights)


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
