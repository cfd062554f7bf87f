"""Gradient-boosted trees for binary classification, fit on a bounded sample and scored in SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybeat.llm.expressions import nested_literal, let

TREES_SCHEMA = (
    "array<struct<feature: array<int>, limit: array<int>, leaf: array<double>>>"
)
NUM_BINS = 256


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees over integer features, with nodes in level order.

    From node n, a row goes to node 2n + 2 if its feature exceeds the split threshold (``limit``),
    and to node 2n + 1 otherwise.
    """

    trees: list[dict]
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 50,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss. Feature values are clipped to 0-255."""
        bins = np.clip(features, 0, NUM_BINS - 1)
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                _fit_tree(
                    bins, labels - probs, probs * (1 - probs), depth, learning_rate
                )
            )
            margins += cls(trees[-1:], depth).margins(features)
        return cls(trees, depth)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        row_indices = np.arange(len(features))
        total = np.zeros(len(features))
        for tree in self.trees:
            feature, threshold, leaf = (
                np.array(tree[key]) for key in ("feature", "limit", "leaf")
            )
            node = np.zeros(len(features), int)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (features[row_indices, feature[node]] > threshold[node])
                )
            total += leaf[node - len(feature)]
        return total

    def margin(self, features: Column) -> Column:
        """Return a column expression for the log odds of a feature array."""

        def predict_tree(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["feature"][node]] > tree["limit"][node]).cast("int")
                )

            leaf_node = F.aggregate(
                F.sequence(F.lit(1), F.lit(self.depth)), F.lit(0), descend
            )
            return tree["leaf"][leaf_node - (2**self.depth - 1)]

        trees = nested_literal(self.trees, TREES_SCHEMA)
        return let(
            features,
            lambda row: F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree, row)
            ),
        )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate margins to probabilities on held-out rows."""
    positives = labels.sum()
    # Label smoothing keeps the fit finite when the classes are perfectly separable (Platt, 1999).
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> dict:
    """Grow a tree level-wise, taking the highest-gain splits from residual/Hessian histograms."""
    num_rows, num_features = bins.shape
    node, features, thresholds = np.zeros(num_rows, int), [], []
    for num_nodes in (2**level for level in range(depth)):
        hist_indices = (
            (node[:, None] * num_features + np.arange(num_features)) * NUM_BINS + bins
        ).ravel()
        grad, hess = (
            np.bincount(
                hist_indices,
                np.repeat(values, num_features),
                num_nodes * num_features * NUM_BINS,
            )
            .reshape(num_nodes, num_features, NUM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gain = grad**2 / (hess + 1) + (grad[..., -1:] - grad) ** 2 / (
            hess[..., -1:] - hess + 1
        )
        feature, threshold = np.divmod(
            gain[..., :-1].reshape(num_nodes, -1).argmax(axis=1), NUM_BINS - 1
        )
        features += feature.tolist()
        thresholds += threshold.tolist()
        node = 2 * node + (bins[np.arange(num_rows), feature[node]] > threshold[node])
    grad, hess = (
        np.bincount(node, values, 2**depth) for values in (residuals, hessians)
    )
    return {
        "feature": features,
        "limit": thresholds,
        "leaf": (learning_rate * grad / (hess + 1)).tolist(),
    }
