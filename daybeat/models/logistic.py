"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Task completion order is nondeterministic, which changes the last digits of a distributed sum.
# Rounding the weights well above that floating-point noise keeps scores reproducible.
WEIGHT_DECIMALS = 4
MAX_LOG_ODDS = 12.0


def fit_logistic(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    grid_step: float | None = None,
) -> Column:
    """Fit a model and return a column with the probability of ``label``, strictly between 0 and 1.

    With few features, set ``grid_step`` to bin them at that resolution, so that training iterates
    over count-weighted bins instead of individual examples.
    """
    feature_cols = [feature.cast("double") for feature in features]
    feature_names = [f"feature_{index}" for index in range(len(feature_cols))]
    labeled_df = examples.select(label.cast("double"), *feature_cols).toDF(
        "label", *feature_names
    )
    if grid_step:
        binned_cols = [
            (F.rint(F.col(name) / grid_step) * grid_step).alias(name)
            for name in feature_names
        ]
        labeled_df = labeled_df.groupBy("label", *binned_cols).count()
    else:
        labeled_df = labeled_df.withColumn("count", F.lit(1))
    # One all-zero example per class keeps the fit defined when the data is empty or single-class.
    dummy_df = examples.sparkSession.range(2, numPartitions=1).select(
        "id", *(F.lit(0.0) for _ in feature_names), F.lit(1)
    )
    training_df = labeled_df.union(dummy_df).withColumn(
        "features", array_to_vector(F.array(*feature_names))
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(training_df)

    weights = [round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients]
    terms = (
        weight * feature for weight, feature in zip(weights, feature_cols, strict=True)
    )
    log_odds = sum(terms, F.lit(round(model.intercept, WEIGHT_DECIMALS)))
    clipped_log_odds = F.greatest(
        F.lit(-MAX_LOG_ODDS), F.least(log_odds, F.lit(MAX_LOG_ODDS))
    )
    return 1 / (1 + F.exp(-clipped_log_odds))
