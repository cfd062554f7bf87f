"""Test the quality classifier on held-out labels and edge-case rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybeat.llm import jobs
from daybeat.llm.quality import FtrlOptimizer, NgramFeatures, train_quality_model
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    frame,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted, sample_dir

LABEL_SCHEMA = "doc_id long, quality int"


def junk(chance, count):
    return " | ".join(words(chance, count))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    texts = [(prose if doc_id % 2 else junk)(rng, 60) for doc_id in range(200)]
    return make_documents(spark, texts), frame(
        spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA
    )


def test_per_class_recall_on_held_out_labels(spark):
    data_dir = sample_dir("sf0.01")
    scores = jobs.quality_scores(spark, data_dir).filter("held_out")
    predictions = scores.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.quality == label]
            )
            >= 0.85
        )


def test_held_out_labels_do_not_leak_into_training(labelled):
    docs, labels = labelled
    flipped_quality = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_model = jobs.fit_quality_classifier(
        docs, labels.withColumn("quality", flipped_quality)
    )
    assert np.array_equal(
        jobs.fit_quality_classifier(docs, labels).weights, flipped_model.weights
    )


def test_distributed_model_is_partition_independent_and_scores_full_text(labelled):
    docs, labels = labelled
    model, repartitioned_model = (
        train_quality_model(
            docs.repartition(num_partitions), labels, bytes_per_task=20_000
        )
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    rng = random.Random(3)
    prose_prefix = prose(rng, 20_000)
    assert model.probability(prose(rng, 60).encode()) > 0.7
    assert model.probability(f"{prose_prefix} {junk(rng, 200_000)}".encode()) < 0.3


def test_single_ftrl_update_matches_manual_calculation():
    optimizer = FtrlOptimizer(alpha=1.0, beta=0.5, l1=0.1, l2=0.0, epochs=1)
    weights = optimizer.fit([(np.array([0, 2]), np.array([1.0, 0.1]))], [1.0], 3)
    assert weights.tolist() == pytest.approx([(0.5 - 0.1) / (0.5 + 0.5), 0, 0])


def test_features_are_order_sensitive_and_case_insensitive():
    def get_feature_indices(text):
        return NgramFeatures().of(text.encode())[0].tolist()

    assert (
        get_feature_indices("Élan vital")
        == get_feature_indices("élan  VITAL")
        != get_feature_indices("vital élan")
    )


def test_edge_case_rows(spark, labelled):
    docs, labels = labelled
    edge_case_df = frame(
        spark, [(None, "a b"), (300, None), (301, ""), (302, "a b"), (302, "a b")]
    )
    edge_case_labels = [(None, 1), (300, 0), (301, None), (302, 0), (302, 1), (999, 1)]
    model = train_quality_model(
        with_conflicting_columns(docs.union(edge_case_df)),
        labels.union(frame(spark, edge_case_labels, LABEL_SCHEMA)),
    )
    scored_df = model.score(with_conflicting_columns(edge_case_df))
    null_id, null_text, empty_text, first_dup, second_dup = (
        score for _, score in collect_sorted(scored_df, "doc_id", "score")
    )
    assert null_id == first_dup == second_dup and 0 <= null_text == empty_text <= 1
    assert_conflicting_columns_preserved(scored_df)
    accepted_df = model.accepted(edge_case_df.withColumn("score", F.lit("mine")), 0.0)
    assert [row.score for row in accepted_df.collect()] == ["mine"] * 5


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_quality_model(frame(spark, []), frame(spark, [], LABEL_SCHEMA))
    assert model.score(frame(spark, [])).collect() == []
    assert collect_sorted(
        model.score(make_documents(spark, ["any text"])), "score"
    ) == [(0.5,)]
