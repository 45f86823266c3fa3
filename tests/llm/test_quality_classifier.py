"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import jobs, passages, quality_classifier
from shelfcast.llm.quality_classifier import AttentionParams
from tests.helpers import to_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    evaluate_per_text,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = quality_classifier.init_weights(AttentionParams(), rng)
    weights["output"] += rng.normal(size=weights["output"].shape)
    features = rng.normal(size=(9, passages.N_FEATURES))
    n_passages = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def loss(name: str, delta: np.ndarray) -> float:
        score = quality_classifier.forward(
            weights | {name: weights[name] + delta}, features, n_passages
        ).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    gradients = quality_classifier.compute_gradients(
        weights, features, n_passages, labels
    )
    for name in weights:
        delta = 1e-6 * rng.normal(size=weights[name].shape)
        assert (gradients[name] * delta).sum() == pytest.approx(
            (loss(name, delta) - loss(name, -delta)) / 2, rel=1e-5
        )


def test_passage_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(1, 65), generate_text(2, 6400), ""]
    batch_features, n_passages = passages.extract_passage_features(pa.array(texts), 64)
    assert n_passages.tolist() == [1] * (len(texts) - 3) + [2, 100, 1]
    assert np.array_equal(
        batch_features,
        np.vstack(
            [
                passages.extract_passage_features(pa.array([text]), 64)[0]
                for text in texts
            ]
        ),
    )


def test_attention_locates_corrupt_passage_using_only_document_labels(spark):
    rng = random.Random(2)
    corrupt_indices = [
        rng.randrange(12) if doc_id % 2 else None for doc_id in range(240)
    ]
    # Inject deliberately corrupted passages among the clean ones.
    texts = [
        " ".join(
            (
                "BUY!! NOW$$ " * 8
                if i == corrupt_index
                else generate_text(100 * doc_id + i, 16)
            )
            for i in range(12)
        )
        for doc_id, corrupt_index in enumerate(corrupt_indices)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [
            (doc_id, int(corrupt_index is None))
            for doc_id, corrupt_index in enumerate(corrupt_indices[:160])
        ],
    )
    params = AttentionParams(passage_words=16, max_passages=1500)
    docs_df = make_documents_df(spark, texts)
    model, repartitioned_model = (
        quality_classifier.fit(df, labels_df, params)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert all(
        np.array_equal(model.weights[name], repartitioned_model.weights[name])
        for name in model.weights
    )
    for corrupt_index, row in zip(
        corrupt_indices[160:],
        evaluate_per_text(spark, texts[160:], model.score("text")),
    ):
        assert (row["score"] >= 0.5) == (corrupt_index is None)
        assert sum(row["attention"]) == pytest.approx(1) and corrupt_index in (
            None,
            np.argmax(row["attention"]),
        )


def test_score_is_one_half_without_training_labels(spark):
    model = quality_classifier.fit(
        make_documents_df(spark, ["a"]), make_df(spark, LABELS_SCHEMA, [])
    )
    assert set(
        evaluate_per_text(spark, EDGE_CASE_TEXTS, model.score("text").score)
    ) == {0.5}


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    scores_df = jobs.quality_scores(spark, medium_dir).filter("held_out")
    rows = to_records(
        scores_df.join(jobs.read_table(spark, medium_dir, "labels"), "doc_id")
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label for row in rows if row["quality"] == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
