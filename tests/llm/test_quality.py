"""Test the quality classifier: gradients, learned attention weights, and held-out accuracy."""

import random

import numpy as np
import pytest

from tallyhouse.llm import attention, quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df_with_clashing_columns,
    random_text,
    read_rows,
)
from tests.support import rows_of

LABELS_SCHEMA = "doc_id long, quality int"


def make_text_with_junk(
    rng: random.Random, n_passages: int, junk_index: int | None
) -> str:
    """Generate a text of 16-word passages, with a junk passage at `junk_index` unless it is None."""
    return " ".join(
        random_text(rng, 16, *["#$%A"] * (i == junk_index)) for i in range(n_passages)
    )


def score_texts(spark, model: quality.QualityModel, texts: list) -> list:
    rows = (
        make_df_with_clashing_columns(spark, enumerate(texts))
        .select("doc_id", model.assess("text"))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])
    parameters = attention.train(
        features,
        offsets,
        labels,
        attention.TrainingConfig(4, 3, steps=10, learning_rate=0.1),
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = attention.forward(
            parameters | {name: parameters[name] + delta}, features, offsets
        ).scores
        return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))

    for name, gradient in attention.compute_gradients(
        parameters, features, offsets, labels
    ).items():
        step = 1e-5 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_locates_junk_passage_from_document_level_labels(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, make_text_with_junk(rng, 8, None if doc_id % 2 else rng.randrange(8)))
        for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(202)] + [
        (1, 1),
        (3, None),
        (None, 0),
    ]
    documents_df = make_df_with_clashing_columns(
        spark, [*rows, rows[0], (200, None), (201, ""), (None, "no id")]
    )
    model = quality.fit_quality_model(
        documents_df,
        make_df_with_clashing_columns(spark, labels, LABELS_SCHEMA),
        passage_words=16,
    )

    texts = [
        make_text_with_junk(rng, 3000, None),
        make_text_with_junk(rng, 12, 11),
        *EDGE_CASE_TEXTS,
    ]
    good, bad, *edge_cases = score_texts(spark, model, texts)
    assert good.score > 0.9 and len(good.attention) == 3000
    assert (
        bad.score < 0.1
        and np.argmax(bad.attention) == 11
        and sum(bad.attention) == pytest.approx(1)
    )
    assert edge_cases[:3] == [(0.0, [])] * 3 and all(
        0 <= prediction.score <= 1 for prediction in edge_cases
    )


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        quality,
        "train",
        lambda features, offsets, *_: sample_sizes.append(
            (len(offsets) - 1, len(features))
        ),
    )
    documents_df = make_df_with_clashing_columns(
        spark,
        [(doc_id, random_text(random.Random(doc_id), 130)) for doc_id in range(40)],
    )
    labels_df = make_df_with_clashing_columns(
        spark, [(doc_id, 1) for doc_id in range(40)], LABELS_SCHEMA
    )
    quality.fit_quality_model(documents_df, labels_df, max_documents=10)
    quality.fit_quality_model(documents_df, labels_df, max_passages=20)
    assert sample_sizes == [(10, 30), (6, 18)]


def test_falls_back_to_prior_score_without_labels(spark):
    model = quality.fit_quality_model(
        make_df_with_clashing_columns(spark, [(1, "some words")]),
        make_df_with_clashing_columns(spark, [], LABELS_SCHEMA),
    )
    assert [
        prediction.score for prediction in score_texts(spark, model, ["a b", None])
    ] == pytest.approx([attention.PRIOR_SCORE, 0])


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    results = rows_of(queries.quality_scores(spark, data_dir))
    assert all(predicted == (score >= 0.7) for *_, score, predicted in results)
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in results
        if held_out and doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
