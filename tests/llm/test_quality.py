"""Tests for the quality classifier, using synthetic low-quality texts."""

import numpy as np
import pyarrow as pa
import pytest

from ebbline.errors import ConvergenceError
from ebbline.llm.learning import fit_logistic
from ebbline.llm.quality import (
    QualityModel,
    dual_coordinate_descent,
    fit_quality,
    ngram_features,
    score_quality,
)
from ebbline.llm.queries import quality_scores
from tests.llm.texts import random_text

LABELS_SCHEMA = "doc_id bigint, label int"


def test_coordinate_descent_loss_matches_subgradient_reference():
    rng = np.random.default_rng(0)
    ratios = rng.normal(size=12)
    features = rng.random((80, 12)) < 0.4
    labels = (features @ ratios + rng.normal(size=80) > 0).astype(int)
    scaled = features * ratios
    normalized = scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12
    )
    signed = np.column_stack([normalized, np.ones(80)]) * (2 * labels[:, None] - 1)

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()

    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights - signed[signed @ reference_weights < 1].sum(axis=0)
        ) / step
    fitted = dual_coordinate_descent(
        [np.flatnonzero(row) for row in features], labels, ratios, cost=1
    )
    assert compute_loss(np.append(*fitted)) == pytest.approx(
        compute_loss(reference_weights), rel=0.01
    )


def test_logistic_regression_recovers_log_odds():
    labels = np.array([1, 1, 1, 0, 1, 0, 0, 0])
    weights, bias = fit_logistic(
        [(np.arange(4), np.ones(4))], labels, [0.0], 0.0, penalty=1e-9
    )
    assert (weights[0], bias) == pytest.approx((np.log(9), -np.log(3)), abs=1e-3)


def test_unconverged_fits_raise_convergence_error():
    labels = np.array([1, 0])
    rows = [np.array([0]), np.array([1])]
    with pytest.raises(ConvergenceError):
        fit_logistic(
            [(rows[0], np.ones(1))], labels, [0.0], 0.0, penalty=0.1, max_passes=1
        )
    with pytest.raises(ConvergenceError):
        dual_coordinate_descent(rows, labels, np.ones(2), cost=1, max_passes=1)


def test_ngram_features_are_independent_of_other_texts_in_batch():
    row_indices, features = ngram_features(
        pa.array(["one same", "same same two", None, "two"])
    )
    assert (
        features[row_indices == 1].tolist()
        == ngram_features(pa.array(["same same two"]))[1].tolist()
    )


def test_model_learns_from_bounded_sample_and_scores_edge_cases(corpus, frame):
    def make_text(n: int, length: int = 20) -> str:
        return (
            random_text(n, length)
            if n % 4
            else random_text(n, length).replace(" ", " | ")
        )

    labels = frame(
        LABELS_SCHEMA,
        *((n, int(n % 4 > 0)) for n in range(200)),
        (None, 1),
        (1, None),
        (2, 1),
    )
    docs = corpus([*((n, make_text(n)) for n in range(200)), (3, None)])
    model = fit_quality(docs, labels, max_rows=100, max_ngrams=3000)
    unseen_rows = [
        (1, make_text(401, 40_000)),
        (1, make_text(404, 40_000)),
        (None, make_text(405)),
        (2, None),
        (2, ""),
    ]
    scores = [row.score for row in score_quality(corpus(unseen_rows), model).collect()]
    assert [score > 0.5 for score in scores[:3]] == [True, False, True]
    assert 0 < scores[3] == scores[4] < 1
    assert score_quality(corpus([]), model).isEmpty()


def test_scores_match_dense_vector_reference(corpus):
    ratios, weights = np.random.default_rng(0).normal(size=(2, 1 << 19))
    texts = [random_text(n, 1 + 7 * n) + " Again! again" * n for n in range(20)]
    expected = []
    for text in texts:
        vector = np.zeros(len(ratios))
        vector[ngram_features(pa.array([text]))[1]] = 1
        margin = weights @ (vector * ratios) / np.linalg.norm(vector * ratios) + 0.25
        expected.append(1 / (1 + np.exp(1 - 2 * margin)))
    model = QualityModel(ratios, weights, bias=0.25, slope=2.0, shift=-1.0)
    scores = score_quality(corpus(list(enumerate(texts))), model).collect()
    assert [row.score for row in scores] == pytest.approx(expected, rel=1e-5)


def test_scores_default_to_one_half_without_labels(corpus, frame):
    docs = corpus([(1, "some text"), (2, None)])
    scores = score_quality(docs, fit_quality(docs, frame(LABELS_SCHEMA))).collect()
    assert [row.score for row in scores] == [0.5, 0.5]


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    positive_rates = predictions.groupby("quality")["predicted"].mean()
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.15
