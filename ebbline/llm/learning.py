"""Shared text classifier utilities: training data preparation and a small logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ebbline.errors import ConvergenceError
from ebbline.llm.tables import select_id_and_text

MAX_PASSES = 5_000

_TOLERANCE = 1e-4


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping invalid rows and conflicting labels."""
    valid_df = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    min_label = F.min("label").cast("int").alias("label")
    label_range_df = valid_df.groupBy("doc_id").agg(
        min_label, F.max("label").alias("highest")
    )
    return label_range_df.filter(col("label") == col("highest")).drop("highest")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` ids, sampled by hash."""
    sampled_df = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return select_id_and_text(docs).join(broadcast(sampled_df), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    prior_weights: Sequence[float],
    prior_bias: float,
    penalty: float,
    max_passes: int = MAX_PASSES,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent with Newton steps.

    Each feature is a sparse column of row indices and values. ``penalty`` is the strength of L2
    regularization towards the priors, which are returned unchanged if there are no rows. Raises
    ``ConvergenceError`` if the weights have not converged after ``max_passes``.
    """
    features = [*features, (np.arange(len(labels)), np.ones(len(labels)))]
    priors = np.array([*prior_weights, prior_bias], float)
    lower_bounds = [*[0.0] * len(prior_weights), -np.inf]
    weights = priors.copy()
    logits = np.zeros(len(labels))
    for (rows, values), weight in zip(features, weights):
        logits[rows] += weight * values
    for _ in range(max_passes):
        previous_weights = weights.copy()
        for i, (rows, values) in enumerate(features):
            probs = sigmoid(logits[rows])
            gradient = (probs - labels[rows]) @ values + penalty * (
                weights[i] - priors[i]
            )
            hessian = (probs * (1 - probs)) @ values**2 + penalty
            step = max(min(-gradient / hessian, 1), -1, lower_bounds[i] - weights[i])
            weights[i] += step
            logits[rows] += step * values
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            return weights[:-1], float(weights[-1])
    raise ConvergenceError(f"the logistic weights still move after {max_passes} passes")
