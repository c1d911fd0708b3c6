"""Logistic regression over named column expressions."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from ebbline.errors import ConvergenceError
from ebbline.functions.vectors import array_sum

Features = Mapping[str, Column]

DEFAULT_PENALTY = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """Model weights by feature name, stored as JSON and scored with a native column expression."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        features: Features,
        *,
        penalty: float = DEFAULT_PENALTY,
        tolerance: float = 1e-6,
        max_iterations: int = 10_000,
        copies: str | None = None,
    ) -> Self:
        """Fit a churn model, minimising ``mean log loss + penalty / 2 * sum(weights ** 2)``.

        Features are not standardised before regularisation. ``copies`` names the sample weight
        column. If either class is absent, the model is intercept-only and predicts the smoothed
        churn rate. Raises ``ConvergenceError`` if the fit does not converge.
        """
        training_df = samples.select(
            "churned",
            (col(copies) if copies else lit(1)).alias("copies"),
            array_to_vector(_as_array(features.values())).alias("features"),
        )
        class_counts = dict(
            training_df.groupBy("churned").agg(F.sum("copies")).collect()
        )
        if len(class_counts) < 2 or not features:
            odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
            return cls(dict.fromkeys(features, 0.0), math.log(odds))
        model = LogisticRegression(
            labelCol="churned",
            weightCol="copies",
            regParam=penalty,
            standardization=False,
            tol=tolerance,
            maxIter=max_iterations,
        ).fit(training_df)
        if model.summary.totalIterations >= max_iterations:
            raise ConvergenceError(
                f"the log loss was still falling after {max_iterations} steps"
            )
        return cls(
            dict(zip(features, model.coefficients.toArray().tolist())), model.intercept
        )

    def probability(self, features: Features) -> Column:
        """Return the predicted churn probability."""
        terms = _as_array(
            features[name] * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-(array_sum(terms) + self.intercept)))


def _as_array(columns: Iterable[Column]) -> Column:
    return array(*columns).cast("array<double>")
