"""Tests for model holdout performance, data leakage and parity with reference implementations."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import when

from ebbline.errors import ConvergenceError
from ebbline.functions.months import MonthRange
from ebbline.models import evaluation
from ebbline.models.logistic import LogisticModel
from ebbline.models.scaling import SCALINGS, fit_scalers, scale_to_long_format
from ebbline.models.segments import segment_users
from ebbline.plans import modelling
from ebbline.sources.tables import literal_table
from tests.support.compare import sql_result
from tests.support.rows import read_document, month, collect_sorted_rows

# On the small sample, a model's AUC may be this much lower than that of the best single feature.
SAMPLING_TOLERANCE = 0.05


def area_under_roc(churned: pd.Series, score: pd.Series) -> float:
    """Compute ROC AUC by pairwise comparison of churned and retained samples."""
    score_diffs = (
        score[churned == 1].to_numpy()[:, None] - score[churned == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def table(data_dir: str, name: str) -> pd.DataFrame:
    return sql_result(data_dir, name).to_arrow_table().to_pandas()


def visit_flags(matrix: pd.DataFrame) -> np.ndarray:
    zeros = np.zeros_like(matrix.visited.dropna().iloc[0])
    return np.array([zeros if flags is None else flags for flags in matrix.visited])


def assert_ranks_well(predictions: pd.DataFrame, samples: pd.DataFrame) -> float:
    """Validate the holdout predictions and return their AUC.

    Every test sample must have a probability, and the AUC must be no more than
    ``SAMPLING_TOLERANCE`` below that of the ``baseline`` column.
    """
    test_samples = samples[
        (samples.month >= month("2020-08")) & samples.churned.notna()
    ]
    joined = test_samples.merge(predictions, on=["user_id", "month", "churned"])
    assert (
        len(joined) == len(test_samples) == len(predictions)
        and joined.probability.between(0, 1).all()
    )
    auc = area_under_roc(joined.churned, joined.probability)
    assert auc >= area_under_roc(joined.churned, joined.baseline) - SAMPLING_TOLERANCE
    return auc


@pytest.fixture(scope="module")
def sequences(sample_dir) -> pd.DataFrame:
    samples = table(sample_dir, "session_sequences")
    return samples.assign(baseline=-samples.session_ids.map(len))


def test_user_month_model_meets_baseline_on_holdout(spark, sample_dir, out_dir):
    matrix = table(sample_dir, "user_month_matrix_depth1")
    predictions = modelling.churn_model_user_month(
        spark, sample_dir, out_dir=out_dir
    ).toPandas()
    auc = assert_ranks_well(
        predictions, matrix.assign(baseline=-visit_flags(matrix).sum(axis=1))
    )
    (test_metrics,) = read_document(out_dir, "reports/churn_model_user_month")["test"]
    assert test_metrics["auc"] == pytest.approx(auc)


def test_session_model_meets_baseline_on_holdout(spark, sample_dir, sequences):
    assert_ranks_well(
        modelling.churn_model_sessions(spark, sample_dir).toPandas(), sequences
    )


def test_walk_forward_reports_best_scaling(spark, sample_dir, sequences, out_dir):
    predictions = modelling.churn_model_walk_forward(
        spark, sample_dir, out_dir=out_dir
    ).toPandas()
    aucs = {
        s: assert_ranks_well(predictions[predictions.scaling == s], sequences)
        for s in SCALINGS
    }
    report = read_document(out_dir, "reports/churn_model_walk_forward")
    assert report["best_scaling"] == max(aucs, key=aucs.get)
    assert len(report["folds"]) == 7 * len(SCALINGS)


def test_walk_forward_does_not_leak_future_data(frame):
    rng = Random(1)
    folds = evaluation.expanding_window_folds(1)
    months = MonthRange(month("2020-01"), month("2020-10"))
    rows = [(u, m, u % 2, rng.gauss(u % 2, 1)) for u in range(20) for m in months]
    samples = frame("user_id bigint, month date, churned int, x double", *rows)
    split = folds[0].split()
    perturbed_samples = samples.withColumns(
        {
            "churned": when(split == "train", samples.churned).otherwise(
                1 - samples.churned
            ),
            "x": when(split.isNull(), 1e6).otherwise(samples.x),
        }
    )
    expected, actual = (
        collect_sorted_rows(
            evaluation.walk_forward(df, ["x"], folds),
            "scaling",
            "user_id",
            "probability",
        )
        for df in (samples, perturbed_samples)
    )
    assert [row[2] for row in expected] == pytest.approx([row[2] for row in actual])


def test_odds_ratios_minimise_l2_regularised_loss(spark, awkward_dir):
    matrix = table(awkward_dir, "user_month_matrix_depth1").dropna(subset="churned")
    flags = visit_flags(matrix)
    churned = matrix.churned.to_numpy()
    design = np.column_stack([flags, np.ones(len(flags))])
    penalty = np.diag([0.01] * flags.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - churned) / len(design) + penalty @ weights
        hessian = design.T * probs * (1 - probs) @ design / len(design) + penalty
        weights -= np.linalg.solve(hessian, gradient)

    menus = (
        table(awkward_dir, "category_vocabulary")
        .query("depth == 1")
        .sort_values("position")
    )
    odds_ratios = [pytest.approx(ratio, rel=1e-5) for ratio in np.exp(weights)]
    expected = zip(menus.category, flags.sum(axis=0), churned @ flags, odds_ratios)
    assert collect_sorted_rows(
        modelling.churn_odds_by_menu(spark, awkward_dir)
    ) == sorted(expected)


def test_churn_scoring_ranks_users_in_latest_month(strained, sample_dir, out_dir):
    matrix = table(sample_dir, "user_month_matrix_depth1")
    matrix["breadth"] = visit_flags(matrix).sum(axis=1)
    latest = matrix[matrix.month == month("2021-03")]
    ranked = modelling.churn_scoring(strained, sample_dir, out_dir=out_dir).toPandas()
    ranked = ranked.sort_values(["probability", "user_id"], ascending=[False, True])
    assert list(ranked.risk_rank) == list(range(1, len(latest) + 1))
    category_counts = dict(zip(ranked.user_id, ranked.visited_categories))
    assert category_counts == dict(zip(latest.user_id, latest.breadth))
    assert ranked.probability.mean() == pytest.approx(matrix.churned.mean(), abs=0.1)
    assert ranked.probability.corr(ranked.visited_categories) < 0
    assert (
        read_document(out_dir, "models/churn")["layout"]["blocks"][0]["column"]
        == "visited"
    )


def test_single_class_fit_predicts_constant_probability(frame):
    samples = frame("churned int, x double", (0, 1.0), (0, 2.0))
    features = {"x": samples.x}
    predictions = samples.select(
        LogisticModel.fit(samples, features).probability(features)
    )
    assert [prob for (prob,) in predictions.collect()] == pytest.approx([0.25, 0.25])


def test_auc_gives_tied_scores_half_credit(strained):
    rng = Random(1)
    rows = [("many", rng.randrange(2), rng.randrange(40) / 40) for _ in range(300)]
    schema = "model string, churned int, probability double"
    predictions = literal_table(strained, [*rows, ("one class", 1, 0.5)], schema)
    _, churned, probability = map(pd.Series, zip(*rows))
    assert collect_sorted_rows(
        evaluation.evaluate_auc(predictions, ["model"]), "model", "auc"
    ) == [
        ("many", pytest.approx(area_under_roc(churned, probability))),
        ("one class", None),
    ]


def test_scaling_is_unclipped_and_null_for_constant_features(frame):
    df = frame("id int, x int, flat double", (1, 0, 0.1), (2, 2, 0.1), (3, 5, 0.2))
    scalers = fit_scalers(df.where("id < 3"), ["x", "flat"])
    assert collect_sorted_rows(
        scale_to_long_format(df.where("id = 3"), [], scalers)
    ) == [
        ("flat", 0.2, None, None),
        ("x", 5.0, 2.5, 4.0),
    ]


def test_segments_have_low_inertia_and_are_numbered_by_size(spark, sample_dir):
    views = table(sample_dir, "clean_applog").merge(
        table(sample_dir, "clean_page_catalog")
    )
    views = views.merge(table(sample_dir, "member_snapshot").query("paid == 'N'"))
    counts = pd.crosstab(views.user_id, views.cat1)
    shares = counts.div(counts.sum(axis=1), axis=0)
    result = modelling.behaviour_segments(spark, sample_dir).toPandas()
    result = result.set_index("user_id").sort_index()
    assert result.categorised_views.to_dict() == counts.sum(axis=1).to_dict()
    assert result.segment.value_counts().sort_index().is_monotonic_decreasing

    centroids = shares.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
    assert list(result.distance) == pytest.approx(
        distances[range(len(result)), result.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.85 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_segment_users_handles_fewer_distinct_points_than_clusters(frame):
    rows = [(3, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])]
    users = frame("user_id int, shares array<double>", *rows)
    assert collect_sorted_rows(segment_users(users)) == [
        (1, 2, 0.0),
        (2, 1, 0.0),
        (3, 1, 0.0),
    ]


def test_unconverged_fits_raise_convergence_error(frame):
    rows = [(n, int(n % 3 == 0), [n % 7 / 7, n * n % 11 / 11]) for n in range(200)]
    samples = frame("user_id int, churned int, shares array<double>", *rows)
    features = {str(i): samples.shares[i] for i in range(2)}
    with pytest.raises(ConvergenceError):
        LogisticModel.fit(samples, features, max_iterations=1)
    with pytest.raises(ConvergenceError):
        segment_users(samples, max_iterations=1)
