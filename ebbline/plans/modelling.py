"""Jobs that train, test and apply models."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbline.functions.months import Periods, shift_month
from ebbline.functions.vectors import position_in
from ebbline.models import evaluation, features, odds
from ebbline.models.logistic import Features, LogisticModel
from ebbline.models.segments import SEGMENTS, menu_shares, segment_users
from ebbline.operators.catalog import attach_pages
from ebbline.operators.classes import filter_labelled
from ebbline.operators.layout import FeatureLayout, Menus
from ebbline.operators.members import unpaid_members
from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.views import USER_MONTH
from ebbline.plans.inputs import AppData
from ebbline.plans.matrices import build_matrix
from ebbline.plans.training_data import session_sequences
from ebbline.settings import FOLDS, LAST_TRAINING_MONTH, LATEST_MONTH, TEST_LEAD_MONTHS
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.workspace import materialize


def churn_model_user_month(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_month: date = LAST_TRAINING_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a churn classifier on the user-month matrix, and test it on later months."""
    matrix, layout = _build_top_menu_matrix(AppData(spark, data_dir))
    scored = _train_and_score_holdout(
        filter_labelled(matrix), features.matrix_features(layout), last_training_month
    )
    return _write_test_scores(
        OutputFolder(spark, out_dir), "churn_model_user_month", scored
    )


def churn_model_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_month: date = LAST_TRAINING_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a churn classifier on members' recent sessions, and test it on later months."""
    samples, feature_cols = _build_sequence_samples(spark, data_dir)
    scored = _train_and_score_holdout(
        samples, {name: col(name) for name in feature_cols}, last_training_month
    )
    return _write_test_scores(
        OutputFolder(spark, out_dir), "churn_model_sessions", scored
    )


def churn_model_walk_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = FOLDS,
    first_cut: date = LAST_TRAINING_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Run walk-forward validation of the session model on raw, min-max and standardised features.

    The report contains the metrics for each fold and scaling method, and names the method with the
    highest pooled AUC.
    """
    name = "churn_model_walk_forward"
    out = OutputFolder(spark, out_dir)
    samples, feature_cols = _build_sequence_samples(spark, data_dir)
    splits = evaluation.expanding_window_folds(folds, first_cut)
    scored = out.write_table(
        name, evaluation.walk_forward(samples, feature_cols, splits)
    )
    pooled = _collect_ranking_metrics(scored, "scaling")
    with_auc = [row for row in pooled if row["auc"] is not None]
    best_scaling = (
        max(with_auc, key=lambda row: row["auc"])["scaling"] if with_auc else None
    )
    per_fold = _collect_ranking_metrics(scored, "fold", "scaling")
    out.report(
        name, {"best_scaling": best_scaling, "pooled": pooled, "folds": per_fold}
    )
    return scored


def churn_odds_by_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn odds ratio for visiting each top menu, controlling for the other menus.

    An odds ratio below 1 means that visitors of the menu churn less.
    """
    data = AppData(spark, data_dir)
    menus = Menus.of(data.pages)
    visits = data.member_visits(data.views, Periods(length=1))
    visits = visits.withColumn("position_d1", position_in(menus.top, col("cat1")))
    patterns = materialize(odds.visit_patterns(filter_labelled(visits)), "patterns")
    return odds.odds_by_menu(patterns, menus.top)


def churn_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on all earlier labels, and rank one month's members by churn risk for a campaign.

    The model is saved with its feature layout, then reloaded for scoring. The ranking overwrites
    that month's partition.
    """
    out = OutputFolder(spark, out_dir)
    matrix, layout = _build_top_menu_matrix(
        AppData(spark, data_dir, snapshot_month=month)
    )
    training = filter_labelled(matrix).filter(col("month") < month)
    fitted = LogisticModel.fit(training, features.matrix_features(layout))
    out.save("models/churn", {"model": asdict(fitted), "layout": asdict(layout)})

    artifact = out.load("models/churn")
    model = LogisticModel(**artifact["model"])
    layout = FeatureLayout.from_dict(artifact["layout"])
    scored = matrix.filter(col("month") == month).select(
        *USER_MONTH,
        features.visited_categories().alias("visited_categories"),
        model.probability(features.matrix_features(layout)).alias("probability"),
    )
    with_sort_key = scored.withColumn("safety", -col("probability"))
    ranked = SkewAwareWindow.of(
        with_sort_key, ["month"], ["safety", "user_id"]
    ).with_position("risk_rank")
    rankings = out.write_months("churn_scoring", ranked.rows().drop("safety"), [month])
    return rankings.filter(col("month") == month).drop("month")


def behaviour_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = SEGMENTS,
    snapshot_month: date = LATEST_MONTH,
) -> DataFrame:
    """Cluster unpaid members by the distribution of their views across the top menus."""
    data = AppData(spark, data_dir, snapshot_month=snapshot_month)
    menus = Menus.of(data.pages)
    menu_views = (
        attach_pages(data.views, menus.locate(data.pages), "position_d1")
        .filter(col("position_d1").isNotNull())
        .groupBy("user_id", "position_d1")
        .count()
        .join(unpaid_members(data.members), "user_id")
    )
    return segment_users(
        materialize(menu_shares(menu_views, len(menus.top)), "shares"), segments
    )


def _build_top_menu_matrix(data: AppData) -> tuple[DataFrame, FeatureLayout]:
    matrix, layout = build_matrix(data, 1)
    return materialize(matrix, "matrix"), layout


def _build_sequence_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return materialized features for sequences spanning two full months, and the feature names."""
    feature_exprs = features.sequence_features()
    sequences = session_sequences(spark, data_dir)
    samples = sequences.filter(col("month") >= evaluation.FIRST_SEQUENCE_MONTH).select(
        *USER_MONTH,
        "churned",
        *[expr.alias(name) for name, expr in feature_exprs.items()],
    )
    return materialize(samples, "samples"), list(feature_exprs)


def _train_and_score_holdout(
    samples: DataFrame, feature_exprs: Features, last_training_month: date
) -> DataFrame:
    """Train through ``last_training_month``, and score months late enough to avoid label leakage."""
    month = col("month")
    model = LogisticModel.fit(
        samples.filter(month <= last_training_month), feature_exprs
    )
    test = samples.filter(month >= shift_month(last_training_month, TEST_LEAD_MONTHS))
    return test.select(
        *USER_MONTH, "churned", model.probability(feature_exprs).alias("probability")
    )


def _write_test_scores(out: OutputFolder, name: str, scored: DataFrame) -> DataFrame:
    stored = out.write_table(name, scored)
    out.report(
        name,
        {
            "test": _collect_ranking_metrics(
                stored.withColumn("model", lit(name)), "model"
            )
        },
    )
    return stored


def _collect_ranking_metrics(scored: DataFrame, *group_cols: str) -> list[dict]:
    return [
        row.asDict()
        for row in sorted(evaluation.evaluate_auc(scored, group_cols).collect())
    ]
