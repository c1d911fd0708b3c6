"""Jobs that prepare model input: sequences, scaled features and validation folds."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit

from ebbline.models import drift
from ebbline.models.evaluation import assign_folds, expanding_window_folds
from ebbline.models.scaling import fit_scalers, scale_to_long_format
from ebbline.operators import sequences
from ebbline.operators.layout import FeatureLayout
from ebbline.operators.missions import monthly_points
from ebbline.operators.sessions import (
    category_entries,
    drop_uncategorised_sessions,
    feature_entry,
)
from ebbline.operators.views import SESSION, USER_MONTH
from ebbline.plans.inputs import AppData
from ebbline.plans.session_tables import (
    get_app_menus,
    build_narrow_dataset,
    profile_sessions,
    with_day_features,
)
from ebbline.settings import (
    FOLDS,
    LAST_TRAINING_MONTH,
    LOOKBACK_MONTHS,
    SEQUENCE_SESSIONS,
)
from ebbline.sources.outputs import OutputFolder

_SCALED_FEATURES = (
    "gap_days",
    "page_views",
    "age",
    "age_gap",
    "achievement_rate",
    "tenure_days",
    "points",
)


def session_sequences(
    spark: SparkSession, data_dir: str, *, length: int = SEQUENCE_SESSIONS
) -> DataFrame:
    """Build each labelled user-month's ordered sequence of latest sessions within two months."""
    return sequences.session_sequences(
        build_narrow_dataset(AppData(spark, data_dir)), length
    )


def monthly_lookback_sequences(
    spark: SparkSession, data_dir: str, *, lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Build a history of monthly views, sessions, active days and points for each label."""
    data = AppData(spark, data_dir)
    activity = sequences.monthly_activity(data.views)
    points = monthly_points(data.counted_missions)
    return sequences.lookback_sequences(data.labels, activity, points, lookback_months)


def scaled_session_features(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_month: date = LAST_TRAINING_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the numeric session features in raw, min-max scaled and standardised form.

    Scalers are fitted on the training months only, and their statistics are saved for scoring.
    """
    out = OutputFolder(spark, out_dir)
    sessions = build_narrow_dataset(AppData(spark, data_dir))
    scalers = fit_scalers(
        sessions.filter(col("month") <= last_training_month), _SCALED_FEATURES
    )
    out.save(
        "models/session_scalers",
        {name: asdict(scaler) for name, scaler in scalers.items()},
    )
    return out.write_table(
        "scaled_session_features", scale_to_long_format(sessions, SESSION, scalers)
    )


def session_feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_month: date = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Measure each session feature's drift since training, to decide when to retrain.

    ``psi`` is the population stability index; above 0.25 is commonly read as significant drift.
    """
    data = AppData(spark, data_dir)
    menus = get_app_menus(data)
    sessions = with_day_features(
        data, drop_uncategorised_sessions(profile_sessions(data, menus))
    )
    scalar_entries = [
        feature_entry(name, lit(""), col(name)) for name in _SCALED_FEATURES
    ]
    entries = concat(array(*scalar_entries), category_entries(menus)).alias("entries")
    vector_blocks = [
        block
        for block in FeatureLayout.for_sessions(menus).blocks
        if block.metric != "exit"
    ]
    features = [(name, "") for name in _SCALED_FEATURES]
    features += [
        (block.column, category)
        for block in vector_blocks
        for category in block.categories
    ]
    counts = drift.value_counts(sessions.select("month", entries), features)
    return drift.population_stability(counts, last_training_month)


def chronological_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = FOLDS,
    first_cut: date = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Assign the labels to expanding-window train/test folds without look-ahead leakage."""
    folds_df = assign_folds(
        AppData(spark, data_dir).labels, expanding_window_folds(folds, first_cut)
    )
    return folds_df.select("fold", *USER_MONTH, "split", "churned")
