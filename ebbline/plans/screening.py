"""Univariate feature screening for the user-month matrices, run before any model is fitted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from ebbline.functions.months import shift_month
from ebbline.models.screening import compute_feature_auc, rank_features, value_counts
from ebbline.operators.matrix import user_month_matrix
from ebbline.plans.inputs import AppData
from ebbline.plans.matrices import build_matrix_usage
from ebbline.settings import LAST_TRAINING_MONTH, TEST_LEAD_MONTHS
from ebbline.sources.monthly import union_months
from ebbline.sources.tables import literal_table
from ebbline.sources.workspace import materialize

_PER_MENU_FEATURES = ("visited", "exit_share", "dwell")
_OVERALL_FEATURE = "pages_per_session"


def churn_feature_screening(
    spark: SparkSession,
    data_dir: str,
    *,
    last_training_month: date = LAST_TRAINING_MONTH,
    label_dir: str | None = None,
) -> DataFrame:
    """Rank every matrix feature by its univariate AUC for churned versus retained members.

    An AUC of 0.5 is chance level, and a lower one means the feature is associated with retention.
    The AUC on the later test months shows whether the result generalises.
    """
    usage, menus = build_matrix_usage(AppData(spark, data_dir, label_dir=label_dir))
    month = col("month")
    test_start = shift_month(last_training_month, TEST_LEAD_MONTHS)
    split = when(month <= last_training_month, "train").when(
        month >= test_start, "test"
    )
    usage = usage.filter(col("churned").isNotNull() & split.isNotNull())
    top_menu_matrix, submenu_matrix = (
        user_month_matrix(usage, depth, len(menus.at(depth))).withColumn("part", split)
        for depth in (1, 2)
    )
    counts = [
        value_counts(
            top_menu_matrix.withColumn(_OVERALL_FEATURE, array(_OVERALL_FEATURE)),
            [_OVERALL_FEATURE],
            depth=0,
        ),
        value_counts(top_menu_matrix, _PER_MENU_FEATURES, depth=1),
        value_counts(submenu_matrix, _PER_MENU_FEATURES, depth=2),
    ]
    feature_rows = [(_OVERALL_FEATURE, 0, 0, "")] + [
        (feature, depth, *menu)
        for feature in _PER_MENU_FEATURES
        for depth in (1, 2)
        for menu in enumerate(menus.at(depth))
    ]
    schema = "feature string, depth int, position int, category string"
    auc_scores = compute_feature_auc(materialize(union_months(counts), "value-counts"))
    return rank_features(literal_table(spark, feature_rows, schema), auc_scores)
