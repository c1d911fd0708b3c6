"""Job that rebuilds the main tables using labels computed from the log."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, count, zeroifnull

from ebbline.concurrency import run_concurrently
from ebbline.functions.months import Periods
from ebbline.operators.skew import lookup
from ebbline.operators.usage import assign_periods
from ebbline.operators.views import USER_MONTH
from ebbline.plans import cohorts, labels, matrices, sessions
from ebbline.settings import LATEST_MONTH
from ebbline.sources.outputs import OutputFolder


def rebuild_from_fresh_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    latest_month: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute labels from the log, then build both matrices, the session dataset and the report.

    No upstream label file is required. Returns the top-menu matrix, with each user-month enriched
    with aggregates from the other output tables.
    """
    folder = OutputFolder(spark, out_dir).folder
    options = {"snapshot_month": latest_month, "out_dir": folder}
    labels.churn_labels(spark, data_dir, end=latest_month, **options)
    downstream_options = {"label_dir": folder, **options}
    both_matrices, dataset, report = run_concurrently(
        spark,
        partial(matrices.user_month_matrices, spark, data_dir, **downstream_options),
        partial(sessions.session_dataset, spark, data_dir, **downstream_options),
        partial(cohorts.cohort_report, spark, data_dir, **downstream_options),
    )
    return member_month_overview(*both_matrices, dataset, report)


def member_month_overview(
    top_menu_matrix: DataFrame,
    submenu_matrix: DataFrame,
    dataset: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """Join the top-menu matrix with aggregates from the other three tables."""
    submenu_count = zeroifnull(array_size(array_remove("visited", 0))).alias("submenus")
    session_totals = dataset.groupBy(*USER_MONTH).agg(
        count("*").alias("sessions"),
        F.sum("churned").alias("churned_sessions"),
        F.sum("page_views").alias("session_views"),
        F.sum("points").alias("session_points"),
    )
    joined = (
        top_menu_matrix.join(
            submenu_matrix.select(*USER_MONTH, submenu_count), list(USER_MONTH)
        )
        .join(session_totals, list(USER_MONTH), "left")
        .fillna(0, session_totals.drop(*USER_MONTH).columns)
    )
    class_views = report.groupBy("period", "churned").agg(
        F.sum("views").alias("class_views")
    )
    overview = lookup(
        assign_periods(joined, Periods()),
        class_views,
        ["period", "churned"],
        spread_by="user_id",
    )
    return overview.select(*joined.columns, "class_views")
