"""Jobs that analyse members' navigation paths and find accounts that share devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from ebbline.functions.vectors import position_in, string_array
from ebbline.operators import accounts, navigation, paths
from ebbline.operators.catalog import in_top_menus
from ebbline.operators.labels import join_labels
from ebbline.operators.layout import Menus
from ebbline.operators.views import SESSION, VIEW_ORDER
from ebbline.plans.inputs import AppData
from ebbline.sources.workspace import materialize


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transitions between top menus for retained and churned members.

    Uncategorised views are skipped, so the views on either side are treated as consecutive.
    """
    data = AppData(spark, data_dir)
    steps = _build_session_steps(data, in_top_menus(data.views, data.pages), "cat1")
    return navigation.category_transitions(steps, data.labels)


def frequent_menu_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    min_percent: float = 1,
    min_sessions: int = 20
) -> DataFrame:
    """Find frequent paths through the top menus among retained or churned members.

    A path must meet both support thresholds within one class. Its steps need not be consecutive.
    """
    data = AppData(spark, data_dir)
    top_menus = Menus.of(data.pages).top
    views = join_labels(
        in_top_menus(data.views, data.pages), data.labels, spread_by="row_seq"
    )
    encoded = views.withColumn("menu", position_in(top_menus, col("cat1")))
    steps = materialize(
        encoded.select(*SESSION, *VIEW_ORDER, "menu", "churned"), "views"
    )
    menu_names = transform(
        "path", lambda position: string_array(top_menus)[position - 1]
    )
    return paths.frequent_paths(steps, min_percent, min_sessions).withColumn(
        "path", menu_names
    )


def page_importance(
    spark: SparkSession, data_dir: str, *, damping: float = navigation.DAMPING
) -> DataFrame:
    """Rank pages by PageRank, to measure navigation centrality rather than just view counts."""
    data = AppData(spark, data_dir)
    return navigation.compute_pagerank(
        _build_session_steps(data, data.views, "page_code"), damping
    )


def expected_views_to_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of views remaining in a session, for each page and churn class."""
    data = AppData(spark, data_dir)
    steps = _build_session_steps(data, data.views, "page_code")
    labelled = join_labels(
        steps, data.labels, spread_by="row_seq", heavy_keys=data.heavy_users
    )
    return navigation.expected_views_to_exit(labelled)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts connected through shared session ids, a sign of shared devices."""
    return accounts.linked_accounts(AppData(spark, data_dir).views)


def _build_session_steps(data: AppData, views: DataFrame, node_col: str) -> DataFrame:
    return navigation.session_steps(views, node_col, data.heavy_sessions())
