"""The retained-versus-churned cohort report, plus standalone jobs for each of its tables.

All jobs cover unpaid members, include views without a session id, and group months into periods.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.concurrency import run_concurrently
from ebbline.functions.months import Periods
from ebbline.functions.rewards import in_reward
from ebbline.operators import classes, depth, traffic
from ebbline.operators.catalog import attach_pages
from ebbline.operators.layout import Menus
from ebbline.operators.usage import assign_periods, join_population
from ebbline.operators.views import flag_exits
from ebbline.plans.inputs import AppData
from ebbline.settings import (
    LATEST_MONTH,
    MAX_HISTOGRAM_DEPTH,
    MIN_PAGE_USERS,
    PERIOD_MONTHS,
    TOP_CATEGORIES,
)
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.workspace import materialize, materialize_bucketed

_DEFAULT_PERIODS = Periods()

# Page totals per period are bounded by the catalog size, so a few tasks can handle all periods.
_PERIOD_BUCKETS = 4


def cohort_report(
    spark: SparkSession,
    data_dir: str,
    *,
    period_starts: Sequence[date] = (),
    period_months: int = PERIOD_MONTHS,
    snapshot_month: date = LATEST_MONTH,
    min_page_users: int = MIN_PAGE_USERS,
    label_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare retained and churned members by top-level menu and write the report by period.

    Returns the comparison of reach, exit share and dwell time. The depth, traffic and ranking
    tables are written alongside it. If ``period_starts`` is empty, all periods in the log are
    reported. If ``label_dir`` is set, labels are read from the ``churn_labels`` job's output there.
    """
    periods = Periods(period_months, tuple(period_starts))
    data = AppData(
        spark,
        data_dir,
        snapshot_month=snapshot_month,
        months=periods.span,
        label_dir=label_dir,
    )
    return store_report(data, OutputFolder(spark, out_dir), periods, min_page_users)


def store_report(
    data: AppData,
    out: OutputFolder,
    periods: Periods,
    min_page_users: int = MIN_PAGE_USERS,
) -> DataFrame:
    """Overwrite the given periods in all ten report tables and return their class comparison.

    The usage table is scanned twice, to aggregate by page and by user-month. The page totals are
    bucketed by period, so the traffic tables can be computed without a shuffle.
    """
    usage, menus = data.member_usage(data.all_views, periods)
    spark, starts = data.spark, list(periods.starts)
    by_page = traffic.page_class_totals(usage)
    totals, user_months = run_concurrently(
        spark,
        partial(
            materialize_bucketed, by_page, ["period"], _PERIOD_BUCKETS, "page-totals"
        ),
        partial(materialize, depth.depth_from_usage(usage), "user-months"),
    )
    page_months = traffic.sum_across_classes(totals)
    page_uv = traffic.page_monthly_uv(page_months, min_page_users)

    def write(name: str, df: DataFrame) -> DataFrame:
        stored = out.write_months(name, df, starts or None, by="period")
        return stored.filter(col("period").isin(starts)) if starts else stored

    def compare_classes() -> DataFrame:
        reach, masked_totals = run_concurrently(
            spark,
            lambda: write(
                "class_category_reach", classes.reach_of_user_months(user_months)
            ),
            lambda: traffic.mask_low_traffic_dwell(totals, page_uv),
        )
        comparison = write(
            "cohort_report", classes.class_comparison(masked_totals, reach)
        )
        contrasts = classes.class_contrasts(comparison.repartition("period"), reach)
        run_concurrently(
            spark,
            lambda: write("top_categories", classes.top_categories(comparison)),
            lambda: write("ranked_class_contrasts", classes.rank_contrasts(contrasts)),
        )
        return comparison

    thresholds = partial(
        traffic.uv_threshold_report, page_months, menus.top, min_page_users
    )
    comparison, *_ = run_concurrently(
        spark,
        compare_classes,
        lambda: write("session_depth_summary", depth.describe_by_class(user_months)),
        lambda: write(
            "session_depth_histogram", depth.session_depth_histogram(user_months)
        ),
        lambda: write("page_monthly_uv", _with_page_labels(page_uv, data)),
        lambda: write("category_page_uv", traffic.category_page_uv(page_months)),
        lambda: write("page_uv_distribution", traffic.page_uv_distribution(page_uv)),
        lambda: write("uv_threshold_report", thresholds()),
    )
    return comparison


def cohort_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's underlying views with period, label, menus, and reward and exit flags."""
    data = AppData(spark, data_dir)
    views = assign_periods(data.likely_unpaid(data.all_views), _DEFAULT_PERIODS)
    enriched = data.attach_pages(views, data.pages, "cat1", "cat2")
    skew_options = {"spread_by": "row_seq", "heavy_keys": data.heavy_users}
    unpaid = join_population(enriched, data.population, **skew_options)
    return flag_exits(unpaid, data.heavy_sessions(), ["user_id", "period"]).select(
        "row_seq",
        "period",
        "month",
        "user_id",
        "session_id",
        "visit_ts",
        "page_code",
        "dwell",
        "churned",
        "cat1",
        "cat2",
        in_reward(col("dt"), col("signup_date")).alias("in_reward"),
        "is_exit",
    )


def pages_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly session depth for each unpaid member."""
    return _depths(AppData(spark, data_dir), _DEFAULT_PERIODS)


def session_depth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pages per session for each period and class: mean, spread and quartiles."""
    return depth.describe_by_class(pages_per_session(spark, data_dir))


def session_depth_histogram(
    spark: SparkSession, data_dir: str, *, below: int = MAX_HISTOGRAM_DEPTH
) -> DataFrame:
    """Count each class's user-months by session depth, raw and standardised."""
    return depth.session_depth_histogram(pages_per_session(spark, data_dir), below)


def class_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise monthly visitors per top-level menu within each class, for comparability."""
    return classes.class_category_reach(_visits(AppData(spark, data_dir)))


def page_monthly_uv(
    spark: SparkSession, data_dir: str, *, min_page_users: int = MIN_PAGE_USERS
) -> DataFrame:
    """Compute mean monthly visitors per page, flagging pages with too few for dwell statistics."""
    data = AppData(spark, data_dir)
    return _with_page_labels(
        traffic.page_monthly_uv(_page_months(data), min_page_users), data
    )


def category_page_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical monthly unique visitors per page for each top-level menu."""
    return traffic.category_page_uv(_page_months(AppData(spark, data_dir)))


def uv_threshold_report(
    spark: SparkSession, data_dir: str, *, min_page_users: int = MIN_PAGE_USERS
) -> DataFrame:
    """Count the pages dropped and kept by the visitor threshold in each top-level menu."""
    data = AppData(spark, data_dir)
    return traffic.uv_threshold_report(
        _page_months(data), Menus.of(data.pages).top, min_page_users
    )


def page_uv_distribution(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute the page traffic histogram and density per top-level menu, for threshold tuning."""
    page_uv = traffic.page_monthly_uv(_page_months(AppData(spark, data_dir)))
    return traffic.page_uv_distribution(page_uv, bins)


def top_categories(
    spark: SparkSession, data_dir: str, *, top: int = TOP_CATEGORIES
) -> DataFrame:
    """Return each class's highest-ranked top-level menus by reach, exit share and dwell time."""
    comparison, _ = _comparison_and_reach(AppData(spark, data_dir))
    return classes.top_categories(comparison, top)


def class_contrasts(
    spark: SparkSession, data_dir: str, *, reach_scale: str = "min_max"
) -> DataFrame:
    """Compute the signed difference between retained and churned members per top-level menu.

    Reach is scaled within each class using ``min_max`` or ``z_score``. The difference is null if
    only one class has a value.
    """
    comparison, reach = _comparison_and_reach(AppData(spark, data_dir))
    return classes.class_contrasts(comparison, reach, reach_scale)


def ranked_class_contrasts(
    spark: SparkSession, data_dir: str, *, reach_scale: str = "z_score"
) -> DataFrame:
    """Rank top-level menus by the retained-versus-churned difference, in both directions."""
    return classes.rank_contrasts(
        class_contrasts(spark, data_dir, reach_scale=reach_scale)
    )


def _depths(data: AppData, periods: Periods) -> DataFrame:
    user_months = assign_periods(
        depth.pages_per_session(data.likely_unpaid(data.all_views)), periods
    )
    return join_population(user_months, data.population, spread_by=None).select(
        "user_id",
        "month",
        "period",
        "churned",
        "page_views",
        "sessions",
        "pages_per_session",
    )


def _visits(data: AppData) -> DataFrame:
    return data.member_visits(data.all_views, _DEFAULT_PERIODS)


def _page_months(data: AppData) -> DataFrame:
    return traffic.page_month_users(_visits(data))


def _with_page_labels(page_uv: DataFrame, data: AppData) -> DataFrame:
    return attach_pages(page_uv, data.pages, "page_label", spread_by=None).select(
        "period", "page_code", "cat1", "page_label", "months", "mean_uv", "low_traffic"
    )


def _comparison_and_reach(data: AppData) -> tuple[DataFrame, DataFrame]:
    usage, _ = data.member_usage(data.all_views, _DEFAULT_PERIODS)
    page_uv = traffic.page_monthly_uv(traffic.page_month_users(usage))
    reach = classes.class_category_reach(usage)
    return (
        classes.class_comparison(traffic.mask_low_traffic_dwell(usage, page_uv), reach),
        reach,
    )
