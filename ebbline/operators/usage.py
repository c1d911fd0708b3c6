"""Aggregate the page-view log to one row per user, month and page.

The user-month matrix and the class comparison are both built from this summary. Each user has at
most one row per month and catalog page, so members and labels are joined to the summary rather
than to individual views.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lead,
    lit,
    map_from_entries,
    struct,
    when,
)

from ebbline.functions.months import Periods
from ebbline.operators.buckets import SALT_COLUMN, bucket_key
from ebbline.operators.labels import assert_unique_labels
from ebbline.operators.members import unpaid_members
from ebbline.operators.skew import HeavyKeys, lookup
from ebbline.operators.views import VIEW_ORDER

_USAGE_KEY = ["user_id", "period", "month", "page_code"]
_SESSION_KEY = ["session_id", "user_id", "period"]


def assign_periods(df: DataFrame, periods: Periods) -> DataFrame:
    """Add ``period``, the first month of each row's period, and drop rows outside all periods."""
    with_period = df.withColumn("period", periods.start_of("month"))
    return (
        with_period.filter(col("period").isNotNull()) if periods.starts else with_period
    )


def merge_unlisted_pages(views: DataFrame) -> DataFrame:
    """Set page codes without a catalog ``row_no`` to null, so that they count as one page."""
    listed_code = when(col("row_no").isNotNull(), col("page_code"))
    return views.withColumn("page_code", listed_code).drop("row_no")


def page_visits(views: DataFrame) -> DataFrame:
    """Return the distinct usage keys, which are sufficient for counting visitors."""
    return views.select(*_USAGE_KEY).distinct()


def page_usage(views: DataFrame, heavy_keys: HeavyKeys | None) -> DataFrame:
    """Aggregate ``views``, ``total_dwell`` and session exits per user, month and page.

    ``exits`` counts the sessions whose last view in the period is on the page. ``month_exits``
    does the same within the month, so it sums to the month's session count.

    Sessions in ``heavy_keys`` are split into slices. The partial aggregation keeps the last view
    of each slice and month as an exit candidate, and a second window over these candidates finds
    the actual exits. Salted views are pre-aggregated per salt value before the shuffle by user.
    """
    visits = views.withColumns({"views": lit(1), "total_dwell": col("dwell")})
    if heavy_keys is None:
        session_window = Window.partitionBy(*bucket_key(views, _SESSION_KEY)).orderBy(
            *VIEW_ORDER
        )
        flagged = visits.withColumns(_exit_flags(session_window))
        if SALT_COLUMN in views.columns:
            flagged = _aggregate_usage(flagged, col(SALT_COLUMN)).repartition("user_id")
        return _aggregate_usage(flagged)
    slice_window = Window.partitionBy(*_SESSION_KEY, "slice").orderBy(*VIEW_ORDER)
    sliced = visits.withColumn("slice", heavy_keys.slice_by("row_seq"))
    exit_key = when(
        col("slice") * col("month_exits") > 0, struct("session_id", *VIEW_ORDER)
    )
    subtotals = _aggregate_usage(
        sliced.withColumns(_exit_flags(slice_window)), exit_key.alias("finalist")
    )
    exit_window = Window.partitionBy(
        "user_id", "period", "finalist.session_id"
    ).orderBy("finalist")
    resolved_exits = {
        name: when(col("finalist").isNull(), col(name)).otherwise(flag)
        for name, flag in _exit_flags(exit_window).items()
    }
    return _aggregate_usage(
        subtotals.repartition("user_id").withColumns(resolved_exits)
    )


def _exit_flags(session_window: WindowSpec) -> dict[str, Column]:
    next_month = lead("month").over(session_window)
    return {
        "exits": next_month.isNull().cast("int"),
        "month_exits": (~next_month.eqNullSafe(col("month"))).cast("int"),
    }


def _aggregate_usage(df: DataFrame, *extra_keys: Column) -> DataFrame:
    totals = (
        F.sum(name).alias(name)
        for name in ("views", "total_dwell", "exits", "month_exits")
    )
    return df.groupBy(*_USAGE_KEY, *extra_keys).agg(*totals)


def labelled_population(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return unpaid members with ``signup_date`` and ``labels``, a small map from month to label.

    Combining them lets a large table get both in a single join.
    """
    label_map = map_from_entries(collect_list(struct("month", "churned")))
    by_user = assert_unique_labels(labels.repartition("user_id")).groupBy("user_id")
    return unpaid_members(members).join(
        by_user.agg(label_map.alias("labels")), "user_id", "left"
    )


def join_population(df: DataFrame, population: DataFrame, **options: Any) -> DataFrame:
    """Filter to unpaid members and add ``signup_date`` and ``churned``, keeping unlabelled months.

    ``options`` are passed to ``lookup``.
    """
    joined = lookup(df, population, ["user_id"], "inner", **options)
    return joined.withColumn("churned", col("labels")[col("month")]).drop("labels")
