"""Aggregate page views into sessions, and sessions into user-days.

Session enrichment (label, member state, points, gap to the previous session) depends only on the
user and day. It is computed on a daily table with at most one row per user, day and salt, then
joined back to the sessions in a single bucketed join.

``scope`` lists the columns within which a session id is unique: user and month, or just user when
months are pooled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    flatten,
    get,
    lag,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from ebbline.functions.vectors import array_sum, dense_vector, string_array
from ebbline.operators.buckets import SALT_COLUMN, bucket_key, join_on_day
from ebbline.operators.cells import session_cells
from ebbline.operators.layout import POSITIONS, Menus
from ebbline.operators.skew import HeavyKeys
from ebbline.operators.views import SESSION, USER_MONTH

USER_DAY = ["user_id", "dt"]
POOLED_SCOPE = ("user_id",)


def session_totals(views: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each session's date (that of its last view), view count and any extra aggregates."""
    return views.groupBy(*SESSION).agg(
        F.max("dt").alias("dt"), count("*").alias("page_views"), *extra_aggs
    )


def session_coverage(views: DataFrame) -> DataFrame:
    """Compute session totals and catalog coverage. Widget pages count as uncategorised."""
    is_widget = col("is_widget")
    return session_totals(
        views,
        (count_if(~is_widget & col("cat1").isNotNull()) == 0).alias("lacks_cat1"),
        (count_if(~is_widget & col("cat2").isNotNull()) == 0).alias("lacks_cat2"),
        count_if(is_widget).alias("widget_views"),
        count_if(is_widget.isNull()).alias("unlisted_views"),
    )


def is_uncategorised() -> Column:
    """Return whether a session lacks a categorised view at either menu depth."""
    return col("lacks_cat1") | col("lacks_cat2")


def drop_uncategorised_sessions(sessions: DataFrame) -> DataFrame:
    """Keep only sessions that have a category at both menu depths."""
    return sessions.filter(~is_uncategorised()).drop("lacks_cat1", "lacks_cat2")


def session_profiles(
    views: DataFrame,
    heavy_keys: HeavyKeys | None,
    scope: Sequence[str] = USER_MONTH,
    log_rows: int = 0,
) -> DataFrame:
    """Compute each session's date, view count, exit and ``cells`` (views and dwell per menu pair).

    The exit is the top menu of the last view that has one.
    """
    keys, top_col, sub_col = bucket_key(views, scope), *POSITIONS
    top_menu_cells = F.filter("cells", lambda cell: cell[top_col].isNotNull())
    fields = (
        col(f"cells.{name}").alias(name)
        for name in (top_col, sub_col, "views", "dwell")
    )
    return session_cells(views, keys, POSITIONS, heavy_keys, log_rows).select(
        "session_id",
        *keys,
        array_max("cells.last.dt").alias("dt"),
        array_sum(col("cells.views")).cast("bigint").alias("page_views"),
        array_max(f"cells.{top_col}").isNull().alias("lacks_cat1"),
        array_max(f"cells.{sub_col}").isNull().alias("lacks_cat2"),
        array_max(top_menu_cells)[top_col].alias("exit_position"),
        arrays_zip(*fields).alias("cells"),
    )


def _cells_by_category(depth: int) -> Column:
    """Sum a profile's cells by category at the given menu depth."""
    position = f"position_d{depth}"
    return expr(f"""
        transform(array_compact(array_distinct(cells.{position})), place -> aggregate(
            filter(cells, cell -> cell.{position} = place),
            struct(place AS position, 0L AS views, 0L AS dwell),
            (total, cell) -> (place, total.views + cell.views, total.dwell + cell.dwell)
        ))
    """)


def with_feature_vectors(profiles: DataFrame, menus: Menus) -> DataFrame:
    """Replace a profile's cells and exit with the five feature vectors of the session layout."""
    cells_by_depth = {f"cells_d{depth}": _cells_by_category(depth) for depth in (1, 2)}
    vectors = {
        "exit_d1": dense_vector(array("exit_position"), lit([1]), len(menus.top))
    }
    for depth, name in enumerate(cells_by_depth, start=1):
        cells, size = col(name), len(menus.at(depth))
        mean_dwell = transform(cells, lambda cell: cell["dwell"] / cell["views"])
        vectors[f"views_d{depth}"] = dense_vector(
            cells["position"], cells["views"], size
        )
        vectors[f"dwell_d{depth}"] = dense_vector(cells["position"], mean_dwell, size)
    features = profiles.withColumns(cells_by_depth).withColumns(vectors)
    return features.drop("cells", "exit_position", *cells_by_depth)


def category_entries(menus: Menus) -> Column:
    """Return a profile's views and dwell as an array of ``(feature, category, value)`` structs.

    Categories with no views are omitted.
    """

    def build_entries(depth: int) -> Column:
        def unpivot_cell(cell: Column) -> Column:
            category = get(string_array(menus.at(depth)), cell["position"] - 1)
            metrics = {"views": cell["views"], "dwell": cell["dwell"] / cell["views"]}
            return array(
                *(
                    feature_entry(f"{m}_d{depth}", category, v)
                    for m, v in metrics.items()
                )
            )

        return flatten(transform(_cells_by_category(depth), unpivot_cell))

    return concat(build_entries(1), build_entries(2))


def feature_entry(feature: str, category: Column, value: Column) -> Column:
    """Build a ``(feature, category, value)`` struct."""
    value_col = value.cast("double").alias("value")
    return struct(lit(feature).alias("feature"), category.alias("category"), value_col)


def decode_exit_category(sessions: DataFrame, menus: Menus) -> DataFrame:
    """Replace the one-hot exit vector with ``exit_category``, the name of its top menu."""
    index = array_position("exit_d1", 1).cast("int") - 1
    return sessions.withColumn(
        "exit_category", get(string_array(menus.top), index)
    ).drop("exit_d1")


def session_days(sessions: DataFrame, scope: Sequence[str] = USER_MONTH) -> DataFrame:
    """Compute each user-day's session count, first session and gap since the previous active day.

    If a day spans several salts, only the row with the first session carries the gap.
    """
    days = sessions.groupBy(*bucket_key(sessions), "dt").agg(
        count("*").alias("day_sessions"), F.min("session_id").alias("first_session")
    )
    previous_day = lag("dt").over(
        Window.partitionBy(*scope).orderBy("dt", "first_session")
    )
    return days.withColumn("day_gap", zeroifnull(datediff("dt", previous_day)))


def attach_member_day(days: DataFrame, member_states: DataFrame) -> DataFrame:
    """Join each user-day to the member state for that exact date, dropping unmatched days."""
    return join_on_day(days, member_states, "inner", "the member state")


def attach_day_columns(sessions: DataFrame, days: DataFrame) -> DataFrame:
    """Join the daily columns to each session, dropping sessions with no matching day.

    Both tables are bucketed by user. Within a day, sessions are ordered by id, so only the first
    can have ``gap_days`` above 0.
    """
    joined = join_on_day(sessions, days.drop("day_sessions"), "inner", "the day table")
    gap_days = when(
        col("session_id") == col("first_session"), col("day_gap")
    ).otherwise(0)
    return joined.withColumn("gap_days", gap_days).drop(
        "first_session", "day_gap", SALT_COLUMN
    )


def session_frequency(days: DataFrame) -> DataFrame:
    """Compute mean sessions per active user and per active user-day for each month."""
    monthly_totals = days.groupBy("month").agg(
        F.sum("day_sessions").alias("sessions"),
        count_distinct("user_id").alias("users"),
        count("*").alias("user_days"),
    )
    return monthly_totals.withColumns(
        {
            "sessions_per_user": col("sessions") / col("users"),
            "sessions_per_user_day": col("sessions") / col("user_days"),
        }
    )
