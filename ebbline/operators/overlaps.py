"""Concurrent session metrics per account.

A sweep line over per-second counts of session starts and ends avoids pairwise comparisons. The
rows swept per account and month are bounded by the seconds in that month, regardless of activity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lead,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from ebbline.operators.skew import lookup
from ebbline.operators.views import SESSION, USER_MONTH
from ebbline.sources.workspace import materialize


def session_overlaps(views: DataFrame) -> DataFrame:
    """Compute overlap counts and duration, peak concurrency and peak time per user and month.

    A session spans its first to last view, inclusive. It is non-overlapping if no other session is
    active or starting when it starts, and it ends before the next one starts.
    """
    opens = col("opens")
    closes = col("closes")
    second = col("second")
    window = Window.partitionBy(*USER_MONTH).orderBy(second)
    concurrency = _session_boundary_counts(views).withColumns(
        {
            "open_after": F.sum(opens - closes).over(window),
            "until_next": lead(second).over(window) - second,
            "next_opens": lead(opens).over(window),
        }
    )
    open_after = col("open_after")
    until_next = col("until_next")
    open_count = open_after + closes
    is_isolated = (
        (opens == 1)
        & (open_count == 1)
        & ((open_after == 0) | (col("next_opens") == 0))
    )
    return concurrency.groupBy(*USER_MONTH).agg(
        F.sum(opens).alias("sessions"),
        (F.sum(opens) - count_if(is_isolated)).alias("overlapping_sessions"),
        F.max(open_count).alias("peak_sessions"),
        timestamp_seconds(min_by(second, struct(-open_count, second))).alias("peak_ts"),
        F.sum(when(open_after >= 1, until_next).otherwise(0)).alias("open_seconds"),
        F.sum(when(open_after >= 2, until_next).otherwise(0)).alias("overlap_seconds"),
        F.sum("views").alias("page_views"),
    )


def with_view_share(user_months: DataFrame) -> DataFrame:
    """Add each row's share of the month's total ``page_views``."""
    materialized = materialize(user_months, "user-months")
    totals = materialized.groupBy("month").agg(F.sum("page_views").alias("all_views"))
    with_totals = lookup(materialized, totals, ["month"], "inner", spread_by="user_id")
    share = (col("page_views") / col("all_views")).alias("view_share")
    return with_totals.select(*user_months.columns, share)


def _session_boundary_counts(views: DataFrame) -> DataFrame:
    """Count session starts and ends per user-month and second, attributing ``views`` to starts."""
    second = unix_seconds("visit_ts")
    sessions = views.groupBy(*SESSION).agg(
        F.min(second).alias("start"),
        F.max(second).alias("end"),
        count("*").alias("views"),
    )
    boundaries = sessions.unpivot(
        [*USER_MONTH, "views"], ["start", "end"], "edge", "second"
    )
    is_start = col("edge") == "start"
    return boundaries.groupBy(*USER_MONTH, "second").agg(
        count_if(is_start).alias("opens"),
        count_if(~is_start).alias("closes"),
        F.sum(when(is_start, col("views"))).alias("views"),
    )
