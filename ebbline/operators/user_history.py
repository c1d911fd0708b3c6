"""Build a paginated timeline of one member's sessions and points events."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.skew import plan_single_key_split

# Within a day, points come before sessions because ``kind`` sorts alphabetically.
_ENTRY_ORDER = ("dt", "kind", "session_id", "points")


def timeline_entries(sessions: DataFrame, missions: DataFrame) -> DataFrame:
    """Union sessions and points events, with ``kind`` identifying the entry type."""
    session_entries = sessions.select(
        "user_id", "dt", lit("session").alias("kind"), "session_id", "page_views"
    )
    points_entries = missions.select(
        "user_id",
        col("applied_date").alias("dt"),
        lit("points").alias("kind"),
        "points",
    )
    return session_entries.unionByName(points_entries, allowMissingColumns=True)


def busiest_user(entries: DataFrame) -> int | None:
    """Return the user with the most entries (smallest id on a tie), or None for empty input."""
    top_user = (
        entries.groupBy("user_id").count().orderBy(desc("count"), "user_id").first()
    )
    return top_user.user_id if top_user else None


def timeline_page(
    entries: DataFrame, user_id: int | None, offset: int, limit: int
) -> DataFrame:
    """Return a page of one user's entries, numbered from the start of their timeline.

    Daily counts determine which days the page spans and how many entries precede them. Only those
    days are sorted, regardless of the offset, and they are split into slices if they are large.
    """
    user_entries = entries.filter(col("user_id") == lit(user_id))
    day = unix_date("dt")
    bounds = _seek(
        user_entries.groupBy("user_id", day.alias("day")).count(), offset, limit
    )
    candidates = user_entries.filter(day.between(bounds.first_day, bounds.last_day))
    heavy_keys = plan_single_key_split(entries.sparkSession, bounds.entries)
    # Duplicate entries cannot be split across slices, so collapse them into one row with a count.
    entry_counts = candidates.groupBy(*user_entries.columns).count()
    timeline = SkewAwareWindow.split(
        entry_counts, ["user_id"], _ENTRY_ORDER, heavy_keys
    )
    with_totals = timeline.with_running_total(col("count"), "so_far").rows()
    end = col("so_far") + bounds.skipped
    first = greatest(end - col("count"), lit(offset)) + 1
    last = least(end, lit(offset + limit))
    entry_no = explode(when(first <= last, sequence(first, last))).alias("entry_no")
    return with_totals.select(entry_no, *user_entries.columns)


def _seek(daily_counts: DataFrame, offset: int, limit: int) -> Row:
    """Return a page's day range, with counts of the ``entries`` in it and ``skipped`` before it."""
    running_total = F.sum("count").over(Window.partitionBy("user_id").orderBy("day"))
    day_offsets = daily_counts.withColumn("before", running_total - col("count"))
    start = col("before")
    page_days = day_offsets.filter(
        (start < offset + limit) & (start + col("count") > offset)
    )
    return page_days.agg(
        coalesce(F.min("day"), lit(1)).alias("first_day"),
        zeroifnull(F.max("day")).alias("last_day"),
        zeroifnull(F.sum("count")).alias("entries"),
        zeroifnull(F.min(start)).alias("skipped"),
    ).first()
