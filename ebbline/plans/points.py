"""Jobs that analyse the points that members earn."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import missions
from ebbline.operators.sessions import session_totals
from ebbline.operators.user_history import busiest_user, timeline_entries, timeline_page
from ebbline.plans.inputs import AppData
from ebbline.settings import HABIT_GAP_DAYS, MAX_POSTING_LAG_DAYS
from ebbline.sources.workspace import materialize


def daily_points(
    spark: SparkSession, data_dir: str, *, max_lag_days: int = MAX_POSTING_LAG_DAYS
) -> DataFrame:
    """Sum each member's points per posting day, from that month's file and the previous one."""
    events = missions.counted_missions(AppData(spark, data_dir).missions, max_lag_days)
    return missions.daily_points(events)


def late_missions(
    spark: SparkSession, data_dir: str, *, max_lag_days: int = MAX_POSTING_LAG_DAYS
) -> DataFrame:
    """List the points events excluded from the daily totals: posted late, or in an unread file."""
    return missions.late_missions(AppData(spark, data_dir).missions, max_lag_days).drop(
        "device"
    )


def mission_gaps(
    spark: SparkSession, data_dir: str, *, below_days: int = HABIT_GAP_DAYS
) -> DataFrame:
    """Find points events that closely follow the member's previous one, indicating habitual use."""
    events = missions.filter_posting_lag(AppData(spark, data_dir).missions)
    return missions.mission_gaps(events, below_days)


def user_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    user_id: int | None = None,
    offset: int = 100,
    limit: int = 50,
) -> DataFrame:
    """Paginate one member's sessions and points events, for manual consistency checks.

    ``user_id`` defaults to the user with the longest timeline.
    """
    data = AppData(spark, data_dir)
    events = missions.filter_posting_lag(data.missions)
    entries = timeline_entries(session_totals(data.views), events)
    if user_id is None:
        entries = materialize(entries, "entries")
        user_id = busiest_user(entries)
    return timeline_page(entries, user_id, offset, limit)
