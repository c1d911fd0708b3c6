"""Build short feature sequences per labelled user-month for model input."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    last_day,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ebbline.functions.months import calendar_months_between
from ebbline.operators.views import USER_MONTH
from ebbline.settings import FIRST_MONTH, LOOKBACK_MONTHS, SEQUENCE_SESSIONS

_STEP_VALUES = ("gap_days", "page_views", "points", "achievement_rate")
_MONTH_VALUES = ("page_views", "sessions", "active_days", "points")


def session_sequences(
    sessions: DataFrame, length: int = SEQUENCE_SESSIONS
) -> DataFrame:
    """Return each user-month's last ``length`` sessions, including the prior month, oldest first.

    Spark applies the limit per task before the shuffle, so a heavy user's sessions never all land
    in one partition. Sessions are counted in a separate aggregation.
    """
    keys = list(USER_MONTH)
    recency_window = Window.partitionBy(*keys).orderBy(desc("dt"), desc("session_id"))
    step = struct("dt", "session_id", *_STEP_VALUES)
    recent_sessions = (
        sessions.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= length)
        .groupBy(*keys, "churned")
        .agg(sort_array(collect_list(step)).alias("steps"))
    )
    user_months = recent_sessions.join(sessions.groupBy(*keys).count(), keys)

    user_window = Window.partitionBy("user_id").orderBy("month")
    is_consecutive = lag("month").over(user_window) == add_months("month", -1)
    combined_steps = concat(lag("steps").over(user_window), "steps")
    previous_count = when(is_consecutive, lag("count").over(user_window)).otherwise(0)
    sequences = user_months.select(
        *keys,
        "churned",
        (col("count") + previous_count).alias("window_sessions"),
        when(is_consecutive, combined_steps).otherwise(col("steps")).alias("steps"),
    )
    steps = F.slice("steps", -least(size("steps"), lit(length)), length)
    days_to_month_end = transform(
        steps["dt"], lambda day: datediff(last_day("month"), day)
    )
    return sequences.select(
        *keys,
        "churned",
        "window_sessions",
        steps["session_id"].alias("session_ids"),
        days_to_month_end.alias("days_to_month_end"),
        *[steps[name].alias(name) for name in _STEP_VALUES],
    )


def monthly_activity(views: DataFrame) -> DataFrame:
    """Count views, distinct sessions and active days per user and month.

    Active days are aggregated as a bitmask to avoid a second distinct count over the views.
    """
    day_bit = expr("shiftleft(1L, dayofmonth(dt))")
    sessions = views.groupBy(*USER_MONTH, "session_id").agg(
        count("*").alias("page_views"), bit_or(day_bit).alias("days")
    )
    return sessions.groupBy(*USER_MONTH).agg(
        F.sum("page_views").alias("page_views"),
        count("*").alias("sessions"),
        bit_count(bit_or("days")).cast("bigint").alias("active_days"),
    )


def lookback_sequences(
    labels: DataFrame,
    activity: DataFrame,
    points: DataFrame,
    length: int = LOOKBACK_MONTHS,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Add up to ``length`` months of the user's monthly metrics to each label, oldest first.

    Inactive months are zero-filled, and the lookback stops at ``first_month``.
    """
    metrics = activity.join(points, list(USER_MONTH), "full")
    month_map = map_from_entries(collect_list(struct("month", struct(*_MONTH_VALUES))))
    histories = metrics.groupBy("user_id").agg(month_map.alias("history"))
    elapsed_months = greatest(
        calendar_months_between(col("month"), lit(first_month)), lit(0)
    )
    offsets = sequence(-least(elapsed_months, lit(length - 1)), lit(0))

    def build_series(name: str) -> Column:
        def get_value(offset: Column) -> Column:
            return coalesce(col("history")[add_months("month", offset)][name], lit(0))

        return transform(offsets, get_value).alias(name)

    return labels.join(histories, "user_id", "left").select(
        *USER_MONTH, "churned", *[build_series(name) for name in _MONTH_VALUES]
    )
