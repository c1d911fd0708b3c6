"""Transformations for the points members earn by completing missions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    col,
    datediff,
    explode,
    inline,
    lag,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from ebbline.functions.months import truncate_to_month
from ebbline.functions.parsing import COMPACT_DATE, DECIMAL_NUMBER, nullify_sentinels
from ebbline.operators.buckets import join_on_day
from ebbline.operators.skew import shuffle_partitions
from ebbline.operators.validation import Rules, is_complete, filter_valid, rejected
from ebbline.settings import HABIT_GAP_DAYS, MAX_POSTING_LAG_DAYS, MISSING_TEXT

# Maximum row copies per chunk, to limit task skew from a single user and day.
_REPEAT_CHUNK = 10_000


def mission_rules() -> Rules:
    """Return the validation rules for raw mission events."""
    applied_col = "p_event_apl_dte"
    effective_col = "points_effective_dte"
    return {
        "complete": is_complete(
            ["party_id", applied_col, effective_col, "points_value"]
        ),
        "valid_dates": COMPACT_DATE.matches(applied_col)
        & COMPACT_DATE.matches(effective_col),
        "valid_points": DECIMAL_NUMBER.matches("points_value"),
    }


def valid_missions(raw_df: DataFrame) -> DataFrame:
    """Filter to valid events and parse their columns.

    Points are earned on the effective date and posted on the applied date.
    """
    applied_date = COMPACT_DATE.key("p_event_apl_dte")
    effective_date = COMPACT_DATE.convert("points_effective_dte")
    return filter_valid(raw_df, mission_rules()).select(
        col("party_id").alias("user_id"),
        "file_month",
        applied_date.alias("applied_date"),
        effective_date.alias("effective_date"),
        datediff(applied_date, effective_date).alias("lag_days"),
        DECIMAL_NUMBER.convert("points_value").alias("points"),
        nullify_sentinels(col("conn_equip"), MISSING_TEXT).alias("device"),
    )


def filter_posting_lag(
    events: DataFrame, max_lag_days: int = MAX_POSTING_LAG_DAYS
) -> DataFrame:
    """Keep events with a posting lag of at most ``max_lag_days``, including negative lags."""
    return events.filter(col("lag_days") <= max_lag_days)


def _timeliness_rules(max_lag_days: int) -> Rules:
    """Return the rules for including an event in daily totals, keyed by rejection reason."""
    accepted_months = [col("file_month"), add_months("file_month", 1)]
    return {
        "posted_late": col("lag_days") <= max_lag_days,
        "other_file": truncate_to_month("applied_date").isin(accepted_months),
    }


def counted_missions(
    events: DataFrame, max_lag_days: int = MAX_POSTING_LAG_DAYS
) -> DataFrame:
    """Keep events posted on time and delivered in the posting month's or previous month's file."""
    return filter_valid(events, _timeliness_rules(max_lag_days))


def late_missions(
    events: DataFrame, max_lag_days: int = MAX_POSTING_LAG_DAYS
) -> DataFrame:
    """Return the events excluded by ``counted_missions``, with a rejection ``reason``."""
    return rejected(events, _timeliness_rules(max_lag_days), "reason")


def daily_points(events: DataFrame) -> DataFrame:
    """Count events and sum points per user and posting day."""
    return events.groupBy("user_id", col("applied_date").alias("dt")).agg(
        F.count("*").alias("events"), F.sum("points").alias("points")
    )


def monthly_points(events: DataFrame) -> DataFrame:
    """Sum points per user and posting month."""
    month = truncate_to_month("applied_date").alias("month")
    return events.groupBy("user_id", month).agg(F.sum("points").alias("points"))


def attach_daily_points(user_days: DataFrame, points: DataFrame) -> DataFrame:
    """Left join daily ``points`` onto user-days, defaulting to 0."""
    totals = points.select(
        "user_id", truncate_to_month("dt").alias("month"), "dt", "points"
    )
    by_month = totals.repartition("user_id", "month")
    return join_on_day(user_days, by_month, "left", "the points table").fillna(
        {"points": 0.0}
    )


def mission_gaps(events: DataFrame, threshold_days: int = HABIT_GAP_DAYS) -> DataFrame:
    """Return one row per event less than ``threshold_days`` after the user's previous event.

    Only the first event of a day can have a nonzero gap, so the window runs over daily counts
    rather than individual events. A user's first event has a gap of 0.
    """
    day, count = col("applied_date"), col("count")
    previous_day = lag(day).over(Window.partitionBy("user_id").orderBy(day))
    daily_counts = events.groupBy("user_id", day).count()
    daily_counts = daily_counts.withColumn(
        "gap", zeroifnull(datediff(day, previous_day))
    )
    first_gap = struct(
        col("gap").alias("gap_days"), lit(1).cast("bigint").alias("copies")
    )
    same_day_gaps = struct(lit(0).alias("gap_days"), (count - 1).alias("copies"))
    gaps = daily_counts.select("user_id", day, inline(array(first_gap, same_day_gaps)))
    return _repeat_rows(gaps.filter(col("gap_days") < threshold_days), "copies")


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks in chunks."""
    total, offset = col(count_col), col("done")
    chunks = (
        df.filter(total > 0)
        .withColumn("done", explode(sequence(lit(0), total - 1, lit(_REPEAT_CHUNK))))
        .repartition(shuffle_partitions(df), *df.columns, "done")
    )
    chunk_size = least(total - offset, lit(_REPEAT_CHUNK)).cast("int")
    repeated = chunks.withColumn("copy", explode(array_repeat(lit(True), chunk_size)))
    return repeated.drop(count_col, "done", "copy")
