"""Clean the page-view log, and derive view order, exit flags and sessions with window functions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, unix_seconds, when

from ebbline.functions import parsing
from ebbline.functions.months import truncate_to_month
from ebbline.operators.ordering import SkewAwareWindow, flag_last
from ebbline.operators.skew import HeavyKeys, repartition_by_keys
from ebbline.operators.validation import (
    Rules,
    first_failed_rule,
    is_complete,
    filter_valid,
)
from ebbline.settings import BAD_CLOCK_YEAR, MISSING_TEXT, SESSION_GAP_SECONDS
from ebbline.sources.schemas import SCHEMAS

USER_MONTH = ("user_id", "month")

# Users can share a session id, and a session that crosses a month boundary counts in both months.
SESSION = (*USER_MONTH, "session_id")

# Views can have the same timestamp; file order breaks the tie.
VIEW_ORDER = ("visit_ts", "row_seq")

VIEW_COLUMNS = (
    "row_seq",
    "file_month",
    "user_id",
    "visit_ts",
    "dt",
    "month",
    "page_code",
    "dwell",
    "session_id",
    "new_visit",
)


@dataclass(frozen=True)
class LogLayout:
    """The time formats and the session id and dwell column names of one log export."""

    table: str
    time_format: parsing.TimeFormat
    month_format: str
    session_column: str
    dwell_column: str

    @property
    def clean_table(self) -> str:
        """The output table name for clean views."""
        return f"clean_{self.table}"

    @property
    def quarantine(self) -> str:
        """The output table name for rejected rows."""
        return f"quarantine/{self.table}"


ORIGINAL = LogLayout(
    table="applog",
    time_format=parsing.COMPACT_TIME,
    month_format="%Y%m",
    session_column="sesn_id",
    dwell_column="sty_tms",
)

# The same visits, with sessions and dwell recomputed upstream.
RECUT = LogLayout(
    table="applog_recut",
    time_format=parsing.DASHED_TIME,
    month_format="%Y-%m",
    session_column="new_sesn_id",
    dwell_column="new_sty_tms",
)


def view_rules(layout: LogLayout = ORIGINAL, *, require_session: bool = True) -> Rules:
    """Return the validation rules for raw log rows."""
    rules = {
        "complete": is_complete(SCHEMAS[layout.table]),
        "valid_time": layout.time_format.matches("vst_dtm"),
        "not_1970": ~col("vst_dtm").startswith(BAD_CLOCK_YEAR),
    }
    if require_session:
        rules["has_session"] = col(layout.session_column) != MISSING_TEXT
    return rules


def clean_views(
    raw: DataFrame,
    layout: LogLayout = ORIGINAL,
    *extra_columns: str,
    require_session: bool = True,
) -> DataFrame:
    """Filter and parse valid log rows. Supports batch and streaming input, without a shuffle.

    A view's day and month come from its event time, regardless of its source file.
    ``extra_columns`` names raw columns to keep.
    """
    rules = view_rules(layout, require_session=require_session)
    return filter_valid(raw, rules).select(*_view_columns(layout), *extra_columns)


def validate_views(raw: DataFrame, layout: LogLayout = ORIGINAL) -> DataFrame:
    """Parse all log rows, including the raw values and ``failed_rule`` for invalid ones."""
    failed_rule = explode(array(first_failed_rule(view_rules(layout))))
    is_rejected = col("failed_rule").isNotNull()
    raw_columns = [
        name for name in raw.columns if name not in ("row_seq", "file_month")
    ]
    return raw.withColumn("failed_rule", failed_rule).select(
        *_view_columns(layout),
        *(when(is_rejected, col(name)).alias(name) for name in raw_columns),
        "failed_rule",
    )


def _view_columns(layout: LogLayout) -> list[Column]:
    day = layout.time_format.day("vst_dtm")
    return [
        col("row_seq"),
        col("file_month"),
        col("party_id").alias("user_id"),
        layout.time_format.convert("vst_dtm").alias("visit_ts"),
        day.alias("dt"),
        truncate_to_month(day).alias("month"),
        col("page_cd").alias("page_code"),
        col(layout.dwell_column).alias("dwell"),
        col(layout.session_column).alias("session_id"),
        parsing.parse_binary_flag(col("new_vst_yn")).alias("new_visit"),
    ]


def flag_exits(
    views: DataFrame, heavy_keys: HeavyKeys | None, scope: Sequence[str] = USER_MONTH
) -> DataFrame:
    """Add ``is_exit``: 1 on the last view of each session id within ``scope``, else 0."""
    return flag_last(views, ["session_id", *scope], VIEW_ORDER, heavy_keys, "is_exit")


def order_views(
    views: DataFrame, heavy_users: HeavyKeys | None, row_count: int = 0
) -> DataFrame:
    """Add ``view_no`` (chronological position per user), ``is_exit`` and ``is_run_exit``.

    A run exit ends a run of consecutive views of one session, in file order within a user-month.
    Non-skewed users are shuffled once for all three windows; only heavy users are sliced.
    ``row_count`` is an estimate of the number of views and determines the sort parallelism.
    """
    non_skewed = views.filter(~heavy_users.test) if heavy_users else views
    ordered = _number_and_flag(
        flag_exits(repartition_by_keys(non_skewed, ["user_id"], row_count), None), None
    )
    if heavy_users is None:
        return ordered
    skewed = flag_exits(views.filter(heavy_users.test), heavy_users)
    return ordered.unionByName(
        _number_and_flag(skewed, replace(heavy_users, test=lit(True)))
    )


def _number_and_flag(views: DataFrame, heavy_keys: HeavyKeys | None) -> DataFrame:
    file_window = SkewAwareWindow.split(
        views, USER_MONTH, ["row_seq"], heavy_keys
    ).with_next("session_id", "next")
    same_session = col("next").eqNullSafe(col("session_id"))
    flagged = (
        file_window.rows()
        .withColumn("is_run_exit", (~same_session).cast("int"))
        .drop("next")
    )
    time_window = SkewAwareWindow.split(
        flagged, ["user_id"], ["visit_ts", "session_id", "row_seq"], heavy_keys
    )
    return time_window.with_position("view_no").rows()


def cut_sessions_by_gap(
    views: DataFrame,
    heavy_users: HeavyKeys | None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize views at gaps above ``gap_seconds``, adding ``session_no`` and ``new_dwell``.

    ``new_dwell`` is the time until the session's next view, or null for its last view.
    """
    gap = unix_seconds("next_ts") - unix_seconds("visit_ts")
    new_dwell = when(gap <= gap_seconds, gap)
    ends_session = new_dwell.isNull().cast("int")
    timeline = (
        SkewAwareWindow.split(views, ["user_id"], VIEW_ORDER, heavy_users)
        .with_next("visit_ts", "next_ts")
        .with_running_total(ends_session, "ended")
    )
    session_no = col("ended") - ends_session + 1
    return timeline.rows().select(
        *views.columns, session_no.alias("session_no"), new_dwell.alias("new_dwell")
    )
