"""Reconciliation of page views between the original and re-sessionized (recut) logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull

from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.views import USER_MONTH
from ebbline.settings import MISSING_TEXT
from ebbline.sources.workspace import materialize

_MATCH_KEY = [*USER_MONTH, "visit_ts", "page_code", "old_session"]


def pair_views(original_df: DataFrame, recut_df: DataFrame) -> DataFrame:
    """Match views across both logs, returning one row per matched pair or unmatched view.

    Unmatched views have a null ``original_seq`` or ``recut_seq``. Views match on user, timestamp,
    page and original session ID (``sesn_id`` in ``recut_df``). Duplicates are paired one-to-one in
    file order. Using a union instead of a join avoids fan-out, and heavily duplicated views are
    numbered with a skew-aware window.
    """
    left_df = original_df.withColumns(
        {"old_session": col("session_id"), "is_recut": lit(False)}
    )
    right_df = recut_df.withColumns(
        {"old_session": col("sesn_id"), "is_recut": lit(True)}
    )
    columns = [*_MATCH_KEY, "is_recut", "row_seq", "dwell", "session_id"]
    is_recut = col("is_recut")
    views = materialize(
        left_df.select(*columns).union(right_df.select(*columns)), "both-logs"
    )
    numbered = (
        SkewAwareWindow.of(views, _MATCH_KEY, ["is_recut", "row_seq"])
        .with_position("place")
        .with_running_total(is_recut.cast("int"), "recut_place")
        .rows()
    )
    pair_no = (
        when(is_recut, col("recut_place")).otherwise(col("place")).alias("pair_no")
    )
    return numbered.groupBy(*_MATCH_KEY, pair_no).agg(
        F.max(when(~is_recut, col("row_seq"))).alias("original_seq"),
        F.max(when(is_recut, col("row_seq"))).alias("recut_seq"),
        F.max(when(is_recut, col("session_id"))).alias("new_session"),
        F.sum(when(is_recut, col("dwell")).otherwise(-col("dwell"))).alias("shift"),
    )


def unpaired_views(pairs: DataFrame) -> DataFrame:
    """Return views found in only one log, with the source log (``side``) and ``row_seq``."""
    side = when(col("recut_seq").isNull(), "original").otherwise("recut").alias("side")
    row_seq = coalesce("original_seq", "recut_seq").alias("row_seq")
    return pairs.filter(~_is_paired()).select(side, row_seq, *_MATCH_KEY)


def summarize_pairs(pairs: DataFrame) -> DataFrame:
    """Summarize dropped and added views, dwell time changes and session changes per user-month."""
    dwell_delta = when(_is_paired(), col("shift"))
    has_old_id = col("old_session") != MISSING_TEXT
    view_stats = pairs.groupBy(*USER_MONTH).agg(
        count_if(_is_paired()).alias("paired"),
        count_if(col("recut_seq").isNull()).alias("only_original"),
        count_if(col("original_seq").isNull()).alias("only_recut"),
        count_if(dwell_delta > 0).alias("dwell_longer"),
        count_if(dwell_delta < 0).alias("dwell_shorter"),
        zeroifnull(F.sum(dwell_delta)).alias("dwell_shift"),
        count_if(_is_paired() & ~has_old_id).alias("recovered_views"),
    )
    session_stats = _changed_sessions(pairs.filter(_is_paired() & has_old_id))
    return view_stats.join(session_stats, list(USER_MONTH), "left").fillna(0)


def _is_paired() -> Column:
    return col("original_seq").isNotNull() & col("recut_seq").isNotNull()


def _changed_sessions(pairs: DataFrame) -> DataFrame:
    """Count session splits (one old ID to many new) and merges (many old IDs to one new)."""
    id_cols = ["old_session", "new_session"]
    id_mapping = pairs.select(*USER_MONTH, *id_cols).distinct()
    by_session = id_mapping.unpivot(list(USER_MONTH), id_cols, "cut", "id").groupBy(
        *USER_MONTH, "cut", "id"
    )
    return (
        by_session.count()
        .filter(col("count") > 1)
        .groupBy(*USER_MONTH)
        .agg(
            count_if(col("cut") == "old_session").alias("split_sessions"),
            count_if(col("cut") == "new_session").alias("merged_sessions"),
        )
    )
