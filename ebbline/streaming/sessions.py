"""Streaming jobs that incrementally update sessions from out-of-order page views."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from ebbline.functions.months import truncate_to_month
from ebbline.operators.catalog import attach_pages, drop_widget_pages
from ebbline.operators.missions import counted_missions, valid_missions
from ebbline.operators.skew import lookup
from ebbline.operators.views import RECUT, SESSION, USER_MONTH, VIEW_ORDER, clean_views
from ebbline.plans.inputs import AppData
from ebbline.settings import SESSION_GAP_SECONDS
from ebbline.sources.keyed_table import KeyedTable
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.workspace import materialize, temporary_folder
from ebbline.streaming.runner import (
    BATCH_BYTES,
    run_until_caught_up,
    incremental_merge_sink,
    read_feed,
)

_USER_DAY_KEY = [*USER_MONTH, "dt"]
_POINTS_COLUMNS = ["point_events", "points"]
_LONGEST_SESSION_PATH = "progress/longest_gap_session"
_SECONDS_PER_DAY = 86_400


def stream_session_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the time range, view count, dwell time and exit category of each re-cut session."""
    name = "session_summaries"
    output = OutputFolder(spark, out_dir)
    pages = drop_widget_pages(AppData(spark, data_dir).pages)
    views = clean_views(
        read_feed(spark, feed_dir or data_dir, RECUT.table, batch_bytes), RECUT
    )
    categorised_view = when(col("cat1").isNotNull(), struct(*VIEW_ORDER, "cat1"))
    view_summaries = attach_pages(views, pages, "cat1").select(
        *SESSION,
        col("visit_ts").alias("first_ts"),
        col("visit_ts").alias("last_ts"),
        lit(1).alias("page_views"),
        col("dwell").alias("total_dwell"),
        categorised_view.alias("exit_view"),
    )
    table = output.keyed_table(
        name, _merge_partial_summaries(view_summaries).schema, SESSION
    )

    def merge_batch(increments: DataFrame, batch_id: int) -> None:
        existing = table.read(among=increments.select(*SESSION))
        table.upsert(
            _merge_partial_summaries(existing.unionByName(increments)),
            batch_id=batch_id,
        )

    run_until_caught_up(
        output,
        {
            name: incremental_merge_sink(
                view_summaries, _merge_partial_summaries, merge_batch
            )
        },
    )
    return table.read().drop("exit_view")


def _merge_partial_summaries(parts: DataFrame) -> DataFrame:
    """Merge partial summaries per session. ``exit_view`` is the last view that has a category."""
    sessions = parts.groupBy(*SESSION).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("page_views").alias("page_views"),
        F.sum("total_dwell").alias("total_dwell"),
        F.max("exit_view").alias("exit_view"),
    )
    return sessions.withColumn("exit_category", col("exit_view.cat1"))


def stream_gap_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Sessionize the page-view stream by inactivity gap, ignoring the source session IDs.

    Spark's session windows require a watermark, which would drop late views. This job uses the
    stored sessions as its state instead, and merges two sessions when a late view bridges them.
    """
    name = "gap_sessions"
    output = OutputFolder(spark, out_dir)
    views = clean_views(
        read_feed(spark, feed_dir or data_dir, "applog", batch_bytes),
        require_session=False,
    )
    start_month = {"month": _utc_month(col("first_ts"))}
    schema = (
        _build_session_fragments(views, gap_seconds).withColumns(start_month).schema
    )
    table = output.keyed_table(name, schema, [*USER_MONTH, "first_ts"])

    def merge_batch(fragments: DataFrame, batch_id: int) -> None:
        max_session_seconds = _get_max_session_seconds(output, table)
        existing = _read_adjacent_sessions(
            table, fragments, gap_seconds, max_session_seconds
        )
        with temporary_folder(spark, "batch") as temp_dir:
            changes = materialize(
                _merge_fragments(existing, fragments, gap_seconds), "changes", temp_dir
            )
            # Save the maximum before the upsert so it remains an upper bound after a failure.
            output.save(
                _LONGEST_SESSION_PATH,
                {"seconds": max(max_session_seconds, _longest(changes))},
            )
            is_superseded = col("superseded")
            table.upsert(
                changes.withColumns(start_month),
                remove_where=is_superseded,
                batch_id=batch_id,
            )

    run_until_caught_up(
        output,
        {
            name: incremental_merge_sink(
                views,
                partial(_build_session_fragments, gap_seconds=gap_seconds),
                merge_batch,
            )
        },
    )
    return table.read().drop("month")


def _utc_month(timestamp: Column, offset_seconds: int = 0) -> Column:
    epoch_days = floor((unix_seconds(timestamp) + offset_seconds) / _SECONDS_PER_DAY)
    return truncate_to_month(date_from_unix_date(epoch_days.cast("int")))


def _longest(sessions: DataFrame) -> int:
    duration_seconds = unix_seconds("last_ts") - unix_seconds("first_ts")
    return sessions.agg(zeroifnull(F.max(duration_seconds))).first()[0]


def _get_max_session_seconds(output: OutputFolder, table: KeyedTable) -> int:
    saved_max = output.load(_LONGEST_SESSION_PATH)
    return saved_max["seconds"] if saved_max else _longest(table.read())


def _read_adjacent_sessions(
    table: KeyedTable, fragments: DataFrame, gap_seconds: int, max_session_seconds: int
) -> DataFrame:
    """Read the stored sessions within ``gap_seconds`` of each user's new fragments.

    ``max_session_seconds`` bounds session duration, which limits the start months to scan.
    """
    first_month = _utc_month(col("first_ts"), -gap_seconds - max_session_seconds)
    last_month = _utc_month(col("last_ts"), gap_seconds)
    one_month = expr("INTERVAL 1 MONTH")
    search_ranges = (
        fragments.withColumn(
            "month", explode(sequence(first_month, last_month, one_month))
        )
        .groupBy(*USER_MONTH)
        .agg(
            (unix_seconds(F.min("first_ts")) - gap_seconds).alias("from"),
            (unix_seconds(F.max("last_ts")) + gap_seconds).alias("until"),
        )
    )
    candidates = table.read(among=search_ranges.select(*USER_MONTH)).join(
        search_ranges, list(USER_MONTH)
    )
    overlaps_range = (unix_seconds("last_ts") >= col("from")) & (
        unix_seconds("first_ts") <= col("until")
    )
    return candidates.filter(overlaps_range).select(*fragments.columns)


def _build_session_fragments(views: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate views by user and time bucket. A bucket is too short to span two sessions.

    This limits skew: even the most active user has at most one row per bucket.
    """
    time_bucket = floor(unix_seconds("visit_ts") / (gap_seconds + 1)).alias("slot")
    fragments = views.groupBy("user_id", time_bucket).agg(
        F.min("visit_ts").alias("first_ts"),
        F.max("visit_ts").alias("last_ts"),
        count("*").alias("page_views"),
        F.sum("dwell").alias("total_dwell"),
    )
    return fragments.drop("slot")


def _merge_fragments(
    existing: DataFrame, fragments: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return new and extended sessions, plus replaced session keys flagged as ``superseded``."""
    is_new = col("is_new")
    intervals = existing.withColumn("is_new", lit(False)).unionByName(
        fragments.withColumn("is_new", lit(True))
    )
    user_window = Window.partitionBy("user_id").orderBy("first_ts", is_new)
    prev_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = unix_seconds("first_ts") - unix_seconds(prev_end_ts) > gap_seconds
    sessions = (
        intervals.withColumn("after_pause", exceeds_gap)
        .withColumn("session_no", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_ts").alias("start"),
            F.max("last_ts").alias("last_ts"),
            F.sum("page_views").alias("page_views"),
            F.sum("total_dwell").alias("total_dwell"),
            bool_or(is_new).alias("changed"),
            collect_list(when(~is_new, col("first_ts"))).alias("old_starts"),
        )
    )
    return (
        sessions.filter("changed")
        .withColumn("first_ts", explode(array_union("old_starts", array("start"))))
        .withColumn("superseded", col("first_ts") != col("start"))
    )


def stream_sessions_with_points(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally join re-cut sessions to their daily points, regardless of arrival order.

    Each micro-batch first updates the stored daily points. Its views are then merged into the
    stored sessions, and every session whose views or points changed is upserted.
    """
    name = "sessions_with_points"
    output = OutputFolder(spark, out_dir)
    read_stream = partial(
        read_feed, spark, feed_dir or data_dir, batch_bytes=batch_bytes
    )
    views = clean_views(read_stream(RECUT.table), RECUT).select(*SESSION, "dt")
    applied_date = col("applied_date")
    point_events = counted_missions(valid_missions(read_stream("missions"))).select(
        "user_id",
        truncate_to_month(applied_date).alias("month"),
        applied_date.alias("dt"),
        "points",
    )
    views_and_points = views.unionByName(point_events, allowMissingColumns=True)
    totals = _daily_totals(views_and_points)
    sessions_table = output.keyed_table(name, totals.schema, SESSION)
    points_table = output.keyed_table(
        "day_points", totals[_USER_DAY_KEY + _POINTS_COLUMNS].schema, _USER_DAY_KEY
    )

    def merge_batch(increments: DataFrame, batch_id: int) -> None:
        has_session_id = col("session_id").isNotNull()
        new_points = increments.filter(~has_session_id)
        new_views = increments.filter(has_session_id)
        affected_sessions = sessions_table.read(among=new_views.select(*SESSION))
        if not new_points.isEmpty():
            existing_points = points_table.read(among=new_points.select(*_USER_DAY_KEY))
            grouped_points = existing_points.unionByName(
                new_points.select(*existing_points.columns)
            ).groupBy(*_USER_DAY_KEY)
            sum_exprs = [F.sum(metric).alias(metric) for metric in _POINTS_COLUMNS]
            points_table.upsert(grouped_points.agg(*sum_exprs), batch_id=batch_id)
            affected_sessions = affected_sessions.union(
                sessions_table.read(among=new_points.select(*_USER_DAY_KEY))
            ).distinct()

        with temporary_folder(spark, "batch") as temp_dir:
            merged = materialize(
                _extend_sessions(affected_sessions, new_views), "sessions", temp_dir
            )
            changes = _with_changed_points(
                merged, points_table.read(among=merged.select(*_USER_DAY_KEY))
            )
            sessions_table.upsert(changes, batch_id=batch_id)

    run_until_caught_up(
        output,
        {name: incremental_merge_sink(views_and_points, _daily_totals, merge_batch)},
    )
    return sessions_table.read()


def _daily_totals(views_and_points: DataFrame) -> DataFrame:
    """Aggregate daily views per session and daily points per user (rows with a null session ID)."""
    return views_and_points.groupBy(*SESSION, "dt").agg(
        count("session_id").alias("page_views"),
        count("points").alias("point_events"),
        F.sum("points").alias("points"),
    )


def _extend_sessions(existing: DataFrame, new_views: DataFrame) -> DataFrame:
    """Merge new views into sessions. ``stored_events`` is set only for those with no new views."""
    combined = existing.unionByName(
        new_views.drop(*_POINTS_COLUMNS), allowMissingColumns=True
    )
    has_no_new_views = count("point_events") == count("*")
    return combined.groupBy(*SESSION).agg(
        F.max("dt").alias("dt"),
        F.sum("page_views").alias("page_views"),
        when(has_no_new_views, F.max("point_events")).alias("stored_events"),
    )


def _with_changed_points(sessions: DataFrame, points: DataFrame) -> DataFrame:
    """Join sessions to their daily points and return only the new or changed rows."""
    joined = lookup(sessions, points, _USER_DAY_KEY, spread_by="session_id").fillna(
        0, _POINTS_COLUMNS
    )
    return joined.filter(~col("point_events").eqNullSafe(col("stored_events")))
