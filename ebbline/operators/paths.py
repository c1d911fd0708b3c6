"""Frequent menu path mining with PrefixSpan (Pei et al., 2001).

A projection pairs a path with the suffix (``rest``) of a session sequence after the path's earliest
match. Each pass extends paths by one menu and aggregates identical projections. Most sequences
quickly reduce to identical projections.

Long sequences are split into chunks to bound row size. Their projections also track the current
chunk (``piece``), and a lookup table gives each menu's next occurrence after that chunk.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    explode,
    floor,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.skew import repartition_by_keys, lookup
from ebbline.operators.views import SESSION, VIEW_ORDER
from ebbline.sources.workspace import materialize

CHUNK_STEPS = 1_024

_COUNT_COLUMNS = ("retained_sessions", "churned_sessions")
_PROJECTION_COLUMNS = ("path", "rest", "piece")


def frequent_paths(
    views: DataFrame,
    min_percent: float,
    min_sessions: int,
    piece_steps: int = CHUNK_STEPS,
) -> DataFrame:
    """Find each ``path`` of two or more menus that meets minimum support in either churn class.

    ``views`` must have a ``menu`` and a churn label. A session's sequence lists its menus in order,
    with consecutive duplicates collapsed. It supports any path that is a subsequence of it.
    """
    chunks = materialize(_chunk_session_paths(views, piece_steps), "trails")
    next_occurrences = materialize(
        _next_occurrences(chunks.filter("is_cut")), "later-pieces"
    )
    projections = chunks.filter(col("number") == 0).select(
        xxhash64(*SESSION).alias("session"),
        F.slice("steps", 1, 0).alias("path"),
        col("steps").alias("rest"),
        when(col("is_cut"), _chunk_key()).alias("piece"),
        *(
            (col("churned") == label).cast("int").alias(name)
            for label, name in enumerate(_COUNT_COLUMNS)
        ),
    )
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    *class_totals, row_count = projections.agg(*sums, count("*")).first()
    frequent_in_retained, frequent_in_churned = (
        (col(name) >= min_sessions) & (100 * col(name) >= min_percent * (total or 0))
        for name, total in zip(_COUNT_COLUMNS, class_totals)
    )
    # Repartition by session before aggregating to avoid skew: most sessions may share one sequence.
    sequences = (
        repartition_by_keys(projections, ["session"], row_count)
        .groupBy(*_PROJECTION_COLUMNS)
        .agg(*sums)
    )
    projections = materialize(sequences, "projections")
    extensions = zeroifnull(F.sum(size(array_distinct("rest")))).alias("extensions")
    (row_count,), levels = projections.agg(extensions).first(), []
    while True:
        extended = repartition_by_keys(
            _extend_projections(projections, next_occurrences),
            _PROJECTION_COLUMNS,
            row_count,
        )
        projections = materialize(
            extended.groupBy(*_PROJECTION_COLUMNS).agg(*sums), "projections"
        )
        support = projections.groupBy("path").agg(*sums, extensions)
        frequent = materialize(
            support.filter(frequent_in_retained | frequent_in_churned), "paths"
        )
        levels.append(frequent.drop("extensions"))
        (row_count,) = frequent.agg(F.sum("extensions")).first()
        if row_count is None:
            break
        paths = frequent.select("path")
        projections = lookup(
            projections, paths, ["path"], "left_semi", spread_by="rest"
        )
    shares = {
        name.replace("sessions", "share"): try_divide(name, lit(total or 0))
        for name, total in zip(_COUNT_COLUMNS, class_totals)
    }
    return reduce(DataFrame.union, levels).filter(size("path") > 1).withColumns(shares)


def _chunk_key() -> Column:
    return struct(*SESSION, "number")


def _suffix_after_menu(steps_col: str) -> Column:
    return F.slice(
        steps_col,
        array_position(steps_col, col("menu")).cast("int") + 1,
        size(steps_col),
    )


def _chunk_session_paths(views: DataFrame, piece_steps: int) -> DataFrame:
    """Split each session's menu sequence into numbered chunks of ``steps``.

    ``is_cut`` flags sequences with at least ``piece_steps`` steps.
    """
    is_run_end = ~col("menu").eqNullSafe(col("next_menu"))
    steps = (
        SkewAwareWindow.of(
            views.select(*SESSION, *VIEW_ORDER, "menu", "churned"), SESSION, VIEW_ORDER
        )
        .with_next("menu", "next_menu")
        .with_running_total(is_run_end.cast("int"), "step")
        .rows()
        .filter(is_run_end)
    )
    chunk_index = floor((col("step") - 1) / piece_steps).alias("number")
    return steps.groupBy(*SESSION, "churned", chunk_index).agg(
        sort_array(collect_list(struct("step", "menu")))["menu"].alias("steps"),
        (F.max("step") >= piece_steps).alias("is_cut"),
    )


def _next_occurrences(chunks: DataFrame) -> DataFrame:
    """Map each chunk and ``menu`` to the next chunk containing that menu and the suffix after it."""
    chunk_menus = chunks.withColumn("menu", explode(array_distinct("steps")))
    previous_index = lag("number", 1, 0).over(
        Window.partitionBy(*SESSION, "menu").orderBy("number")
    )
    occurrences = chunk_menus.select(
        *SESSION,
        "menu",
        _suffix_after_menu("steps").alias("later_rest"),
        _chunk_key().alias("later_piece"),
        previous_index.alias("previous"),
    )
    preceding_indices = sequence("previous", col("later_piece.number") - 1)
    exploded = occurrences.filter("later_piece.number > 0").withColumn(
        "number", explode(preceding_indices)
    )
    return exploded.select(
        _chunk_key().alias("piece"), "menu", "later_rest", "later_piece"
    )


def _extend_projections(
    projections: DataFrame, next_occurrences: DataFrame
) -> DataFrame:
    """Extend each projection once per distinct menu in its suffix or a later chunk."""
    path = array_append("path", col("menu")).alias("path")
    same_chunk = projections.withColumn("menu", explode(array_distinct("rest")))
    later_chunks = projections.join(next_occurrences, "piece").filter(
        ~array_contains("rest", col("menu"))
    )
    return same_chunk.select(
        path, _suffix_after_menu("rest").alias("rest"), "piece", *_COUNT_COLUMNS
    ).union(later_chunks.select(path, "later_rest", "later_piece", *_COUNT_COLUMNS))
