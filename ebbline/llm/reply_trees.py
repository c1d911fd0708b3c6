"""Find the best root-to-leaf paths in reply trees by pointer jumping with self-joins.

The first pass computes each message's depth and path score, doubling the ancestor distance on each
iteration. The second reuses those jump tables to expand only the selected leaves into full paths.
Both passes take O(log depth) joins, and no row stores a full path or any message text.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from ebbline.llm.tables import store
from ebbline.operators.skew import salted_join


def message_key(id_column: str = "message_id") -> Column:
    """Build a struct join key for a message. Unlike bare columns, it matches a null ``conv_id``."""
    return struct(col("conv_id"), col(id_column).alias("message_id"))


def find_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return one row per ``message`` on each of a conversation's top ``branches`` paths.

    ``messages`` has a ``conv_id``, ``message_id``, ``parent_id`` and ``score``. The result has the
    path's rank as ``branch``, its ``path_score``, and the message's zero-based ``position`` on it.

    Paths are ranked by mean score, treating null as 0. Ties go to the longer path, and then to the
    smaller leaf id. A message with a null or missing parent is a root. Messages without an id, and
    those in or descended from a cycle, are excluded. Rows that share an id are deduplicated, using
    the minimum parent id and maximum score.
    """
    parent = when(col("parent_id").isNotNull(), message_key("parent_id"))
    nodes = store(
        messages.filter(col("message_id").isNotNull())
        .groupBy("conv_id", "message_id")
        .agg(F.min("parent_id").alias("parent_id"), F.max("score").alias("score"))
        .select(
            message_key().alias("message"),
            parent.alias("above"),
            lit(1).cast("bigint").alias("length"),
            zeroifnull("score").cast("double").alias("total"),
        ),
        "messages",
    )
    resolved, jumps = _build_ancestor_jumps(nodes)
    parents = nodes.select(col("above").alias("message")).distinct()
    leaves = resolved.join(parents, "message", "left_anti").withColumns(
        {"path_score": col("total") / col("length"), "position": col("length") - 1}
    )
    rank_window = Window.partitionBy("message.conv_id").orderBy(
        desc("path_score"), desc("length"), "message"
    )
    ranked_leaves = leaves.withColumn("branch", row_number().over(rank_window))
    path_nodes = ranked_leaves.filter(col("branch") <= branches)
    path_nodes = path_nodes.select("branch", "path_score", "message", "position")
    for level in reversed(range(len(jumps))):
        path_nodes = _add_ancestors(path_nodes, jumps[level], 2**level)
    return path_nodes


def _build_ancestor_jumps(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the messages that reach a root, and jump tables to the ancestors 2**n levels up.

    Each row aggregates ``length`` messages, from its own up to but excluding the ancestor in
    ``above``. If an iteration resolves no messages, the rest are all in or descended from cycles.
    """
    is_resolved = col("above").isNull()
    resolved, jumps = [nodes.filter(is_resolved)], []
    pending = nodes.filter(~is_resolved)
    previous_count = None
    while (pending_count := pending.count()) not in (0, previous_count):
        jumps.append(pending)
        ancestors = reduce(DataFrame.union, resolved, pending).toDF(
            "above", "next", "more", "gain"
        )
        joined = salted_join(pending, ancestors, ["above"], "left", spread_by="message")
        doubled = joined.select(
            "message",
            col("next").alias("above"),
            (col("length") + zeroifnull("more")).alias("length"),
            (col("total") + zeroifnull("gain")).alias("total"),
        )
        doubled = store(doubled, "ancestors")
        resolved.append(doubled.filter(is_resolved))
        pending = doubled.filter(~is_resolved)
        previous_count = pending_count
    return reduce(DataFrame.union, resolved), jumps


def _add_ancestors(path_nodes: DataFrame, jumps: DataFrame, distance: int) -> DataFrame:
    """Add a row for each path message's ancestor ``distance`` levels up, if it has one."""
    current = struct("message", "position")
    ancestor_position = col("position") - distance
    ancestor = struct(
        col("above").alias("message"), ancestor_position.alias("position")
    )
    nodes = when(ancestor_position >= 0, array(current, ancestor)).otherwise(
        array(current)
    )
    joined = path_nodes.join(jumps.select("message", "above"), "message", "left")
    return joined.select("branch", "path_score", inline(nodes))
