"""Per-session aggregation of page views in a single pass over the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from ebbline.operators.skew import HeavyKeys, estimate_partition_count
from ebbline.operators.views import VIEW_ORDER
from ebbline.sources.workspace import materialize


def session_cells(
    views: DataFrame,
    partition_keys: Sequence[str],
    cell_keys: Sequence[str],
    skewed_keys: HeavyKeys | None,
    log_row_count: int = 0,
) -> DataFrame:
    """Return one row per session, with a ``cells`` array of aggregates grouped by ``cell_keys``.

    Each cell holds the total ``views`` and ``dwell``, and the ``last`` view. A session is a
    ``session_id`` within ``partition_keys``, on which views are shuffled once. ``skewed_keys`` are
    salted across many partitions, and only their partial aggregates are shuffled again. The catalog
    bounds the number of cells per session. The partition count scales with ``log_row_count``.
    """
    num_partitions = estimate_partition_count(views.sparkSession, log_row_count)
    last_view = struct(*VIEW_ORDER, "dt").alias("last")
    df = views.select(
        "session_id",
        *partition_keys,
        *cell_keys,
        lit(1).alias("views"),
        "dwell",
        last_view
    )
    if skewed_keys is None:
        return _aggregate_cells(df, partition_keys, cell_keys, num_partitions)
    salted = df.withColumn("part", skewed_keys.slice_by("last.row_seq"))
    partial_aggs = materialize(
        _aggregate_cells(salted, [*partition_keys, "part"], cell_keys, num_partitions),
        "cells",
    )
    is_unsalted = col("part") == 0
    salted_cells = partial_aggs.filter(~is_unsalted).select(
        "session_id", *partition_keys, inline("cells")
    )
    return (
        partial_aggs.filter(is_unsalted)
        .drop("part")
        .unionByName(
            _aggregate_cells(salted_cells, partition_keys, cell_keys, num_partitions)
        )
    )


def _aggregate_cells(
    df: DataFrame,
    partition_keys: Sequence[str],
    cell_keys: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    session_keys = ["session_id", *partition_keys]
    return (
        df.repartition(num_partitions, *partition_keys)
        .groupBy(*session_keys, *cell_keys)
        .agg(
            F.sum("views").alias("views"),
            F.sum("dwell").alias("dwell"),
            F.max("last").alias("last"),
        )
        .groupBy(*session_keys)
        .agg(collect_list(struct("last", *cell_keys, "views", "dwell")).alias("cells"))
    )
