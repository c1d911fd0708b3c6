"""The user-month feature matrix: session depth plus per-category visits, exits and dwell time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from ebbline.functions.numeric import percentage, round_half_even
from ebbline.functions.vectors import dense_vector
from ebbline.operators.depth import depth_ratio
from ebbline.operators.skew import repartition_by_month
from ebbline.operators.views import USER_MONTH


def _block(cells: Column, values: Column, size: int) -> Column:
    """Build a zero-filled dense vector with ``values`` at the cell positions; null if no cells."""
    return when(F.size(cells) > 0, dense_vector(cells["position"], values, size))


def category_visit_flags(cells: Column, size: int) -> Column:
    """Return a multi-hot vector with 1 for each viewed category."""
    return _block(cells, array_repeat(lit(1), F.size(cells)), size)


def user_exit_share(cells: Column, total_exits: Column, size: int) -> Column:
    """Return each category's percentage of ``total_exits``, the exits from categorised pages."""
    exit_cells = F.filter(cells, lambda cell: cell["exits"] > 0)
    return _block(
        exit_cells,
        transform(exit_cells["exits"], lambda n: percentage(n, total_exits)),
        size,
    )


def user_category_dwell(cells: Column, size: int) -> Column:
    """Return the mean seconds per view in each category, excluding low-traffic pages."""
    dwell_cells = F.filter(cells, lambda cell: cell["mean_dwell"].isNotNull())
    return _block(dwell_cells, dwell_cells["mean_dwell"], size)


def user_month_matrix(usage: DataFrame, depth: int, size: int) -> DataFrame:
    """Build one row per user and month, with three vectors over ``size`` categories at ``depth``.

    ``usage`` is the page summary with labels and menu positions, and with low-traffic pages
    excluded from dwell time. All blocks come from a single aggregation, which avoids joins between
    blocks that could drop rows.
    """
    position = col(f"position_d{depth}").alias("position")
    mean_dwell = try_divide(F.sum("dwell_seconds"), F.sum("dwell_views"))
    category_stats = (
        usage.repartition(*USER_MONTH)
        .groupBy(*USER_MONTH, "churned", position)
        .agg(
            F.sum("views").alias("views"),
            F.sum("exits").alias("exits"),
            round_half_even(mean_dwell, 2).alias("mean_dwell"),
        )
    )
    cell = when(col("position").isNotNull(), struct("position", "exits", "mean_dwell"))
    # Every session has exactly one exit, so the exit count equals the session count.
    user_months = category_stats.groupBy(*USER_MONTH, "churned").agg(
        depth_ratio(F.sum("views"), F.sum("exits")).alias("pages_per_session"),
        collect_list(cell).alias("cells"),
        F.sum(cell["exits"]).alias("categorised_exits"),
    )
    cells = col("cells")
    blocks = {
        "visited": category_visit_flags(cells, size),
        "exit_share": user_exit_share(cells, col("categorised_exits"), size),
        "dwell": user_category_dwell(cells, size),
    }
    return (
        repartition_by_month(user_months)
        .withColumns(blocks)
        .drop("cells", "categorised_exits")
    )
