"""User-month features for the churn models. Features are never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    element_at,
    expr,
    greatest,
    lit,
    log1p,
    size,
    zeroifnull,
)

from ebbline.functions.vectors import array_sum
from ebbline.models.logistic import Features
from ebbline.operators.layout import FeatureBlock, FeatureLayout


def _log_scale(value: Column) -> Column:
    """Log-transform a value so outliers (stuck timers, busy accounts) do not dominate a fit."""
    return log1p(greatest(value, lit(0)))


def _mean(array_column: str) -> Column:
    return array_sum(col(array_column)) / size(array_column)


def _block_entries(block: FeatureBlock) -> dict[str, Column]:
    """Map a block's feature names to its array elements, treating a null array as zeros."""
    return {
        name: expr(f"coalesce({block.column}[{index}], 0)")
        for index, name in enumerate(block.names)
    }


def visited_categories() -> Column:
    """Count the visited categories in a row of the user-month matrix."""
    return zeroifnull(array_sum(col("visited")).cast("int"))


def matrix_features(layout: FeatureLayout) -> Features:
    """Build features for usage breadth and depth, and per-category visit, exit share and dwell.

    All features are scaled to roughly unit range except breadth. As the strongest signal, it is
    left unscaled so that regularisation has little effect on it.
    """
    visits, exits, dwell = (_block_entries(block) for block in layout.blocks)
    return {
        "visited_categories": visited_categories(),
        "pages_per_session": _log_scale(col("pages_per_session")),
        **visits,
        **{name: share / 100 for name, share in exits.items()},
        **{name: _log_scale(seconds) / 5 for name, seconds in dwell.items()},
    }


def sequence_features() -> Features:
    """Build frequency, recency and engagement features from a member's session sequence."""
    days_to_month_end = col("days_to_month_end")

    def log_recent_session_count(days: int) -> Column:
        return _log_scale(size(F.filter(days_to_month_end, lambda x: x < days)))

    return {
        "sessions": _log_scale(size(days_to_month_end)),
        "sessions_last_week": log_recent_session_count(7),
        "sessions_last_four_weeks": log_recent_session_count(28),
        "days_since_last_session": _log_scale(array_min(days_to_month_end)),
        "mean_gap_days": _log_scale(_mean("gap_days")),
        "mean_page_views": _log_scale(_mean("page_views")),
        "mean_points": _log_scale(_mean("points")),
        "last_achievement_rate": element_at("achievement_rate", -1),
    }
