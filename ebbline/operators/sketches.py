"""Approximate metrics from sketches whose size is bounded regardless of the number of users.

Visitors are summarised in Theta sketches. These keep the smallest user id hashes, so they are exact
for small groups, ignore duplicates and row order, and support set unions and differences.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    least,
    lit,
    percentile_approx,
    theta_difference,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from ebbline.functions.months import MonthRange
from ebbline.settings import LOOKBACK_MONTHS

# A sketch keeps 2 ** n hashes and has a standard error of 2 ** (-n / 2): 1.6% and 0.8%.
PAGE_SKETCH_BITS = 12
SUMMARY_SKETCH_BITS = 14

DWELL_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_page_uv(views: DataFrame) -> DataFrame:
    """Compute exact view counts and approximate unique visitors per month and page."""
    sketch = theta_sketch_agg("user_id", PAGE_SKETCH_BITS)
    return views.groupBy("month", "page_code").agg(
        count("*").alias("views"), theta_sketch_estimate(sketch).alias("users_estimate")
    )


def visitor_sketches(views: DataFrame, *group_cols: str) -> DataFrame:
    """Build mergeable ``visitors`` sketches, grouped by month and ``group_cols``."""
    sketch = theta_sketch_agg("user_id", SUMMARY_SKETCH_BITS)
    return views.groupBy("month", *group_cols).agg(sketch.alias("visitors"))


def _shift_sketches(sketches: DataFrame, shifts: list[int]) -> DataFrame:
    """Replicate each sketch once per ``shift``, adding that many months to its ``month``."""
    replicated = sketches.withColumn("shift", explode(lit(shifts)))
    return replicated.withColumn("month", add_months("month", col("shift")))


def window_reach(
    sketches: DataFrame, window_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Estimate unique visitors per top menu for each month and its trailing window."""
    month_users = when(col("shift") == 0, theta_sketch_estimate("visitors"))
    window_sketch = theta_union_agg("visitors", SUMMARY_SKETCH_BITS)
    return (
        _shift_sketches(sketches, list(range(window_months)))
        .groupBy("month", "cat1")
        .agg(
            count("*").cast("int").alias("months_with_views"),
            F.max(month_users).alias("month_users"),
            theta_sketch_estimate(window_sketch).alias("window_users"),
        )
        .filter(col("month_users").isNotNull())
    )


def approx_monthly_churn(sketches: DataFrame, months: MonthRange) -> DataFrame:
    """Estimate each month's active users and how many of them are inactive the next month."""
    current = col("now")
    following = col("following")
    pairs = (
        _shift_sketches(sketches, [0, -1])
        .groupBy("month")
        .agg(
            F.max(when(col("shift") == 0, col("visitors"))).alias("now"),
            F.max(when(col("shift") == -1, col("visitors"))).alias("following"),
        )
    )
    active = theta_sketch_estimate(current)
    churned = least(active, theta_sketch_estimate(theta_difference(current, following)))
    return pairs.filter(current.isNotNull() & months.covers("month")).select(
        "month",
        active.alias("active_estimate"),
        churned.alias("lost_estimate"),
        (churned / active).alias("churn_rate"),
    )


def approx_dwell_quantiles(views: DataFrame) -> DataFrame:
    """Estimate dwell quantiles per churn label and top menu, without interpolation."""
    quantiles = percentile_approx(
        "dwell", list(DWELL_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return views.groupBy("churned", "cat1").agg(
        count("*").alias("views"),
        *[quantiles[index].alias(name) for index, name in enumerate(DWELL_QUANTILES)],
    )
