"""Unique visitors (UV) per page, and the low-traffic threshold for dwell statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    grouping,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    when,
)

from ebbline.functions.numeric import round_half_even
from ebbline.functions.vectors import string_array
from ebbline.operators.skew import lookup, store_dimension
from ebbline.settings import MIN_PAGE_USERS

TOTAL_LABEL = "SUM"

_PAGE_MONTH_KEY = ("period", "month", "page_code", "cat1")

_NEGLIGIBLE_DENSITY = 1e-12


def page_month_users(usage: DataFrame) -> DataFrame:
    """Count exact UV per page and month. Input rows must be unique per user, month and page."""
    return usage.groupBy(*_PAGE_MONTH_KEY).agg(count("*").alias("users"))


def page_class_totals(usage: DataFrame) -> DataFrame:
    """Total UV, views, dwell and exits by page, month and churn label; catalog size bounds rows."""
    sums = (F.sum(name).alias(name) for name in ("views", "total_dwell", "exits"))
    return usage.groupBy(*_PAGE_MONTH_KEY, "churned").agg(
        count("*").alias("users"), *sums
    )


def sum_across_classes(class_totals: DataFrame) -> DataFrame:
    """Roll up to ``page_month_users``. Counts are additive as each user has one label per month."""
    return class_totals.groupBy(*_PAGE_MONTH_KEY).agg(F.sum("users").alias("users"))


def page_monthly_uv(
    page_months: DataFrame, min_users: float = MIN_PAGE_USERS
) -> DataFrame:
    """Average each categorised page's UV over the months in the period in which it had views."""
    return (
        page_months.filter(col("cat1").isNotNull())
        .groupBy("period", "page_code", "cat1")
        .agg(
            count("*").cast("int").alias("months"),
            round_half_even(avg("users"), 1).alias("mean_uv"),
        )
        .withColumn("low_traffic", col("mean_uv") < min_users)
    )


def category_page_uv(page_months: DataFrame) -> DataFrame:
    """Compute mean page UV per top menu, weighting page-months equally."""
    return (
        page_months.filter(col("cat1").isNotNull())
        .groupBy("period", "cat1")
        .agg(
            count("*").alias("cells"),
            round_half_even(avg("users"), 1).alias("mean_page_uv"),
        )
    )


def mask_low_traffic_dwell(usage: DataFrame, page_uv: DataFrame) -> DataFrame:
    """Add ``dwell_views`` and ``dwell_seconds``: views and dwell, zeroed for low-traffic pages.

    No rows are dropped, because the threshold applies only to dwell statistics. Pages without a top
    menu are never masked. The input may also be pre-aggregated across users.
    """
    low_uv = page_uv.filter("low_traffic").select("period", "page_code", "low_traffic")
    low_uv, is_small = store_dimension(low_uv, "quiet-pages")
    spread_by = "user_id" if "user_id" in usage.columns else None
    flagged = lookup(
        usage, low_uv, ["period", "page_code"], spread_by=spread_by, is_small=is_small
    )
    mask = col("low_traffic").isNull().cast("int")
    return flagged.withColumns(
        {"dwell_views": col("views") * mask, "dwell_seconds": col("total_dwell") * mask}
    ).drop("low_traffic")


def uv_threshold_report(
    page_months: DataFrame, top_menus: Sequence[str], min_users: float = MIN_PAGE_USERS
) -> DataFrame:
    """Count the pages removed and kept by the UV threshold, per top menu and in total."""
    menu_or_total = array_append(string_array(top_menus), lit(None).cast("string"))
    periods = page_months.select("period").distinct()
    placeholder_rows = periods.select("period", explode(menu_or_total).alias("cat1"))
    page_flags = page_monthly_uv(page_months, min_users).select(
        "period", "cat1", "low_traffic"
    )
    is_total = col("is_total")
    is_low_traffic = col("low_traffic")
    counts = (
        page_flags.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupingSets([["period", "cat1"], ["period"]], "period", "cat1")
        .agg(
            grouping("cat1").cast("boolean").alias("is_total"),
            count(is_low_traffic).alias("pages_seen"),
            count_if(is_low_traffic).alias("pages_removed"),
            count_if(~is_low_traffic).alias("pages_kept"),
        )
    )
    return counts.filter(is_total | col("cat1").isNotNull()).select(
        "period",
        is_total,
        when(is_total, TOTAL_LABEL).otherwise(col("cat1")).alias("cat1"),
        "pages_seen",
        "pages_removed",
        "pages_kept",
    )


def page_uv_distribution(page_uv: DataFrame, bins: int = 10) -> DataFrame:
    """Build a page UV histogram per top menu, with a Gaussian kernel density at bin centres.

    Values are binned as integer tenths, so floating-point error cannot move a page across a bin
    edge. The bandwidth follows Scott's rule. A menu whose pages all have the same UV gets one bin.
    """
    window = Window.partitionBy("period", "cat1")
    value, bin_no = col("mean_uv"), col("bin_no")
    minimum = col("lowest")
    span = col("span")
    bandwidth = col("width")
    tenths = rint(value * 10).cast("bigint")
    pages = page_uv.withColumns(
        {
            "lowest": F.min(tenths).over(window),
            "span": F.max(tenths).over(window) - F.min(tenths).over(window),
            "width": stddev_samp(value).over(window)
            * F.pow(count("*").over(window), -0.2),
        }
    )
    has_variance = span > 0
    page_bin = when(
        has_variance, least(floor((tenths - minimum) * bins / span) + 1, lit(bins))
    )
    centre = (minimum + span * (bin_no - 0.5) / bins) / 10
    kernel = exp(-0.5 * F.pow((centre - value) / bandwidth, 2)) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    density = avg(when(has_variance, kernel))
    all_bins = sequence(lit(1), when(has_variance, bins).otherwise(1))
    return (
        pages.withColumn("bin_no", explode(all_bins))
        .groupBy("period", "cat1", "bin_no", centre.alias("centre"))
        .agg(
            count_if(page_bin.otherwise(1) == bin_no).alias("pages"),
            when(density < _NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
        )
    )
