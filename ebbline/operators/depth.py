"""Session depth: how many pages a member views per session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    percentile,
    stddev_samp,
)

from ebbline.functions.numeric import round_half_even, z_score
from ebbline.operators.classes import CLASS_KEY, densify_classes, filter_labelled
from ebbline.operators.views import USER_MONTH
from ebbline.settings import MAX_HISTOGRAM_DEPTH


def depth_ratio(page_views: Column, sessions: Column) -> Column:
    """Return pages per session, rounded to one decimal place."""
    return round_half_even(page_views / sessions, 1)


def pages_per_session(views: DataFrame) -> DataFrame:
    """Compute page views, distinct sessions and their ratio per user and month."""
    totals = views.groupBy(*USER_MONTH).agg(
        count("*").alias("page_views"), count_distinct("session_id").alias("sessions")
    )
    return totals.withColumn(
        "pages_per_session", depth_ratio(totals.page_views, totals.sessions)
    )


def depth_from_usage(usage: DataFrame) -> DataFrame:
    """Compute ``pages_per_session`` and visited ``top_menus`` from the labelled page summary."""
    totals = usage.groupBy(*USER_MONTH, "period", "churned").agg(
        F.sum("views").alias("page_views"),
        F.sum("month_exits").alias("sessions"),
        collect_set("cat1").alias("top_menus"),
    )
    return totals.withColumn(
        "pages_per_session", depth_ratio(totals.page_views, totals.sessions)
    )


def describe_by_class(depths: DataFrame) -> DataFrame:
    """Compute session depth summary statistics, including exact quartiles, per period and class.

    An exact percentile keeps a count per distinct value. Depths are rounded to one decimal place,
    and n distinct values require about n squared views, so cardinality stays low at any scale.
    """
    depth = col("pages_per_session")
    quartiles = percentile(depth, [0.25, 0.5, 0.75])
    return (
        filter_labelled(depths)
        .groupBy(*CLASS_KEY)
        .agg(
            count("*").alias("user_months"),
            avg(depth).alias("mean_depth"),
            stddev_samp(depth).alias("std_depth"),
            F.min(depth).alias("min_depth"),
            quartiles[0].alias("p25"),
            quartiles[1].alias("p50"),
            quartiles[2].alias("p75"),
            F.max(depth).alias("max_depth"),
        )
    )


def session_depth_histogram(
    depths: DataFrame, upper_bound: int = MAX_HISTOGRAM_DEPTH
) -> DataFrame:
    """Count user-months per class and depth bin, with z-scores to compare imbalanced classes."""
    depth = col("pages_per_session")
    counts = (
        filter_labelled(depths)
        .filter(depth < upper_bound)
        .groupBy(*CLASS_KEY, ceil(depth).cast("int").alias("depth_bin"))
        .agg(count("*").alias("user_months"))
    )
    histogram = densify_classes(counts, "depth_bin").fillna({"user_months": 0})
    standardised = z_score(
        col("user_months"), Window.partitionBy(*CLASS_KEY), sample=True
    )
    return histogram.withColumn("z_score", standardised)
