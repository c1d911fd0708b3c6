"""Comparison of retained and churned members by top menu.

Windows in this module run over aggregates with at most one row per period, class and menu.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    desc,
    explode,
    row_number,
    struct,
    try_divide,
    when,
)

from ebbline.functions.numeric import min_max, percentage, round_half_even, z_score
from ebbline.settings import TOP_CATEGORIES

CLASS_KEY = ("period", "churned")

_CLASS_MENU_KEY = [*CLASS_KEY, "cat1"]


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null churn label."""
    return df.filter(col("churned").isNotNull())


def _filter_labelled_with_menu(usage: DataFrame) -> DataFrame:
    return filter_labelled(usage).filter(col("cat1").isNotNull())


def densify_classes(metrics: DataFrame, dimension: str) -> DataFrame:
    """Add null-filled rows for missing combinations of class and ``dimension`` in each period."""
    value_columns = [
        name for name in metrics.columns if name not in (*CLASS_KEY, dimension)
    ]
    classes = collect_set("churned").over(Window.partitionBy("period"))
    exploded = metrics.withColumn("classes", classes).withColumn(
        "class", explode("classes")
    )
    class_values = when(col("class") == col("churned"), struct(*value_columns))
    return (
        exploded.groupBy("period", "class", dimension)
        .agg(F.max(class_values).alias("values"))
        .select("period", col("class").alias("churned"), dimension, "values.*")
    )


def class_category_reach(usage: DataFrame) -> DataFrame:
    """Compute mean monthly unique visitors per class and menu, raw and normalised per class."""
    return _reach(
        _filter_labelled_with_menu(usage)
        .select(*_CLASS_MENU_KEY, "month", "user_id")
        .distinct()
    )


def reach_of_user_months(user_months: DataFrame) -> DataFrame:
    """Compute ``class_category_reach`` from user-month rows that list the ``top_menus`` visited."""
    return _reach(filter_labelled(user_months).withColumn("cat1", explode("top_menus")))


def _reach(visitors: DataFrame) -> DataFrame:
    monthly_counts = visitors.groupBy(*_CLASS_MENU_KEY, "month").agg(
        count("*").alias("users")
    )
    repartitioned = monthly_counts.repartition("period")
    reach = repartitioned.groupBy(*_CLASS_MENU_KEY).agg(
        count("*").cast("int").alias("months"),
        round_half_even(avg("users"), 1).alias("mean_uv"),
    )
    mean_uv = col("mean_uv")
    class_window = Window.partitionBy(*CLASS_KEY)
    return reach.withColumns(
        {
            "z_score": z_score(mean_uv, class_window),
            "min_max": min_max(mean_uv, class_window),
        }
    )


def class_comparison(usage: DataFrame, reach: DataFrame) -> DataFrame:
    """Compute views, reach, share of the class's exits and mean dwell per class and menu."""
    sum_columns = ["views", "exits", "dwell_views", "dwell_seconds"]
    totals = (
        _filter_labelled_with_menu(usage)
        .groupBy(*_CLASS_MENU_KEY)
        .agg(*[F.sum(c).alias(c) for c in sum_columns])
    )
    metrics = totals.join(reach.select(*_CLASS_MENU_KEY, "mean_uv"), _CLASS_MENU_KEY)
    class_exits = F.sum("exits").over(Window.partitionBy(*CLASS_KEY))
    return (
        densify_classes(metrics, "cat1")
        .fillna(0, sum_columns)
        .select(
            *_CLASS_MENU_KEY,
            "views",
            "mean_uv",
            percentage(col("exits"), class_exits).alias("exit_share"),
            "dwell_views",
            try_divide("dwell_seconds", "dwell_views").alias("mean_dwell"),
        )
    )


def _unpivot_metrics(comparison: DataFrame, uv_column: str) -> DataFrame:
    """Unpivot to one row per class, menu and metric, dropping null values."""
    metric_columns = [
        col(uv_column).alias("uv"),
        "exit_share",
        col("mean_dwell").alias("dwell"),
    ]
    unpivoted = comparison.unpivot(
        _CLASS_MENU_KEY, metric_columns, "metric", "metric_value"
    )
    return unpivoted.filter(col("metric_value").isNotNull())


def top_categories(comparison: DataFrame, top_n: int = TOP_CATEGORIES) -> DataFrame:
    """Return each class's ``top_n`` menus by reach, exit share and dwell."""
    rank_window = Window.partitionBy(*CLASS_KEY, "metric").orderBy(
        desc("metric_value"), "cat1"
    )
    rank_no = row_number().over(rank_window).alias("rank_no")
    ranked = _unpivot_metrics(comparison, "mean_uv").select(
        *CLASS_KEY, "metric", rank_no, "cat1", "metric_value"
    )
    return ranked.filter(col("rank_no") <= top_n)


def class_contrasts(
    comparison: DataFrame, reach: DataFrame, scaling: str = "z_score"
) -> DataFrame:
    """Pivot the two classes into columns per metric and menu, and add their signed difference.

    The churned class is much smaller, so reach is compared after normalising it within each
    class; ``scaling`` is ``z_score`` or ``min_max``.
    """
    if scaling not in ("z_score", "min_max"):
        raise ValueError(f"reach is scaled by z_score or min_max, not {scaling!r}")
    metrics = comparison.join(
        reach.select(*_CLASS_MENU_KEY, scaling), _CLASS_MENU_KEY, "left"
    )
    value = col("metric_value")
    churned = col("churned")
    return (
        _unpivot_metrics(metrics, scaling)
        .groupBy("period", "metric", "cat1")
        .agg(
            F.max(when(churned == 0, value)).alias("retained_value"),
            F.max(when(churned == 1, value)).alias("churned_value"),
        )
        .withColumn("retained_lead", col("retained_value") - col("churned_value"))
    )


def rank_contrasts(contrasts: DataFrame) -> DataFrame:
    """Rank menus by absolute difference between classes, per period, metric and leading class."""
    signed_diff = col("retained_lead")
    rank_window = Window.partitionBy("period", "metric", "leader").orderBy(
        desc("difference"), "cat1"
    )
    return (
        contrasts.withColumn(
            "leader", when(signed_diff > 0, "retained").otherwise("churned")
        )
        .withColumn("difference", round_half_even(F.abs(signed_diff), 6))
        .filter(col("difference") > 0)
        .withColumn("rank_no", row_number().over(rank_window))
        .drop("retained_lead")
    )
