"""Churn odds ratios for top menu visits."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, explode, sort_array

from ebbline.models.logistic import LogisticModel
from ebbline.operators.views import USER_MONTH
from ebbline.sources.tables import literal_table


def visit_patterns(visits: DataFrame) -> DataFrame:
    """Return the ``count`` of user-months per label and set of ``visited`` top menu positions.

    Fitting on these weighted patterns is equivalent to fitting on user-months, and much cheaper.
    """
    visited = sort_array(collect_set("position_d1")).alias("visited")
    return (
        visits.groupBy(*USER_MONTH, "churned")
        .agg(visited)
        .groupBy("visited", "churned")
        .count()
    )


def odds_by_menu(patterns: DataFrame, top_menus: Sequence[str]) -> DataFrame:
    """Return each menu's visitor counts and odds ratio from a logistic regression on all menus.

    Odds ratios are null unless both classes are present.
    """
    menu_by_position = dict(enumerate(top_menus, start=1))
    odds_ratios = {}
    if patterns.select("churned").distinct().count() == 2:
        visit_flags = {
            menu: array_contains("visited", n).cast("int")
            for n, menu in menu_by_position.items()
        }
        model = LogisticModel.fit(
            patterns, visit_flags, tolerance=1e-12, copies="count"
        )
        odds_ratios = {menu: math.exp(weight) for menu, weight in model.weights.items()}
    menus = literal_table(
        patterns.sparkSession,
        [
            (position, menu, odds_ratios.get(menu))
            for position, menu in menu_by_position.items()
        ],
        "position int, cat1 string, odds_ratio double",
    )
    totals = (
        patterns.withColumn("position", explode("visited"))
        .groupBy("position")
        .agg(
            F.sum("count").alias("user_months"),
            F.sum(col("count") * col("churned")).alias("churned_months"),
        )
    )
    count_columns = ["user_months", "churned_months"]
    menu_stats = menus.join(totals, "position", "left").fillna(0, count_columns)
    return menu_stats.select("cat1", *count_columns, "odds_ratio")
