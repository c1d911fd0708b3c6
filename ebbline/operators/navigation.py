"""Analysis of page-to-page transitions within member sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when, zeroifnull

from ebbline.operators.labels import join_labels
from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.recurrence import solve_recurrence
from ebbline.operators.skew import HeavyKeys, lookup
from ebbline.operators.views import SESSION, USER_MONTH, VIEW_ORDER
from ebbline.sources.workspace import materialize

DAMPING = 0.85

_PAGE_KEY = ["graph", "page_code"]


def session_steps(
    views: DataFrame, location_col: str, heavy_keys: HeavyKeys | None
) -> DataFrame:
    """Return each view's ``location_col`` as ``origin`` and the next view's as ``target``.

    The target is null for the last view in a session.
    """
    origins = views.select(*SESSION, *VIEW_ORDER, col(location_col).alias("origin"))
    if heavy_keys:
        # Materialize so the skewed and non-skewed branches do not each scan the log.
        origins = materialize(origins, "views")
    return (
        SkewAwareWindow.split(origins, SESSION, VIEW_ORDER, heavy_keys)
        .with_next("origin", "target")
        .rows()
    )


def category_transitions(steps: DataFrame, labels: DataFrame) -> DataFrame:
    """Count transitions between top-level menus per churn class.

    ``share`` is each pair's fraction of all transitions from its origin within that class.
    """
    category_pair = [col("origin").alias("from_cat1"), col("target").alias("to_cat1")]
    per_user_month = (
        steps.filter(col("target").isNotNull())
        .groupBy(*USER_MONTH, *category_pair)
        .count()
    )
    transitions = (
        join_labels(per_user_month, labels, spread_by=None)
        .groupBy("churned", "from_cat1", "to_cat1")
        .agg(F.sum("count").alias("moves"), count_distinct("user_id").alias("users"))
    )
    outbound_total = F.sum("moves").over(Window.partitionBy("churned", "from_cat1"))
    return transitions.withColumn("share", col("moves") / outbound_total)


def _page_graph(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-page totals and edges joined to their origin's totals, for each ``graph``."""
    origin = col("origin")
    target = col("target")
    count = col("count")
    counts = materialize(steps.groupBy("graph", origin, target).count(), "steps")
    outbound = counts.select(
        "graph",
        origin.alias("page_code"),
        count.alias("views"),
        when(target.isNotNull(), count).alias("moves_out"),
    )
    edges = counts.filter(target.isNotNull())
    inbound = edges.select("graph", target.alias("page_code"), count.alias("moves_in"))
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("views", "moves_in", "moves_out")
    ]
    pages = (
        outbound.unionByName(inbound, allowMissingColumns=True)
        .groupBy(*_PAGE_KEY)
        .agg(*totals)
    )
    origins = pages.withColumnRenamed("page_code", "origin")
    return pages, lookup(
        edges, origins, ["graph", "origin"], "inner", spread_by="target"
    )


def compute_pagerank(steps: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank for each page, using transition counts as edge weights.

    Teleportation and dangling nodes both distribute rank uniformly, so they only scale the
    solution. Scores are computed with a teleport term of 1 per page, then normalized to sum to 1.
    """
    pages, edges = _page_graph(steps.withColumn("graph", lit(0)))
    weighted_edges = edges.select(
        "graph",
        col("target").alias("page_code"),
        col("origin").alias("linked_page"),
        (damping * col("count") / col("moves_out")).alias("weight"),
    )
    raw_scores = solve_recurrence(pages, weighted_edges)
    total = raw_scores.agg(F.sum("value")).first()[0]
    score = col("value") / lit(total)
    return raw_scores.select("page_code", "moves_in", "moves_out", score.alias("score"))


def expected_views_to_exit(steps: DataFrame) -> DataFrame:
    """Compute expected views until exit per churn class and page, including the current view.

    Sessions are modeled as a Markov chain using the transition frequencies observed in each class.
    """
    pages, edges = _page_graph(steps.withColumnRenamed("churned", "graph"))
    weighted_edges = edges.select(
        "graph",
        col("origin").alias("page_code"),
        col("target").alias("linked_page"),
        (col("count") / col("views")).alias("weight"),
    )
    return solve_recurrence(pages, weighted_edges).select(
        col("graph").alias("churned"),
        "page_code",
        "views",
        (col("views") - col("moves_out")).alias("exits"),
        col("value").alias("expected_views"),
    )
