"""Connected components of an edge list.

Components are found by alternating the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in the component size, and the number of edges never grows.

Each edge is a row of ``high`` and ``low``, the larger and the smaller of its two node ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from ebbline.operators.skew import lookup
from ebbline.sources.workspace import materialize


def component_roots(edges: DataFrame, node_column: str, root_column: str) -> DataFrame:
    """Map each node (``node_column``) to the smallest id in its component (``root_column``).

    Root nodes have no row of their own.
    """
    edges = materialize(edges.filter(col("high") != col("low")).distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges.select(col("high").alias(node_column), col("low").alias(root_column))


def _smallest_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest lower neighbour, if any."""
    joined = lookup(
        edges, _smallest_neighbours(edges, "low"), ["low"], spread_by="high"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each ``high`` node and its other lower neighbours to its smallest neighbour."""
    joined = lookup(
        edges, _smallest_neighbours(edges, "high"), ["high"], spread_by="low"
    )
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, which leads to its root."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("down"), count("*").alias("links")
    )
    return degrees.filter((col("down") > 0) & (col("links") > 1)).isEmpty()
