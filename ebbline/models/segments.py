"""K-means clustering of members by top menu usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    element_at,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from ebbline.errors import ConvergenceError
from ebbline.functions.vectors import array_sum, dense_vector

SEGMENTS = 5

_SEED = 1


def menu_shares(menu_views: DataFrame, num_menus: int) -> DataFrame:
    """Return each user's total ``categorised_views`` and each menu's share of that total.

    The input has a ``count`` of views per user and ``position_d1``.
    """
    users = menu_views.groupBy("user_id").agg(
        F.sum("count").alias("categorised_views"),
        collect_list(struct("position_d1", "count")).alias("cells"),
    )
    shares = transform("cells.count", lambda views: views / col("categorised_views"))
    vector = dense_vector(col("cells.position_d1"), shares, num_menus)
    return users.select("user_id", "categorised_views", vector.alias("shares"))


def segment_users(
    users: DataFrame, num_segments: int = SEGMENTS, max_iterations: int = 2_000
) -> DataFrame:
    """Replace ``shares`` with a k-means ``segment`` and the ``distance`` to its centroid.

    Segments are numbered from 1 by descending size. Raises ``ConvergenceError`` if the fit does
    not converge.
    """
    passthrough_columns = [name for name in users.columns if name != "shares"]
    if users.isEmpty():
        return users.select(
            *passthrough_columns, lit(1).alias("segment"), lit(0.0).alias("distance")
        )
    features_df = users.withColumn("features", array_to_vector(col("shares")))
    model = KMeans(k=num_segments, seed=_SEED, maxIter=max_iterations).fit(features_df)
    if model.summary.numIter >= max_iterations:
        raise ConvergenceError(
            f"the segments were still moving after {max_iterations} steps"
        )
    predictions = model.transform(features_df)
    clusters = (
        predictions.groupBy("prediction")
        .agg(
            count("*").alias("size"),
            F.min("user_id").alias("first_user"),
            vector_to_array(Summarizer.mean(col("features"))).alias("mean"),
        )
        .orderBy(desc("size"), "first_user")
        .take(num_segments)
    )
    cluster_ids_by_size = lit([cluster.prediction for cluster in clusters])
    segment = array_position(cluster_ids_by_size, col("prediction")).cast("int")
    centroid = element_at(lit([cluster.mean for cluster in clusters]), segment)
    squared_diffs = zip_with(
        "shares", centroid, lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(array_sum(squared_diffs))
    return predictions.select(
        *passthrough_columns, segment.alias("segment"), distance.alias("distance")
    )
