"""Populate several monthly tables in a single write, so their shared input is read only once.

Rows are partitioned by a column that identifies their target table, and each table's partitions are
then moved into place. Every file contains the columns of all tables. A summary file declares each
table's own schema; the other tables' columns are null and take up negligible space.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.sources.files import join_path, list_folder, rename, write_bytes
from ebbline.sources.staging import publish, staging_folder

# Parquet readers take a table's schema from this file, if there is one.
SUMMARY_FILE = "_common_metadata"

_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_ROUTE, _MONTH = "route", "route_month"


@dataclass(frozen=True)
class Route:
    """A target table's path, row filter, columns and month partition column."""

    path: str
    condition: Column
    columns: Sequence[str]
    month: str


def write_routed(
    df: DataFrame, routes: Sequence[Route], *metrics: Column
) -> dict[str, Any]:
    """Overwrite each route's table and return the named metrics for the written rows.

    Each row goes to the first matching route; an unmatched row fails the write. No table is
    published until all are written. Metrics are observed in the write tasks, where Spark counts
    each task once regardless of retries.
    """
    spark = df.sparkSession
    route_ids = [
        when(route.condition, route_id) for route_id, route in enumerate(routes)
    ]
    months = [
        when(col(_ROUTE) == n, col(route.month)) for n, route in enumerate(routes)
    ]
    routed_df = df.withColumn(
        _ROUTE, coalesce(*route_ids, raise_error("a row has no route"))
    )
    rebalanced_df = routed_df.withColumn(_MONTH, coalesce(*months)).hint(
        "rebalance", _ROUTE, _MONTH
    )
    observation = Observation()
    with staging_folder(spark, routes[0].path) as staging_path:
        rebalanced_df.observe(observation, *metrics).write.partitionBy(
            _ROUTE, _MONTH
        ).parquet(staging_path)
        folders = [
            join_path(staging_path, f"{_ROUTE}={route_id}")
            for route_id in range(len(routes))
        ]
        for folder, route in zip(folders, routes):
            _finalize_table(
                spark, folder, route.month, df.select(*route.columns).schema
            )
        for folder, route in zip(folders, routes):
            publish(spark, folder, route.path)
    return observation.get


def _finalize_table(
    spark: SparkSession, folder: str, month: str, schema: StructType
) -> None:
    """Rename a route's partitions to use its month column and write its schema summary file."""
    partitions = list_folder(spark, folder)
    for entry in partitions:
        rename(
            spark, entry.path, join_path(folder, entry.name.replace(_MONTH, month, 1))
        )
    data_schema = StructType(
        [field for field in schema if not (partitions and field.name == month)]
    )
    arrow_schema = to_arrow_schema(data_schema).with_metadata(
        {_SPARK_SCHEMA_KEY: data_schema.json()}
    )
    buffer = pa.BufferOutputStream()
    pq.write_metadata(arrow_schema, buffer)
    write_bytes(spark, join_path(folder, SUMMARY_FILE), buffer.getvalue().to_pybytes())
