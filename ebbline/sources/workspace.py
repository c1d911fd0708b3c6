"""Scratch tables in the folder that the cluster names in ``spark.checkpoint.dir``.

Jobs cut their lineage by writing Parquet there. Unlike cached blocks, such a table outlives any
executor, and later steps read only the columns they need from it.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.files import hadoop_path, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PROCESS_FOLDER = f"ebbline-{uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ebbline-")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return join_path(
        _shared_folder(spark), _PROCESS_FOLDER, f"{label}-{uuid4().hex[:12]}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch path and delete it on exit."""
    path = scratch_folder(spark, label)
    try:
        yield path
    finally:
        file_system, fs_path = hadoop_path(spark, path)
        file_system.delete(fs_path, True)


def materialize(rows: DataFrame, label: str, within: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    ``within`` sets the parent folder, such as a temporary folder for a short-lived table.
    """
    spark = rows.sparkSession
    name = f"{label}-{uuid4().hex[:12]}"
    path = join_path(within, name) if within else scratch_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], buckets: int, label: str
) -> DataFrame:
    """Materialize ``rows`` as a scratch table bucketed by ``keys``.

    This avoids a shuffle when grouping by a superset of the keys, or joining on exactly these keys
    to an identically bucketed table. Spark reads bucket metadata only from its catalog, so the
    table is registered there until its scan is resolved. Dropping it leaves the files in place.
    """
    spark = rows.sparkSession
    name = f"ebbline_scratch_{uuid4().hex}"
    writer = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
    file_system, fs_path = hadoop_path(spark, scratch_folder(spark, label))
    writer.saveAsTable(
        name, "parquet", path=file_system.makeQualified(fs_path).toString()
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables, invalidating any DataFrames that read from them."""
    file_system, fs_path = hadoop_path(
        spark, join_path(_shared_folder(spark), _PROCESS_FOLDER)
    )
    file_system.delete(fs_path, True)
