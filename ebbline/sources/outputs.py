"""Read and write the tables and reports in a job's output folder."""

import logging
import re
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ebbline.concurrency import run_concurrently
from ebbline.sources.files import join_path, list_folder, read_json, write_json
from ebbline.sources.keyed_table import KeyedTable
from ebbline.sources.staging import recover, replacing, replacing_partitions
from ebbline.sources.tables import literal_table
from ebbline.sources.workspace import scratch_folder

_log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class OutputFolder:
    """Named Parquet tables and JSON documents under one folder.

    Defaults to a new scratch folder, which is convenient for ad hoc runs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "output")

    def path(self, *names: str) -> str:
        """Return the path of a table or document in this folder."""
        return join_path(self.folder, *names)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table with all columns, including partition columns, in schema order.

        Any interrupted swap is recovered first, so no other job may be writing to the table.
        """
        recover(self.spark, self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .to(schema.toNullable())
        )

    def write_table(
        self, name: str, df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table with ``df`` and return a DataFrame that reads it back.

        The old table stays readable until the new one is complete, and is then archived.
        """
        with replacing(self.spark, self.path(name)) as staging_path:
            df.write.partitionBy(*by).parquet(staging_path)
        return self.read(name, df.schema)

    def write_months(
        self, name: str, df: DataFrame, months: Iterable[date] | None, by: str = "month"
    ) -> DataFrame:
        """Overwrite the given months, or all months if None, and return the whole table."""
        if months is None:
            return self.write_table(name, df, [by])
        return self.write_partitions(
            name, df, [by], owned=[(month,) for month in months]
        )

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        by: Sequence[str] = ("month",),
        owned: Iterable[Sequence] = (),
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and return the whole table.

        ``owned`` lists the values of ``by`` that the run is responsible for. Those that get no rows
        are truncated, so a rerun leaves no stale data. Other partitions are unchanged.

        The partitions are staged and then committed atomically. After a failure, the next run sees
        either all the old partitions or all the new ones. Replaced partitions are archived.
        """
        if not by:
            raise ValueError(
                "partitions need a column; write_table replaces a whole table"
            )
        spark, table_path = self.spark, self.path(name)
        with replacing_partitions(spark, table_path) as staging_path:
            df.write.partitionBy(*by).parquet(staging_path)
            for values in owned:
                old_path, new_path = (
                    _partition_folder(root, by, values)
                    for root in (table_path, staging_path)
                )
                if not list_folder(spark, new_path) and list_folder(spark, old_path):
                    _empty_partition_df(df, by).write.parquet(new_path)
        return self.read(name, df.schema)

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Open or create a table that supports upserts."""
        return KeyedTable(self.spark, self.path(name), schema, keys)

    def save(self, name: str, document: Any) -> None:
        """Save a small document as ``<name>.json``."""
        write_json(self.spark, self.path(f"{name}.json"), document)

    def load(self, name: str) -> Any | None:
        """Load a saved document, or return None if there is none."""
        return read_json(self.spark, self.path(f"{name}.json"))

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log a job's metrics and save them as ``reports/<name>.json``."""
        _log.info("%s: %s", name, metrics)
        self.save(f"reports/{name}", metrics)


def write_partitions_separately(
    df: DataFrame, folder: str, by: str, values: Sequence[str | None]
) -> None:
    """Run a separate write for each partition value, given as a string.

    ``df`` should be read from a table with the same partitioning. A single partitioned write would
    first sort all rows in each task.
    """

    def write_partition(value: str | None) -> None:
        partition_df = df.filter(col(by).cast("string").eqNullSafe(value)).drop(by)
        partition_df.write.parquet(
            _partition_folder(folder, [by], [value or _NULL_PARTITION])
        )

    if not values:
        df.limit(0).write.partitionBy(by).parquet(folder)
    run_concurrently(
        df.sparkSession, *(partial(write_partition, value) for value in values)
    )


def overwrite_partitions(
    df: DataFrame, table_path: str, by: Sequence[str], owned: Iterable[Sequence]
) -> None:
    """Overwrite partitions like ``OutputFolder.write_partitions``, without retaining old rows.

    A failure mid-write can lose a partition, so the caller must be able to write it again.
    """
    spark = df.sparkSession
    recover(spark, table_path)
    folders = [_partition_folder(table_path, by, values) for values in owned]
    files_before = {folder: list_folder(spark, folder) for folder in folders}
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(table_path)
    for folder, files in files_before.items():
        if files and files == list_folder(spark, folder):
            _empty_partition_df(df, by).write.mode("overwrite").parquet(folder)


def _empty_partition_df(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return an empty DataFrame that preserves a truncated partition's schema for readers."""
    return literal_table(df.sparkSession, [], df.drop(*by).schema)


def _partition_folder(table_path: str, by: Sequence[str], values: Sequence) -> str:
    return join_path(table_path, *map(_partition_name, by, values))


def _partition_name(column: str, value: Any) -> str:
    """Return a partition's folder name, escaping the same characters as Spark."""
    escaped = re.sub(
        r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", _percent_encode, str(value)
    )
    return f"{column}={escaped}"


def _percent_encode(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"
