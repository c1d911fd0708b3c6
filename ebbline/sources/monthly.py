"""Month-partitioned tables whose schema may vary between partitions."""

import csv
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ebbline.concurrency import run_concurrently
from ebbline.sources.files import data_files, exists, first_line, join_path, list_folder
from ebbline.sources.routing import SUMMARY_FILE
from ebbline.sources.staging import replacing

_PARTITION_PREFIX = "month="

# Use quoting compatible with pandas and spreadsheets, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def month_path(folder: str, month: date) -> str:
    """Return the Hive-style partition path for a month."""
    return join_path(folder, f"{_PARTITION_PREFIX}{month}")


def list_stored_months(spark: SparkSession, folder: str) -> list[date]:
    """List the months for which a table has partitions."""
    names = [
        entry.name
        for entry in list_folder(spark, folder)
        if entry.name.startswith(_PARTITION_PREFIX)
    ]
    return [date.fromisoformat(name.removeprefix(_PARTITION_PREFIX)) for name in names]


def columns_by_month(
    spark: SparkSession, folder: str, months: Sequence[date] | None = None
) -> dict[date, list[tuple[str, str]]]:
    """Return each month's column names and types, reading one Parquet footer per month."""
    months = list_stored_months(spark, folder) if months is None else months
    readers = [
        partial(spark.read.parquet, month_path(folder, month)) for month in months
    ]
    return {
        month: df.dtypes for month, df in zip(months, run_concurrently(spark, *readers))
    }


def read_months(spark: SparkSession, folder: str) -> DataFrame:
    """Read all Parquet partitions, matching columns by name. Missing columns are null."""
    has_summary_file = exists(spark, join_path(folder, SUMMARY_FILE))
    return spark.read.option("mergeSchema", not has_summary_file).parquet(folder)


def read_selected_months(
    spark: SparkSession, folder: str, months: Iterable[date]
) -> DataFrame:
    """Read only the given months' Parquet partitions, which must have the same columns."""
    paths = [month_path(folder, month) for month in months]
    return spark.read.option("basePath", folder).parquet(*paths)


def group_months_by_columns(
    spark: SparkSession, folder: str, months: Sequence[date]
) -> dict[tuple[str, ...], list[date]]:
    """Group the given months by the column names of their Parquet partitions."""
    groups: dict[tuple[str, ...], list[date]] = {}
    for month, columns in columns_by_month(spark, folder, months).items():
        groups.setdefault(tuple(name for name, _ in columns), []).append(month)
    return groups


def union_months(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, month: acc.unionByName(month, allowMissingColumns=True), dfs
    )


def write_csv(df: DataFrame, folder: str, *, by_month: bool = False) -> None:
    """Overwrite a table with ``df`` as CSV, partitioned by month if ``by_month`` is set."""
    with replacing(df.sparkSession, folder) as staging_path:
        df.write.options(**_CSV_OPTIONS).partitionBy(["month"] if by_month else []).csv(
            staging_path
        )


def read_csv_months(
    spark: SparkSession, folder: str, types: Mapping[str, str]
) -> DataFrame:
    """Read all CSV partitions, matching columns by name. Columns not in ``types`` are strings.

    Files are split across tasks at line boundaries, so values must not contain line breaks.
    """
    paths_by_header: dict[str, list[str]] = {}
    for month in list_stored_months(spark, folder):
        path = month_path(folder, month)
        header = first_line(spark, data_files(spark, path)[0].path)
        paths_by_header.setdefault(header, []).append(path)
    if not paths_by_header:
        paths_by_header[",".join(types)] = []

    def read_partitions(header: str, paths: list[str]) -> DataFrame:
        names = next(csv.reader([header]))
        schema = ", ".join(
            f"`{name or '_c0'}` {types.get(name, 'string')}" for name in names
        )
        return spark.read.options(**_CSV_OPTIONS, basePath=folder).csv(paths, schema)

    return union_months(
        read_partitions(header, paths) for header, paths in paths_by_header.items()
    )
