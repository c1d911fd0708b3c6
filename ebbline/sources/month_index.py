"""An index of the months in each raw file, used to prune files that a run does not need.

File names and statistics cannot be used for this: late rows arrive in later files, and a single
visit dated 1970 makes a file's min/max range useless. Instead, each file's date column is scanned
once, when the file is first seen. Files are identified by path, size and modification time.
Replaced files are reindexed and deleted files are ignored. Only paths are collected to the driver.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_millis,
)

from ebbline.functions.months import MonthRange
from ebbline.functions.parsing import COMPACT_DATE
from ebbline.sources.files import exists, is_folder, join_path
from ebbline.sources.monthly import union_months
from ebbline.sources.schemas import (
    DATE_COLUMN_BY_TABLE,
    SCHEMAS,
    as_ddl,
    conform_columns,
)
from ebbline.sources.tables import literal_table, table_path
from ebbline.sources.workspace import materialize

_FILE_IDENTITY_COLUMNS = ["file", "bytes", "changed"]
_ENTRY_SCHEMA = (
    "file string, bytes bigint, changed bigint, "
    "contents array<struct<file_month: date, month: date, rows: bigint>>"
)


class MonthIndex:
    """The month index of a data folder, stored under ``index_dir`` and refreshed on first use.

    With ``read_only``, new files are still scanned, but their entries are not saved to the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        index_dir: str,
        read_only: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = join_path(index_dir, "month_index")
        self.read_only = read_only
        self._contents: dict[str, DataFrame] = {}
        self._locks = {table: Lock() for table in DATE_COLUMN_BY_TABLE}
        self._requests: dict[str, list[Column]] = defaultdict(list)

    @classmethod
    def within(cls, spark: SparkSession, data_dir: str) -> Self | None:
        """Open the index in ``data_dir``, if any, as read-only. Jobs never write to their input."""
        index = cls(spark, data_dir, data_dir, read_only=True)
        return index if exists(spark, index.folder) else None

    def refresh(self, table: str) -> DataFrame:
        """Index new files and return the index entries for all current files."""
        files_df = self._listing(table)
        entries_df = self._entries(table)
        new_files_df = files_df.join(entries_df, _FILE_IDENTITY_COLUMNS, "left_anti")
        if paths := _collect_paths(new_files_df):
            new_entries_df = new_files_df.join(
                self._count_months(table, paths), "file", "left"
            ).drop("path")
            # Each entry is a single row, so a failure never leaves a file partially indexed.
            index_path = None if self.read_only else join_path(self.folder, table)
            entries_df = entries_df.unionByName(
                materialize(new_entries_df, "entries", index_path)
            )
        indexed_df = files_df.join(
            entries_df.dropDuplicates(_FILE_IDENTITY_COLUMNS), _FILE_IDENTITY_COLUMNS
        )
        return indexed_df.select("path", inline("contents"))

    def contents(self, table: str) -> DataFrame:
        """Return row counts by ``path``, ``file_month`` and ``month`` (null for undated rows)."""
        with self._locks[table]:
            if table not in self._contents:
                self._contents[table] = materialize(self.refresh(table), "month-index")
        return self._contents[table]

    def dated_in(self, table: str, months: MonthRange) -> DataFrame:
        """Read all rows from files that contain at least one row dated in ``months``."""
        return self._files_with(table, months.covers("month"))

    def delivered_in(self, table: str, file_month: date) -> DataFrame:
        """Read all rows from files that contain at least one row of the given monthly delivery."""
        return self._files_with(table, col("file_month") == file_month)

    def deliveries(self) -> DataFrame:
        """Count total and opened files per delivery for the tables requested so far."""

        def get_file_usage(table: str, predicates: Sequence[Column]) -> DataFrame:
            is_requested = array_contains(array(*predicates), True).eqNullSafe(True)
            by_path = self.contents(table).groupBy("path")
            usage_df = by_path.agg(
                collect_set("file_month").alias("months"),
                bool_or(is_requested).alias("opened"),
            )
            file_month = explode("months").alias("file_month")
            return usage_df.select(lit(table).alias("source"), file_month, "opened")

        files_df = union_months(
            get_file_usage(*request) for request in self._requests.items()
        )
        return files_df.groupBy("source", "file_month").agg(
            count("*").alias("files"), count_if("opened").alias("files_opened")
        )

    def _files_with(self, table: str, condition: Column) -> DataFrame:
        self._requests[table].append(condition)
        return self._read(table, _collect_paths(self.contents(table).filter(condition)))

    def _listing(self, table: str) -> DataFrame:
        """List a table's files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(table_path(self.data_dir, table)).select(
            "path",
            col("_metadata.file_path").alias("file"),
            col("length").alias("bytes"),
            unix_millis("modificationTime").alias("changed"),
        )
        return files_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def _entries(self, table: str) -> DataFrame:
        path = join_path(self.folder, table)
        if not exists(self.spark, path):
            return literal_table(self.spark, [], _ENTRY_SCHEMA)
        return (
            self.spark.read.schema(_ENTRY_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def _count_months(self, table: str, paths: Sequence[str]) -> DataFrame:
        month = COMPACT_DATE.parse(
            f"left(replace({DATE_COLUMN_BY_TABLE[table]}, '-'), 6) || '01'"
        )
        file = col("_metadata.file_path").alias("file")
        df = self._read(table, paths).select(file, "file_month", month.alias("month"))
        counts_df = df.groupBy(*df.columns).agg(count("*").alias("rows"))
        contents = collect_list(struct("file_month", "month", "rows")).alias("contents")
        return counts_df.groupBy("file").agg(contents)

    def _read(self, table: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], as_ddl(SCHEMAS[table]))
        root = table_path(self.data_dir, table)
        reader = self.spark.read
        if is_folder(self.spark, root):
            reader = reader.option("basePath", root)
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        return conform_columns(reader.parquet(*escaped_paths), table)


def _collect_paths(files_df: DataFrame) -> list[str]:
    return sorted({row.path for row in files_df.select("path").collect()})
