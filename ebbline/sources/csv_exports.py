"""Read CSV exports as numbered lines. Files of any size are split across tasks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from ebbline.operators.skew import lookup
from ebbline.sources.workspace import materialize

_SPLIT_KEY = ["file_name", "split"]


def scan_lines(spark: SparkSession, folder: str, file_filter: Column) -> DataFrame:
    """Recursively read a folder's CSV files as ``file_name``, ``line_no`` and ``line_text``.

    ``file_name`` is the full path. Files that do not match ``file_filter`` are not opened. Lines
    are split on LF and keep any CR, which may belong to a quoted field.
    """
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]*"}
    text_df = spark.read.text(folder, lineSep="\n", **read_options)
    raw_lines = text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )
    # Evaluate ``file_filter`` on the file listing; on the scan it would run for every line.
    listing = spark.read.load(folder, "binaryFile", **read_options)
    files_df = listing.selectExpr("_metadata.file_path AS file_name").withColumn(
        "is_wanted", file_filter
    )
    if excluded_files := [
        name for name, is_included in files_df.collect() if not is_included
    ]:
        raw_lines = raw_lines.filter(~col("file_name").isin(excluded_files))
    lines = materialize(
        raw_lines.withColumn("id", monotonically_increasing_id()), "lines"
    )
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.max("id").alias("last_id"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = materialize(
        splits.select(*_SPLIT_KEY, (last_line_no - col("last_id")).alias("shift")),
        "splits",
    )
    joined_df = lookup(lines, offsets, _SPLIT_KEY, "inner", spread_by="id")
    return joined_df.select(
        "file_name", (col("id") + col("shift")).alias("line_no"), "line_text"
    )
