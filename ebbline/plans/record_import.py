"""Job that imports monthly CSV files with any schema, such as exports with free-text columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    ltrim,
    regexp_extract,
    row_number,
    zeroifnull,
)

from ebbline.errors import DataCheckError
from ebbline.operators import exports
from ebbline.operators.deliveries import OK
from ebbline.operators.exports import PATH_NAME_PATTERN, ExportSpec
from ebbline.operators.records import join_quoted_lines
from ebbline.operators.skew import repartition_by_keys, lookup, store_dimension
from ebbline.settings import MAX_RECORD_LINES
from ebbline.sources.csv_exports import scan_lines
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.workspace import materialize

_FILE_KEY = ["file_month", "file_name"]
_RECORD_COLUMNS = [*_FILE_KEY, "file_record_no", "line_count"]

# Records are numbered in blocks of this many lines, to avoid a window over an entire file.
_BLOCK_LINES = 65_536


def import_csv_records(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    fields: Sequence[str],
    max_record_lines: int = MAX_RECORD_LINES,
    out_dir: str | None = None,
) -> DataFrame:
    """Import a folder's ``*_yyyyMM.csv`` files, with support for multiline quoted fields.

    ``fields`` are matched by header name, and are strings unless given as ``name:int`` or
    ``name:bigint``. Valid records are written as typed rows, partitioned by month and file. Invalid
    records are quarantined with their raw text and rejection reason. Reloading a file overwrites
    its partitions.

    Returns all stored and quarantined records, numbered per month by file name and position.
    """
    out = OutputFolder(spark, out_dir)
    export = ExportSpec.monthly(table, _parse_field_types(fields))
    is_table_file = exports.target_of_file(PATH_NAME_PATTERN, [export]) == table
    records = join_quoted_lines(
        scan_lines(spark, data_dir, is_table_file), max_record_lines
    )
    numbered, headers = _number_records(records.filter(col("line_text") != ""))
    files = materialize(
        exports.describe_files(headers, PATH_NAME_PATTERN, {}, [export]), "files"
    )

    # Identify files by basename, regardless of their source directory.
    basename = regexp_extract("file_name", PATH_NAME_PATTERN.format(export.stem), 0)
    files = files.withColumn("own_name", ltrim(basename, lit("/")))
    validated = exports.validate_lines(numbered, files, [export])
    basenames = files["file_name", "own_name"]
    validated = lookup(
        validated, basenames, ["file_name"], spread_by="line_no", is_small=True
    ).withColumns({"file_name": col("own_name"), "file_record_no": col("line_no") - 1})
    partitions = files.select("file_month", "own_name").collect()
    if len(set(partitions)) < len(partitions):
        raise DataCheckError(f"some files below {data_dir} have the same name")

    # Materialize first, or filtering on status would re-parse each record for every rule.
    validated = materialize(
        validated.select(*_RECORD_COLUMNS, "status", "values", "line_text"),
        "judged-records",
    )
    is_ok = col("status") == OK
    typed = validated.filter(is_ok).select(
        *_RECORD_COLUMNS, *exports.typed_values(export)
    )
    rejects = validated.filter(~is_ok).select(
        *_RECORD_COLUMNS, "status", col("line_text").alias("text")
    )
    stored = out.write_partitions(table, typed, _FILE_KEY, partitions).withColumn(
        "status", lit(OK)
    )
    quarantined = out.write_partitions(
        f"quarantine/{table}", rejects, _FILE_KEY, partitions
    ).drop("text")
    all_records = _number_by_month(
        stored.unionByName(quarantined, allowMissingColumns=True)
    )
    return all_records.select(
        "file_month", "record_no", "line_count", "status", *export.fields
    )


def _parse_field_types(fields: Sequence[str]) -> dict[str, str]:
    types = {
        name: dtype or "string" for name, _, dtype in (f.partition(":") for f in fields)
    }
    if unknown := set(types.values()) - {"string", "int", "bigint"}:
        raise ValueError(
            f"a field is a string, an int or a bigint, not {sorted(unknown)}"
        )
    return types


def _number_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records with ``line_no`` set to the record number, and each file's header."""
    block_key = ["block", "file_name"]
    line_key = ["file_name", "line_no"]
    with_block = records.withColumn("block", expr(f"line_no div {_BLOCK_LINES}"))
    sizes = with_block.groupBy(*block_key).agg(
        count("*").alias("size"), F.min("line_no").alias("top")
    )
    offset = F.sum("size").over(Window.partitionBy("file_name").orderBy("block")) - col(
        "size"
    )
    blocks, is_small = store_dimension(
        sizes.withColumn("before", offset), "record-blocks"
    )
    join_blocks = partial(lookup, spread_by=None, is_small=is_small)

    first_lines = blocks.filter("before = 0").select(
        "file_name", col("top").alias("line_no")
    )
    headers = join_blocks(records, first_lines, line_key, "left_semi").withColumn(
        "line_no", lit(1)
    )
    row_count = blocks.agg(zeroifnull(F.sum("size"))).first()[0]
    with_offsets = join_blocks(
        repartition_by_keys(with_block, block_key, row_count),
        blocks,
        block_key,
        "inner",
    )
    record_no = col("before") + row_number().over(
        Window.partitionBy(*block_key).orderBy("line_no")
    )
    return (
        with_offsets.select("file_name", record_no.alias("line_no"), "line_text"),
        headers,
    )


def _number_by_month(records: DataFrame) -> DataFrame:
    """Add ``record_no``, which numbers records across each month's files in file name order."""
    window = Window.partitionBy("file_month").orderBy("file_name")
    offset = (F.sum("count").over(window) - col("count")).alias("_before")
    file_offsets = materialize(
        records.groupBy(*_FILE_KEY).count().select(*_FILE_KEY, offset), "file-counts"
    )
    with_offsets = lookup(
        records, file_offsets, _FILE_KEY, "inner", spread_by="file_record_no"
    )
    return with_offsets.withColumn("record_no", col("_before") + col("file_record_no"))
