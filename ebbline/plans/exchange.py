"""Jobs that import CSV exports and export feature tables to CSV."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, to_json

from ebbline.concurrency import run_concurrently
from ebbline.errors import DataCheckError
from ebbline.functions.months import MonthRange
from ebbline.operators import exports
from ebbline.operators.deliveries import LINE_COLUMNS, OK
from ebbline.operators.exports import EXPORTS, ExportSpec
from ebbline.operators.records import join_quoted_lines
from ebbline.plans.inputs import AppData
from ebbline.plans.matrices import build_matrix
from ebbline.settings import FIRST_MONTH, LATEST_MONTH
from ebbline.sources.csv_exports import scan_lines
from ebbline.sources.files import exists, join_path
from ebbline.sources.month_index import MonthIndex
from ebbline.sources.monthly import (
    read_csv_months,
    read_months,
    list_stored_months,
    union_months,
    write_csv,
)
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.tables import read_table, table_path
from ebbline.sources.workspace import materialize

_log = logging.getLogger(__name__)


def import_csv_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_MONTH,
    latest_month: date = LATEST_MONTH,
    only_these_months: bool = False,
    rename: Sequence[str] = (),
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Import CSV exports into the data directory that all other jobs read.

    ``data_dir`` contains either the files or an ``export_lines`` table of their lines. A delivered
    month or sheet overwrites the existing one. Invalid lines are quarantined. Missing or malformed
    deliveries between ``start`` and ``latest_month`` are reported; with ``strict``, they fail the
    run before any data is imported. Returns all stored rows, with values cast to strings.

    In files, quoted fields may span lines; in ``export_lines``, each line is one record. New files
    are added to the directory's month index, so runs over a month range can prune files.

    ``only_these_months`` skips files outside the range, except the points file for the month before
    ``start``, whose points may be posted in ``start``. ``rename`` maps headers as ``source=target``.
    """
    out = OutputFolder(spark, out_dir)
    months = MonthRange.through(start, latest_month)
    files, validated = _validate_exports(
        spark, data_dir, months if only_these_months else None, rename
    )
    validated = materialize(
        validated.hint("rebalance", "target", "file_month"), "judged-lines"
    )
    audit = out.write_table(
        "reports/deliveries", exports.audit_deliveries(files, validated, months)
    )
    out.report("import_csv_exports", _failed_deliveries(audit, strict))

    delivery = coalesce(col("file_month").cast("string"), lit("all")).alias("delivery")
    partitions = files.select("target", delivery).distinct().collect()
    rejects = validated.filter(col("status") != OK).select(
        "target", delivery, *LINE_COLUMNS, "status"
    )
    out.write_partitions(
        "quarantine/export_lines", rejects, ["target", "delivery"], partitions
    )

    def write_export(export: ExportSpec) -> DataFrame:
        name = f"{export.table}.parquet"
        df = exports.extract_raw_rows(validated, export)
        deliveries = [month for target, month in partitions if target == export.table]
        if export.is_monthly:
            stored = out.write_months(name, df, deliveries, by="file_month")
            if deliveries:
                MonthIndex(spark, out.folder, out.folder).refresh(export.table)
        else:
            should_write = deliveries or not exists(spark, out.path(name))
            sheet = (
                out.write_table(name, df) if should_write else out.read(name, df.schema)
            )
            stored = sheet.withColumnRenamed("row_no", "row_seq")
        values = array(*(col(field).cast("string") for field in export.fields))
        return stored.select(
            lit(export.table).alias("target"), "row_seq", values.alias("fields")
        )

    return union_months(
        run_concurrently(spark, *(partial(write_export, export) for export in EXPORTS))
    )


def export_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_MONTH,
    latest_month: date = LATEST_MONTH,
    rename: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Report missing, empty or malformed CSV exports and the location of the first invalid line.

    With ``strict``, raise ``DataCheckError`` if an expected delivery is missing or malformed.
    """
    files, validated = _validate_exports(spark, data_dir, None, rename)
    audit = exports.audit_deliveries(
        files, validated, MonthRange.through(start, latest_month)
    )
    if strict:
        audit = materialize(audit, "deliveries")
        _failed_deliveries(audit, strict)
    return audit


def export_csv(
    spark: SparkSession, data_dir: str, *, table: str, out_dir: str
) -> DataFrame:
    """Export a job's output table from ``data_dir`` to CSV, preserving any monthly partitioning.

    CSV does not support arrays, so array columns are serialised as JSON.
    """
    source = join_path(data_dir, table)
    df = read_months(spark, source)
    json_columns = {
        name: to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    csv_df = df.withColumns(json_columns)
    write_csv(
        csv_df,
        join_path(out_dir, "csv", table),
        by_month=bool(list_stored_months(spark, source)),
    )
    return csv_df


def export_matrix_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = 1,
    snapshot_month: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the user-month matrix as monthly and consolidated CSV for tools outside Spark."""
    data = AppData(spark, data_dir, snapshot_month=snapshot_month)
    csv_dir = OutputFolder(spark, out_dir).path("csv", f"matrix_depth{depth}")
    matrix, layout = build_matrix(data, depth)
    wide_df = layout.widen(matrix)
    write_csv(wide_df, join_path(csv_dir, "monthly"), by_month=True)
    consolidated_df = read_csv_months(
        spark, join_path(csv_dir, "monthly"), dict(wide_df.dtypes)
    )
    write_csv(consolidated_df, join_path(csv_dir, "consolidated"))
    return layout.pack(consolidated_df.to(wide_df.schema.toNullable()))


def _validate_exports(
    spark: SparkSession, data_dir: str, months: MonthRange | None, rename: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return file metadata and lines with their validation status for ``months`` (all if None)."""
    is_table = exists(spark, table_path(data_dir, "export_lines"))
    name_pattern = (
        exports.DELIVERED_NAME_PATTERN if is_table else exports.PATH_NAME_PATTERN
    )
    file_filter = exports.is_needed_for(months, name_pattern) if months else lit(True)
    if is_table:
        lines = read_table(spark, data_dir, "export_lines").filter(file_filter)
    else:
        lines = join_quoted_lines(scan_lines(spark, data_dir, file_filter))
    header_mapping = dict(pair.rsplit("=", 1) for pair in rename)
    files = materialize(
        exports.describe_files(lines, name_pattern, header_mapping), "files"
    )
    return files, exports.validate_lines(lines, files)


def _failed_deliveries(audit: DataFrame, strict: bool) -> dict[str, list[str]]:
    """Collect missing or malformed expected deliveries; the month range keeps the result small."""
    failed = {"absent": [], "malformed": []}
    for row in sorted(
        audit.filter(col("expected") & col("verdict").isin(*failed)).collect()
    ):
        failed[row.verdict].append(f"{row.target} {row.delivery}")
    if any(failed.values()):
        if strict:
            raise DataCheckError(f"some exports cannot be relied on: {failed}")
        _log.warning("some exports cannot be relied on: %s", failed)
    return failed
