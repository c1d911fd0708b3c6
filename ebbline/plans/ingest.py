"""Jobs that ingest raw lines from delivered CSV files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions.months import MonthRange
from ebbline.operators import deliveries
from ebbline.operators.deliveries import LINE_COLUMNS, OK
from ebbline.settings import FIRST_MONTH, LATEST_MONTH
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.tables import read_table
from ebbline.sources.workspace import materialize

_FILE_PARTITION_COLUMNS = ("file_month", "file_name")


def ingest_applog_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write valid lines from page-view files as typed rows and quarantine the rest."""
    lines = read_table(spark, data_dir, "landing_lines")
    out = OutputFolder(spark, out_dir)
    return _write_lines(out, lines, "applog", deliveries.parse_applog_lines(lines))


def ingest_member_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write valid lines from member files as typed rows and quarantine the rest.

    Columns are resolved by name to handle schema drift. A missing column rejects the whole file.
    """
    lines = read_table(spark, data_dir, "landing_lines")
    out = OutputFolder(spark, out_dir)
    return _write_lines(out, lines, "member", deliveries.parse_member_lines(lines))


def ingest_mission_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write valid lines from points files as typed rows and quarantine the rest."""
    lines = read_table(spark, data_dir, "landing_lines")
    out = OutputFolder(spark, out_dir)
    return _write_lines(out, lines, "mission", deliveries.parse_mission_lines(lines))


def month_bundle_check(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_MONTH,
    latest_month: date = LATEST_MONTH,
) -> DataFrame:
    """Check that all files required for each monthly run were delivered."""
    lines = read_table(spark, data_dir, "landing_lines")
    return deliveries.check_month_readiness(
        lines, MonthRange.through(start, latest_month)
    )


def _write_lines(
    out: OutputFolder, lines: DataFrame, kind: str, parsed: DataFrame
) -> DataFrame:
    """Write lines partitioned by source file, so re-ingesting a file overwrites its partition."""
    name = f"{kind}_lines"
    parsed = materialize(parsed.hint("rebalance", "file_name"), "lines")
    is_valid = col("status") == OK
    rejects = parsed.filter(~is_valid).select(
        "line_id", "file_month", *LINE_COLUMNS, "status"
    )
    files = deliveries.delivered_files(lines, kind).collect()
    out.write_partitions(
        name,
        parsed.filter(is_valid).drop("status", "line_text"),
        _FILE_PARTITION_COLUMNS,
        files,
    )
    out.write_partitions(f"quarantine/{name}", rejects, _FILE_PARTITION_COLUMNS, files)
    out.report(name, dict(parsed.groupBy("status").count().collect()))
    return parsed.drop(*LINE_COLUMNS)
