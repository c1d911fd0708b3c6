"""Incremental month close that reads only the required source files, not the full history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, lit, sort_array

from ebbline.concurrency import run_concurrently
from ebbline.functions.months import MonthRange, Periods
from ebbline.operators.validation import collect_bounded
from ebbline.plans.cohorts import store_report
from ebbline.plans.inputs import AppData
from ebbline.plans.labels import store_labels
from ebbline.plans.matrices import build_matrix_usage, store_matrix
from ebbline.plans.rebuild import member_month_overview
from ebbline.plans.restart import store_session_months
from ebbline.plans.session_store import SessionStore
from ebbline.settings import LATEST_MONTH
from ebbline.sources.month_index import MonthIndex
from ebbline.sources.monthly import union_months
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.schemas import DATE_COLUMN_BY_TABLE


def delivered_months(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Index the raw files and count rows by source, file month and event month.

    Only files not yet indexed in ``out_dir`` are read. The month is null for rows whose date has
    no valid month prefix. Pass the directory as ``--index-dir`` to use the index in other jobs.
    """
    index = MonthIndex(spark, data_dir, OutputFolder(spark, out_dir).folder)

    def count_rows(table: str) -> DataFrame:
        files = index.contents(table).withColumn("source", lit(table))
        return files.groupBy("source", "file_month", "month").agg(
            F.sum("rows").alias("dated_rows")
        )

    return union_months(
        run_concurrently(
            spark, *(partial(count_rows, table) for table in DATE_COLUMN_BY_TABLE)
        )
    )


def close_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date,
    snapshot_month: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one month's labels, matrices and sessions, and the report for its period.

    Reads only the snapshot's member file and the raw files with rows for the month, its period or
    the next month (needed for labels), including late-arriving rows. A rerun overwrites the month
    and the period. Other months are kept and extended with any new menus and attribute codes.

    The result summarizes the stored data and source log files for each user in the matrix.
    """
    if month >= snapshot_month:
        raise ValueError(
            f"{month:%Y-%m} cannot be labelled before a later month is delivered"
        )
    out = OutputFolder(spark, out_dir)
    index = MonthIndex(spark, data_dir, out.folder)
    load_data = partial(
        AppData, spark, data_dir, snapshot_month=snapshot_month, index=index
    )
    month_range = MonthRange.of_length(month, 1)
    periods = Periods.around(month)
    data = load_data(months=month_range)

    def store_matrices() -> list[DataFrame]:
        usage, menus = build_matrix_usage(data)
        return [store_matrix(out, usage, menus, depth, month_range) for depth in (1, 2)]

    labels, matrices, report, _ = run_concurrently(
        spark,
        partial(
            store_labels,
            load_data(months=MonthRange.of_length(month, 2)),
            out,
            month_range,
            month_range,
        ),
        store_matrices,
        partial(store_report, load_data(months=periods.span), out, periods),
        partial(store_session_months, load_data, out, [month]),
    )
    _report_deliveries(out, index, month)

    in_month = col("month") == month
    month_tables = [
        table.filter(in_month) for table in (*matrices, SessionStore(out).read())
    ]
    new_labels = labels.filter(in_month).select(
        "user_id", col("churned").alias("fresh_churned")
    )
    log_files = sort_array(collect_set("file_month")).alias("log_files")
    return (
        member_month_overview(*month_tables, report)
        .join(new_labels, "user_id", "left")
        .join(data.views.groupBy("user_id").agg(log_files), "user_id")
        .select(
            "user_id",
            "churned",
            "fresh_churned",
            "pages_per_session",
            "visited",
            "exit_share",
            "dwell",
            "submenus",
            "sessions",
            "session_views",
            "session_points",
            "class_views",
            "log_files",
        )
    )


def _report_deliveries(out: OutputFolder, index: MonthIndex, month: date) -> None:
    summary: dict[str, list[str]] = {"opened": [], "skipped": []}
    delivery_name = concat_ws(
        " ", "source", col("file_month").cast("string").substr(1, 7)
    )
    deliveries = index.deliveries().select(delivery_name, "files_opened")
    for delivery, files_opened in sorted(collect_bounded(deliveries, "deliveries")):
        summary["opened" if files_opened else "skipped"].append(delivery)
    out.report(f"close_month_{month:%Y-%m}", summary)
