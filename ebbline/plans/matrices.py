"""Jobs that build the user-month feature matrix."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbline.concurrency import run_concurrently
from ebbline.functions.months import MonthRange, Periods
from ebbline.operators.layout import FeatureLayout, Menus
from ebbline.operators.matrix import user_month_matrix
from ebbline.operators.traffic import (
    mask_low_traffic_dwell,
    page_month_users,
    page_monthly_uv,
)
from ebbline.plans.inputs import AppData
from ebbline.settings import LATEST_MONTH, MIN_PAGE_USERS
from ebbline.sources.monthly import (
    group_months_by_columns,
    read_selected_months,
    list_stored_months,
)
from ebbline.sources.outputs import OutputFolder


def user_month_matrix_depth1(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date | None = None,
    snapshot_month: date = LATEST_MONTH,
    min_page_users: int = MIN_PAGE_USERS,
    label_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build each unpaid member's monthly visit, exit share and dwell features per top menu.

    The matrix is written in wide format (one column per metric and menu), partitioned by month,
    and returned with array columns.
    If ``month`` is set, only that month is read and overwritten. Other partitions are backfilled
    with 0 for new menus, and keep the menus that were removed from the catalog.
    If ``label_dir`` is set, labels are read from the ``churn_labels`` output in that directory.
    """
    months = MonthRange.of_length(month, 1) if month else None
    data = AppData(
        spark,
        data_dir,
        snapshot_month=snapshot_month,
        months=months,
        label_dir=label_dir,
    )
    usage, menus = build_matrix_usage(data, min_page_users)
    return store_matrix(OutputFolder(spark, out_dir), usage, menus, 1, months)


def user_month_matrix_depth2(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date | None = None,
    snapshot_month: date = LATEST_MONTH,
    min_page_users: int = MIN_PAGE_USERS,
    label_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build each unpaid member's monthly visit, exit share and dwell features per submenu.

    The matrix is written in wide format (one column per metric and menu), partitioned by month,
    and returned with array columns.
    If ``month`` is set, only that month is read and overwritten. Other partitions are backfilled
    with 0 for new menus, and keep the menus that were removed from the catalog.
    If ``label_dir`` is set, labels are read from the ``churn_labels`` output in that directory.
    """
    months = MonthRange.of_length(month, 1) if month else None
    data = AppData(
        spark,
        data_dir,
        snapshot_month=snapshot_month,
        months=months,
        label_dir=label_dir,
    )
    usage, menus = build_matrix_usage(data, min_page_users)
    return store_matrix(OutputFolder(spark, out_dir), usage, menus, 2, months)


def user_month_matrices(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_month: date = LATEST_MONTH,
    label_dir: str | None = None,
    out_dir: str | None = None,
) -> list[DataFrame]:
    """Fully rebuild the matrices for both depths from a single pass over the log."""
    data = AppData(spark, data_dir, snapshot_month=snapshot_month, label_dir=label_dir)
    write_matrix = partial(
        store_matrix, OutputFolder(spark, out_dir), *build_matrix_usage(data)
    )
    return run_concurrently(
        spark, *(partial(write_matrix, depth, None) for depth in (1, 2))
    )


def build_matrix(
    data: AppData, depth: int, min_page_users: int = MIN_PAGE_USERS
) -> tuple[DataFrame, FeatureLayout]:
    """Return the matrix for all months and its feature layout."""
    usage, menus = build_matrix_usage(data, min_page_users)
    matrix = user_month_matrix(usage, depth, len(menus.at(depth)))
    return matrix, FeatureLayout.for_matrix(menus, depth)


def build_matrix_usage(
    data: AppData, min_page_users: int = MIN_PAGE_USERS
) -> tuple[DataFrame, Menus]:
    """Return the usage data and menus shared by the matrices of both depths.

    Sessions are split at month boundaries, and low-traffic pages are identified per month.
    """
    usage, menus = data.member_usage(data.views, Periods(length=1))
    page_uv = page_monthly_uv(page_month_users(usage), min_page_users)
    return mask_low_traffic_dwell(usage, page_uv), menus


def store_matrix(
    out: OutputFolder,
    usage: DataFrame,
    menus: Menus,
    depth: int,
    months: MonthRange | None,
) -> DataFrame:
    """Overwrite the given month partitions (all if None), and return the full matrix.

    An incremental run keeps all previously stored menus, appended after the current ones.
    """
    name = f"user_month_matrix_depth{depth}"
    spark = out.spark
    if months:
        stored_menus = list(
            dict.fromkeys(f["category"] for f in out.load(f"layouts/{name}") or [])
        )
        menus = menus.followed_by(Menus(stored_menus, stored_menus))
    layout = FeatureLayout.for_matrix(menus, depth)
    wide = layout.widen(user_month_matrix(usage, depth, len(menus.at(depth))))
    if not months:
        stored = out.write_table(name, wide, ["month"])
        out.save(f"layouts/{name}", layout.describe())
        return layout.pack(stored)

    # Save the extended layout first, so later runs see every menu even if this one is interrupted.
    out.save(f"layouts/{name}", layout.describe())
    out.write_months(name, wide, months)
    path = out.path(name)
    for columns, month_group in group_months_by_columns(
        spark, path, list_stored_months(spark, path)
    ).items():
        if list(columns) != wide.drop("month").columns:
            out.write_partitions(
                name, layout.adopt(read_selected_months(spark, path, month_group))
            )
    return layout.pack(out.read(name, wide.schema))
