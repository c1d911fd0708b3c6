"""Approximate aggregation jobs for dashboards, trading a small error for bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.months import MonthRange
from ebbline.operators import sketches
from ebbline.operators.catalog import in_top_menus
from ebbline.operators.labels import join_labels
from ebbline.plans.inputs import AppData
from ebbline.settings import FIRST_MONTH, LATEST_MONTH, LOOKBACK_MONTHS
from ebbline.sources.outputs import OutputFolder


def approx_page_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly unique visitors per page, with memory use independent of the user count."""
    return sketches.approx_page_uv(AppData(spark, data_dir).views)


def approx_period_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    window_months: int = LOOKBACK_MONTHS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write visitor sketches by month and top-level menu and estimate reach per lookback window."""
    data = AppData(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    monthly_sketches = sketches.visitor_sketches(
        in_top_menus(data.views, data.pages), "cat1"
    )
    stored = out.write_table("visitor_sketches", monthly_sketches, ["month"])
    return out.write_table(
        "approx_period_reach", sketches.window_reach(stored, window_months)
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell quantiles per class and top-level menu, as stuck timers distort the means."""
    data = AppData(spark, data_dir)
    views = join_labels(
        in_top_menus(data.views, data.pages), data.labels, spread_by="row_seq"
    )
    return sketches.approx_dwell_quantiles(views)


def approx_monthly_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_MONTH,
    end: date = LATEST_MONTH,
) -> DataFrame:
    """Estimate monthly active and churned users from sketches, without using labels."""
    data = AppData(spark, data_dir, months=MonthRange.through(start, end))
    monthly_sketches = sketches.visitor_sketches(data.views)
    return sketches.approx_monthly_churn(monthly_sketches, MonthRange(start, end))
