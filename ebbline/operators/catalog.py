"""The page catalog: each page's top menu (``cat1``) and submenu (``cat2``)."""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    posexplode,
    row_number,
    when,
)

from ebbline.operators.ordering import keep_last
from ebbline.operators.skew import lookup
from ebbline.settings import WIDGET_MENU


def clean_pages(raw_pages: DataFrame) -> DataFrame:
    """Deduplicate the catalog, keeping the latest entry for each non-null page code."""
    cat1 = col("menu_nm_1")
    cat2 = col("menu_nm_2")
    latest_entries = keep_last(
        raw_pages.filter(col("page_cd").isNotNull()), ["page_cd"], ["row_no"]
    )
    return latest_entries.select(
        col("page_cd").alias("page_code"),
        "row_no",
        cat1.alias("cat1"),
        cat2.alias("cat2"),
        coalesce("page_nm", "page_cd").alias("page_label"),
        (cat1.eqNullSafe(WIDGET_MENU) | cat2.eqNullSafe(WIDGET_MENU)).alias(
            "is_widget"
        ),
    )


def catalog_defects(raw_pages: DataFrame) -> DataFrame:
    """Report entry counts for duplicate and missing (null) page codes."""
    code = col("page_code")
    return (
        raw_pages.groupBy(col("page_cd").alias("page_code"))
        .agg(count("*").alias("entries"))
        .filter(code.isNull() | (col("entries") > 1))
        .withColumn(
            "defect", when(code.isNull(), "missing_code").otherwise("repeated_code")
        )
    )


def drop_widget_pages(pages: DataFrame) -> DataFrame:
    """Remove widget pages from the catalog. Their views are kept, as for any unlisted page."""
    return pages.filter(~col("is_widget"))


def drop_widget_views(views: DataFrame) -> DataFrame:
    """Remove views whose top menu is the widget menu, keeping uncategorised views."""
    return views.filter(~col("cat1").eqNullSafe(WIDGET_MENU))


def attach_pages(
    df: DataFrame, pages: DataFrame, *columns: str, **options: Any
) -> DataFrame:
    """Join catalog columns on exact page code (null if unmatched); ``options`` go to ``lookup``."""
    options = {"spread_by": "row_seq", "check_as": "the page catalog"} | options
    return lookup(df, pages.select("page_code", *columns), ["page_code"], **options)


def in_top_menus(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter to views of pages that have a top menu, adding that menu as ``cat1``."""
    return attach_pages(views, pages, "cat1").filter(col("cat1").isNotNull())


def category_mentions(pages: DataFrame) -> DataFrame:
    """Return the page count and first catalog occurrence for each depth and category."""
    entries = pages.select(
        "row_no",
        "is_widget",
        posexplode(array("cat1", "cat2")).alias("index", "category"),
    )
    return (
        entries.filter(col("category").isNotNull())
        .groupBy((col("index") + 1).alias("depth"), "category")
        .agg(
            count("*").alias("pages"),
            F.min("row_no").alias("first_row"),
            F.min(when(~col("is_widget"), col("row_no"))).alias("first_app_row"),
        )
    )


def category_vocabulary(pages: DataFrame) -> DataFrame:
    """Number the categories at each depth in order of first occurrence in the catalog.

    ``session_position`` is the same numbering with widget pages excluded.
    """
    depth_window = Window.partitionBy("depth")
    app_position = row_number().over(
        depth_window.orderBy(asc_nulls_last("first_app_row"))
    )
    app_depth_count = count("first_app_row").over(Window.partitionBy("category"))
    return category_mentions(pages).select(
        "depth",
        "category",
        "pages",
        row_number().over(depth_window.orderBy("first_row")).alias("position"),
        when(col("first_app_row").isNotNull(), app_position).alias("session_position"),
        (app_depth_count == 2).alias("at_both_depths"),
    )
