"""Backfill jobs for feature tables stored by month.

Each job reads a directory of monthly partitions and writes to a separate location, so the source
data stays intact even if the run fails.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
)

from ebbline.errors import DataCheckError
from ebbline.functions.months import MonthRange
from ebbline.operators.labels import assert_unique_labels
from ebbline.operators.layout import FeatureLayout
from ebbline.operators.skew import lookup
from ebbline.operators.validation import (
    collect_bounded,
    collect_months,
    rows_with_nulls,
)
from ebbline.operators.views import USER_MONTH
from ebbline.plans.inputs import AppData
from ebbline.plans.session_tables import get_app_menus
from ebbline.settings import FIRST_MONTH, LATEST_MONTH
from ebbline.sources.monthly import columns_by_month, read_months
from ebbline.sources.outputs import OutputFolder, write_partitions_separately
from ebbline.sources.schemas import is_saved_index
from ebbline.sources.staging import replacing
from ebbline.sources.tables import literal_table


def consolidate_months(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Union the monthly partitions in a directory into one table, matching columns by name.

    Columns missing from a month are filled with null, not 0.
    """
    name = "consolidated"
    out = OutputFolder(spark, out_dir)
    return out.write_table(name, _read_source(data_dir, out, name))


def backfill_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str,
    start: date = FIRST_MONTH,
    end: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Join labels to the stored sessions in a month range, dropping unlabelled sessions.

    Other months are copied unchanged. The job is idempotent when run on its own output.
    """
    name = "labelled_sessions"
    out = OutputFolder(spark, out_dir)
    sessions = _read_source(source_dir, out, name)
    in_range = MonthRange(start, end).covers("month")
    labels = assert_unique_labels(AppData(spark, data_dir).labels.filter(in_range))
    new_labels = labels.withColumnRenamed("churned", "label")
    existing_label = col("churned") if "churned" in sessions.columns else lit(None)
    backfilled = (
        lookup(sessions, new_labels, USER_MONTH, spread_by="session_id")
        .filter(~in_range | col("label").isNotNull())
        .withColumn("churned", coalesce("label", existing_label))
        .drop("label")
    )
    stored = out.write_table(name, backfilled, ["month"])
    if not rows_with_nulls(stored.filter(in_range), ["churned"]).isEmpty():
        raise DataCheckError(f"{out.path(name)} still has sessions without a label")
    return stored


def backfill_features(
    spark: SparkSession, data_dir: str, *, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align stored session months to the catalog's feature schema, filling missing columns with 0.

    The result has one row per month and feature, with whether it was added and its stored total.
    """
    name = "aligned_sessions"
    out = OutputFolder(spark, out_dir)
    layout = FeatureLayout.for_sessions(get_app_menus(AppData(spark, data_dir)))
    unaligned = _read_source(source_dir, out, name)
    schemas = {
        month: dict(types)
        for month, types in columns_by_month(spark, source_dir).items()
    }
    missing_months = {
        feature: [month for month, columns in schemas.items() if feature not in columns]
        for feature in layout.types
    }
    aligned = layout.align(unaligned, missing_months)
    with replacing(spark, out.path(name)) as staging_path:
        write_partitions_separately(
            aligned, staging_path, "month", collect_months(unaligned)
        )
    stored = out.read(name, aligned.schema)

    if (
        len(
            {tuple(types) for types in columns_by_month(spark, out.path(name)).values()}
        )
        > 1
    ):
        raise DataCheckError(
            f"the months of {out.path(name)} still differ in their columns"
        )
    if _rows_by_month(stored) != _rows_by_month(unaligned):
        raise DataCheckError(f"the months of {out.path(name)} did not keep their rows")
    return _feature_totals(stored, layout, missing_months)


def _read_source(source_dir: str, out: OutputFolder, target_table: str) -> DataFrame:
    if str(source_dir).rstrip("/") == out.path(target_table):
        raise ValueError(
            f"the result must go to a new place, not over its source {source_dir}"
        )
    df = read_months(out.spark, source_dir)
    return df.drop(*filter(is_saved_index, df.columns))


def _rows_by_month(df: DataFrame) -> dict[date, int]:
    return dict(collect_bounded(df.groupBy("month").count(), "months"))


def _feature_totals(
    aligned: DataFrame,
    layout: FeatureLayout,
    missing_months: Mapping[str, Sequence[date]],
) -> DataFrame:
    feature_rows = [
        (
            position,
            entry["metric"],
            entry["depth"],
            entry["category"],
            missing_months[entry["column"]],
        )
        for position, entry in enumerate(layout.describe(), start=1)
    ]
    schema = (
        "position int, metric string, depth int, category string, lacking array<date>"
    )
    features = literal_table(aligned.sparkSession, feature_rows, schema)
    sum_exprs = ", ".join(f"double(sum(`{name}`))" for name in layout.types)
    totals = (
        aligned.groupBy("month")
        .agg(count("*").alias("sessions"), expr(f"array({sum_exprs})").alias("totals"))
        .select(
            "*", posexplode(col("totals").cast("array<double>")).alias("index", "total")
        )
        .withColumn("position", col("index") + 1)
    )
    was_added = array_contains("lacking", col("month")).alias("was_added")
    return totals.join(features, "position").select(
        "month",
        "metric",
        "depth",
        "category",
        "position",
        was_added,
        "sessions",
        "total",
    )
