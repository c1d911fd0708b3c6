"""Jobs that label user-months with next-month churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.months import MonthRange
from ebbline.operators import labels
from ebbline.operators.members import monthly_snapshots
from ebbline.plans.inputs import FRESH_LABELS, AppData
from ebbline.settings import FIRST_MONTH, LATEST_MONTH
from ebbline.sources.outputs import OutputFolder


def churn_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_MONTH,
    end: date = LATEST_MONTH,
    snapshot_month: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Label each unpaid member's active months with churn and reward status.

    The log must cover the ``end`` month, because the last labels depend on it. Overwrites the
    existing label table.
    """
    input_months = MonthRange.through(start, end)
    data = AppData(spark, data_dir, snapshot_month=snapshot_month, months=input_months)
    return store_labels(
        data, OutputFolder(spark, out_dir), MonthRange(start, end), replaced=None
    )


def store_labels(
    data: AppData, out: OutputFolder, months: MonthRange, replaced: MonthRange | None
) -> DataFrame:
    """Compute and write the labels for ``months``, and return the label table.

    Overwrites the month partitions in ``replaced``, or the whole table if it is None.
    """
    new_labels = labels.churn_labels(
        labels.active_months(data.views), data.members, months
    )
    return out.write_months(FRESH_LABELS, new_labels.drop("signup_date"), replaced)


def churn_labels_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_MONTH,
    end: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Label all users, including non-members. Views without a session id count as activity."""
    data = AppData(spark, data_dir, months=MonthRange.through(start, end))
    new_labels = labels.next_month_churn(
        labels.active_months(data.all_views), MonthRange(start, end)
    )
    return OutputFolder(spark, out_dir).write_table(
        "churn_labels_all_users", new_labels
    )


def point_in_time_churn_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_MONTH,
    end: date = LATEST_MONTH,
    snapshot_month: date = LATEST_MONTH,
) -> DataFrame:
    """Label users who were unpaid members at the time, to avoid look-ahead bias in the sample."""
    data = AppData(spark, data_dir, months=MonthRange.through(start, end))
    new_labels = labels.next_month_churn(
        labels.active_months(data.views), MonthRange(start, end)
    )
    snapshots = monthly_snapshots(data.raw("member_days"))
    return labels.point_in_time_labels(new_labels, snapshots, snapshot_month)


def label_drift_audit(
    spark: SparkSession, data_dir: str, *, latest_month: date = LATEST_MONTH
) -> DataFrame:
    """List mismatches between the stored labels and labels recomputed from the current data."""
    data = AppData(spark, data_dir, snapshot_month=latest_month)
    return labels.label_drift(data.labels, data.fresh_labels)
