"""Churn labels. A user churns in a month if they are active in it and inactive in the next."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lead, lit, when

from ebbline.functions.months import MonthRange
from ebbline.functions.parsing import DASHED_MONTH
from ebbline.functions.rewards import reward_expiry, reward_status
from ebbline.operators.members import unpaid_members
from ebbline.operators.skew import lookup
from ebbline.operators.validation import assert_unique_keys
from ebbline.operators.views import USER_MONTH

_LABEL_TABLE = "the label table"


def stored_labels(raw: DataFrame) -> DataFrame:
    """Convert an exported label file to ``user_id``, ``month`` and ``churned`` columns."""
    return raw.select(
        col("party_id").alias("user_id"),
        DASHED_MONTH.convert("label_month").alias("month"),
        col("churn_class").alias("churned"),
    )


def assert_unique_labels(labels: DataFrame) -> DataFrame:
    """Return the labels with a lazy check that fails on duplicate user-month keys."""
    return assert_unique_keys(labels, USER_MONTH, _LABEL_TABLE)


def join_labels(df: DataFrame, labels: DataFrame, **options: Any) -> DataFrame:
    """Inner-join the labels on user and month, passing ``options`` through to ``lookup``."""
    return lookup(df, labels, USER_MONTH, "inner", check_as=_LABEL_TABLE, **options)


def active_months(views: DataFrame) -> DataFrame:
    """Return the distinct user-months with at least one page view."""
    return views.select(*USER_MONTH).distinct()


def next_month_churn(user_months: DataFrame, months: MonthRange) -> DataFrame:
    """Add ``churned`` to the active user-months within ``months``, ignoring later reactivation.

    The input must include the month after the range, or every user in the last month would be
    labelled as churned.
    """
    next_active = lead("month").over(Window.partitionBy("user_id").orderBy("month"))
    churned = ~next_active.eqNullSafe(add_months("month", 1))
    return user_months.withColumn("churned", churned.cast("int")).filter(
        months.covers("month")
    )


def with_reward_status(df: DataFrame) -> DataFrame:
    """Add ``reward_expiry`` and ``reward_status`` to rows with ``month`` and ``signup_date``."""
    with_expiry = df.withColumn("reward_expiry", reward_expiry(col("signup_date")))
    status = reward_status(col("month"), col("reward_expiry"))
    return with_expiry.withColumn("reward_status", status)


def churn_labels(
    user_months: DataFrame, members: DataFrame, months: MonthRange
) -> DataFrame:
    """Build monthly churn labels for unpaid members, with signup date and reward status."""
    labels = next_month_churn(user_months, months)
    return with_reward_status(labels.join(unpaid_members(members), "user_id"))


def point_in_time_labels(
    labels: DataFrame, snapshots: DataFrame, later_month: date
) -> DataFrame:
    """Keep the labels of users who are unpaid in the member snapshot of the label's month.

    ``later_status`` is the user's status in the ``later_month`` snapshot. It shows which users
    would be dropped by filtering on that snapshot alone.
    """
    status = when(col("paid") == "Y", "paid").otherwise("unpaid")
    later_status = F.max(when(col("month") == later_month, status)).over(
        Window.partitionBy("user_id")
    )
    unpaid_user_months = (
        snapshots.withColumnRenamed("file_month", "month")
        .withColumn("later_status", coalesce(later_status, lit("absent")))
        .filter(col("paid") == "N")
        .select(*USER_MONTH, "signup_date", "later_status")
    )
    return labels.join(unpaid_user_months, list(USER_MONTH))


def label_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the user-months whose labels differ between two tables or exist in only one."""
    old = col("stored_class")
    new = col("fresh_class")
    joined = stored.select(*USER_MONTH, col("churned").alias("stored_class")).join(
        recomputed.select(*USER_MONTH, col("churned").alias("fresh_class")),
        list(USER_MONTH),
        "full",
    )
    finding = (
        when(new.isNull(), "only_stored")
        .when(old.isNull(), "only_fresh")
        .otherwise("changed")
    )
    return joined.filter(~old.eqNullSafe(new)).withColumn("finding", finding)
