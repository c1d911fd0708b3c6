"""Jobs that analyse churn and retention.

``latest_month`` is the most recent month in the log. Its member snapshot determines the unpaid
members, and the months before it are labelled.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.months import MonthRange
from ebbline.operators import retention
from ebbline.operators.depth import pages_per_session
from ebbline.operators.labels import active_months, churn_labels
from ebbline.operators.members import unpaid_members
from ebbline.operators.missions import monthly_points
from ebbline.plans.inputs import AppData
from ebbline.settings import FIRST_MONTH, LATEST_MONTH


def churn_by_session_depth(
    spark: SparkSession, data_dir: str, *, latest_month: date = LATEST_MONTH
) -> DataFrame:
    """Compare pages per session between retained members and those who churn the next month."""
    data = AppData(spark, data_dir, snapshot_month=latest_month)
    labelled_months = MonthRange(FIRST_MONTH, latest_month)
    depths = churn_labels(pages_per_session(data.views), data.members, labelled_months)
    return retention.churn_by_session_depth(depths)


def churn_by_reward_status(
    spark: SparkSession, data_dir: str, *, latest_month: date = LATEST_MONTH
) -> DataFrame:
    """Compute monthly churn around signup reward expiry, for the long and short reward schemes."""
    data = AppData(spark, data_dir, snapshot_month=latest_month)
    return retention.churn_by_reward_status(data.fresh_labels)


def churn_by_member_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn across tier, gender, push consent, age band and whether points were earned."""
    data = AppData(spark, data_dir)
    points = monthly_points(data.counted_missions)
    return retention.churn_by_member_segment(data.labels, data.member_states, points)


def activity_around_reward_expiry(
    spark: SparkSession, data_dir: str, *, latest_month: date = LATEST_MONTH
) -> DataFrame:
    """Compute weekly activity relative to each member's reward expiry, to measure the drop-off."""
    data = AppData(spark, data_dir, snapshot_month=latest_month)
    observed_months = MonthRange.through(FIRST_MONTH, latest_month)
    members = unpaid_members(data.members)
    return retention.activity_around_reward_expiry(data.views, members, observed_months)


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, *, latest_month: date = LATEST_MONTH
) -> DataFrame:
    """Build the retention triangle: the share of each signup cohort active in each later month."""
    data = AppData(spark, data_dir, snapshot_month=latest_month)
    observed_months = MonthRange.through(FIRST_MONTH, latest_month)
    members = unpaid_members(data.members)
    return retention.signup_cohort_retention(
        active_months(data.views), members, observed_months
    )


def time_to_first_churn(
    spark: SparkSession, data_dir: str, *, latest_month: date = LATEST_MONTH
) -> DataFrame:
    """Estimate the number of months until a member's first inactive month, per reward scheme."""
    data = AppData(spark, data_dir, snapshot_month=latest_month)
    return retention.time_to_first_churn(data.fresh_labels)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily, weekly and 30-day active users, to detect churn before the end of the month."""
    return retention.rolling_active_users(AppData(spark, data_dir).views)
