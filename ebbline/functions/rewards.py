"""Column expressions for signup reward duration, expiry and status."""

from pyspark.sql import Column
from pyspark.sql.functions import date_add, when

from ebbline.functions.months import truncate_to_month
from ebbline.settings import LONG_REWARD_DAYS, REWARD_CUTOVER, SHORT_REWARD_DAYS


def reward_days(signup_date: Column) -> Column:
    """Return the reward duration in days under the scheme in effect on the signup date."""
    is_long_scheme = signup_date < REWARD_CUTOVER
    return when(is_long_scheme, LONG_REWARD_DAYS).when(
        ~is_long_scheme, SHORT_REWARD_DAYS
    )


def reward_expiry(signup_date: Column) -> Column:
    """Return the last day of the reward period."""
    return date_add(signup_date, reward_days(signup_date))


def in_reward(day: Column, signup_date: Column) -> Column:
    """Return ``Y`` through the expiry date (even before signup) and ``N`` after it.

    The result is null if the signup date is null.
    """
    is_active = day <= reward_expiry(signup_date)
    return when(is_active, "Y").when(~is_active, "N")


def reward_status(month: Column, expiry_date: Column) -> Column:
    """Return ``Y`` before the expiry month, ``Y->N`` in it, and ``N`` after it or if it is null."""
    expiry_month = truncate_to_month(expiry_date)
    return (
        when(month < expiry_month, "Y")
        .when(month == expiry_month, "Y->N")
        .otherwise("N")
    )
