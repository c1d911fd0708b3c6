"""Co-bucketed session and daily tables that can be joined without a shuffle.

Tables are bucketed by user and month. If some users have too many rows for one task, tables also
get a salt column, ``lane``, which is derived from the session id for those users and is 0 for all
others. A daily table then has one row per salt value that has sessions on that day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from ebbline.operators.skew import HeavyKeys, estimate_partition_count
from ebbline.operators.validation import all_of, assert_unique_keys
from ebbline.operators.views import USER_MONTH
from ebbline.sources.workspace import materialize_bucketed

SALT_COLUMN = "lane"


def with_salt(df: DataFrame, skewed_users: HeavyKeys | None) -> DataFrame:
    """Add the salt column to views or sessions if there are skewed users."""
    return (
        df.withColumn(SALT_COLUMN, skewed_users.slice_by("session_id"))
        if skewed_users
        else df
    )


def bucket_key(df: DataFrame, base_keys: Sequence[str] = USER_MONTH) -> list[str]:
    """Return the bucketing columns, including the salt column if present."""
    return [*base_keys, SALT_COLUMN] if SALT_COLUMN in df.columns else list(base_keys)


def store_bucketed_by_user(
    df: DataFrame, label: str, log_row_count: int = 0
) -> DataFrame:
    """Materialize a bucketed scratch table, without a shuffle if the partitioning already matches.

    The bucket count scales with ``log_row_count``, the size of the source log.
    """
    num_buckets = estimate_partition_count(df.sparkSession, log_row_count)
    return materialize_bucketed(df, bucket_key(df), num_buckets, label)


def join_on_day(
    df: DataFrame, daily_df: DataFrame, how: str, table_label: str
) -> DataFrame:
    """Join a daily table on bucket key and ``dt``, asserting it is unique on those columns.

    An extra equi-join key would make Spark reshuffle both sides, so the date is matched with a
    non-equi condition over the at most 31 days of the user's month.
    """
    join_keys = bucket_key(daily_df)
    right_aliases = {name: f"_{name}" for name in (*join_keys, "dt")}
    validated = assert_unique_keys(
        daily_df, list(right_aliases), table_label
    ).withColumnsRenamed(right_aliases)
    same_bucket = all_of(col(name) == col(right_aliases[name]) for name in join_keys)
    same_day = datediff("dt", right_aliases["dt"]) == 0
    return df.join(validated.hint("merge"), same_bucket & same_day, how).drop(
        *right_aliases.values()
    )
