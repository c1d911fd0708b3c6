"""Stages that buffer rows in memory scale their task count with input size and stay correct."""

from ebbline.operators.skew import TASK_ROWS
from ebbline.plans.sessions import session_exit_flags
from tests.support.plans import physical_plan
from tests.support.rows import collect_sorted_rows, view
from tests.support.work import shuffle_partition_counts


def test_views_are_sorted_with_bounded_partition_size(spark, tables):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, 1_000)
    days = ("2020-01-06", "2020-01-05")
    data_dir = tables(applog=[view(user, day) for user in range(5_000) for day in days])
    flags_df = session_exit_flags(session, data_dir)
    (num_partitions,) = shuffle_partition_counts("user_id", [physical_plan(flags_df)])
    assert num_partitions >= 5
    counts_df = flags_df.groupBy("view_no", "is_exit", "is_run_exit").count()
    assert collect_sorted_rows(counts_df) == [(1, 0, 1, 5_000), (2, 1, 0, 5_000)]
