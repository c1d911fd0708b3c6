"""Tests for profiling columns whose cardinality exceeds the per-task row limit."""

from ebbline.operators.quality import profile_values
from ebbline.operators.skew import TASK_ROWS
from tests.support.plans import physical_plan
from tests.support.rows import collect_sorted_rows
from tests.support.work import shuffle_partition_counts


def test_high_cardinality_counts_are_exact_with_bounded_partition_size(strained):
    strained.conf.set(TASK_ROWS, 100)
    df = strained.range(1_000).selectExpr(
        "CASE WHEN id < 50 THEN '#' WHEN id >= 100 THEN string(id) END AS varied",
        "string(id div 2) AS pairs",
        "string(id % 2) AS flag",
        "string(NULL) AS unused",
    )
    profile_df = profile_values(df)
    assert (
        max(shuffle_partition_counts("column_name", [physical_plan(profile_df)])) >= 7
    )
    assert collect_sorted_rows(profile_df) == [
        ("flag", 1_000, 2, "0", 500),
        ("pairs", 1_000, 500, "0", 2),
        ("unused", 0, 0, None, 0),
        ("varied", 950, 901, "#", 50),
    ]
