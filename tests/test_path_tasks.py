"""Tests for frequent path mining when the input exceeds the per-task row limit."""

from ebbline.operators.paths import frequent_paths
from ebbline.operators.skew import TASK_ROWS
from tests.support.plans import recorded_plans
from tests.support.rows import collect_sorted_rows
from tests.support.sessions import build_stress_session
from tests.support.work import shuffle_partition_counts


def test_sequence_and_projection_partitions_scale_with_row_count(spark):
    session = build_stress_session(spark, heavy_key_rows=100)
    session.conf.set(TASK_ROWS, 30)
    views = session.range(150).selectExpr(
        "id div 3 AS user_id",
        "DATE '2020-01-01' AS month",
        "'s' AS session_id",
        "timestamp_seconds(id) AS visit_ts",
        "id AS row_seq",
        "int(IF(id % 3 = 1, 10 + id, id % 3)) AS menu",
        "0 AS churned",
    )
    with recorded_plans(session) as plans:
        result = collect_sorted_rows(
            frequent_paths(views, min_percent=1, min_sessions=2)
        )
    assert result == [([0, 2], 50, 0, 1.0, None)]
    assert (
        max(shuffle_partition_counts("user_id", plans))
        == max(shuffle_partition_counts("path", plans))
        == 5
    )
