"""A micro-batch skips updating a join side for which it has no new rows."""

from ebbline.streaming.sessions import stream_sessions_with_points
from tests.support.plans import recorded_plans
from tests.support.rows import mission, recut_view, collect_sorted_rows


def test_views_only_batch_does_not_write_to_points_table(spark, tables, out_dir):
    data_dir = tables(
        applog_recut=[recut_view(1, "2020-01-05")], missions=[mission(1, "2020-01-05")]
    )
    stream_sessions_with_points(spark, data_dir, out_dir=out_dir)
    tables(applog_recut=[recut_view(1, "2020-01-05")])
    with recorded_plans(spark) as plans:
        sessions_df = stream_sessions_with_points(spark, data_dir, out_dir=out_dir)
    assert any(
        f"Arguments: file:{out_dir}/sessions_with_points" in plan for plan in plans
    )
    assert not any(f"Arguments: file:{out_dir}/day_points" in plan for plan in plans)
    assert collect_sorted_rows(sessions_df, "page_views", "points") == [(2, 10.0)]
