"""Tests for churn labels."""

from ebbline.plans import labels
from tests.support.rows import member, month, collect_sorted_rows, view


def test_inactive_month_counts_as_churn_even_if_user_returns(spark, tables):
    visits = [view(1, f"2020-{month_num}-15") for month_num in ("01", "02", "04")]
    data_dir = tables(applog=visits, member_days=[member(1, "2020-04-30")])
    labels_df = labels.churn_labels(
        spark, data_dir, end=month("2020-04"), snapshot_month=month("2020-04")
    )
    assert collect_sorted_rows(labels_df, "month", "churned") == [
        (month("2020-01"), 0),
        (month("2020-02"), 1),
    ]


def test_only_known_unpaid_members_are_labelled(spark, tables):
    data_dir = tables(
        applog=[view(user, "2020-01-15") for user in (1, 2, 3)],
        member_days=[member(1), member(2, fcip_yn="Y")],
    )
    assert collect_sorted_rows(labels.churn_labels(spark, data_dir), "user_id") == [
        (1,)
    ]
    assert labels.churn_labels_all_users(spark, data_dir).count() == 3


def test_new_labels_overwrite_entire_table(spark, tables, out_dir):
    data_dir = tables(
        applog=[view(1, "2020-01-15"), view(1, "2020-06-15")], member_days=[member(1)]
    )
    labels.churn_labels(spark, data_dir, out_dir=out_dir)
    labels.churn_labels(spark, data_dir, start=month("2020-06"), out_dir=out_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/churn_labels"), "month"
    ) == [(month("2020-06"),)]


def test_point_in_time_labels_keep_members_who_pay_or_leave_later(spark, tables):
    january_members = [
        member(1, "2020-01-31"),
        member(2, "2020-01-31"),
        member(3, "2020-01-31", fcip_yn="Y"),
    ]
    data_dir = tables(
        applog=[view(user, "2020-01-15") for user in (1, 2, 3)],
        member_days=[*january_members, member(1, fcip_yn="Y"), member(3)],
    )
    labels_df = labels.point_in_time_churn_labels(spark, data_dir)
    assert collect_sorted_rows(labels_df, "user_id", "later_status") == [
        (1, "paid"),
        (2, "absent"),
    ]
