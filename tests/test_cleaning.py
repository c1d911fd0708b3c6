"""Tests for the cleaning jobs: validation, quarantine and written output."""

from datetime import date

import pytest

from ebbline.errors import SchemaError
from ebbline.plans import cleaning, points
from tests.support.rows import (
    read_document,
    member,
    mission,
    month,
    page,
    parquet_files,
    recut_view,
    collect_sorted_rows,
    view,
)


def test_invalid_views_are_quarantined_with_first_failed_rule(spark, tables, out_dir):
    data_dir = tables(
        applog=[
            view(1, "2020-06-30 23:59:59", file_month=month("2020-07")),
            view(2, "1970-01-01", session="#", tlcom_co_cd=None),
            view(3, "2020-06-01", session="#", vst_dtm="20200631000000000"),
            view(4, "1970-01-01", session="#"),
            view(5, "2020-06-01", session="#"),
        ]
    )
    clean_df = cleaning.clean_applog(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_rows(clean_df, "user_id", "dt", "month") == [
        (1, date(2020, 6, 30), month("2020-06"))
    ]
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/applog")
    assert dict(collect_sorted_rows(quarantine_df, "party_id", "failed_rule")) == {
        2: "complete",
        3: "valid_time",
        4: "not_1970",
        5: "has_session",
    }
    report = read_document(out_dir, "reports/clean_applog")
    assert (report["rows_in"], report["rejected"], report["rows_out"]) == (5, 4, 1)


def test_rerun_overwrites_month_partitions(spark, tables, out_dir):
    data_dir = tables(applog=[view(1, "2020-01-05"), view(1, "2020-02-05")])
    cleaning.clean_applog(spark, data_dir, out_dir=out_dir)
    assert cleaning.clean_applog(spark, data_dir, out_dir=out_dir).count() == 2
    partitions = {file.parent.name for file in parquet_files(out_dir, "clean_applog")}
    assert partitions == {"month=2020-01-01", "month=2020-02-01"}


def test_input_schema_mismatch_raises(spark, tables, tmp_path):
    raw_df = spark.read.parquet(
        f"{tables(applog=[view(1, '2020-01-05')])}/applog.parquet"
    )
    invalid_df = raw_df.withColumn("sty_tms", raw_df.sty_tms.cast("string")).drop(
        "log_ymd"
    )
    invalid_df.write.parquet(str(tmp_path / "applog.parquet"))
    with pytest.raises(
        SchemaError, match="sty_tms should be bigint but is string; log_ymd"
    ):
        cleaning.clean_applog(spark, str(tmp_path))


def test_recut_log_uses_new_session_columns(spark, tables):
    rows = [
        recut_view(1, "2020-01-05", session="new"),
        recut_view(2, "2020-01-05", session="#"),
    ]
    clean_df = cleaning.clean_recut_applog(spark, tables(applog_recut=rows))
    assert collect_sorted_rows(clean_df, "user_id", "session_id", "dwell") == [
        (1, "new", 20)
    ]


def test_catalog_keeps_latest_entry_and_reports_duplicate_and_null_codes(
    spark, tables, out_dir
):
    entries = [
        page("a", "old", "x", "A"),
        page(None, "b", None),
        page("a", None, "위젯"),
    ]
    pages_df = cleaning.clean_page_catalog(
        spark, tables(page_catalog=entries), out_dir=out_dir
    )
    assert collect_sorted_rows(pages_df, "page_label", "cat1", "is_widget") == [
        ("a", None, True)
    ]
    report = read_document(out_dir, "reports/clean_page_catalog")
    assert report == {"repeated_codes": 1, "entries_without_code": 1}


def test_snapshot_uses_last_valid_row_in_file_month(spark, tables, out_dir):
    data_dir = tables(
        member_days=[
            member(1, "2020-05-02", fcip_yn="Y"),
            member(1, "2020-05-01", fee_yn="Y"),
            member(1, "2020-05-03", signup="99991231", fcip_yn="Y"),
            member(2, "2020-05-01", ip_insr_cd="Y"),
            member(3, "2020-06-01"),
        ]
    )
    members_df = cleaning.member_snapshot(
        spark, data_dir, file_month=month("2020-05"), out_dir=out_dir
    )
    assert collect_sorted_rows(members_df, "user_id", "paid") == [(1, "N"), (2, "Y")]
    report = read_document(out_dir, "reports/member_snapshot")
    assert (report["rows_in"], report["failed_known_signup"], report["members"]) == (
        4,
        1,
        2,
    )


def test_distinct_assessment_count_resets_each_month(spark, tables):
    assessment_dates = ["99991231", "20200102", "20200102", "20200104", "20200102"]
    rows = [
        member(1, f"2020-01-0{n}", vtlt_age_eff_dt=day)
        for n, day in enumerate(assessment_dates, 1)
    ]
    rows.append(member(1, "2020-02-01", vtlt_age_eff_dt="20200104"))
    features_df = cleaning.member_day_features(spark, tables(member_days=rows))
    assert [
        count for _, count in collect_sorted_rows(features_df, "dt", "assessments")
    ] == [0, 1, 1, 2, 2, 1]


def test_signup_imputation_requires_two_known_dates(spark, tables):
    unknown = "99991231"
    early = "20191231"
    late = "20200101"
    signups = {
        1: [unknown],
        2: [unknown, early],
        3: [unknown, late, early],
        4: [early, late],
    }
    rows = [
        member(user, f"2020-01-0{day}", signup)
        for user, dates in signups.items()
        for day, signup in enumerate(dates, 1)
    ]
    features_df = cleaning.member_day_features(spark, tables(member_days=rows))
    assert collect_sorted_rows(features_df, "user_id", "tenure_days") == [
        (3, 1),
        (3, 2),
        (3, 3),
        (4, 1),
        (4, 1),
    ]


def test_handles_missing_member_values_and_quarantines_unknown_tiers(
    spark, tables, out_dir
):
    missing_values = {"vtlt_age": "NOT_ENOUGH_DATA", "cur_mbrsh_pd_goal_alct_cnt": 0}
    rows = [
        member(1, cur_mbrsh_rwrd_st_cd="#", **missing_values),
        member(2, cur_mbrsh_rwrd_st_cd="Diamond"),
    ]
    features_df = cleaning.member_day_features(
        spark, tables(member_days=rows), out_dir=out_dir
    )
    assert collect_sorted_rows(
        features_df, "age_gap", "achievement_rate", "tier_rank"
    ) == [(-40, None, 1)]
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/member_days")
    assert collect_sorted_rows(quarantine_df, "party_id", "failed_rule") == [
        (2, "known_tier")
    ]


def test_accepts_points_posted_up_to_ten_days_late(spark, tables, out_dir):
    rows = [mission(1, f"2020-01-{day}", earned="2020-01-11") for day in (10, 21, 22)]
    data_dir = tables(missions=[*rows, mission(1, "2020-01-11", points="#")])
    assert collect_sorted_rows(
        cleaning.clean_missions(spark, data_dir, out_dir=out_dir), "lag_days"
    ) == [
        (-1,),
        (10,),
    ]
    report = read_document(out_dir, "reports/clean_missions")
    assert report == {"rows_in": 4, "invalid": 1, "late": 1, "kept": 2}


def test_mission_gaps_keeps_all_events_on_high_volume_day(spark, tables):
    burst = [mission(1, "2020-01-04")] * 25_001
    data_dir = tables(
        missions=[mission(1, "2020-01-01"), *burst, mission(1, "2020-01-09")]
    )
    gap_counts_df = points.mission_gaps(spark, data_dir).groupBy("gap_days").count()
    assert collect_sorted_rows(gap_counts_df) == [(0, 25_001), (3, 1)]
