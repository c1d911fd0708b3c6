"""Tests for restarts, incremental merges and backfills of stored tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ebbline.functions.months import MonthRange
from ebbline.plans import backfills, incremental, ingest, restart, sessions
from ebbline.plans.inputs import AppData
from ebbline.sources.monthly import month_path
from ebbline.sources.outputs import OutputFolder
from tests.support.rows import (
    make_landing_rows,
    read_document,
    label,
    member,
    month,
    page,
    parquet_files,
    recut_view,
    collect_sorted_rows,
    view,
    write_tables,
)


def test_restart_completes_dataset_and_is_idempotent(spark, tables, out_dir, tmp_path):
    gender_by_day = {"2020-01-05": "M", "2020-02-05": "F", "2020-04-05": "M"}
    data_dir = tables(
        applog_recut=[recut_view(1, day) for day in gender_by_day],
        member_days=[
            member(1, day, gender_cd=gender) for day, gender in gender_by_day.items()
        ],
        page_catalog=[page("home", "alpha", "one")],
        monthly_class=[label(1, day[:7], 0) for day in gender_by_day],
    )
    options = {"start": month("2020-01"), "end": month("2020-05"), "out_dir": out_dir}
    partial_run_df = restart.write_session_months(
        spark, data_dir, max_months=1, **options
    )
    assert [
        run for _, run in collect_sorted_rows(partial_run_df, "month", "written_by_run")
    ] == [1, None, None, None]
    january_files = parquet_files(out_dir, "session_dataset")
    incomplete_partition = Path(
        month_path(f"{out_dir}/session_dataset", month("2020-02"))
    )
    incomplete_partition.mkdir()
    (incomplete_partition / "part-0.parquet").write_bytes(b"PAR1")

    completed_run_df = restart.write_session_months(spark, data_dir, **options)
    summary = collect_sorted_rows(
        completed_run_df, "month", "sessions", "written_by_run"
    )
    assert [row[1:] for row in summary] == [(1, 1), (1, 2), (0, 2), (1, 2)]
    assert january_files < parquet_files(out_dir, "session_dataset")
    sessions.session_dataset(spark, data_dir, out_dir=str(tmp_path))
    resumed_df, expected_df = (
        spark.read.parquet(f"{d}/session_dataset") for d in (out_dir, tmp_path)
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(expected_df)

    files_before = parquet_files(out_dir)
    assert collect_sorted_rows(
        restart.write_session_months(spark, data_dir, **options)
    ) == collect_sorted_rows(completed_run_df)
    assert parquet_files(out_dir) == files_before


def test_merge_views_rewrites_only_partitions_with_new_rows(spark, tables, out_dir):
    late_view = view(1, "2020-02-06", file_month=month("2020-03"))
    data_dir = tables(applog=[view(1, "2020-01-05"), view(1, "2020-02-05"), late_view])
    views_df = AppData(spark, data_dir).views
    output = OutputFolder(spark, out_dir)
    incremental.merge_views(
        output, views_df.filter(col("file_month") < month("2020-03"))
    )
    files_before = parquet_files(out_dir)

    assert collect_sorted_rows(
        incremental.merge_views(output, views_df), "row_seq"
    ) == [(late_view["row_seq"],)]
    files_after = parquet_files(out_dir)
    assert {file.parent.name for file in files_before & files_after} == {
        "month=2020-01-01"
    }
    assert incremental.merge_views(output, views_df).isEmpty()
    assert parquet_files(out_dir) == files_after
    assert spark.read.parquet(output.path("clean_applog")).count() == 3


def test_member_upsert_does_not_overwrite_newer_records(spark, tables, out_dir):
    rows = [
        member(1, "2020-02-28", fcip_yn="Y"),
        member(1, "2020-01-31"),
        member(2, "2020-01-31"),
    ]
    raw_df = AppData(spark, tables(member_days=rows)).raw("member_days")
    output = OutputFolder(spark, out_dir)
    for file_month in ("2020-01", "2020-02", "2020-01"):
        members_df = incremental.upsert_members(
            output, raw_df.filter(raw_df.file_month == month(file_month))
        )
    assert collect_sorted_rows(
        members_df, "user_id", "paid", "first_file", "last_file"
    ) == [
        (1, "Y", month("2020-01"), month("2020-02")),
        (2, "N", month("2020-01"), month("2020-01")),
    ]


def test_late_arriving_view_updates_stored_label(spark, tables, out_dir):
    visits = [view(1, "2020-01-05"), view(1, "2020-02-20", file_month=month("2020-03"))]
    app_data = AppData(spark, tables(applog=visits, member_days=[member(1)]))
    output = OutputFolder(spark, out_dir)
    for run, file_month, end in [
        (1, "2020-01", "2020-02"),
        *[(2, "2020-03", "2020-03")] * 2,
    ]:
        new_views_df = app_data.views.filter(col("file_month") == month(file_month))
        months = MonthRange(month("2020-01"), month(end))
        labels_df = incremental.update_labels(
            output, new_views_df, app_data.members, months, run
        )
    assert collect_sorted_rows(
        labels_df, "month", "churned", "first_run", "first_churned"
    ) == [
        (month("2020-01"), 0, 1, 1),
        (month("2020-02"), 1, 2, 1),
    ]


def test_stored_labels_are_deleted_when_member_starts_paying(spark, tables, out_dir):
    output = OutputFolder(spark, out_dir)
    january = MonthRange.of_length(month("2020-01"), 1)
    tables(
        applog=[view(user, "2020-01-05") for user in (1, 2)], member_days=[member(1)]
    )
    for run, paid_flag in enumerate("NY", start=1):
        app_data = AppData(spark, tables(member_days=[member(2, fcip_yn=paid_flag)]))
        labels_df = incremental.update_labels(
            output, app_data.views, app_data.members, january, run
        )
    assert collect_sorted_rows(labels_df, "user_id", "first_run") == [(1, 1)]


def test_incremental_label_run_requires_only_new_file(spark, tmp_path, out_dir):
    for file_month in ("2020-01", "2020-02", "2020-04", "2020-04"):
        rows = {
            "applog": [view(1, f"{file_month}-05")],
            "member_days": [member(1, f"{file_month}-28")],
        }
        data_dir = write_tables(tmp_path / file_month, **rows)
        labels_df = incremental.churn_labels_incremental(
            spark, data_dir, runs=1, latest_month=month(file_month), out_dir=out_dir
        )
    assert collect_sorted_rows(labels_df, "month", "churned", "first_run") == [
        (month("2020-01"), 0, 2),
        (month("2020-02"), 1, 3),
    ]


def test_reingesting_file_does_not_duplicate_rows(spark, tables, out_dir):
    valid_line = "7.0,20200102,20200101,12.5,#"
    data_dir = tables(
        landing_lines=make_landing_rows(
            "goal_misn_202001_1.csv", "header", valid_line, "", "7,x"
        )
    )
    ingest.ingest_mission_files(spark, data_dir, out_dir=out_dir)
    tables(
        landing_lines=make_landing_rows("goal_misn_202001_2.csv", "header", valid_line)
    )
    ingest.ingest_mission_files(spark, data_dir, out_dir=out_dir)
    stored_df = spark.read.parquet(f"{out_dir}/mission_lines")
    assert (
        collect_sorted_rows(stored_df, "user_id", "points", "device")
        == [(7, 12.5, None)] * 2
    )
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/mission_lines")
    assert collect_sorted_rows(
        quarantine_df, "file_name", "line_no", "line_text", "status"
    ) == [("goal_misn_202001_1.csv", 4, "7,x", "bad_shape")]
    assert read_document(out_dir, "reports/mission_lines") == {"ok": 2, "bad_shape": 1}


@pytest.fixture
def uneven_months(frame, tmp_path) -> str:
    table_dir = str(tmp_path / "stored")
    january_df = frame(
        "`Unnamed: 0` int, views_d1_beta bigint, user_id bigint, session_id string",
        (0, 3, 1, "s"),
        (1, None, 2, "s"),
    )
    february_df = frame(
        "user_id bigint, session_id string, views_d1_alpha bigint", (2, "s", 5)
    )
    january_df.write.parquet(month_path(table_dir, month("2020-01")))
    february_df.write.parquet(month_path(table_dir, month("2020-02")))
    return table_dir


def test_consolidation_matches_columns_by_name(spark, uneven_months):
    consolidated_df = backfills.consolidate_months(spark, uneven_months)
    assert collect_sorted_rows(consolidated_df, "views_d1_alpha", "views_d1_beta") == [
        (None, None),
        (None, 3),
        (5, None),
    ]
    assert "Unnamed: 0" not in consolidated_df.columns


def test_label_backfill_is_idempotent(spark, tables, uneven_months, out_dir):
    data_dir = tables(monthly_class=[label(1, "2020-01", 1), label(2, "2020-02", 1)])
    source_files = parquet_files(uneven_months)
    end = month("2020-02")
    first_run_df = backfills.backfill_labels(
        spark, data_dir, source_dir=uneven_months, end=end, out_dir=out_dir
    )
    assert collect_sorted_rows(first_run_df, "user_id", "churned") == [
        (1, 1),
        (2, None),
    ]
    assert parquet_files(uneven_months) == source_files

    backfilled_dir = f"{out_dir}/labelled_sessions"
    second_run_df = backfills.backfill_labels(
        spark, data_dir, source_dir=backfilled_dir, end=end
    )
    assert (second_run_df.columns, collect_sorted_rows(second_run_df)) == (
        first_run_df.columns,
        collect_sorted_rows(first_run_df),
    )
    with pytest.raises(ValueError, match="new place"):
        backfills.backfill_labels(
            spark, data_dir, source_dir=backfilled_dir, out_dir=out_dir
        )


def test_schema_alignment_zero_fills_missing_columns_and_preserves_nulls(
    spark, tables, uneven_months, out_dir
):
    data_dir = tables(page_catalog=[page("a", "alpha", None), page("b", "beta", None)])
    totals_df = backfills.backfill_features(
        spark, data_dir, source_dir=uneven_months, out_dir=out_dir
    )
    assert collect_sorted_rows(
        totals_df.filter(~totals_df.was_added), "month", "position", "total"
    ) == [
        (month("2020-01"), 2, 3.0),
        (month("2020-02"), 1, 5.0),
    ]
    stored_df = spark.read.parquet(f"{out_dir}/aligned_sessions")
    assert stored_df.columns[:4] == [
        "user_id",
        "session_id",
        "views_d1_alpha",
        "views_d1_beta",
    ]
    assert collect_sorted_rows(stored_df, "views_d1_alpha", "views_d1_beta") == [
        (0, None),
        (0, 3),
        (5, 0),
    ]
