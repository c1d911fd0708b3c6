"""Tests for file pruning in single-month runs.

Files are deliberately corrupted to verify that only raw files containing the month are opened.
"""

import os
from pathlib import Path

from ebbline.functions.months import MonthRange, Periods
from ebbline.plans.closing import close_month
from ebbline.plans.inputs import INDEX_DIR_KEY, AppData
from tests.support.rows import (
    read_document,
    label,
    member,
    mission,
    month,
    page,
    parquet_files,
    recut_view,
    collect_sorted_rows,
    view,
)

JULY, AUGUST, SEPTEMBER = map(month, ("2020-07", "2020-08", "2020-09"))


def corrupt_file(path: Path) -> None:
    """Overwrite a file with zeros, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_index_finds_late_arriving_rows_without_rescanning_other_files(
    spark, tables, out_dir
):
    data_dir = tables(
        applog=[view(1, "2020-07-05"), view(2, "1970-01-01"), view(3, "2020-09-05")]
    )
    (non_august_file,) = parquet_files(data_dir, "applog.parquet")
    tables(applog=[view(4, "2020-08-05")])
    (august_file,) = parquet_files(data_dir, "applog.parquet") - {non_august_file}
    august_file = august_file.rename(
        august_file.with_name("views [08] {a,b} 100%.parquet")
    )
    session = spark.newSession()
    session.conf.set(INDEX_DIR_KEY, out_dir)

    def read_user_ids(target_month=AUGUST) -> list[int]:
        views = AppData(
            session, data_dir, months=MonthRange.of_length(target_month, 1)
        ).views
        return [user_id for (user_id,) in collect_sorted_rows(views, "user_id")]

    assert read_user_ids() == [4]
    non_august_bytes = non_august_file.read_bytes()
    corrupt_file(non_august_file)
    tables(
        applog=[
            view(5, "2020-08-31", file_month=month("2021-02")),
            view(6, "2021-02-01"),
        ]
    )
    assert read_user_ids() == [4, 5] and read_user_ids(month("2020-01")) == []
    august_file.write_bytes(non_august_bytes)
    assert read_user_ids() == [5]


def test_close_month_prunes_input_files_and_preserves_other_months(
    spark, tables, out_dir
):
    late_file_month = month("2021-01")
    data_dir = tables(
        page_catalog=[page("a", "alpha", "one")],
        monthly_class=[label(1, "2020-08", 1), label(1, "2020-09", 1)],
        member_days=[member(1)],
    )
    for day in ("2020-05-05", "2020-08-05", "2020-09-05"):
        tables(
            applog=[view(1, day, "a")],
            applog_recut=[recut_view(1, day, "a")],
            member_days=[member(1, day)],
        )
    tables(
        applog=[view(1, "2020-08-06", "a", file_month=late_file_month)],
        missions=[mission(1, "2020-08-05", "12.5", earned="2020-07-30")],
    )
    close_month(spark, data_dir, month=SEPTEMBER, out_dir=out_dir)
    assert collect_sorted_rows(
        close_month(spark, data_dir, month=AUGUST, out_dir=out_dir)
    ) == [
        (1, 1, 0, 2.0, [1], [100.0], None, 1, 1, 1, 12.5, 2, [AUGUST, late_file_month])
    ]
    assert read_document(out_dir, "reports/close_month_2020-08") == {
        "opened": [
            *(
                "applog 2020-08",
                "applog 2020-09",
                "applog 2021-01",
                "applog_recut 2020-08",
            ),
            *("member_days 2020-08", "member_days 2021-03", "missions 2020-07"),
        ],
        "skipped": [
            *("applog 2020-05", "applog_recut 2020-05", "applog_recut 2020-09"),
            *("member_days 2020-05", "member_days 2020-09"),
        ],
    }
    for table in ("churn_labels", "user_month_matrix_depth2", "session_dataset"):
        stored_df = spark.read.parquet(f"{out_dir}/{table}")
        assert collect_sorted_rows(stored_df, "month") == [(AUGUST,), (SEPTEMBER,)]
    report_df = spark.read.parquet(f"{out_dir}/cohort_report")
    assert collect_sorted_rows(report_df, "period", "views") == [
        (month("2020-06"), 2),
        (SEPTEMBER, 1),
    ]


def test_month_maps_to_single_period():
    starts = [Periods.around(day).starts for day in (month("2020-01"), JULY, SEPTEMBER)]
    assert starts == [(month("2019-12"),), (month("2020-06"),), (SEPTEMBER,)]
