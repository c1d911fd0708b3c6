"""Tests that feature-writing jobs avoid redundant log scans and never sort wide rows."""

import pytest

from ebbline.jobs import find_jobs
from tests.support import work
from tests.support.plans import recorded_plans, count_file_scans
from tests.support.rows import (
    label,
    member,
    month,
    page,
    recut_view,
    collect_sorted_rows,
    view,
)

JOBS = find_jobs()
JANUARY, FEBRUARY, MARCH, APRIL = (month(f"2020-0{number}") for number in range(1, 5))


@pytest.fixture
def data(tables) -> str:
    days = ("2020-01-05", "2020-02-05")
    return tables(
        applog=[view(1, day, "a") for day in days],
        applog_recut=[recut_view(1, day, "a") for day in days],
        member_days=[*(member(1, day, gender_cd="M") for day in days), member(1)],
        monthly_class=[label(1, day[:7], 0) for day in days],
        page_catalog=[page("a", "alpha", "one")],
    )


def test_max_months_limit_avoids_scanning_later_months(spark, data, out_dir):
    options = {"start": JANUARY, "end": MARCH, "max_months": 1, "out_dir": out_dir}
    with recorded_plans(spark) as plans:
        summary = JOBS["write_session_months"](spark, data, **options)
    assert (
        count_file_scans("LessThan(vst_dtm,2020-02)", plans)
        == count_file_scans("vst_dtm", plans)
        > 0
    )
    assert collect_sorted_rows(summary, "month", "sessions") == [
        (JANUARY, 1),
        (FEBRUARY, 0),
    ]
    assert work.sorts_before_writing("_staging/session_dataset-", plans) == [False]


def test_encoding_includes_deferred_values_only_for_members_with_sessions(
    spark, data, tables, out_dir
):
    tables(
        applog_recut=[recut_view(2, "2020-03-05", "a")],
        member_days=[
            member(user, "2020-03-05", gender_cd=g) for user, g in ((2, "F"), (3, "A"))
        ],
        monthly_class=[label(2, "2020-03", 1)],
    )
    options = {"start": JANUARY, "end": APRIL, "max_months": 1, "out_dir": out_dir}
    JOBS["write_session_months"](spark, data, **options)
    stored_df = spark.read.parquet(f"{out_dir}/session_dataset")
    assert collect_sorted_rows(stored_df, "gender", "gender_code") == [("M", 1)]


def test_rebuild_scans_log_once_for_both_matrices(spark, data):
    with recorded_plans(spark) as plans:
        overview = JOBS["rebuild_from_fresh_labels"](spark, data)
    # Expect two usage aggregates: one shared by both matrices and one for the report.
    assert len(work.sorts_before_writing("/usage-", plans)) == 2
    assert collect_sorted_rows(overview, "month", "churned", "submenus") == [
        (JANUARY, 0, 1),
        (FEBRUARY, 1, 1),
    ]


def test_backfill_aligns_monthly_schemas_without_sorting(spark, data, frame, out_dir):
    df = frame("views_d1_alpha bigint, month date", (2, JANUARY), (3, FEBRUARY))
    df.write.partitionBy("month").parquet(out_dir)
    with recorded_plans(spark) as plans:
        totals = JOBS["backfill_features"](spark, data, source_dir=out_dir)
    assert set(work.sorts_before_writing("aligned_sessions", plans)) == {False}
    assert collect_sorted_rows(totals.filter("total > 0"), "month", "total") == [
        (JANUARY, 2),
        (FEBRUARY, 3),
    ]


def test_new_menus_are_added_to_existing_partitions_without_sorting(
    spark, data, tables, out_dir
):
    JOBS["write_labelled_sessions"](spark, data, end=FEBRUARY, out_dir=out_dir)
    tables(page_catalog=[page("b", "beta", "two") | {"row_no": 0}])
    with recorded_plans(spark) as plans:
        stored_df = JOBS["write_labelled_sessions"](spark, data, out_dir=out_dir)
    assert work.sorts_before_writing("_staging/session_dataset-", plans) == [
        False,
        False,
    ]
    assert collect_sorted_rows(stored_df, "month", "views_d1") == [
        (JANUARY, [0, 1]),
        (FEBRUARY, [0, 1]),
    ]
