"""Tests for the retained-versus-churned cohort report and its output tables."""

from ebbline.plans import cohorts
from tests.support.compare import (
    DEFINITIONS,
    assert_matches_sql,
    sql_result,
    sql_session,
)
from tests.support.rows import label, member, month, page, collect_sorted_rows, view

REPORT_TABLES = [
    "cohort_report",
    "session_depth_summary",
    "session_depth_histogram",
    "class_category_reach",
    "page_monthly_uv",
    "category_page_uv",
    "uv_threshold_report",
    "page_uv_distribution",
    "top_categories",
    "ranked_class_contrasts",
]


def test_output_tables_match_sql_definitions(spark, awkward_dir, out_dir):
    cohorts.cohort_report(spark, awkward_dir, out_dir=out_dir)
    for name in REPORT_TABLES:
        output_df = spark.read.parquet(f"{out_dir}/{name}")
        actual = output_df.select(sql_result(awkward_dir, name).columns).toArrow()
        assert_matches_sql(
            actual, sql_session(awkward_dir), DEFINITIONS.statement(name)
        )


def test_reach_is_averaged_over_active_months_in_period(spark, tables):
    users_by_month = {"2020-01": [1], "2020-03": [1, 2], "2020-05": [1, 2, 3]}
    data_dir = tables(
        applog=[
            view(user, f"{m}-10", "a", "#")
            for m, users in users_by_month.items()
            for user in users
        ],
        member_days=[member(user) for user in (1, 2, 3)],
        page_catalog=[page("a", "alpha", "one")],
        monthly_class=[
            label(user, m, 0) for m, users in users_by_month.items() for user in users
        ],
    )
    report_df = cohorts.cohort_report(
        spark, data_dir, period_starts=[month("2020-01")], period_months=4
    )
    assert collect_sorted_rows(report_df) == [
        (month("2020-01"), 0, "alpha", 3, 1.5, 100.0, 0, None)
    ]


def test_page_uv_threshold_is_inclusive(spark, tables):
    users = range(50)
    users_by_page = {"a": users, "b": users[1:]}
    data_dir = tables(
        applog=[
            view(user, "2020-06-10", code)
            for code in users_by_page
            for user in users_by_page[code]
        ],
        member_days=[member(user) for user in users],
        page_catalog=[
            page("a", "alpha", None),
            page("b", "alpha", None),
            page("c", "beta", None),
        ],
    )
    report_df = cohorts.uv_threshold_report(spark, data_dir)
    assert collect_sorted_rows(
        report_df, "is_total", "cat1", "pages_removed", "pages_kept"
    ) == [
        (False, "alpha", 1, 1),
        (False, "beta", 0, 0),
        (True, "SUM", 1, 1),
    ]
