"""Tests for query plan properties that affect scalability: pushdown, pruning and shuffles."""

import re

from ebbline.functions.months import MonthRange
from ebbline.operators import sequences
from ebbline.operators.sessions import session_totals
from ebbline.plans import audits, cleaning, estimates, points
from ebbline.plans.inputs import CLEAN_DIR_KEY, AppData
from tests.support.compare import DEFINITIONS, assert_matches_sql, sql_session
from tests.support.plans import physical_plan
from tests.support.rows import month


def scan_details(plan: str, field: str) -> list[str]:
    return re.findall(rf"^{field}: (.*)$", plan, re.MULTILINE)


def test_month_range_filter_is_pushed_down(spark, awkward_dir):
    data = AppData(spark, awkward_dir, months=MonthRange.lookback(month("2021-02"), 4))
    expected = {
        "LessThan(vst_dtm,202103)": data.views,
        "LessThan(vst_dtm,2021-03)": data.recut_views,
        "GreaterThanOrEqual(dt,202011)": data.member_states,
        "GreaterThanOrEqual(p_event_apl_dte,202011)": data.missions,
        "EqualTo(file_month,2021-03-01)": data.members,
    }
    for predicate, df in expected.items():
        (pushed_filters,) = scan_details(physical_plan(df), "PushedFilters")
        assert predicate in pushed_filters


def test_clean_store_reads_use_partition_and_column_pruning(
    spark, awkward_dir, out_dir
):
    session = spark.newSession()
    session.conf.set(CLEAN_DIR_KEY, out_dir)
    cleaning.clean_applog(session, awkward_dir, out_dir=out_dir)
    cleaning.clean_recut_applog(session, awkward_dir, out_dir=out_dir)

    plan = physical_plan(estimates.approx_monthly_churn(session, awkward_dir))
    assert scan_details(plan, "ReadSchema") == ["struct<user_id:bigint>"]
    assert "2021-04-01" in scan_details(plan, "PartitionFilters")[0]
    for job in (audits.unknown_pages, audits.unlabelled_sessions):
        result = job(session, awkward_dir).toArrow()
        assert_matches_sql(
            result, sql_session(awkward_dir), DEFINITIONS.statement(job.__name__)
        )


def test_user_timeline_pushes_down_user_filter(spark, awkward_dir):
    plan = physical_plan(points.user_timeline(spark, awkward_dir, user_id=7))
    log_filters, points_filters = scan_details(plan, "PushedFilters")
    assert (
        "EqualTo(party_id,7)" in log_filters and "EqualTo(party_id,7)" in points_filters
    )


def test_user_coverage_reads_two_columns_per_table(spark, awkward_dir):
    plan = physical_plan(audits.user_coverage(spark, awkward_dir))
    assert [schema.count(":") for schema in scan_details(plan, "ReadSchema")] == [
        2,
        2,
        2,
        2,
    ]


def test_cleaning_avoids_shuffle_and_session_totals_shuffle_once(spark, awkward_dir):
    views = AppData(spark, awkward_dir).views
    assert "hashpartitioning" not in physical_plan(views)
    assert physical_plan(session_totals(views)).count("hashpartitioning") == 1


def test_sequences_are_truncated_before_shuffle(spark):
    numeric_columns = (
        "churned",
        "gap_days",
        "page_views",
        "points",
        "achievement_rate",
    )
    sessions = spark.range(1_000).selectExpr(
        "id % 2 AS user_id",
        "date_from_unix_date(id) AS dt",
        "trunc(dt, 'month') AS month",
        "string(id) AS session_id",
        *[f"id AS {name}" for name in numeric_columns],
    )
    assert "30, Partial" in physical_plan(sequences.session_sequences(sessions))
