"""Tests for log scan and shuffle counts, with broadcast joins disabled and skewed keys."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, spark_partition_id

from ebbline.operators.bloom import FILTER_BLOCKS, bloom_semi_join
from ebbline.operators.sessions import drop_uncategorised_sessions, attach_day_columns
from ebbline.operators.views import VIEW_COLUMNS
from ebbline.plans import cleaning, cohorts, session_tables
from ebbline.plans.inputs import CLEAN_DIR_KEY, AppData
from ebbline.sources.monthly import read_months
from ebbline.sources.schemas import SCHEMAS
from tests.support.awkward import HOT_USER
from tests.support.compare import (
    DEFINITIONS,
    assert_matches_sql,
    sql_result,
    sql_session,
)
from tests.support.plans import executed_plan, recorded_plans, count_file_scans
from tests.support.rows import read_document
from tests.support.sessions import build_stress_session

TABLES = ("clean_applog", "quarantine/applog")


@pytest.fixture
def session(spark):
    return build_stress_session(spark, heavy_key_rows=200)


def test_cleaning_writes_tables_and_counts_rows_in_single_pass(
    session, awkward_dir, out_dir
):
    with recorded_plans(session) as plans:
        cleaning.clean_applog(session, awkward_dir, out_dir=out_dir)
    assert (
        len(plans) == count_file_scans("vst_dtm", plans) == 1
        and "InMemoryRelation" not in plans[0]
    )

    clean_df, rejected_df = (
        read_months(session, f"{out_dir}/{name}") for name in TABLES
    )
    assert set(clean_df.columns) == set(VIEW_COLUMNS)
    assert set(rejected_df.columns) == {*SCHEMAS["applog"], "failed_rule"}
    report = read_document(out_dir, "reports/clean_applog")
    assert (
        report["rows_out"]
        == clean_df.count()
        == len(sql_result(awkward_dir, "clean_applog"))
    )
    assert (
        report["rejected"]
        == rejected_df.count()
        == len(sql_result(awkward_dir, "rejected_views"))
    )


def test_empty_output_tables_are_readable(spark, tables, out_dir):
    cleaning.clean_applog(spark, tables(), out_dir=out_dir)
    clean_df, rejected_df = (spark.read.parquet(f"{out_dir}/{name}") for name in TABLES)
    assert (clean_df.columns, clean_df.count(), rejected_df.count()) == (
        list(VIEW_COLUMNS),
        0,
        0,
    )


def test_key_counts_and_views_without_id_are_read_from_clean_store(
    session, awkward_dir, out_dir
):
    cleaning.clean_applog(session, awkward_dir, out_dir=out_dir)
    session.conf.set(CLEAN_DIR_KEY, out_dir)
    data = AppData(session, awkward_dir)
    with recorded_plans(session) as plans:
        heavy_users = data.heavy_users()
        heavy_sessions = data.heavy_sessions()
    assert plans == []
    for heavy_keys in (heavy_users, heavy_sessions):
        assert data.views.filter(heavy_keys.test).select(
            "user_id"
        ).distinct().collect() == [(HOT_USER,)]

    with recorded_plans(session) as plans:
        views = cohorts.cohort_views(session, awkward_dir).toArrow()
    assert not any("applog.parquet" in plan or "Sample" in plan for plan in plans)
    assert_matches_sql(
        views, sql_session(awkward_dir), DEFINITIONS.statement("cohort_views")
    )


def test_exit_detection_uses_one_scan_and_no_join_with_skewed_sessions(
    session, awkward_dir
):
    plan = executed_plan(cohorts.cohort_views(session, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*vst_dtm", plan)) == 1
    assert "_slice" in plan and not re.search(r"Join\S* \[row_seq", plan)


def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 4).selectExpr("int(id) AS id")
    for num_blocks, max_false_positives in [(1, 150_000), (1_000, 2_000), (1 << 20, 0)]:
        filtered_df = bloom_semi_join(df, keys_df, ["id"], num_blocks)
        true_positives, total = filtered_df.agg(
            count_if(col("id") % 4 == 0), F.count("*")
        ).first()
        assert (
            true_positives == 50_000 and total - true_positives <= max_false_positives
        )
    assert bloom_semi_join(df, keys_df.limit(0), ["id"]).isEmpty()


def test_bloom_prefilter_runs_before_shuffle_and_preserves_results(
    session, awkward_dir
):
    data = AppData(session, awkward_dir)
    prefiltered_df = data.likely_unpaid(data.all_views)
    views_plan, filter_plan = executed_plan(prefiltered_df).split("BroadcastExchange")
    assert (
        "vst_dtm" in views_plan
        and "Exchange" not in views_plan
        and "bit_or" in filter_plan
    )
    unpaid_count = len(sql_result(awkward_dir, "cohort_views"))
    assert (
        0
        <= prefiltered_df.count() - unpaid_count
        < (data.all_views.count() - unpaid_count) / 2
    )

    session.conf.set(FILTER_BLOCKS, 1)
    result = cohorts.pages_per_session(session, awkward_dir).toArrow()
    assert_matches_sql(
        result, sql_session(awkward_dir), DEFINITIONS.statement("pages_per_session")
    )


def test_day_feature_join_avoids_shuffle_and_distributes_skewed_user(
    session, awkward_dir
):
    session.conf.set("spark.sql.shuffle.partitions", 3)
    data = AppData(session, awkward_dir)
    profiles = session_tables.profile_sessions(data, session_tables.get_app_menus(data))
    sessions = drop_uncategorised_sessions(profiles)
    enriched_df = attach_day_columns(
        sessions, session_tables.build_day_features(data, sessions)
    )
    plan = executed_plan(enriched_df)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    hot_user_df = enriched_df.withColumn("task", spark_partition_id()).filter(
        f"user_id = {HOT_USER}"
    )
    partitions_by_month = (
        hot_user_df.groupBy("month").agg(count_distinct("task")).collect()
    )
    assert max(count for _, count in partitions_by_month) == 3
    assert session.catalog.listTables() == []


def test_cohort_report_scans_log_once_and_usage_table_twice(spark, awkward_dir):
    with recorded_plans(spark) as plans:
        cohorts.cohort_report(spark, awkward_dir).toArrow()
    assert (count_file_scans("vst_dtm", plans), count_file_scans("/usage-", plans)) == (
        1,
        2,
    )
