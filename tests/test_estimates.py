"""Tests that sketches are exact for small groups and within a few percent for large ones."""

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ebbline.functions.months import MonthRange, shift_month
from ebbline.operators import sketches
from ebbline.plans import estimates
from tests.support.compare import sql_result
from tests.support.rows import month, parquet_files, collect_sorted_rows


@pytest.fixture(scope="module")
def views(awkward_dir) -> pd.DataFrame:
    log_pdf, pages_pdf, labels_pdf = (
        sql_result(awkward_dir, name).to_arrow_table().to_pandas()
        for name in ("clean_applog", "clean_page_catalog", "stored_labels")
    )
    return log_pdf.merge(pages_pdf, "left", "page_code").merge(
        labels_pdf, "left", ["user_id", "month"]
    )


@pytest.fixture
def crowd(spark) -> DataFrame:
    """Return three months of 200,000 users each, with 50,000 churning between months."""
    return spark.range(600_000).selectExpr(
        "id % 200000 + id div 200000 * 50000 AS user_id",
        "add_months(DATE '2020-01-01', id div 200000) AS month",
        "'home' AS page_code",
        "'alpha' AS cat1",
    )


def test_approx_page_uv_matches_exact_counts(spark, awkward_dir, views):
    expected_pdf = (
        views.groupby(["month", "page_code"])
        .user_id.agg(["size", "nunique"])
        .reset_index()
    )
    assert collect_sorted_rows(estimates.approx_page_uv(spark, awkward_dir)) == list(
        expected_pdf.itertuples(False)
    )


def test_period_reach_is_computed_from_stored_sketches(
    spark, awkward_dir, views, out_dir
):
    users_by_group = views.groupby(["month", "cat1"]).user_id.agg(set).to_dict()
    expected = []
    for (end_month, category), month_users in users_by_group.items():
        window_user_sets = [
            visitors
            for (visit_month, cat1), visitors in users_by_group.items()
            if cat1 == category
            and 0
            <= (end_month.year - visit_month.year) * 12
            + end_month.month
            - visit_month.month
            < 4
        ]
        expected.append(
            (
                end_month,
                category,
                len(window_user_sets),
                len(month_users),
                len(month_users.union(*window_user_sets)),
            )
        )
    assert (
        collect_sorted_rows(
            estimates.approx_period_reach(spark, awkward_dir, out_dir=out_dir)
        )
        == expected
    )
    assert parquet_files(out_dir, "visitor_sketches")


def test_approx_monthly_churn_matches_exact_counts(spark, awkward_dir, views):
    users = views.groupby("month").user_id.agg(set)
    expected = []
    for current_month in MonthRange(month("2020-01"), month("2021-03")):
        active = len(users[current_month])
        churned = len(users[current_month] - users[shift_month(current_month, 1)])
        expected.append((current_month, active, churned, churned / active))
    assert (
        collect_sorted_rows(estimates.approx_monthly_churn(spark, awkward_dir))
        == expected
    )


def test_dwell_quantiles_are_within_rank_error_tolerance(spark, sample_dir):
    joined_pdf = sql_result(sample_dir, "clean_applog").df()
    for name in ("clean_page_catalog", "stored_labels"):
        joined_pdf = joined_pdf.merge(sql_result(sample_dir, name).df())
    groups = joined_pdf.groupby(["churned", "cat1"]).dwell
    quantile_rows = estimates.approx_dwell_quantiles(spark, sample_dir).collect()
    assert len(quantile_rows) == groups.ngroups
    for row in quantile_rows:
        dwell = groups.get_group((row.churned, row.cat1))
        assert row.views == len(dwell)
        for name, probability in sketches.DWELL_QUANTILES.items():
            assert (dwell == row[name]).any()
            assert (dwell < row[name]).mean() <= probability + 0.001
            assert (dwell <= row[name]).mean() >= probability - 0.001


def test_large_group_estimates_are_within_tolerance_and_ignore_duplicates(crowd):
    baseline = collect_sorted_rows(
        sketches.approx_page_uv(crowd), "month", "users_estimate"
    )
    assert [users for _, users in baseline] == pytest.approx([200_000] * 3, rel=0.05)
    with_duplicates_df = sketches.approx_page_uv(crowd.union(crowd).repartition(5))
    assert (
        collect_sorted_rows(with_duplicates_df, "month", "users_estimate") == baseline
    )


def test_bounded_sketches_estimate_set_unions_and_differences(crowd):
    sketches_df = sketches.visitor_sketches(crowd, "cat1")
    assert sketches_df.agg(F.max(length("visitors"))).first()[0] < 140_000
    reach = collect_sorted_rows(
        sketches.window_reach(sketches_df), "month", "window_users"
    )
    assert [users for _, users in reach] == pytest.approx(
        [200_000, 250_000, 300_000], rel=0.03
    )
    churn_df = sketches.approx_monthly_churn(
        sketches_df, MonthRange.of_length(month("2020-01"), 3)
    )
    rates = [rate for _, rate in collect_sorted_rows(churn_df, "month", "churn_rate")]
    assert rates == pytest.approx([0.25, 0.25, 1.0], abs=0.02)
