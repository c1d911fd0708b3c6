"""Tests that skew-aware joins and windows match the standard ones without straggler tasks."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lead,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from ebbline.operators import skew
from ebbline.operators.ordering import SkewAwareWindow, keep_last
from tests.support.plans import physical_plan
from tests.support.rows import collect_sorted_rows


def skewed_df(spark) -> DataFrame:
    """Build a DataFrame where half of the keys are 0, a sixth are null and the rest are unique."""
    return spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 <> 0 THEN id END AS key",
        "id * 37 % 5 AS time",
        "nullif(id % 4, 2) AS value",
    )


def dimension(spark) -> DataFrame:
    return spark.range(0, 600, 5).selectExpr("int(id) AS key", "id * 10 AS looked_up")


def test_find_heavy_keys_detects_only_skewed_keys(spark, strained):
    df = skewed_df(strained)
    heavy_key_df = df.filter(skew.find_heavy_keys(df, ["key"]).test)
    assert collect_sorted_rows(heavy_key_df.select("key").distinct()) == [(None,), (0,)]
    assert skew.find_heavy_keys(skewed_df(spark), ["key"]) is None


def test_default_skew_threshold_scales_with_rows_per_partition(spark):
    session = spark.newSession()
    df = session.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, if(id % 9 = 1, -2, id)) AS key"
    )
    for num_partitions, expected in {4: [(-1,)], 20: [(-2,), (-1,)]}.items():
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        assert (
            collect_sorted_rows(
                df.filter(skew.find_heavy_keys(df, ["key"]).test).distinct()
            )
            == expected
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(strained, how):
    fact_df = skewed_df(strained)
    dim_df = dimension(strained)
    salted_df = skew.lookup(fact_df, dim_df, ["key"], how, spread_by="id")
    assert "Broadcast" not in physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


def test_salting_distributes_skewed_key_across_partitions(strained):
    strained.conf.set("spark.sql.adaptive.enabled", False)
    strained.conf.set("spark.sql.shuffle.partitions", 8)
    joined_df = skew.lookup(
        skewed_df(strained), dimension(strained), ["key"], spread_by="id"
    )
    partition_sizes = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 150


def test_dimension_is_broadcast_only_within_size_threshold(strained):
    strained.conf.set(skew.BROADCAST_BYTES, 10_000)
    fact_df = skewed_df(strained)
    small_dim_df = dimension(strained)
    large_dim_df = small_dim_df.withColumn("note", repeat(lit("x"), 1_000))
    assert "BroadcastHashJoin" in physical_plan(
        skew.lookup(fact_df, small_dim_df, ["key"], spread_by="id")
    )
    assert "Broadcast" not in physical_plan(
        skew.lookup(fact_df, large_dim_df, ["key"], spread_by="id")
    )


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="unmatched dimension rows"):
        skew.lookup(skewed_df(spark), dimension(spark), ["key"], "full", spread_by="id")


def test_skew_aware_window_matches_standard_window(strained):
    df = skewed_df(strained)
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = (
        df.withColumn("next", lead("value").over(window))
        .withColumn("total", F.sum(zeroifnull("next")).over(window))
        .withColumn("position", row_number().over(window))
    )
    skew_window = (
        SkewAwareWindow.of(df, ["key"], ["time", "id"])
        .with_next("value", "next")
        .with_running_total(zeroifnull("next"), "total")
        .with_position("position")
    )
    assert skew_window.sliced.count() == 400
    assert collect_sorted_rows(skew_window.rows()) == collect_sorted_rows(expected_df)


def test_keep_last_preserves_nulls_in_latest_row(frame):
    df = frame(
        "key int, seq int, text string", (1, 1, "old"), (1, 2, None), (2, 1, "only")
    )
    assert collect_sorted_rows(keep_last(df, ["key"], ["seq"])) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


def test_lookup_raises_on_duplicate_dimension_key(frame):
    fact_df = frame("key int", (2,))
    prices_df = frame("key int", (1,), (2,), (2,))
    with pytest.raises(
        Exception, match='the price list has more than one row for {"key":2}'
    ):
        skew.lookup(
            fact_df, prices_df, ["key"], spread_by=None, check_as="the price list"
        ).count()
