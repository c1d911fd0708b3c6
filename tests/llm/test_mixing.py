"""Tests for mixing sources to target weights."""

import re
from collections import Counter
from itertools import pairwise

import pytest

from ebbline.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from ebbline.llm.queries import MIX_CONFIG, source_mix
from ebbline.llm.tables import read_corpus_table
from tests.llm.texts import random_text
from tests.support.plans import physical_plan


def test_targets_are_capped_and_excess_is_redistributed(corpus):
    # "B", "a", "é" and null have weights 5, 2, 1 and 5; the budget is 1.5 * 400 words.
    sizes = {"B": 20, "a": 80, "é": 200, None: 100}
    docs = corpus(
        [
            (n, random_text(n, size), source)
            for n, (source, size) in enumerate(sizes.items())
        ]
    )
    plan = {
        row.source: (row.source_size, row.target)
        for row in plan_mix(docs, MIX_CONFIG).collect()
    }
    assert plan == {"B": (20, 40), "a": (80, 160), "é": (200, 200), None: (100, 200)}


def test_each_source_is_within_one_document_of_its_target(spark, sample_dir):
    plan = source_mix(spark, sample_dir).toPandas()
    assert plan.groupby("source")["target"].first().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
    for _, rows in plan.groupby("source"):
        target = rows["target"].iloc[0]
        rate = (rows["target"] / rows["source_size"]).iloc[0]
        assert abs(rows["taken"].sum() - target) < rows["size"].max()
        assert abs(rows["copies"].sum() - rate * len(rows)) < 1
        assert (rows["copies"] - rate).abs().max() < 1 and rate <= 2


def test_mix_matches_plan_regardless_of_partitioning(corpus):
    rows = [
        (n, random_text(n % 7, 1 + n % 7), "hot" if n % 4 else None) for n in range(200)
    ]
    edge_cases = [
        (None, "no id", "hot"),
        (300, None, "hot"),
        (301, "", "bare"),
        (302, random_text(0, 30_000), "long"),
    ]
    docs = corpus([*rows, *edge_cases, *rows[:5]])
    planned_copies = Counter()
    for row in plan_mix(docs, MIX_CONFIG).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = mix_sources(docs.repartition(5), MIX_CONFIG)
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    mixed_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in mixed_rows) == +planned_copies
    assert {row.copy_no for row in mixed_rows} == {1, 2} and planned_copies[301] == 0
    assert {row[:-1] for row in mixed_rows} <= set(map(tuple, docs.collect()))


def test_source_without_weight_is_excluded(corpus):
    docs = corpus(
        [(n, "two words", source) for n, source in enumerate(["a", "b", None] * 10)]
    )
    mixed_df = mix_sources(
        docs,
        MixConfig(named_weights({"a": 3, None: 1}), volume=0.4),
        copy_column="size",
    )
    assert mixed_df.columns == docs.columns
    assert Counter((row.source, row.size) for row in mixed_df.collect()) == {
        ("a", 1): 9,
        (None, 1): 3,
    }


def test_empty_corpus_returns_empty_plan(corpus):
    assert plan_mix(corpus([]), MIX_CONFIG).isEmpty()


def test_copy_counts_follow_systematic_sampling(corpus):
    docs = corpus([(n, random_text(n, n), "web") for n in range(1, 41)])
    plan = plan_mix(docs, MixConfig(named_weights({"web": 1}), volume=1.375)).orderBy(
        "size"
    )
    cumulative_counts = [
        [int(offset / 8 + 1.375 * n) for n in range(41)] for offset in range(8)
    ]
    valid_copies = [
        [end - start for start, end in pairwise(counts)] for counts in cumulative_counts
    ]
    assert [row.copies for row in plan.collect()] in valid_copies


def test_mix_shuffles_texts_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(
        mix_sources(read_corpus_table(session, sample_dir, "documents"), MIX_CONFIG)
    )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1
