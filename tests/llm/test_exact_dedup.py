"""Tests for exact deduplication."""

import re
from collections import Counter
from hashlib import sha256

import duckdb
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from ebbline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    frequent_digests,
    misra_gries,
)
from ebbline.llm.queries import exact_duplicates
from tests.support.compare import DEFINITIONS, assert_matches_sql
from tests.support.plans import physical_plan

LONG_TEXT = "word " * 100_000
ROWS = [
    *[(n, "hot\ttext" if n % 2 else "hot \n text") for n in range(20, 50)],
    (20, "hot \n text"),
    (None, "hot text"),
    (1, " hot text"),
    (2, "Hot text"),
    (3, "hot\u00a0text"),
    (5, None),
    (4, ""),
    (6, LONG_TEXT),
    (7, LONG_TEXT),
    (8, "twice"),
    (8, "twice"),
    (None, "no id"),
]


@pytest.mark.parametrize("counters", [2, 1000])
def test_keeps_smallest_id_regardless_of_heavy_hitter_detection(corpus, counters):
    report = find_exact_duplicates(corpus(ROWS), counters).collect()
    group_sizes = {20: 32, 1: 1, 2: 1, 3: 1, 4: 2, 6: 2, 8: 2, None: 1}
    assert Counter(row.keep_id for row in report) == group_sizes
    assert {(row.keep_id, row.group_size) for row in report} == set(group_sizes.items())
    assert Counter(row.doc_id for row in report if row.kept) == Counter(
        group_sizes.keys()
    )
    digests = {row.text_sha256 for row in report if row.keep_id == 20}
    assert digests == {sha256(b"hot text").hexdigest()}


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(corpus):
    docs = corpus(ROWS)
    deduped_rows = drop_exact_duplicates(docs, counters=2).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [20, 1, 2, 3, 4, 6, 8, None]
    )
    assert set(deduped_rows) <= set(docs.collect())


def test_only_confirmed_frequent_digests_are_broadcast(frame):
    digests = [(n, "hot" if n % 3 == 0 else f"rare {n}", -n) for n in range(3, 303)]
    digests_df = frame("doc_id bigint, text_sha256 string, row_no bigint", *digests)
    assert frequent_digests(digests_df, counters=5).collect() == [("hot", 3, -3, 100)]


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_not_shuffled_to_one_partition(corpus, doc_id):
    docs = corpus([(doc_id, "again")] * 400).repartition(4)
    report = find_exact_duplicates(docs, counters=2)
    rows = report.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.keep_id, row.group_size, row.kept) for row in rows) == {
        (doc_id, 400, True): 1,
        (doc_id, 400, False): 399,
    }
    assert len({row.task for row in rows}) > 1

    deduped_df = drop_exact_duplicates(docs, counters=2)
    assert deduped_df.count() == 1 and "row_number(), 1, Partial" in physical_plan(
        deduped_df
    )


@given(
    st.lists(st.lists(st.sampled_from("aaaaabbbcdefgh")), max_size=5), st.integers(1, 4)
)
@settings(deadline=None)
def test_misra_gries_undercounts_within_error_bound(batches, counters):
    summary = misra_gries(
        (pd.Series(batch, dtype=object) for batch in batches), counters
    )
    exact_counts = Counter(value for batch in batches for value in batch)
    assert len(summary) <= counters
    assert all(
        0 <= n - summary.get(v, 0) <= exact_counts.total() / (counters + 1)
        for v, n in exact_counts.items()
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert find_exact_duplicates(corpus([])).isEmpty()


def test_sample_data_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result = exact_duplicates(spark, sample_dir).toArrow()
    assert_matches_sql(result, connection, DEFINITIONS.statement("exact_duplicates"))


def test_sample_data_matches_python_reference(spark, sample_dir, sample_texts):
    groups = {}
    for doc_id, text in sorted(sample_texts.items()):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert sorted(exact_duplicates(spark, sample_dir).collect()) == sorted(expected)
