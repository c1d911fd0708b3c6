"""Tests for substring deduplication."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from ebbline.llm.queries import repeated_passages
from ebbline.llm.substring_dedup import count_min_estimates, remove_repeated_passages
from tests.llm.texts import random_text, words_of
from tests.support.compare import DEFINITIONS, assert_matches_sql


def reference_dedup(texts: list[str | None], window_size: int) -> list[list[str]]:
    seen, results = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        results.append([word for i, word in enumerate(words) if i not in removed])
    return results


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 23])
def test_dedup_matches_sequential_reference(corpus, block_bytes):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "A", "é", "b\n"], k=n % 30)) for n in range(200)
    ]
    texts += [
        None,
        "",
        "x " * 40,
        random_text(1, 20_000) + " " + random_text(1, 500),
        *[random_text(2, 30)] * 100,
    ]
    docs = corpus(list(enumerate(texts, start=-5))[::-1])
    actual = sorted(remove_repeated_passages(docs, 6, block_bytes).collect())
    assert [words_of(row.text) for row in actual] == reference_dedup(texts, 6)
    assert [row.n_words for row in actual] == [len(words_of(text)) for text in texts]
    assert all(row.n_words - row.n_removed == len(words_of(row.text)) for row in actual)


def test_preserves_whitespace_and_rows_with_null_ids(corpus):
    docs = corpus([(None, "a b a b"), (1, "a b"), (1, "a b"), (2, " x\ta\nb  y\n")])
    actual = Counter(
        map(tuple, remove_repeated_passages(docs, window_words=2).collect())
    )
    assert actual == Counter(
        [(None, 4, 0, "a b a b"), (1, 2, 0, "a b"), (1, 2, 2, ""), (2, 4, 2, " x\ty\n")]
    )


def test_count_min_sketch_never_underestimates_and_prunes_most_unique_windows():
    keys = np.random.default_rng(0).integers(0, 200_000, 50_000)
    exact_counts = np.bincount(keys)[keys]
    estimates = count_min_estimates(keys, np.ones(len(keys)), width=8 * len(keys))
    assert (estimates >= exact_counts).all()
    assert (estimates[exact_counts == 1] > 1).mean() < 0.01


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_removes_nothing_when_corpus_has_no_windows(corpus, rows):
    cleaned = remove_repeated_passages(corpus(rows)).collect()
    assert [row.n_removed for row in cleaned] == [0] * len(rows)


def test_sample_matches_sql_definition(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result = repeated_passages(spark, sample_dir).toArrow()
    assert_matches_sql(result, conn, DEFINITIONS.statement("repeated_passages"))
