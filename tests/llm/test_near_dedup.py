"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ebbline.llm import near_dedup
from ebbline.llm.bottom_k import Similarity
from ebbline.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from ebbline.llm.queries import near_duplicates
from ebbline.llm.tables import store
from ebbline.sources.tables import literal_table
from tests.llm.texts import text_with_edits, random_words, random_text, words_of


def deduplicate_brute_force(texts: dict[int, str | None]) -> set[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        } - {()}
    groups = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    }


def test_large_clusters_chains_and_threshold_cases_match_brute_force(corpus):
    original = random_words(1, 100)
    chain_words = random_words(2, 200)
    passage = random_text(3, 60)
    variant = text_with_edits(original, 999, 6).split()
    texts = [
        *(text_with_edits(original, 1000 + n, n % 7) for n in range(140)),
        *(text_with_edits(variant, 2000 + n, n % 4) for n in range(20)),
        *(" ".join(original[: 100 - 3 * n]) for n in range(20)),
        *(" ".join(chain_words[5 * n : 5 * n + 44]) for n in range(30)),
        *(f"{passage} {random_text(3000 + n, n)}" for n in range(60)),
        *(" ".join(random_words(4, 9)[:n]) for n in (7, 8)),
        *(" ".join(random_words(5, 104)[:n]) for n in (78, 104)),
        *[
            "a b",
            "A\tB",
            "a b c",
            "É",
            "é",
            "x " * 5,
            "x " * 50,
            "x " * 4,
            "",
            " ",
            None,
            None,
        ],
        *(text_with_edits(random_words(6, 30_000), 4000 + n, 20) for n in range(2)),
    ]
    random.Random(0).shuffle(texts)
    texts_by_id = dict(enumerate(texts, start=-50))
    report = find_near_duplicates(
        corpus(list(texts_by_id.items())), block_shingles=4000
    ).collect()
    assert len(report) == len(texts) and set(
        map(tuple, report)
    ) == deduplicate_brute_force(texts_by_id)


@pytest.mark.parametrize("size", [4, 60, 64, 68, 400])
def test_similarity_accepts_pairs_at_threshold_and_rejects_pairs_below(size):
    similarity = Similarity()
    rng = np.random.default_rng(0)
    for _ in range(300):
        union = rng.integers(-(2**63), 2**63, size)
        subsets = [np.sort(union[: size * 3 // 4 - missing]) for missing in (0, 1)]
        assert similarity.partners(np.sort(union), subsets).tolist() == [0]


def test_drop_near_duplicates_keeps_null_ids_and_groups_rows_by_id(corpus):
    text = random_text(1, 50)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (2, "short"),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = corpus(rows).select("text", "doc_id", "kept", "values", "_salt")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert deduped_df.collect() == [row for row in docs.collect() if row.doc_id != 2]


def test_sample_data_matches_brute_force(spark, sample_dir, sample_texts):
    assert set(
        map(tuple, near_duplicates(spark, sample_dir).collect())
    ) == deduplicate_brute_force(sample_texts)


def test_drop_near_duplicates_preserves_all_columns_when_salted(strained):
    rows = [(n // 20, random_text(n // 40, 12), "own") for n in range(60)]
    docs = literal_table(strained, rows, "doc_id bigint, text string, _salt string")
    assert sorted(drop_near_duplicates(docs).collect()) == rows[:20] + rows[40:]


def make_templated_texts(count: int) -> list[str]:
    """Generate texts from a three-field template, with each field value shared by four texts.

    Jaccard similarity is 0.65 with no matching fields, 0.74 with one, above the threshold with two.
    """
    parts = [random_text(part, 44) for part in range(4)]
    fields = [random.Random(field).sample(range(count), count) for field in range(3)]
    return [
        " ".join(
            f"{parts[k]} {random_text(10_000 * (k + 1) + v // 4, 11)}"
            for k, v in enumerate(values)
        )
        + f" {parts[3]}"
        for values in zip(*fields)
    ]


def test_cost_scales_roughly_linearly_for_texts_just_below_threshold(
    corpus, monkeypatch
):
    metrics = Counter()

    def store_and_count(df, label):
        stored_df = store(df, label)
        if label == "compared":
            metrics.update(comparisons=stored_df.count(), sets_sent=stored_df.count())
        if label == "blocks":
            side_counts = Counter(
                map(tuple, stored_df.select("leader", "is_probe").collect())
            )
            num_pairs = sum(
                n * side_counts[leader, False]
                for (leader, is_probe), n in side_counts.items()
                if is_probe
            )
            metrics.update(comparisons=num_pairs, sets_sent=side_counts.total())
        return stored_df

    def measure_cost(count: int) -> Counter:
        metrics.clear()
        texts = dict(enumerate(make_templated_texts(count)))
        report = find_near_duplicates(corpus(list(texts.items()))).collect()
        assert set(map(tuple, report)) == deduplicate_brute_force(texts)
        assert 0 < sum(not row.kept for row in report) < count / 4
        return metrics.copy()

    monkeypatch.setattr(near_dedup, "store", store_and_count)
    baseline = measure_cost(300)
    doubled = measure_cost(600)
    assert all(
        doubled[metric] < 2.3 * baseline[metric]
        for metric in ("comparisons", "sets_sent")
    )


def test_regrouped_candidates_with_mixed_lengths_and_duplicates_match_brute_force(
    corpus,
):
    rng = random.Random(1)
    templated_texts = make_templated_texts(240)
    padded_texts = [
        f"{text} {random_text(n, rng.randrange(9))}"
        for n, text in enumerate(templated_texts)
    ]
    copies = [
        text_with_edits(padded_texts[n % 3].split(), 90_000 + n, n % 8)
        for n in range(60)
    ]
    texts = dict(
        enumerate(
            [*padded_texts, *copies, *(text[:-150] for text in padded_texts[:20])]
        )
    )
    report = find_near_duplicates(
        corpus(list(texts.items())), block_shingles=4000
    ).collect()
    assert set(map(tuple, report)) == deduplicate_brute_force(texts)
