"""Tests for detecting and removing benchmark contamination in documents."""

import random
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from ebbline.llm import decontamination
from ebbline.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    find_skipped_items,
)
from ebbline.llm.queries import benchmark_contamination
from ebbline.llm.spaced_seeds import SpacedSeeds
from ebbline.llm.tables import store
from ebbline.operators.skew import HEAVY_KEY_ROWS
from ebbline.sources.tables import literal_table
from tests.llm.texts import random_words, random_text

ITEMS_SCHEMA = "item_id bigint, text string"
ITEM_WORDS = random_words(1, 40)


def replace_words(words: list[str], positions: tuple[int, ...]) -> str:
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


@pytest.mark.parametrize("filter_blocks", [1, 1 << 20])
def test_overlaps_match_with_at_most_two_substitutions(corpus, frame, filter_blocks):
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = corpus(
        [
            (n, f"x y {replace_words(ITEM_WORDS[9:22], positions)} z")
            for n, positions in enumerate(edits)
        ]
    )
    benchmark = frame(ITEMS_SCHEMA, (7, " ".join(ITEM_WORDS)))
    overlaps = find_overlaps(docs, benchmark, filter_blocks=filter_blocks).collect()
    assert sorted(row.doc.id for row in overlaps) == [
        n for n, p in enumerate(edits) if len(p) <= 2
    ]
    assert {(row.item.id, row.item_start - row.start) for row in overlaps} == {(7, 7)}


def test_ignores_case_and_punctuation_and_matches_short_items_in_full(corpus, frame):
    short_item = random_words(2, 9)
    items = [
        (1, " ".join(ITEM_WORDS)),
        (1, " ".join(ITEM_WORDS)),
        (None, " ".join(short_item)),
        (3, "too short"),
        (4, None),
    ]
    texts = [
        f"{random_text(3, 30_000)} {'!! '.join(ITEM_WORDS).upper().replace('SS', 'ß')}",
        f"{' '.join(ITEM_WORDS)}. {' '.join(short_item)}",
        replace_words(short_item, (2, 8)),
        " ".join(ITEM_WORDS[:10]),
        "too short",
        "",
        None,
    ]
    report = flag_contaminated(
        corpus(list(enumerate(texts))), frame(ITEMS_SCHEMA, *items)
    )
    clean_rows = [(n, False, 0, 0) for n in range(2, 7)]
    assert sorted(report.collect()) == [(0, True, 1, 40), (1, True, 2, 40), *clean_rows]


def test_drop_contaminated_filters_null_and_duplicate_ids_per_row(corpus, frame):
    leaked_text = " ".join(ITEM_WORDS)
    docs = corpus(
        [
            (None, leaked_text),
            (None, "clean"),
            (1, leaked_text),
            (1, leaked_text),
            (1, "clean"),
            (2, None),
            (2, None),
        ]
    )
    clean_df = drop_contaminated(docs, frame(ITEMS_SCHEMA, (1, leaked_text)))
    assert clean_df.collect() == [
        row for row in docs.collect() if row.text != leaked_text
    ]


def test_repetitive_texts_do_not_cause_join_explosion(corpus, frame):
    repetitive_text = "la di " * 50_000
    report = flag_contaminated(
        corpus([(1, repetitive_text)]), frame(ITEMS_SCHEMA, (1, repetitive_text))
    )
    assert report.select("contaminated", "n_items").collect() == [(True, 1)]


def sliding_window_report(words: list[str], items: list[list[str]]) -> tuple:
    """Return the expected report row, without the ID, by comparing all text and item windows."""
    matched_ids, matched_windows = set(), []
    for item_id, item in enumerate(items):
        width = min(len(item), 13)
        for start, item_start in product(
            range(len(words) - width + 1), range(len(item) - width + 1)
        ):
            mismatches = sum(
                map(str.__ne__, words[start : start + width], item[item_start:])
            )
            if width >= 5 and mismatches <= (2 if width == 13 else width >= 7):
                matched_ids.add(item_id)
                matched_windows.append(set(range(start, start + width)))
    spans = [set()]
    for window in sorted(matched_windows, key=min):
        spans.append(window | spans.pop() if window & spans[-1] else window)
    return bool(matched_ids), len(matched_ids), max(map(len, spans))


def test_report_matches_sliding_window_reference_across_item_lengths(corpus, frame):
    rng = random.Random(0)
    prefixes = [random_words(seed, 14) for seed in (100, 101)]
    items = [random_words(size, size) for size in [*range(3, 16), 30, 60]]
    texts = [items[-1][:13] + random_words(0, 34) + items[-1][-13:]]
    for seed in range(200, 280):
        items.append([*prefixes[seed % 2], rng.choice("ab"), *random_words(seed, 13)])
    for _ in range(150):
        words = []
        for item in rng.choices(items[:20], k=rng.randint(1, 3)):
            excerpt = item[rng.choice([0, 0, 0, 1, 5]) :][: rng.choice([99, 99, 15])]
            words += [rng.choices([word, "x"], [12, 1])[0] for word in excerpt]
            words += rng.choices("abc", k=rng.randint(0, 3))
        texts.append(words)
    benchmark = frame(ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    report = flag_contaminated(corpus(list(enumerate(map(" ".join, texts)))), benchmark)
    expected = [
        (n, *sliding_window_report(words, items)) for n, words in enumerate(texts)
    ]
    assert sorted(report.collect()) == expected and expected[0] == (0, True, 1, 15)
    assert [row.item_id for row in find_skipped_items(benchmark).collect()] == [0, 1]


def test_shared_phrase_keeps_intermediate_row_count_linear(strained, monkeypatch):
    row_counts = []

    def store_and_count(df, label):
        stored_df = store(df, label)
        row_counts.append(stored_df.count())
        return stored_df

    def make_row_with_phrase(seed: int) -> tuple[int, str]:
        return (
            seed,
            f"before{seed} just{seed} {' '.join(ITEM_WORDS[:14])} then{seed} after{seed}",
        )

    monkeypatch.setattr(decontamination, "store", store_and_count)
    strained.conf.set(HEAVY_KEY_ROWS, 500)
    rows = [*map(make_row_with_phrase, range(2_000)), (2_000, random_text(2, 40))]
    docs = literal_table(strained, rows, "doc_id bigint, text string")
    benchmark = literal_table(
        strained, list(map(make_row_with_phrase, range(3_000, 4_000))), ITEMS_SCHEMA
    )
    report = sorted(flag_contaminated(docs, benchmark).collect())
    assert report == [
        *((n, True, 1_000, 18) for n in range(2_000)),
        (2_000, False, 0, 0),
    ]
    assert sum(row_counts) < 150 * (2_000 + 1_000)


def test_shorter_widths_get_lossless_masks():
    masks = [SpacedSeeds().masks_for(width) for width in (5, 6, 7, 12)]
    assert masks == [["#####"], ["######"], ["##-##"], ["####-###"]]


def test_empty_benchmark_flags_nothing(corpus, frame):
    report = flag_contaminated(corpus([(1, random_text(1, 40))]), frame(ITEMS_SCHEMA))
    assert report.collect() == [(1, False, 0, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=["#######"])


def test_sample_data_flags_exactly_the_documents_containing_an_item(
    spark, sample_dir, sample_texts
):
    items = [
        text.upper()
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected_ids = {
        n
        for n, text in sample_texts.items()
        if any(map(text.upper().__contains__, items))
    }
    flagged_df = benchmark_contamination(spark, sample_dir).filter("contaminated")
    assert expected_ids and {row.doc_id for row in flagged_df.collect()} == expected_ids
