"""End-to-end pipeline tests on synthetic documents with a test case for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from ebbline.llm.tables import store
from tests.llm.texts import random_text

LEAKED_TEXT = random_text(99, 30)
ROWS = [
    *((n, random_text(n, 40), "a" if n % 2 else None) for n in range(10)),
    (10, f"you moron {random_text(10, 40)}", "a"),
    (11, random_text(1, 40).replace(" ", "\n"), "a"),
    (12, f"{random_text(2, 40)} more", "a"),
    (13, f"{random_text(13, 40)} {LEAKED_TEXT}", "a"),
    # Kept: its only near duplicate with a smaller ID is dropped as toxic before deduplication.
    (14, random_text(10, 40), "a"),
    (15, None, "a"),
    (16, "", "a"),
    (3, random_text(3, 40), "a"),
    (None, random_text(17, 30_000), "b"),
]


@pytest.fixture
def data_dir(tmp_path, corpus, frame) -> str:
    tables = {
        "documents": corpus(ROWS),
        "labels": frame("doc_id bigint, toxic int", (10, 1), (2, 0), (3, None)),
        "benchmark": frame("item_id bigint, text string", (1, LEAKED_TEXT)),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, corpus, data_dir, monkeypatch):
    stage_outputs = {}

    def store_and_capture(df, name):
        stage_outputs[name] = store(df, name)
        return stage_outputs[name]

    monkeypatch.setattr(corpus_pipeline, "store", store_and_capture)
    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    before = Counter(corpus(ROWS).collect())
    expected_dropped_ids = {
        "toxicity": [10],
        "exact_dedup": [3, 11, 16],
        "near_dedup": [12],
        "decontamination": [13],
    }
    for name, ids in expected_dropped_ids.items():
        after = Counter(stage_outputs[name].collect())
        assert (
            after <= before
            and sorted(row.doc_id for row in (before - after).elements()) == ids
        )
        before = after
    copy_counts = Counter(row[:-1] for row in mixed_rows)
    assert (
        copy_counts.keys() == set(map(tuple, before)) and max(copy_counts.values()) == 2
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus, data_dir, name):
    empty_df = corpus([])
    result = dict(corpus_pipeline.STAGES)[name](spark, empty_df, data_dir)
    assert (
        result.isEmpty() and result.columns[: len(empty_df.columns)] == empty_df.columns
    )
