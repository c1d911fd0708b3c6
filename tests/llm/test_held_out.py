"""Tests that held-out labels do not leak into classifier training."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbline.llm.queries import quality_scores, toxicity_scores


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_flipping_held_out_labels_does_not_change_scores(
    spark, sample_dir, tmp_path, query
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    rows = labels.to_pylist()
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
            row |= {"toxic": 1 - row["toxic"], "quality": 1 - row["quality"]}
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), tmp_path / "labels.parquet"
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    original_scores, flipped_scores = (
        dict(query(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert flipped_scores == pytest.approx(original_scores, abs=1e-12)
