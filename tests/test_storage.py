"""Tests for scratch tables and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ebbline.sources import workspace
from ebbline.sources.keyed_table import MAX_PARTS, KeyedTable
from tests.support.rows import read_document, parquet_files, collect_sorted_rows

SCHEMA = "key int, value string"


@pytest.fixture
def open_table(spark, frame, out_dir):
    return lambda: KeyedTable(spark, out_dir, frame(SCHEMA).schema, ["key"])


def test_scratch_uses_shared_folder_and_cleanup_preserves_other_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(workspace.SHARED_FOLDER_SETTING, str(tmp_path))
    (tmp_path / "of another job").touch()
    assert workspace.materialize(session.range(3), "numbers").count() == 3
    assert parquet_files(tmp_path)
    workspace.release_scratch(session)
    assert [entry.name for entry in tmp_path.iterdir()] == ["of another job"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_upsert_inserts_updates_and_deletes_rows(spark, open_table, frame, out_dir):
    table = open_table()
    assert table.read().isEmpty()
    table.upsert(frame(SCHEMA, (1, "a"), (2, "b"), (3, "c")))
    table.upsert(
        frame(SCHEMA, (2, None), (3, "c"), (4, "d")), remove_where=col("key") == 3
    )
    assert collect_sorted_rows(KeyedTable.open(spark, out_dir).read()) == [
        (1, "a"),
        (2, None),
        (4, "d"),
    ]
    assert collect_sorted_rows(
        table.read(among=frame("key int", (3,), (4,), (4,)))
    ) == [(4, "d")]


def test_failed_upsert_leaves_table_unchanged(spark, open_table, frame):
    table = open_table()
    table.upsert(frame(SCHEMA, (1, "a")))
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "raise_error('stopped halfway') AS value"
    )
    with pytest.raises(Exception, match="stopped halfway"):
        table.upsert(failing_df)
    assert collect_sorted_rows(open_table().read()) == [(1, "a")]


def test_truncated_commit_is_ignored(open_table, frame, out_dir):
    open_table().upsert(frame(SCHEMA, (1, "a")))
    Path(out_dir, "commits", "0000000002.json").write_text('{"version": 2, "par')
    assert collect_sorted_rows(open_table().read()) == [(1, "a")]
    open_table().upsert(frame(SCHEMA, (1, "b")))
    assert collect_sorted_rows(open_table().read()) == [(1, "b")]


def test_repeated_upserts_trigger_compaction(open_table, frame):
    table = open_table()
    for batch_id in range(MAX_PARTS + 1):
        table.upsert(frame(SCHEMA, (batch_id % 2, str(batch_id))), batch_id=batch_id)
    reopened = open_table()
    reopened.upsert(frame(SCHEMA, (0, "replayed")), batch_id=MAX_PARTS)
    assert dict(collect_sorted_rows(reopened.read())) == {
        n % 2: str(n) for n in range(MAX_PARTS + 1)
    }
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 1


def test_small_upserts_do_not_rewrite_other_months_or_large_parts(spark, out_dir):
    def make_df(num_rows: int, num_months: int, value: int):
        month_expr = f"make_date(2020, id % {num_months} + 1, 1)"
        return spark.range(num_rows).selectExpr(
            "xxhash64(id) AS key", f"{month_expr} AS month", f"{value} AS value"
        )

    table = KeyedTable(spark, out_dir, make_df(0, 1, 0).schema, ["key", "month"])
    table.upsert(make_df(20_000, 2, 0))
    large_files = parquet_files(out_dir)
    table.upsert(make_df(0, 1, 0))
    assert len(list(Path(out_dir).glob("commits/*.json"))) == 1

    for value in range(1, MAX_PARTS + 1):
        table.upsert(make_df(1, 1, value))
    assert (
        large_files < parquet_files(out_dir)
        and len(parquet_files(out_dir) - large_files) == 1
    )
    updated_df = table.read(among=make_df(1, 1, 0).drop("value"))
    assert collect_sorted_rows(updated_df, "value") == [(MAX_PARTS,)]
    assert not any("2020-02-01" in file for file in updated_df.inputFiles())
    assert table.read().count() == 20_000


def test_parts_from_previous_run_are_marked_retired_but_not_deleted(
    open_table, frame, out_dir
):
    open_table().upsert(frame(SCHEMA, (1, "earlier run")))
    (previous_file,) = parquet_files(out_dir)
    table = open_table()
    for _ in range(MAX_PARTS):
        table.upsert(frame(SCHEMA, (1, "this run")))
    last_commit = read_document(out_dir, f"commits/{MAX_PARTS + 2:010d}")
    assert (
        last_commit["retired"] == [str(previous_file.parent)]
        and len(parquet_files(out_dir)) == 2
    )


def test_upsert_is_idempotent_per_batch_id(open_table, frame):
    for batch_id, value in [(0, "first"), (1, "second"), (1, "replayed")]:
        open_table().upsert(frame(SCHEMA, (1, value)), batch_id=batch_id)
    assert collect_sorted_rows(open_table().read()) == [(1, "second")]
