"""Table and partition overwrites never lose data."""

from itertools import count
from pathlib import Path

import pytest

from ebbline.sources import staging
from ebbline.sources.files import rename
from ebbline.sources.outputs import OutputFolder
from tests.support.rows import parquet_files, collect_sorted_rows

SCHEMA = "key int, value string"


@pytest.fixture
def out(spark, out_dir) -> OutputFolder:
    return OutputFolder(spark, out_dir)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_failed_write_preserves_table_and_leaves_no_partial_files(
    spark, frame, out, by
):
    original_df = out.write_table("table", frame(SCHEMA, (1, "old")), by)
    files = parquet_files(out.folder)
    value = "IF(id = 9, raise_error('stopped halfway'), 'new') AS value"
    with pytest.raises(Exception, match="stopped halfway"):
        out.write_table(
            "table", spark.range(0, 10, 1, 1).selectExpr("int(id) AS key", value), by
        )
    assert (
        collect_sorted_rows(original_df) == [(1, "old")]
        and parquet_files(out.folder) == files
    )


def test_self_overwrite_succeeds_and_archives_previous_version(spark, frame, out):
    original_df = out.write_table(
        "deep/table", frame(SCHEMA, (1, "a"), (2, "b")), ["key"]
    )
    assert collect_sorted_rows(
        out.write_table("deep/table", original_df.filter("key = 2"), ["key"])
    ) == [(2, "b")]
    (archive_path,) = staging.list_archived_versions(spark, out.path("deep/table"))
    assert collect_sorted_rows(spark.read.parquet(archive_path), "value") == [
        ("a",),
        ("b",),
    ]


def test_failed_publish_rolls_back_to_previous_table(spark, frame, out):
    original_df = out.write_table("table", frame(SCHEMA, (1, "old")))
    with pytest.raises(Exception, match="absent"):
        staging.publish(spark, out.path("absent"), out.path("table"))
    assert collect_sorted_rows(original_df) == [(1, "old")]


def test_read_recovers_from_publish_interrupted_between_renames(frame, out):
    original_df = out.write_table("table", frame(SCHEMA, (1, "old")))
    Path(out.path("_outgoing")).mkdir()
    Path(out.path("table")).rename(out.path("_outgoing/table"))
    assert collect_sorted_rows(out.read("table", original_df.schema)) == [(1, "old")]


def fail_at_rename(patch: pytest.MonkeyPatch, fail_after: int) -> None:
    call_counter = count()

    def rename_or_raise(*args) -> None:
        if next(call_counter) >= fail_after:
            raise InterruptedError
        rename(*args)

    patch.setattr(staging, "rename", rename_or_raise)


# The swap takes seven renames: one to commit, two each for keys 1 and 2, one for key 4,
# and one to archive.
@pytest.mark.parametrize("renames_done", range(7))
def test_partition_overwrite_is_atomic_at_every_failure_point(
    frame, out, monkeypatch, renames_done
):
    initial_rows = [(1, "old"), (2, "old"), (3, "old")]
    original_df = out.write_table("table", frame(SCHEMA, *initial_rows), ["key"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_rename(patch, renames_done)
        out.write_partitions(
            "table", frame(SCHEMA, (1, "new"), (4, "new")), ["key"], [(2,)]
        )
    expected = [(1, "new"), (3, "old"), (4, "new")] if renames_done else initial_rows
    assert collect_sorted_rows(out.read("table", original_df.schema)) == expected
    versions = staging.list_archived_versions(out.spark, out.path("table"))
    archived_rows = [
        collect_sorted_rows(out.spark.read.parquet(version), "key", "value")
        for version in versions
    ]
    assert archived_rows == ([initial_rows[:2]] if renames_done else [])


def test_interrupted_recovery_preserves_nested_partitions(frame, out, monkeypatch):
    schema = "_kind string, file string, value string"
    partition_cols = ["_kind", "file"]
    initial_rows = [("a", "x/1", "old"), ("a", "y", "old"), ("b", "z", "old")]
    out.write_table("table", frame(schema, *initial_rows), partition_cols)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_rename(patch, 2)
        out.write_partitions(
            "table",
            frame(schema, ("a", "x/1", "new"), ("b", "z", "new")),
            partition_cols,
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_rename(patch, 2)
        staging.recover(out.spark, out.path("table"))
    stored_df = out.write_partitions(
        "table", frame(schema, ("c", "w", "later")), partition_cols
    )
    assert collect_sorted_rows(stored_df) == [
        ("a", "x/1", "new"),
        ("a", "y", "old"),
        ("b", "z", "new"),
        ("c", "w", "later"),
    ]


def test_adding_partitions_does_not_archive_or_rewrite_existing_files(
    spark, frame, out
):
    out.write_partitions("table", frame(SCHEMA), ["key"])
    out.write_partitions("table", frame(SCHEMA, (1, "a")), ["key"])
    files = parquet_files(out.folder)
    stored_df = out.write_partitions(
        "table", frame(SCHEMA, (2, "b")), ["key"], [(2,), (3,)]
    )
    assert collect_sorted_rows(stored_df) == [
        (1, "a"),
        (2, "b"),
    ] and files < parquet_files(out.folder)
    assert not staging.list_archived_versions(spark, out.path("table"))
