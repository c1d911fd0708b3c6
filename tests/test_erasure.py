"""Tests for erasing users from stored tables."""

import pyarrow.parquet as pq
import pytest

from ebbline.plans.cleaning import clean_applog
from ebbline.plans.incremental import merge_view_files
from ebbline.plans.privacy import erase_cancelled
from ebbline.sources import erasure
from ebbline.sources.erasure import UserStore, erase_users
from ebbline.sources.files import rename
from ebbline.sources.outputs import OutputFolder, overwrite_partitions
from tests.support.rows import member, month, parquet_files, collect_sorted_rows, view

JANUARY, FEBRUARY, MARCH = map(month, ("2020-01", "2020-02", "2020-03"))


def users_in_any_file(out_dir: str) -> set:
    files = parquet_files(out_dir) - parquet_files(out_dir, erasure.ERASED_USERS_TABLE)
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    return {row.get(column) for row in rows for column in ("user_id", "party_id")} - {
        None
    }


def test_cancelled_members_are_erased_and_not_reingested(spark, tables, out_dir):
    data_dir = tables(
        applog=[
            *(view(user, "2020-01-05") for user in (1, 1, 2, 2)),
            view(1, "2020-01-06", session="#"),
            view(None, "2020-01-06"),
            view(1, "2020-02-05"),
            view(3, "2020-03-05"),
        ],
        member_days=[
            member(user, cancelled_dt=day)
            for user, day in [
                (1, "20200229"),
                (1, None),
                (2, "99991231"),
                (3, "20210229"),
            ]
        ],
    )
    for _ in range(2):
        clean_applog(spark, data_dir, out_dir=out_dir)
    unaffected_files = parquet_files(out_dir, f"clean_applog/month={MARCH}")
    assert collect_sorted_rows(erase_cancelled(spark, data_dir, out_dir=out_dir)) == [
        ("clean_applog", JANUARY, 4, 2, 1, 2, 1),
        ("clean_applog", FEBRUARY, 1, 1, 1, 0, 0),
        ("clean_applog", MARCH, 1, 0, 0, 1, 1),
        ("quarantine/applog", JANUARY, 2, 1, 1, 1, 0),
    ]
    merge_summary_df = merge_view_files(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_rows(merge_summary_df, "month", "views_after") == [
        (JANUARY, 2),
        (MARCH, 1),
    ]
    assert users_in_any_file(out_dir) == {2, 3} and unaffected_files <= parquet_files(
        out_dir
    )


def test_next_run_recovers_partition_lost_in_failed_overwrite(
    spark, frame, out_dir, monkeypatch
):
    def truncate_and_fail(df, *args):
        overwrite_partitions(df.limit(0), *args)
        raise RuntimeError("stopped")

    output = OutputFolder(spark, out_dir)
    stores = [UserStore("visits")]
    visits_df = frame(
        "user_id bigint, month date", (1, JANUARY), (2, JANUARY), (3, JANUARY)
    )
    output.write_table("visits", visits_df, ["month"])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(erasure, "overwrite_partitions", truncate_and_fail)
        erase_users(output, frame("user_id bigint", (1,)), stores)
    assert output.read("visits", visits_df.schema).isEmpty()

    erase_users(output, frame("user_id bigint", (2,)), stores)
    assert collect_sorted_rows(output.read("visits", visits_df.schema)) == [
        (3, JANUARY)
    ]
    assert users_in_any_file(out_dir) == {3}


def test_retained_rows_are_written_once_and_recovered_after_interrupted_move(
    spark, frame, out_dir, monkeypatch
):
    def rename_and_fail(*args):
        rename(*args)
        raise RuntimeError("stopped")

    output = OutputFolder(spark, out_dir)
    stores = [UserStore("visits")]
    visits = [(user, day) for user in (1, 2) for day in (JANUARY, FEBRUARY)]
    visits_df = frame("user_id bigint, month date", *visits)
    users_df = frame("user_id bigint", (1,))
    output.write_table("visits", visits_df.coalesce(1), ["month"])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(erasure, "rename", rename_and_fail, raising=False)
        erase_users(output, users_df, stores)
    staged_files = {file.name for file in parquet_files(out_dir, "_erasing")}

    erase_users(output, users_df, stores)
    assert collect_sorted_rows(output.read("visits", visits_df.schema)) == [
        (2, JANUARY),
        (2, FEBRUARY),
    ]
    assert staged_files and staged_files <= {
        file.name for file in parquet_files(out_dir, "visits")
    }
    assert users_in_any_file(out_dir) == {2}
