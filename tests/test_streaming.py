"""Streams resume from checkpoints, and late-arriving rows update stored results."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import unix_seconds

from ebbline.concurrency import run_concurrently
from ebbline.jobs import find_jobs
from ebbline.sources.keyed_table import KeyedTable
from ebbline.streaming import members, sessions, views
from tests.support.compare import DEFINITIONS, assert_matches_sql, sql_session
from tests.support.rows import (
    member,
    mission,
    month,
    page,
    parquet_files,
    recut_view,
    collect_sorted_rows,
    view,
)

STREAMED_TABLES = {
    "stream_clean_applog": "applog",
    "stream_daily_category_traffic": "applog",
    "stream_churn_labels": "applog",
    "stream_gap_sessions": "applog",
    "stream_session_summaries": "applog_recut",
    "stream_sessions_with_points": "applog_recut",
    "stream_member_state": "member_days",
    "stream_daily_points": "missions",
}


def delete_last_commits(out_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash right after a batch is written."""
    for commits_dir in Path(out_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def stop_and_resume(
    spark: SparkSession, name: str, source: str, folder: Path
) -> pa.Table:
    """Run a job on its first input file, simulate a crash, add the remaining files and restart."""
    job = find_jobs()[name]
    data_dir = folder / "data"
    out_dir = str(folder / "out")
    files = sorted(
        file.name for file in Path(source, f"{STREAMED_TABLES[name]}.parquet").iterdir()
    )
    shutil.copytree(source, data_dir, ignore=shutil.ignore_patterns(*files[1:]))
    job(spark, str(data_dir), out_dir=out_dir)
    delete_last_commits(out_dir)
    shutil.copytree(source, data_dir, dirs_exist_ok=True)
    return job(spark, str(data_dir), batch_bytes=1, out_dir=out_dir).toArrow()


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory) -> dict[str, pa.Table]:
    folder = tmp_path_factory.mktemp("resumed")
    runs = [
        partial(stop_and_resume, spark.newSession(), name, awkward_dir, folder / name)
        for name in STREAMED_TABLES
    ]
    return dict(zip(STREAMED_TABLES, run_concurrently(spark, *runs)))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarted_stream_does_not_lose_or_duplicate_rows(resumed, awkward_dir, name):
    assert_matches_sql(
        resumed[name], sql_session(awkward_dir), DEFINITIONS.statement(name)
    )


def test_late_view_merges_two_sessions(spark, tables, out_dir):
    data_dir = tables(
        applog=[view(1, "2020-01-31 23:30:00"), view(1, "2020-02-01 00:30:00")]
    )
    assert sessions.stream_gap_sessions(spark, data_dir, out_dir=out_dir).count() == 2
    tables(applog=[view(1, "2020-02-01 00:00:00")])
    merged_df = sessions.stream_gap_sessions(spark, data_dir, out_dir=out_dir)
    duration = unix_seconds("last_ts") - unix_seconds("first_ts")
    assert merged_df.select(duration, "page_views", "total_dwell").collect() == [
        (3600, 3, 30)
    ]


def test_late_view_relabels_churned_user_as_retained(spark, tables, out_dir):
    def run_and_collect_labels() -> list[int | None]:
        result_df = views.stream_churn_labels(spark, data_dir, out_dir=out_dir)
        stored_df = KeyedTable.open(spark, f"{out_dir}/live_churn_labels").read()
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(result_df)
        return [
            churned for _, churned in collect_sorted_rows(result_df, "month", "churned")
        ]

    data_dir = tables(
        applog=[view(1, "2020-01-05"), view(1, "2020-03-05")], member_days=[member(1)]
    )
    assert run_and_collect_labels() == [1, None]
    tables(applog=[view(1, "2020-02-05")])
    assert run_and_collect_labels() == [0, 0, None]
    tables(applog=[view(2, "2020-04-05")], member_days=[member(2)])
    assert run_and_collect_labels() == [0, 0, 1, None]


@pytest.mark.parametrize(
    "job",
    [
        views.stream_daily_category_traffic,
        views.stream_churn_labels,
        sessions.stream_gap_sessions,
        sessions.stream_session_summaries,
        sessions.stream_sessions_with_points,
    ],
)
def test_single_row_batch_does_not_read_or_rewrite_other_months(
    spark, tables, out_dir, job
):
    def append_events(*days: str) -> str:
        builders = {"applog": view, "applog_recut": recut_view, "missions": mission}
        return tables(
            **{
                table: [make_row(1, day) for day in days]
                for table, make_row in builders.items()
            }
        )

    tables(member_days=[member(1)], page_catalog=[page("home", "home", None)])
    job(spark, append_events("2020-01-15", "2020-06-15"), out_dir=out_dir)
    january_files = {
        file: file.read_bytes()
        for file in parquet_files(out_dir)
        if "2020-01" in str(file)
    }
    for file in january_files:
        file.write_bytes(b"unreadable on purpose")
    job(spark, append_events("2020-06-15 00:10:00"), out_dir=out_dir)
    assert {
        file for file in parquet_files(out_dir) if "2020-01" in str(file)
    } == january_files.keys()
    for file, content in january_files.items():
        file.write_bytes(content)
    assert january_files and job(spark, tables(), out_dir=out_dir).count() == 2


def test_session_extended_to_next_day_joins_points_on_new_date(spark, tables, out_dir):
    def run_and_collect_sessions() -> list[tuple]:
        result_df = sessions.stream_sessions_with_points(
            spark, data_dir, out_dir=out_dir
        )
        return collect_sorted_rows(result_df, "page_views", "points")

    data_dir = tables(
        applog_recut=[recut_view(1, "2020-01-05")], missions=[mission(1, "2020-01-05")]
    )
    assert run_and_collect_sessions() == [(1, 10.0)]
    tables(applog_recut=[recut_view(1, "2020-01-06")])
    assert run_and_collect_sessions() == [(2, 0.0)]
    tables(missions=[mission(1, "2020-01-06", "7")])
    assert run_and_collect_sessions() == [(2, 7.0)]


def test_rejected_rows_are_written_to_side_outputs(spark, tables, out_dir):
    data_dir = tables(
        applog=[view(1, "2020-01-05", session="#")],
        missions=[
            mission(1, "2020-01-20", earned="2020-01-01"),
            mission(2, "2020-01-20", file_month=month("2020-02")),
        ],
    )
    assert views.stream_clean_applog(spark, data_dir, out_dir=out_dir).isEmpty()
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/streamed_applog")
    assert collect_sorted_rows(quarantined_df, "failed_rule") == [("has_session",)]
    assert members.stream_daily_points(spark, data_dir, out_dir=out_dir).isEmpty()
    uncounted_df = spark.read.parquet(f"{out_dir}/uncounted_missions")
    assert collect_sorted_rows(uncounted_df, "user_id", "reason") == [
        (1, "posted_late"),
        (2, "other_file"),
    ]
