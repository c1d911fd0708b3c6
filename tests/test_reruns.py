"""Rerunning into an existing output folder writes and returns the same data as a fresh run."""

from functools import partial

import pytest

from ebbline.concurrency import run_concurrently
from ebbline.errors import DataCheckError
from ebbline.plans import (
    cleaning,
    cohorts,
    incremental,
    ingest,
    matrices,
    rebuild,
    restart,
    sessions,
)
from ebbline.plans.inputs import AppData
from ebbline.plans.session_store import SessionStore
from ebbline.sources.outputs import OutputFolder
from tests.support.compare import DEFINITIONS, assert_matches_sql, sql_session
from tests.support.rows import (
    make_landing_rows,
    read_document,
    label,
    member,
    month,
    page,
    parquet_files,
    recut_view,
    collect_sorted_rows,
    view,
    write_tables,
)

JANUARY = month("2020-01")
FEBRUARY = month("2020-02")


def test_corrected_log_moves_rows_into_and_out_of_quarantine(spark, tmp_path, out_dir):
    for run_name, ids in {"first": "s#", "corrected": "#s"}.items():
        log = [
            view(1, "2020-01-05", session=ids[0]),
            view(2, "2020-02-05", session=ids[1]),
        ]
        clean_df = cleaning.clean_applog(
            spark, write_tables(tmp_path / run_name, applog=log), out_dir=out_dir
        )
    assert collect_sorted_rows(clean_df, "user_id") == [(2,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine/applog"), "party_id"
    ) == [(1,)]


def test_reingestion_removes_only_corrected_file_from_quarantine(
    spark, tmp_path, out_dir
):
    valid_line, files = "7,20200102,20200101,5,#", (
        "goal_misn_202001_1.csv",
        "goal_misn_202001_2.csv",
    )
    initial_rows = make_landing_rows(files[0], "header", "7,x") + make_landing_rows(
        files[1], "header", "8,x"
    )
    for run_name, lines in {
        "first": initial_rows,
        "corrected": make_landing_rows(files[0], "header", valid_line),
    }.items():
        ingest.ingest_mission_files(
            spark,
            write_tables(tmp_path / run_name, landing_lines=lines),
            out_dir=out_dir,
        )
    for table, file in zip(("mission_lines", "quarantine/mission_lines"), files):
        assert collect_sorted_rows(
            spark.read.parquet(f"{out_dir}/{table}"), "file_name"
        ) == [(file,)]


def test_rerun_clears_newly_empty_partitions_and_adds_new_menus_to_other_months(
    spark, tables, out_dir
):
    data_dir = tables(
        applog=[
            view(1, "2020-01-05", "a"),
            view(2, "2020-06-05", "a"),
            view(3, "2020-01-05", "?"),
        ],
        member_days=[member(1), member(2), member(3)],
        monthly_class=[label(1, "2020-01", 1), label(2, "2020-06", 1)],
        page_catalog=[page("a", "alpha", None)],
    )
    matrix = partial(matrices.user_month_matrix_depth1, spark, data_dir)
    report = partial(cohorts.cohort_report, spark, data_dir, out_dir=out_dir)
    run_concurrently(spark, partial(matrix, out_dir=out_dir), report)
    tables(member_days=[member(2, fcip_yn="Y")], page_catalog=[page("b", "beta", None)])
    rerun_df, fresh_df, _ = run_concurrently(
        spark,
        partial(matrix, month=month("2020-06"), out_dir=out_dir),
        matrix,
        partial(report, period_starts=[month("2020-06")]),
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(fresh_df)
    assert collect_sorted_rows(rerun_df, "user_id", "visited") == [
        (1, [1, 0]),
        (3, None),
    ]
    stored_report_df = spark.read.parquet(f"{out_dir}/cohort_report")
    assert collect_sorted_rows(stored_report_df, "period") == [(month("2019-12"),)]


def test_menu_removed_from_catalog_keeps_values_in_other_months(spark, tables, out_dir):
    data_dir = tables(
        applog=[view(1, "2020-01-05", "a"), view(1, "2020-02-05", "a")],
        member_days=[member(1)],
        page_catalog=[page("a", "old name", None)],
    )
    matrix = partial(
        matrices.user_month_matrix_depth1, spark, data_dir, out_dir=out_dir
    )
    matrix()
    tables(page_catalog=[page("a", "new name", None)])
    assert collect_sorted_rows(
        matrix(month=FEBRUARY), "month", "visited", "exit_share"
    ) == [
        (JANUARY, [0, 1], [0.0, 100.0]),
        (FEBRUARY, [1, 0], [100.0, 0.0]),
    ]
    layout = read_document(out_dir, "layouts/user_month_matrix_depth1")
    assert [feature["category"] for feature in layout] == 3 * ["new name", "old name"]


@pytest.mark.parametrize(
    "job", [incremental.member_table_upsert, incremental.member_state_history]
)
def test_merges_skipped_and_late_arriving_member_files(spark, tables, out_dir, job):
    data_dir = tables(member_days=[member(1, "2020-01-05"), member(2, "2020-02-05")])
    job(spark, data_dir, file_month=FEBRUARY, out_dir=out_dir)
    days = ("2019-12-05", "2020-01-06", "2020-02-06", "2020-03-05", "2020-06-05")
    tables(
        member_days=[member(user_id, day) for user_id, day in enumerate(days, start=3)]
    )
    result = job(
        spark, data_dir, file_month=month("2020-06"), out_dir=out_dir
    ).toArrow()
    assert result.num_rows == 7
    assert_matches_sql(
        result, sql_session(data_dir), DEFINITIONS.statement(job.__name__)
    )


def test_new_month_extends_and_reencodes_stored_features_after_interrupted_run(
    spark, tables, out_dir, monkeypatch
):
    data_dir = tables(
        applog_recut=[recut_view(1, "2020-01-05", "a")],
        member_days=[member(1, "2020-01-05", gender_cd="M")],
        monthly_class=[
            label(1, "2020-01", 0),
            label(2, "2020-02", 1),
            label(3, "2020-02", 0),
        ],
        page_catalog=[page("a", "alpha", "one")],
    )
    write = partial(restart.write_session_months, spark, data_dir, out_dir=out_dir)
    write(start=JANUARY)
    tables(
        applog_recut=[
            recut_view(2, "2020-02-05", "a"),
            recut_view(3, "2020-02-05", "b"),
        ],
        member_days=[member(2, "2020-02-05"), member(3, "2020-02-05", gender_cd="U")],
        page_catalog=[page("b", "beta", "two") | {"row_no": 0}],
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(SessionStore, "_publish_legend", None)
        write(start=FEBRUARY)
    expected_report = {"new_menus": {"top": ["beta"], "sub": ["two"]}, "new_values": 2}
    assert read_document(out_dir, "reports/session_dataset") == expected_report
    with pytest.raises(DataCheckError, match="not finished"):
        restart.stored_sessions(spark, out_dir)

    write(start=FEBRUARY)
    stored_df = restart.stored_sessions(spark, out_dir)
    audit_columns = ("first_run", "categories_added")
    assert collect_sorted_rows(
        stored_df, "user_id", "gender_code", "views_d1", *audit_columns
    ) == [
        (1, 1, [0, 1], 1, 2),
        (2, 0, [0, 1], 2, 0),
        (3, 2, [1, 0], 2, 0),
    ]
    assert collect_sorted_rows(stored_df.drop(*audit_columns)) == collect_sorted_rows(
        sessions.session_dataset(spark, data_dir)
    )


def test_rebuilds_from_log_without_reading_label_file(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        applog=[
            view(1, "2020-01-05", "a"),
            view(1, "2020-02-05", "a"),
            view(1, "2021-03-05", "?"),
        ],
        applog_recut=[
            recut_view(1, "2020-02-05", "a"),
            recut_view(1, "2020-02-05", "a"),
        ],
        member_days=[member(1, "2020-02-05"), member(1)],
        page_catalog=[page("a", "alpha", "one")],
    )
    for file in parquet_files(data_dir, "monthly_class.parquet"):
        file.write_bytes(b"unreadable on purpose")
    assert collect_sorted_rows(
        rebuild.rebuild_from_fresh_labels(spark, data_dir, out_dir=out_dir)
    ) == [
        (1, JANUARY, 0, 1.0, [1], [100.0], None, 1, 0, 0, 0, 0.0, 1),
        (1, FEBRUARY, 1, 1.0, [1], [100.0], None, 1, 1, 1, 2, 0.0, 1),
        (1, month("2021-03"), None, 1.0, None, None, None, 0, 0, 0, 0, 0.0, None),
    ]


def test_late_arriving_member_rows_split_and_merge_history_intervals(
    spark, tmp_path, out_dir
):
    def merge_snapshot_rows(batch_name: str, *rows: dict) -> list[tuple]:
        data_dir = write_tables(tmp_path / batch_name, member_days=list(rows))
        raw_df = AppData(spark, data_dir).raw("member_days")
        history_df = incremental.update_state_history(
            OutputFolder(spark, out_dir), raw_df
        )
        return collect_sorted_rows(
            history_df, "user_id", "version", "valid_to", "snapshots", "paid"
        )

    days = ("2020-01-01", "2020-02-01", "2020-03-01")
    merge_snapshot_rows(
        "first",
        *(member(1, day) for day in days),
        *(member(2, day, fcip_yn=paid) for day, paid in zip(days, "NYN")),
    )
    assert merge_snapshot_rows(
        "corrections", member(1, days[1], fcip_yn="Y"), member(2, days[1])
    ) == [
        (1, 1, FEBRUARY, 1, "N"),
        (1, 2, month("2020-03"), 1, "Y"),
        (1, 3, None, 1, "N"),
        (2, 1, None, 3, "N"),
    ]
