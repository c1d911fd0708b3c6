"""Tests for CSV import and export. All file content is synthetic."""

import shutil
from pathlib import Path

import pytest

from ebbline.errors import DataCheckError
from ebbline.functions.months import MonthRange
from ebbline.plans import exchange, matrices
from ebbline.plans.inputs import AppData
from ebbline.sources import monthly
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.schemas import APPLOG_FIELDS, MEMBER_FIELDS, MISSION_FIELDS
from tests.support.rows import (
    read_document,
    member,
    month,
    parquet_files,
    collect_sorted_rows,
)

LOG_HEADER = ",".join(APPLOG_FIELDS)
POINTS_HEADER = ",".join(MISSION_FIELDS)


def log_line(user: object, time: str = "20200105", carrier: str = "C1") -> str:
    return f"{user},{time}093000123,a,5,s,Y,N,{carrier},N,{time}"


@pytest.fixture
def export(tmp_path):
    def write_export(name: str, *lines: str) -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        return str(tmp_path)

    return write_export


def test_row_numbers_follow_file_order_across_splits_parts_and_months(spark, export):
    export(
        "applog/applog_202001.csv", LOG_HEADER, *map(log_line, range(300)), "cut off"
    )
    export(
        "applog/applog_202002.csv/part-0.csv",
        LOG_HEADER,
        *map(log_line, range(300, 400)),
    )
    input_dir = export("applog/applog_202002.csv/part-1.csv", LOG_HEADER, log_line(400))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    fields_by_seq = dict(
        collect_sorted_rows(
            exchange.import_csv_exports(session, input_dir), "row_seq", "fields"
        )
    )
    assert [int(fields[0]) for fields in fields_by_seq.values()] == list(range(401))
    malformed_df = exchange.export_delivery_audit(session, input_dir).filter(
        "verdict = 'malformed'"
    )
    assert collect_sorted_rows(
        malformed_df, "delivery", "ok_lines", "first_bad_line"
    ) == [("2020-01", 300, 302)]


def test_import_preserves_valid_lines_and_quarantines_invalid_lines(
    spark, export, out_dir
):
    reversed_header = ",".join(reversed(MISSION_FIELDS))
    bad_points = [
        "9,20200102,20200101,1,000,w",
        "9,20200102",
        "nine,,,,",
        '9,,,,"open',
        "1e3,,,,",
    ]
    export(
        "goal_misn_202001_1.csv",
        POINTS_HEADER,
        '9007199254740993.0,NA,na,,"a, ""b"""',
        *bad_points,
    )
    export("goal_misn_202001_2.csv", reversed_header, "", "w,50,20200101,20200102,9")
    export("goal_misn_202001_3.csv", "party_id,points_value", "1,5")
    export("goal_misn_202001_4.csv.tmp", POINTS_HEADER, "9,,,,")
    labels = ["2020-01,7,0", "2020-01,7,1", "2020-13,8,1", "2020-01,8,2", "2020-01,,1"]
    export("partyid_monthly_class_1.csv", "month,PartyId,class", *labels)
    input_dir = export("partyid_monthly_class_2.csv", "when,who,what", "2020-02,7,1")

    stored_df = exchange.import_csv_exports(
        spark, input_dir, latest_month=month("2020-02"), out_dir=out_dir
    )
    assert [row[-1] for row in collect_sorted_rows(stored_df)] == [
        ["9007199254740993", None, "na", None, 'a, "b"'],
        ["9", "20200102", "20200101", "50", "w"],
        ["7", "2020-01", "1"],
    ]
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/export_lines")
    assert [
        row[-1]
        for row in collect_sorted_rows(quarantine_df, "file_name", "line_no", "status")
    ] == [
        *(
            "bad_shape",
            "bad_shape",
            "bad_value",
            "misquoted",
            "bad_value",
            "bad_header",
        ),
        *("unknown_file", "bad_value", "bad_value", "incomplete", "bad_header"),
    ]
    report = read_document(out_dir, "reports/import_csv_exports")
    assert report["malformed"] == ["missions 2020-01", "monthly_class all"]
    assert (
        "missions 2020-02" in report["absent"]
        and "applog_recut 2020-02" not in report["absent"]
    )


def test_strict_import_raises_on_missing_month_without_writing_table(
    spark, export, out_dir
):
    input_dir = export(
        "mission/goal_misn_202001.csv", POINTS_HEADER, "7,20200102,20200101,5,w"
    )
    with pytest.raises(DataCheckError, match="missions 2020-02"):
        exchange.import_csv_exports(spark, input_dir, strict=True, out_dir=out_dir)
    assert not Path(out_dir, "missions.parquet").exists()


def test_downstream_jobs_can_read_imported_exports(spark, export, out_dir):
    header = ["unused", *reversed(MEMBER_FIELDS)]
    rows = [member(7, "2020-02-01", fcip_yn="Y"), member(7, "2020-02-02")]
    member_lines = [",".join(str(row.get(name, "")) for name in header) for row in rows]
    export("member/mbr_202002.csv", "\ufeff" + ",".join(header), *member_lines)
    export("applog/applog_202001.csv", LOG_HEADER, log_line(7))
    export(
        "applog/applog_202002.csv",
        LOG_HEADER.replace("party_id", "id"),
        log_line(7, "20200205"),
    )
    export("mission/goal_misn_202001.csv", POINTS_HEADER, "7,20200201,20200131,5,#")
    export(
        "partyid_monthly_class.csv",
        ",PartyId,month,class,expiry",
        "0,7,2020-02,1,2020-05-17",
    )
    input_dir = export(
        "page_code_info.csv", "No,menu_nm_1,menu_nm_2,page_nm,page_cd", '1,"x, y",,,a'
    )

    options = {
        "start": month("2020-02"),
        "only_these_months": True,
        "rename": ["id=party_id"],
    }
    stored_df = exchange.import_csv_exports(
        spark, input_dir, out_dir=out_dir, **options
    )
    tables = [
        "applog",
        "member_days",
        "member_days",
        "missions",
        "monthly_class",
        "page_catalog",
    ]
    assert [target for (target,) in collect_sorted_rows(stored_df, "target")] == tables
    matrix_df = matrices.user_month_matrix_depth1(
        spark, out_dir, snapshot_month=month("2020-02")
    )
    assert collect_sorted_rows(matrix_df) == [
        (7, month("2020-02"), 1, 1.0, [1], [100.0], None)
    ]


def test_reads_use_import_index_to_prune_partitions_without_writing(
    spark, export, out_dir
):
    export("applog_202001.csv", LOG_HEADER, log_line(1), log_line(2, "19700101"))
    export(
        "applog_202002.csv",
        LOG_HEADER,
        log_line(3, "20200205"),
        log_line(4, "19700101"),
    )
    input_dir = export(
        "applog_202003.csv", LOG_HEADER, log_line(5, "20200305"), log_line(6)
    )
    exchange.import_csv_exports(spark, input_dir, out_dir=out_dir)
    log_dir = Path(out_dir, "applog.parquet")
    shutil.copytree(
        log_dir / "file_month=2020-01-01", log_dir / "file_month=2020-04-01"
    )
    files_before = parquet_files(out_dir)

    views_df = AppData(
        spark, out_dir, months=MonthRange.lookback(month("2020-01"), 4)
    ).views
    assert (
        collect_sorted_rows(views_df, "user_id") == [(1,), (1,), (6,)]
        and parquet_files(out_dir) == files_before
    )
    scanned_partitions = {Path(file).parent.name for file in views_df.inputFiles()}
    assert scanned_partitions == {
        f"file_month=2020-0{month_num}-01" for month_num in (1, 3, 4)
    }


def test_csv_partitions_with_different_schemas_are_unioned_by_name(
    spark, frame, out_dir
):
    stale_df = frame("month date, a int", (month("2019-12"), 1))
    january_df = frame(
        "month date, text string, a int", (month("2020-01"), ' say "hi", ', 1)
    )
    for df in (stale_df, january_df):
        monthly.write_csv(df, out_dir, by_month=True)
    february_df = frame("b double, a int", (0.1, None))
    monthly.write_csv(february_df, monthly.month_path(out_dir, month("2020-02")))
    assert len(list(Path(out_dir).rglob("*.csv"))) == 2
    combined_df = monthly.read_csv_months(spark, out_dir, {"a": "int", "b": "double"})
    assert collect_sorted_rows(combined_df, "month", "text", "a", "b") == [
        (month("2020-01"), ' say "hi", ', 1, None),
        (month("2020-02"), None, None, 0.1),
    ]


def test_exports_unpartitioned_and_partitioned_tables(spark, frame, out_dir):
    df = frame("month date, views array<int>", (month("2020-01"), [1, 2]))
    output = OutputFolder(spark, out_dir)
    output.write_table("whole", df)
    output.write_partitions("monthly", df)
    for table in ("whole", "monthly"):
        exchange.export_csv(spark, out_dir, table=table, out_dir=out_dir)
    (unpartitioned_csv,) = Path(out_dir).glob("csv/whole/*.csv")
    (january_csv,) = Path(out_dir).glob("csv/monthly/month=2020-01-01/*.csv")
    assert unpartitioned_csv.read_text() == 'month,views\n2020-01-01,"[1,2]"\n'
    assert january_csv.read_text() == 'views\n"[1,2]"\n'
