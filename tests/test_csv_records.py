"""Tests for multiline CSV records. All file content, including malformed input, is synthetic."""

import csv
import random

from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.records import join_quoted_lines
from ebbline.plans.exchange import import_csv_exports
from ebbline.plans.record_import import import_csv_records
from ebbline.sources.tables import literal_table
from tests.support.rows import month, collect_sorted_rows


def test_preserves_multiline_records_and_order_across_splits_and_slices(
    strained, tmp_path
):
    rng = random.Random(0)
    tokens = ["\n", "\r\n", "\r", '"', '""', ",", "1,2,3", "줄", " "]
    names = [
        "<" + "".join(rng.choices(tokens, k=rng.randint(0, 8))) for _ in range(400)
    ]
    names[200] = "a line of a field that is longer than a split\n" * 100
    records = [[names[n], names[-n], f"page {n}", str(n)] for n in range(400)]
    with open(
        tmp_path / "page_code_info.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file).writerows(
            [["menu_nm_1", "menu_nm_2", "page_nm", "page_cd"], *records]
        )
    strained.conf.set("spark.sql.files.maxPartitionBytes", 1_500)
    assert [
        row[-1]
        for row in collect_sorted_rows(import_csv_exports(strained, str(tmp_path)))
    ] == records


def test_unmatched_quote_does_not_affect_other_lines(frame):
    records = [
        '1,5" nail',
        '2,"cut off',
        "3,plain",
        '4,"two\nlines","and\n""more"""',
        '5,"closed too late',
        *["x"] * 3,
        'here"',
        '6,"never closed',
        '7,""',
    ]
    lines = [
        ("a", n, line) for n, line in enumerate("\n".join(records).split("\n"), start=1)
    ]
    lines_df = frame(
        "file_name string, line_no bigint, line_text string", *lines, ("b", 1, 'end"')
    )
    joined_rows = collect_sorted_rows(join_quoted_lines(lines_df, max_lines=4))
    assert [text for _, _, text in joined_rows] == [*records, 'end"']


def test_reimporting_file_replaces_only_its_records(spark, tmp_path, out_dir):
    def write_and_import(subdir: str, **files: str) -> list[tuple]:
        (tmp_path / subdir).mkdir()
        for name, text in files.items():
            (tmp_path / subdir / f"notes=_202001_{name[1:]}.csv").write_text(
                text, encoding="utf-8"
            )
        options = {"table": "notes", "fields": ["id:int", "memo"], "out_dir": out_dir}
        return collect_sorted_rows(
            import_csv_records(spark, str(tmp_path / subdir), **options)
        )

    january = month("2020-01")
    assert write_and_import(
        "first", f2='memo,x,id\n" a\n",,3\n', f1='id,memo\n1,"b\nc",x\n\none,NA\n'
    ) == [
        (january, 1, 2, "bad_shape", None, None),
        (january, 2, 1, "bad_value", None, None),
        (january, 3, 2, "ok", 3, " a\n"),
    ]
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/notes")
    assert collect_sorted_rows(quarantine_df, "file_name", "text")[0] == (
        "notes=_202001_1.csv",
        '1,"b\nc",x',
    )
    assert write_and_import("corrected", f1="id,memo\n1,NA\n") == [
        (january, 1, 1, "ok", 1, None),
        (january, 2, 2, "ok", 3, " a\n"),
    ]


def test_window_functions_process_only_batch_boundary_lines(frame, monkeypatch):
    records = [f'{n},"two\nlines"' for n in range(500)]
    lines = [
        ("a", n, line) for n, line in enumerate("\n".join(records).split("\n"), start=1)
    ]
    lines_df = frame(
        "file_name string, line_no bigint, line_text string", *lines
    ).coalesce(1)
    build_window = SkewAwareWindow.of
    window_row_counts = []

    def count_and_build_window(df, *keys):
        window_row_counts.append(df.count())
        return build_window(df, *keys)

    monkeypatch.setattr(SkewAwareWindow, "of", count_and_build_window)
    assert [
        text for _, _, text in collect_sorted_rows(join_quoted_lines(lines_df))
    ] == records
    assert window_row_counts == [2]


def test_batched_and_window_only_paths_agree_on_malformed_lines(spark):
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", "a", "\r"]
    lines = [
        (name, n, "".join(rng.choices(tokens, k=rng.randint(0, 4))))
        for name, line_numbers in (("a", range(1, 400)), ("b", range(400, 800)))
        for n in line_numbers
    ]

    def join_lines(batch_size: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        schema = "file_name string, line_no bigint, line_text string"
        lines_df = literal_table(session, lines[130:] + lines[:130], schema).coalesce(1)
        return collect_sorted_rows(join_quoted_lines(lines_df, max_lines=3))

    unbatched_rows = join_lines(1)
    assert len(unbatched_rows) < len(lines) and join_lines(37) == unbatched_rows
