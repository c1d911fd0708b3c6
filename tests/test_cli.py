"""Tests for the command-line interface."""

import pytest

from ebbline import cli
from ebbline.jobs import find_jobs
from tests.support.rows import mission, month, collect_sorted_rows


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in find_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_options_are_parsed_to_job_parameter_types():
    command = (
        "cohort_report --data-dir in --out-dir out --period-starts 2020-06 2020-12"
    )
    args = cli.build_parser().parse_args([*command.split(), "--min-page-users", "5"])
    assert args.period_starts == [month("2020-06"), month("2020-12")]
    assert args.min_page_users == 5


def test_start_option_is_required_when_job_has_no_default(capsys):
    with pytest.raises(SystemExit):
        cli.main(["write_session_months", "--data-dir", "in", "--out-dir", "out"])
    assert "--start" in capsys.readouterr().err


def test_output_is_written_under_job_name(spark, tables, out_dir, capsys):
    data_dir = tables(missions=[mission(1, "2020-01-20", "12.5", earned="2020-01-01")])
    dir_args = ["--data-dir", data_dir, "--out-dir", out_dir]
    cli.main(["daily_points", *dir_args, "--max-lag-days", "30", "--show", "1"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/daily_points"), "points"
    ) == [(12.5,)]
    assert "12.5" in capsys.readouterr().out
