"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import Job, find_jobs, get_job_options
from ebbline.plans.inputs import CLEAN_DIR_KEY, INDEX_DIR_KEY
from ebbline.session import build_session
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.workspace import release_scratch


def month(text: str) -> date:
    """Parse a ``yyyy-MM`` string into the first day of that month."""
    return datetime.strptime(text, "%Y-%m").date()


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all analytics jobs."""
    parser = argparse.ArgumentParser(
        prog="ebbline", description="Engagement and churn analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or find_jobs()).items()):
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        command.add_argument("--out-dir", required=True, help="the folder for results")
        command.add_argument(
            "--clean-dir", help="start from the clean views stored in this folder"
        )
        command.add_argument(
            "--index-dir", help="skip raw files by a month index in this folder"
        )
        command.add_argument(
            "--show", type=int, default=0, metavar="N", help="print N result rows"
        )
        for option in get_job_options(job).values():
            if option.name != "out_dir":
                _add_option(command, option)
    return parser


def _add_option(command: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    if option.annotation is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=option.default
        )
        return
    value_type = (*get_args(option.annotation), option.annotation)[0]
    required = option.default is option.empty
    help_default = (
        f"{option.default:%Y-%m}"
        if isinstance(option.default, date)
        else option.default
    )
    command.add_argument(
        flag,
        type=month if value_type is date else value_type,
        metavar="YYYY-MM" if value_type is date else None,
        nargs="+" if get_origin(option.annotation) is Sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or help_default in (None, ())
            else f"default: {help_default}"
        ),
    )


def run_job(
    spark: SparkSession, job: Job, data_dir: str, out_dir: str, **options
) -> DataFrame:
    """Run a job and write its result under the job's name, unless it writes its own tables."""
    if "out_dir" in get_job_options(job):
        return job(spark, data_dir, out_dir=out_dir, **options)
    return OutputFolder(spark, out_dir).write_table(
        job.__name__, job(spark, data_dir, **options)
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments, run the selected job and clean up its scratch tables."""
    options = vars(build_parser(jobs).parse_args(argv))
    rows_to_show = options.pop("show")
    dir_conf = {
        CLEAN_DIR_KEY: options.pop("clean_dir"),
        INDEX_DIR_KEY: options.pop("index_dir"),
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ebbline").setLevel(logging.INFO)
    spark = build_session(conf={key: path for key, path in dir_conf.items() if path})
    try:
        result = run_job(spark, **options)
        if rows_to_show:
            result.show(rows_to_show)
    finally:
        release_scratch(spark)
