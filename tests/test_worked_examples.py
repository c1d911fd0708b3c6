"""Check job output against expected rows computed by hand, independently of the SQL definitions."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from ebbline.jobs import find_jobs
from tests.support.rows import write_tables
from tests.worked_examples import audits, comparisons, report, retention, sessions

EXAMPLES = {
    name: example
    for module in (audits, comparisons, report, retention, sessions)
    for name, example in module.EXAMPLES.items()
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected examples, keyed by job name.

    Jobs this small spend most of their time waiting, so they run concurrently.
    """
    jobs = find_jobs()
    folder = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        example = EXAMPLES[name]
        data_dir = write_tables(folder / name, files=2, **example.tables)
        result_df = jobs[name](spark, data_dir, **example.options).drop(
            *example.without
        )
        datetime_cols = [
            column
            for column, dtype in result_df.dtypes
            if dtype in ("date", "timestamp")
        ]
        formatted_df = result_df.withColumns(
            {column: col(column).cast("string") for column in datetime_cols}
        )
        return list(map(tuple, formatted_df.filter(example.where).collect()))

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name)
        for name in (i.callspec.params["name"] for i in selected)
    }
    pool.shutdown(cancel_futures=True)


def exact_part(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_computed_rows(name, results):
    expected = [
        tuple(pytest.approx(v, abs=2e-6) if isinstance(v, float) else v for v in row)
        for row in sorted(EXAMPLES[name].rows, key=exact_part)
    ]
    assert sorted(results[name].result(), key=exact_part) == expected
