"""Helpers for inspecting Spark query plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame) -> str:
    """Return ``explain("formatted")`` output via the JVM; capturing stdout is not thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the formatted plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_queries() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = status_store.executionsList().reverseIterator()
        while newest_first.hasNext():
            yield newest_first.next()

    last_execution_id = next((query.executionId() for query in iter_queries()), -1)
    yield plans
    new_queries = takewhile(
        lambda query: query.executionId() > last_execution_id, iter_queries()
    )
    plans += [query.physicalPlanDescription() for query in new_queries][::-1]


def count_file_scans(search_text: str, plans: list[str]) -> int:
    """Count executed Parquet scans that mention a column or path, ignoring initial AQE plans."""
    total = 0
    for plan in plans:
        final_tree = re.split("== Initial Plan ==|\n\n", plan)[0]
        for node_id in re.findall(r"Scan parquet .*?\((\d+)\)", final_tree):
            total += (
                search_text in re.search(rf"(?ms)^\({node_id}\) Scan.*?\n\n", plan)[0]
            )
    return total
