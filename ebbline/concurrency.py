"""Concurrent execution of independent Spark actions.

A short job, or the last tasks of a long one, leaves most of a cluster idle. Submitting jobs from
separate threads lets Spark schedule their tasks on that idle capacity.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENCY = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently and return their results in input order.

    Each action inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
