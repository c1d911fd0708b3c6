"""Row-level validation rules and key uniqueness checks.

A rule set maps each rule name to the condition that a valid row must satisfy, in evaluation
order. The same set is used to filter rows, report rejection reasons and build the cleaning funnel.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from ebbline.errors import DataCheckError

Rules = Mapping[str, Column]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def is_complete(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def rows_with_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the rows with a null in any of the given columns."""
    return df.filter(~is_complete(columns))


def filter_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(all_of(rules.values()))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or null for a valid row."""
    return coalesce(
        *[when(~cond.eqNullSafe(True), name) for name, cond in rules.items()]
    )


def rejected(
    df: DataFrame, rules: Rules, output_column: str = "failed_rule"
) -> DataFrame:
    """Return the invalid rows, each with the name of its first failed rule."""
    # Explode the failure instead of filtering on it, so the rules appear only once in the plan.
    failures = [
        when(~cond.eqNullSafe(True), lit([name])) for name, cond in rules.items()
    ]
    return df.withColumn(output_column, explode(coalesce(*failures)))


def assert_unique_keys(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Return the same rows with a lazy assertion that fails on duplicate keys.

    A join to the result cannot fan out. The check runs inside the job that consumes it, and
    shares the shuffle of any join or aggregation on the same keys.
    """
    key_count = count("*").over(Window.partitionBy(*keys))
    message = concat(lit(f"{table} has more than one row for "), to_json(struct(*keys)))
    return (
        df.withColumn("_copies", key_count)
        .filter(assert_true(col("_copies") == 1, message).isNull())
        .drop("_copies")
    )


def collect_bounded(df: DataFrame, description: str, limit: int = 10_000) -> list[Row]:
    """Collect a small result, such as menus or months, and fail if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataCheckError(f"found more than {limit} {description}")
    return rows


def collect_months(df: DataFrame) -> list[str]:
    """Collect the distinct months as ISO date strings."""
    # Use strings, because Python dates in year 1 (from a bad clock) cannot be passed to the JVM.
    months = df.select("month").distinct().select(col("month").cast("string"))
    return [
        row.month
        for row in collect_bounded(months, "months", limit=12 * (date.max.year + 2))
    ]


def build_month_filter(df: DataFrame) -> Column:
    """Build a filter for the months in ``df``, using literals so that scans can prune the rest."""
    return col("month").isin([lit(month).cast("date") for month in collect_months(df)])
