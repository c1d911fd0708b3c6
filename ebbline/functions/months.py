"""Months, month ranges and reporting periods. A month is always represented by its first day."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    trunc,
    when,
)

from ebbline.settings import FIRST_MONTH, PERIOD_ANCHOR, PERIOD_MONTHS


def shift_month(month: date, offset: int) -> date:
    """Return the month ``offset`` months later, or earlier if ``offset`` is negative."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def day_literal(day: date) -> Column:
    """Build a date literal from SQL text, as Python dates before year 1000 cannot be passed in."""
    return expr(f"DATE '{day.isoformat()}'")


def is_in_months(months: Iterable[date]) -> Column:
    """Check whether the ``month`` column is one of the given months."""
    return col("month").isin([day_literal(month) for month in months])


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_months_between(end: Column, start: Column) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def _require_month_start(day: date) -> None:
    if day.day != 1:
        raise ValueError(f"a month is named by its first day, not by {day}")


@dataclass(frozen=True)
class MonthRange:
    """A range of months from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        _require_month_start(self.start)
        _require_month_start(self.end)
        if self.end < self.start:
            raise ValueError(
                f"the range ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def of_length(cls, start: date, length: int) -> Self:
        """Create a range of ``length`` months beginning at ``start``."""
        return cls(start, shift_month(start, length))

    @classmethod
    def through(cls, start: date, last: date) -> Self:
        """Create a range from ``start`` to ``last``, both inclusive."""
        _require_month_start(last)
        return cls(start, shift_month(last, 1))

    @classmethod
    def lookback(
        cls, target: date, length: int, first_month: date = FIRST_MONTH
    ) -> Self:
        """Create a range of ``length`` months through ``target``, clipped at ``first_month``."""
        return cls.through(max(shift_month(target, 1 - length), first_month), target)

    def covers(self, day: str) -> Column:
        """Check whether a date column is in the range. Supports partition pruning."""
        return (col(day) >= day_literal(self.start)) & (
            col(day) < day_literal(self.end)
        )

    def covers_text(self, column: str, month_format: str = "%Y%m") -> Column:
        """Like ``covers``, but compare unparsed date strings so Parquet can skip row groups."""
        width = len(date.max.strftime(month_format))
        start, end = (
            day.strftime(month_format).zfill(width) for day in (self.start, self.end)
        )
        return (col(column) >= start) & (col(column) < end)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one row per ``month``, for reports that include empty months."""
        return spark.range(1, numPartitions=1).select(
            explode(self.as_array()).alias("month")
        )

    def as_array(self) -> Column:
        """Return the months as an array literal."""
        return lit(list(self)).cast("array<date>")

    def __iter__(self) -> Iterator[date]:
        month = self.start
        while month < self.end:
            yield month
            month = shift_month(month, 1)


@dataclass(frozen=True)
class Periods:
    """Reporting periods of ``length`` months each.

    If ``starts`` is set, only those periods exist. Otherwise, periods are contiguous and unbounded.
    """

    length: int = PERIOD_MONTHS
    starts: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a period is at least one month long")
        for first, second in pairwise(sorted(self.starts)):
            if second < shift_month(first, self.length):
                raise ValueError(f"the periods starting {first} and {second} overlap")

    @classmethod
    def around(cls, month: date, length: int = PERIOD_MONTHS) -> Self:
        """Create the single period containing ``month``, aligned to ``PERIOD_ANCHOR``."""
        since_anchor = (
            12 * (month.year - PERIOD_ANCHOR.year) + month.month - PERIOD_ANCHOR.month
        )
        return cls(length, (shift_month(month, -(since_anchor % length)),))

    @property
    def span(self) -> MonthRange | None:
        """The month range spanning all periods, or None if they are unbounded."""
        if not self.starts:
            return None
        return MonthRange(min(self.starts), shift_month(max(self.starts), self.length))

    def start_of(self, month: str) -> Column:
        """Return the first month of the period containing ``month``, or null if there is none."""
        if self.starts:
            spans = [MonthRange.of_length(start, self.length) for start in self.starts]
            return coalesce(*[when(span.covers(month), span.start) for span in spans])
        if self.length == 1:
            return col(month)
        offset = pmod(
            calendar_months_between(col(month), lit(PERIOD_ANCHOR)), self.length
        )
        return add_months(month, -offset)
