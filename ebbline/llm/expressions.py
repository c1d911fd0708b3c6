"""Column expressions for text and arrays. Whitespace means the space and U+0009 to U+000D."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
)


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with empty strings, keeping its name."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words."""
    return regexp_count(text, lit(r"\S+")).cast("bigint")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. Single spaces need no replacement."""
    return regexp_replace(text, r"\s{2,}|[\t-\r]", " ")


def assign_fold(doc_id: Column, num_folds: int = 5) -> Column:
    """Assign a fold from the CRC-32 of the id as a string, so other tools can reproduce it."""
    return crc32(doc_id.cast("string")) % num_folds


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), lambda x: func(x))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in O(n log n); appending to an array would take O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def inclusive_scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(levels, values, scan_step)

    return bind(numbers, inclusive_scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract each span's substring, given its ``start`` and exclusive ``end`` in code points.

    The text is split once, because ``substring`` would rescan it from the start for every span.
    """

    def slice_spans(chars: Column) -> Column:
        def slice_span(span: Column) -> Column:
            length = greatest(span["end"] - span["start"], lit(0))
            return array_join(F.slice(chars, span["start"] + 1, length), "")

        return transform(spans, slice_span)

    return bind(split(text, ""), slice_spans)
