"""Column expressions for validating and parsing CSV records.

A field is either unquoted, with no commas or quotes, or fully quoted, with embedded quotes escaped
by doubling. Only quoted fields can contain line breaks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"]*+)'


def is_complete_record(text: Column) -> Column:
    """Check whether the text consists entirely of well-formed CSV fields."""
    return text.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text is a valid record prefix that ends inside a quoted field."""
    return text.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def parse_csv_fields(record: Column) -> Column:
    """Parse a record into an array of unquoted values, or null if its quoting is malformed."""

    def unquote(text: Column) -> Column:
        inner = replace(text.substr(lit(2), length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"'), inner).otherwise(text)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    fast_path = when(~record.contains('"'), split(record, ","))
    return fast_path.when(is_complete_record(record), transform(raw_fields, unquote))
