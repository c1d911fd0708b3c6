"""Strict parsers for the text formats used by the source systems.

Spark's casts accept padding, signs and short fields, which would let malformed values through.
Each format therefore has a validation pattern and a conversion that is correct for valid input and
never throws on invalid input. Filters need only the pattern, and the conversion runs only for the
columns a job reads. Neither depends on the session time zone or ANSI mode.

Parsing is the largest per-row cost in most jobs. Digit strings are therefore cast to one number
and split into fields arithmetically, which is several times faster than a date formatter. The
expressions must also stay short: code generation puts a scan's rules into one Java method, and the
JVM does not JIT-compile methods larger than 8,000 bytes.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when


@dataclass(frozen=True, kw_only=True)
class TextFormat:
    """A text format for a typed value. Methods take a column name or a SQL expression.

    ``conversion`` and ``shortcut`` are SQL templates with a ``{text}`` placeholder for the input.
    ``shortcut`` is a fast-path check that accepts most valid input and no invalid input, so the
    regex rarely needs to run.
    """

    pattern: str
    conversion: str
    shortcut: str = "false"

    def matches(self, text: str) -> Column:
        """Check whether the entire text matches the format."""
        return expr(self.shortcut.format(text=text)) | expr(text).rlike(self._anchored)

    def convert(self, text: str) -> Column:
        """Convert already validated text to its typed value."""
        return expr(self.conversion.format(text=text))

    def key(self, text: str) -> Column:
        """Convert an already validated date string to a non-nullable join key."""
        return _as_non_nullable(self.convert(text))

    def parse(self, text: str) -> Column:
        """Return the typed value, or null if the text is malformed."""
        return when(self.matches(text), self.convert(text))

    @property
    def _anchored(self) -> str:
        return rf"\A(?:{self.pattern})\z"


@dataclass(frozen=True, kw_only=True)
class TimeFormat(TextFormat):
    """A UTC timestamp format that also supports extracting just the date."""

    day_conversion: str

    def day(self, text: str) -> Column:
        """Extract the date from an already validated timestamp string."""
        return _as_non_nullable(expr(self.day_conversion.format(text=text)))


def _as_non_nullable(day: Column) -> Column:
    """Make a date column non-nullable by defaulting to the epoch.

    Otherwise Spark would push down a null check from each join, duplicating the whole conversion.
    """
    return coalesce(day, expr("DATE '1970-01-01'"))


def _date_pattern(sep: str) -> str:
    """Build a regex that matches valid Gregorian dates in year, month, day order."""
    up_to_28 = rf"(?:0[1-9]|1[0-2]){sep}(?:0[1-9]|1\d|2[0-8])"
    up_to_30 = rf"(?:0[13-9]|1[0-2]){sep}(?:29|30)"
    day_31 = rf"(?:0[13578]|1[02]){sep}31"
    leap_year = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
    non_leap_day = rf"\d{{4}}{sep}(?:{up_to_28}|{up_to_30}|{day_31})"
    return rf"(?!0000)(?:{non_leap_day}|(?:{leap_year}){sep}02{sep}29)"


def _time_pattern(sep: str) -> str:
    return rf"(?:[01]\d|2[0-3]){sep}[0-5]\d{sep}[0-5]\d"


def _extract_digits_sql(length: int, start: int, width: int = 2) -> str:
    """Build SQL to extract the number at a 0-based offset in a string of ``length`` digits."""
    divisor = 10 ** (length - start - width)
    return f"int(try_cast({{text}} AS bigint) div {divisor} % {10**width})"


def _leading_date_sql(length: int) -> str:
    """Build SQL to parse a digit string's date prefix. Out-of-range months and days never throw."""
    year = _extract_digits_sql(length, 0, 4)
    month = _extract_digits_sql(length, 4)
    day = _extract_digits_sql(length, 6)
    return f"date_add(make_date({year}, pmod({month} - 1, 12) + 1, 1), {day} - 1)"


def _starts_with_safe_date_sql(length: int) -> str:
    """Build SQL to check that a digit string starts with a valid date whose day is at most 28.

    Those days exist in every month of every year. Requiring a four-digit year leaves no room for a
    sign or padding, so the text must be all digits.
    """
    return " AND ".join(
        [
            f"octet_length({{text}}) = {length}",
            f"try_cast({{text}} AS bigint) >= {10 ** (length - 1)}",
            _digits_in_range_sql(length, 4, 1, 12),
            _digits_in_range_sql(length, 6, 1, 28),
        ]
    )


def _digits_in_range_sql(
    length: int, start: int, min_value: int, max_value: int
) -> str:
    """Build SQL to range-check a two-digit field without extracting it from the digit string."""
    unit = 10 ** (length - start - 2)
    number = "try_cast({text} AS bigint)" + (
        f" - {min_value * unit}" if min_value else ""
    )
    return f"({number}) % {100 * unit} < {(max_value + 1 - min_value) * unit}"


_TIME_RANGE_CHECKS = [
    _digits_in_range_sql(17, start, 0, limit)
    for start, limit in ((8, 23), (10, 59), (12, 59))
]
_HOUR, _MINUTE, _SECOND = (_extract_digits_sql(17, start) for start in (8, 10, 12))

# yyyyMMdd
COMPACT_DATE = TextFormat(
    pattern=_date_pattern(""),
    conversion=_leading_date_sql(8),
    shortcut=_starts_with_safe_date_sql(8),
)

# yyyyMMddHHmmss followed by three digits that are discarded
COMPACT_TIME = TimeFormat(
    pattern=_date_pattern("") + _time_pattern("") + r"\d{3}",
    shortcut=" AND ".join([_starts_with_safe_date_sql(17), *_TIME_RANGE_CHECKS]),
    day_conversion=_leading_date_sql(17),
    conversion=(
        f"timestamp_seconds(unix_date({_leading_date_sql(17)}) * 86400L"
        f" + {_HOUR} * 3600 + {_MINUTE} * 60 + {_SECOND})"
    ),
)

# yyyy-MM-dd HH:mm:ss
DASHED_TIME = TimeFormat(
    pattern=_date_pattern("-") + " " + _time_pattern(":"),
    day_conversion="try_cast({text} AS date)",
    conversion="try_cast({text} || 'Z' AS timestamp_ltz)",
)

# yyyy-MM, parsed as the first day of the month
DASHED_MONTH = TextFormat(
    pattern=r"(?!0000)\d{4}-(?:0[1-9]|1[0-2])", conversion="try_cast({text} AS date)"
)

# An integer, with an optional ".0" suffix left by an upstream floating-point column
WHOLE_NUMBER = TextFormat(
    pattern=r"-?\d{1,18}(?:\.0)?",
    conversion="try_cast(substring_index({text}, '.', 1) AS bigint)",
)

DECIMAL_NUMBER = TextFormat(
    pattern=r"-?\d+(?:\.\d+)?", conversion="try_cast({text} AS double)"
)

AGE_IN_YEARS = TextFormat(pattern=r"\d{1,3}", conversion="try_cast({text} AS int)")


def nullify_sentinels(text: Column, *sentinels: str) -> Column:
    """Replace exact matches of the missing-value sentinels with null."""
    return when(~text.isin(*sentinels), text)


def parse_binary_flag(text: Column) -> Column:
    """Map ``Y`` to 1, ``N`` to 0 and anything else to null."""
    return when(text == "Y", 1).when(text == "N", 0)
