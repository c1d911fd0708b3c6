"""Validate the lines of a set of CSV exports and cast the valid ones to their table's schema.

Each line is a complete record, and columns are resolved by name from each file's header. Empty
lines are skipped. Every other line after the header gets the ``status`` ``ok`` or the first
applicable rejection reason: ``unknown_file``, ``bad_header``, ``misquoted``, ``bad_shape``,
``incomplete`` (labels only) or ``bad_value``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    map_from_arrays,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    year,
    zeroifnull,
)

from ebbline.functions.csv_text import parse_csv_fields
from ebbline.functions.months import MonthRange, shift_month
from ebbline.functions.parsing import (
    COMPACT_DATE,
    DASHED_MONTH,
    WHOLE_NUMBER,
    nullify_sentinels,
)
from ebbline.functions.vectors import string_array
from ebbline.operators.deliveries import OK
from ebbline.operators.ordering import keep_last
from ebbline.operators.skew import lookup
from ebbline.operators.validation import all_of, first_failed_rule
from ebbline.settings import MISSING_EXPORT_FIELDS
from ebbline.sources.schemas import SCHEMAS
from ebbline.sources.tables import literal_table

UNKNOWN = "unknown"

# Regex templates around a stem: a delivered file name, and a path that may hold part files.
DELIVERED_NAME_PATTERN = r"\A{}_[0-9]+\.csv\z"
PATH_NAME_PATTERN = r"/{}(?:_[0-9]+)?\.csv(?:/[^/]+)?\z"

_MONTH_PATTERN = r"((?!0000)[0-9]{4}(?:0[1-9]|1[0-2]))"

# Size of each month's reserved row_seq range, so re-importing one month never renumbers another.
_ROW_SEQS_PER_MONTH = 2**46


@dataclass(frozen=True, eq=False)
class ExportSpec:
    """An export's target table, file name stem and mapping from column names to CSV headers.

    ``columns`` provides the schema when the target is not one of the raw tables.
    """

    table: str
    stem: str
    headings: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] | None = None

    @classmethod
    def monthly(cls, table: str, columns: Mapping[str, str]) -> Self:
        """Create a spec that matches any file whose stem ends in ``_yyyyMM``."""
        return cls(table, f"[^/]*?_{_MONTH_PATTERN}", columns=columns)

    @property
    def is_monthly(self) -> bool:
        """Whether the export is delivered per month rather than as a single sheet."""
        return _MONTH_PATTERN in self.stem

    @property
    def fields(self) -> dict[str, str]:
        """The names and types of the table columns that are read from the files."""
        derived = ("row_seq", "row_no", "file_month")
        schema = self.columns or SCHEMAS[self.table]
        return {name: dtype for name, dtype in schema.items() if name not in derived}


_LABEL_HEADERS = {"party_id": "PartyId", "label_month": "month", "churn_class": "class"}

EXPORTS = (
    ExportSpec("applog", f"applog_{_MONTH_PATTERN}"),
    ExportSpec("applog_recut", f"applog_{_MONTH_PATTERN}_new_sesn_id"),
    ExportSpec("member_days", f"mbr_{_MONTH_PATTERN}"),
    ExportSpec("missions", f"goal_misn_{_MONTH_PATTERN}"),
    ExportSpec("page_catalog", "page_code_info"),
    ExportSpec("monthly_class", "partyid_monthly_class", _LABEL_HEADERS),
)


def target_of_file(name_pattern: str, specs: Sequence[ExportSpec] = EXPORTS) -> Column:
    """Resolve the target table from ``file_name``."""
    name = col("file_name")
    cases = [
        when(name.rlike(name_pattern.format(spec.stem)), spec.table) for spec in specs
    ]
    return coalesce(*cases, lit(UNKNOWN))


def month_of_file(name_pattern: str, specs: Sequence[ExportSpec] = EXPORTS) -> Column:
    """Extract ``yyyyMM`` from ``file_name``; null for non-monthly exports and unknown files."""
    patterns = [name_pattern.format(spec.stem) for spec in specs if spec.is_monthly]
    digits = concat(*(regexp_extract("file_name", pattern, 1) for pattern in patterns))
    return nullif(digits, lit(""))


def is_needed_for(months: MonthRange, name_pattern: str) -> Column:
    """Check whether ``file_name`` is needed to process ``months``.

    Matches files in the range, files without a month, and the preceding month's mission points.
    """
    is_missions = target_of_file(name_pattern) == "missions"
    month = month_of_file(name_pattern)
    start = f"{months.start:%Y%m}"
    prev_month = f"{shift_month(months.start, -1):%Y%m}"
    first_month = when(is_missions, prev_month).otherwise(start)
    return month.isNull() | ((month >= first_month) & (month < f"{months.end:%Y%m}"))


def describe_files(
    lines: DataFrame,
    name_pattern: str,
    aliases: Mapping[str, str],
    specs: Sequence[ExportSpec] = EXPORTS,
) -> DataFrame:
    """Return each file's ``target``, ``file_month``, ``width`` and column indices (``places``).

    ``places`` is null if the header is missing, misquoted or lacks a required column. Duplicate
    header names resolve to the first occurrence. ``aliases`` maps alternative header names to the
    canonical ones. A line's row number is ``first_row`` plus its line number, which orders rows by
    month, file name and line.
    """
    header = F.max(when(col("line_no") == 1, col("line_text")))
    files = lines.groupBy("file_name").agg(
        regexp_replace(header, "\\A\ufeff", "").alias("header"),
        F.max("line_no").alias("last_line"),
    )
    alias_map = map_from_arrays(
        string_array(aliases.keys()), string_array(aliases.values())
    )
    names = transform(
        parse_csv_fields(col("header")), lambda name: coalesce(alias_map[name], name)
    )
    required = _by_target(
        {s: string_array([s.headings.get(n, n) for n in s.fields]) for s in specs}
    )
    indices = transform(
        required, lambda name: array_position("names", name).cast("int") - 1
    )
    window = Window.partitionBy("target", "file_month").orderBy("file_name")
    month_index = zeroifnull(year("file_month") * 12 + F.month("file_month")).cast(
        "bigint"
    )
    line_offset = F.sum("last_line").over(window) - col("last_line")
    metadata = {
        "target": target_of_file(name_pattern, specs),
        "digits": month_of_file(name_pattern, specs),
    }
    return (
        files.withColumns(metadata)
        .withColumns(
            {"file_month": COMPACT_DATE.convert("digits || '01'"), "names": names}
        )
        .select(
            "file_name",
            "target",
            "file_month",
            size("names").alias("width"),
            when(array_min(indices) >= 0, indices).alias("places"),
            (month_index * _ROW_SEQS_PER_MONTH + line_offset).alias("first_row"),
        )
    )


def validate_lines(
    lines: DataFrame, files: DataFrame, specs: Sequence[ExportSpec] = EXPORTS
) -> DataFrame:
    """Validate the data lines, adding ``status``, ``row_seq``, ``line_count`` and ``values``."""
    data_lines = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
    max_fields = max(len(spec.fields) for spec in specs)
    raw_values = [get("fields", get("places", index)) for index in range(max_fields)]
    parsed = (
        lookup(data_lines, files, ["file_name"], "inner", spread_by="line_no")
        .withColumn("fields", parse_csv_fields(col("line_text")))
        .withColumn(
            "values",
            array(*(nullify_sentinels(v, *MISSING_EXPORT_FIELDS) for v in raw_values)),
        )
    )
    is_label = col("target") == "monthly_class"
    label_values = [get("values", index) for index in range(len(_LABEL_HEADERS))]
    is_valid_label = DASHED_MONTH.matches("get(values, 1)") & _parse_integer(
        2, "int"
    ).isin(0, 1)
    rules = {
        "unknown_file": col("target") != UNKNOWN,
        "bad_header": col("places").isNotNull(),
        "misquoted": col("fields").isNotNull(),
        "bad_shape": size("fields") == col("width"),
        "incomplete": ~is_label | all_of(value.isNotNull() for value in label_values),
        "bad_value": _by_target({spec: _integers_fit(spec) for spec in specs})
        & (~is_label | is_valid_label),
    }
    validated = parsed.withColumn("status", coalesce(first_failed_rule(rules), lit(OK)))
    is_ok = col("status") == OK
    return validated.select(
        "target",
        "file_month",
        "file_name",
        "line_no",
        "status",
        (col("first_row") + col("line_no")).alias("row_seq"),
        (regexp_count("line_text", lit("\n")) + 1).alias("line_count"),
        when(is_ok, col("values")).alias("values"),
        when(~is_ok, col("line_text")).alias("line_text"),
    )


def typed_values(spec: ExportSpec) -> list[Column]:
    """Convert a valid line's ``values`` array to the typed columns of its target table."""
    return [
        (
            get("values", index) if dtype == "string" else _parse_integer(index, dtype)
        ).alias(name)
        for index, (name, dtype) in enumerate(spec.fields.items())
    ]


def extract_raw_rows(validated: DataFrame, spec: ExportSpec) -> DataFrame:
    """Convert one export's valid lines to table rows, keeping the last of any duplicate labels."""
    values = typed_values(spec)
    valid_lines = validated.filter(
        (col("target") == spec.table) & (col("status") == OK)
    )
    if spec.is_monthly:
        return valid_lines.select("row_seq", "file_month", *values)
    rows = valid_lines.select(col("row_seq").alias("row_no"), *values)
    is_label_table = spec.table == "monthly_class"
    return (
        keep_last(rows, ["party_id", "label_month"], ["row_no"])
        if is_label_table
        else rows
    )


def audit_deliveries(
    files: DataFrame, validated: DataFrame, months: MonthRange
) -> DataFrame:
    """Return one row per expected or received delivery, with its counts and ``verdict``.

    A delivery is one month of a table's files, an entire non-monthly export, or one unknown file.
    The re-sessionized log (``applog_recut``) lags the other exports by one month.
    """
    month_keys = [f"{month:%Y-%m}" for month in months]
    monthly = {spec.table: month_keys for spec in EXPORTS if spec.is_monthly}
    monthly["applog_recut"] = month_keys[:-1]
    due = [
        (s.table, delivery, True)
        for s in EXPORTS
        for delivery in monthly.get(s.table, ["all"])
    ]
    expected = literal_table(
        files.sparkSession, due, "target string, delivery string, due boolean"
    )

    is_unknown = col("target") == UNKNOWN
    is_rejected = col("status") != OK
    month_key = coalesce(col("file_month").cast("string").substr(1, 7), lit("all"))
    delivery = when(is_unknown, col("file_name")).otherwise(month_key).alias("delivery")
    headers = files.select(
        "target", delivery, (~is_unknown & col("places").isNull()).alias("bad")
    )
    lines = validated.select("target", delivery, "status", "file_name", "line_no")
    first_rejected = F.min(when(is_rejected, struct("file_name", "line_no")))
    counts = (
        expected.unionByName(headers, allowMissingColumns=True)
        .unionByName(lines, allowMissingColumns=True)
        .groupBy("target", "delivery")
        .agg(
            (count("due") > 0).alias("expected"),
            count("bad").alias("files"),
            count_if("bad").alias("bad_headers"),
            count_if(~is_rejected).alias("ok_lines"),
            count_if(is_rejected).alias("rejected_lines"),
            first_rejected["file_name"].alias("first_bad_file"),
            first_rejected["line_no"].alias("first_bad_line"),
        )
    )
    verdict = (
        when(col("files") == 0, "absent")
        .when(col("bad_headers") + col("rejected_lines") > 0, "malformed")
        .when(col("ok_lines") == 0, "empty")
        .otherwise("complete")
    )
    return counts.withColumn("verdict", verdict)


def _by_target(cases: Mapping[ExportSpec, Column]) -> Column:
    return coalesce(
        *(when(col("target") == s.table, value) for s, value in cases.items())
    )


def _parse_integer(index: int, dtype: str) -> Column:
    """Parse ``values[index]`` as an exact integer; null if it is invalid or overflows ``dtype``."""
    return WHOLE_NUMBER.parse(f"get(values, {index})").try_cast(dtype)


def _integers_fit(spec: ExportSpec) -> Column:
    values = col("values")
    return all_of(
        values[index].isNull() | _parse_integer(index, dtype).isNotNull()
        for index, dtype in enumerate(spec.fields.values())
        if dtype != "string"
    )
