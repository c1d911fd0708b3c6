"""Line-level parsing and validation of delivered CSV files.

The exports use no quoting, so every comma is a delimiter. A line's ``status`` is ``ok`` or the
first validation rule it fails, and only ``ok`` lines have typed values.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    size,
    split,
    when,
)

from ebbline.functions.months import MonthRange
from ebbline.functions.parsing import (
    COMPACT_DATE,
    COMPACT_TIME,
    DECIMAL_NUMBER,
    WHOLE_NUMBER,
    nullify_sentinels,
)
from ebbline.functions.vectors import string_array
from ebbline.operators.skew import lookup
from ebbline.operators.validation import Rules, all_of, first_failed_rule
from ebbline.settings import FIRST_MONTH, MISSING_CSV_FIELDS, MISSING_DATE, MISSING_TEXT
from ebbline.sources.schemas import APPLOG_FIELDS, MISSION_FIELDS

OK = "ok"

# Lineage columns, kept with every validation result so invalid lines can be traced to their source.
LINE_COLUMNS = ("file_name", "line_no", "line_text")

# File name prefix for each file type. The prefix is followed by the month and a sequence number.
_FILE_PREFIXES = {"applog": "applog", "member": "mbr", "mission": "goal_misn"}
_FILE_NAME_PATTERN = rf"\A({'|'.join(_FILE_PREFIXES.values())})_(?!0000)\d{{4}}(?:0[1-9]|1[0-2])_\d+\.csv\z"

_MEMBER_HEADERS = (
    "party_id",
    "mbr_scrb_dt",
    "fee_yn",
    "fcip_yn",
    "ip_insr_cd",
    "lst_vst_dt",
)


def _filter_known_files(df: DataFrame) -> DataFrame:
    """Keep rows with a valid delivery file name, adding its ``prefix`` and ``file_month``."""
    month_start_sql = "split_part(file_name, '_', -2) || '01'"
    return df.filter(col("file_name").rlike(_FILE_NAME_PATTERN)).withColumns(
        {
            "prefix": regexp_extract("file_name", _FILE_NAME_PATTERN, 1),
            "file_month": COMPACT_DATE.convert(month_start_sql),
        }
    )


def _split_lines_of_kind(lines: DataFrame, file_type: str) -> DataFrame:
    matching_lines = lines.filter(
        col("file_name").startswith(f"{_FILE_PREFIXES[file_type]}_")
    )
    return _filter_known_files(matching_lines).withColumn(
        "fields", split("line_text", ",")
    )


def delivered_files(lines: DataFrame, file_type: str) -> DataFrame:
    """List ``file_month`` and ``file_name`` for one file type, including files without data."""
    return (
        _split_lines_of_kind(lines, file_type)
        .select("file_month", "file_name")
        .distinct()
    )


def _is_data_line() -> Column:
    return (col("line_no") != 1) & (col("line_text") != "")


def _has_required_fields(fields: Iterable[str], *extra_sentinels: str) -> Column:
    sentinels = string_array([*MISSING_CSV_FIELDS, *extra_sentinels])
    return ~arrays_overlap(array(*map(expr, fields)), sentinels)


def _validate_lines(
    lines: DataFrame, rules: Rules, values: Mapping[str, Column]
) -> DataFrame:
    status = coalesce(first_failed_rule(rules), lit(OK))
    validated = lines.filter(_is_data_line()).withColumn("status", status)
    typed_columns = [
        when(col("status") == OK, value).alias(name) for name, value in values.items()
    ]
    return validated.select(
        "line_id", "file_month", "status", *typed_columns, *LINE_COLUMNS
    )


def parse_applog_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate page-view files, reading fields by position."""
    fields = [f"get(fields, {index})" for index in range(len(APPLOG_FIELDS))]
    user, time, page, dwell, session = fields[:5]
    rules = {
        "bad_shape": size("fields") == len(fields),
        "incomplete": _has_required_fields(fields),
        "bad_value": WHOLE_NUMBER.matches(user)
        & COMPACT_TIME.matches(time)
        & WHOLE_NUMBER.matches(dwell),
    }
    values = {
        "user_id": WHOLE_NUMBER.convert(user),
        "visit_ts": COMPACT_TIME.convert(time),
        "page_code": expr(page),
        "dwell": WHOLE_NUMBER.convert(dwell),
        "session_id": expr(session),
    }
    return _validate_lines(_split_lines_of_kind(lines, "applog"), rules, values)


def parse_mission_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate points files, reading fields by position. The device is optional."""
    fields = [f"get(fields, {index})" for index in range(len(MISSION_FIELDS))]
    user, applied, effective, points, device = fields
    rules = {
        "bad_shape": size("fields") == len(fields),
        "incomplete": _has_required_fields(
            [user, applied, effective, points], MISSING_TEXT
        ),
        "bad_value": WHOLE_NUMBER.matches(user)
        & COMPACT_DATE.matches(applied)
        & COMPACT_DATE.matches(effective)
        & DECIMAL_NUMBER.matches(points),
    }
    values = {
        "user_id": WHOLE_NUMBER.convert(user),
        "applied_date": COMPACT_DATE.convert(applied),
        "effective_date": COMPACT_DATE.convert(effective),
        "points": DECIMAL_NUMBER.convert(points),
        "device": nullify_sentinels(expr(device), *MISSING_CSV_FIELDS, MISSING_TEXT),
    }
    return _validate_lines(_split_lines_of_kind(lines, "mission"), rules, values)


def _usable_member_headers(member_lines: DataFrame) -> DataFrame:
    """Return each file's column count (``width``) and required column indices (``places``).

    Files whose header lacks a required column are excluded.
    """
    column_indices = [
        array_position("fields", name).cast("int") - 1 for name in _MEMBER_HEADERS
    ]
    is_valid_header = (col("line_no") == 1) & all_of(
        index >= 0 for index in column_indices
    )
    return member_lines.filter(is_valid_header).select(
        "file_name",
        size("fields").alias("width"),
        array(*column_indices).alias("places"),
    )


def parse_member_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate member files, resolving fields by name from each file's header."""
    member_lines = _split_lines_of_kind(lines, "member")
    headers = _usable_member_headers(member_lines)
    fields = [f"get(fields, places[{index}])" for index in range(len(_MEMBER_HEADERS))]
    user, signup, fee, insurance, legacy_plan, last_login = fields
    rules = {
        "bad_shape": size("fields") == col("width"),
        "incomplete": _has_required_fields(fields),
        "bad_value": WHOLE_NUMBER.matches(user)
        & COMPACT_DATE.matches(signup)
        & COMPACT_DATE.matches(last_login),
        "no_signup": expr(signup) != MISSING_DATE,
    }
    values = {
        "user_id": WHOLE_NUMBER.convert(user),
        "signup_date": COMPACT_DATE.convert(signup),
        "fee_unpaid": expr(fee),
        "paid_insurance": expr(insurance),
        "paid_legacy": expr(legacy_plan),
        "last_login_date": COMPACT_DATE.convert(last_login),
    }
    return _validate_lines(
        lookup(member_lines, headers, ["file_name"], spread_by="line_id"), rules, values
    )


def check_month_readiness(lines: DataFrame, months: MonthRange) -> DataFrame:
    """Return each month's file and data line counts by file type, and whether it is ready to run.

    A month requires all three file types and, unless it is the first on record, the previous
    month's points file.
    """
    month = col("month")
    files = _filter_known_files(
        lines.groupBy("file_name").agg(count_if(_is_data_line()).alias("data_lines"))
    )
    target_months = array("file_month", add_months("file_month", 1))
    files_by_month = files.withColumn("month", explode(target_months)).filter(
        months.covers("month")
    )
    is_same_month = col("file_month") == month
    type_filters = {
        file_type: col("prefix") == prefix
        for file_type, prefix in _FILE_PREFIXES.items()
    }
    same_month_filters = {
        file_type: is_same_month & condition
        for file_type, condition in type_filters.items()
    }
    has_previous_missions = (count_if(~is_same_month & type_filters["mission"]) > 0) | (
        month == FIRST_MONTH
    )
    monthly_summary = (
        files_by_month.unionByName(
            months.as_table(lines.sparkSession), allowMissingColumns=True
        )
        .groupBy(month)
        .agg(
            *[
                count_if(condition).alias(f"{file_type}_files")
                for file_type, condition in same_month_filters.items()
            ],
            *[
                F.sum(when(condition, col("data_lines")).otherwise(0)).alias(
                    f"{file_type}_lines"
                )
                for file_type, condition in same_month_filters.items()
            ],
            has_previous_missions.alias("previous_missions"),
        )
    )
    has_all_file_types = all_of(
        col(f"{file_type}_files") > 0 for file_type in same_month_filters
    )
    return monthly_summary.withColumn(
        "ready", has_all_file_types & col("previous_missions")
    )
