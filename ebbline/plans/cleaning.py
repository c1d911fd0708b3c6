"""Jobs that validate and parse the raw inputs."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from ebbline.concurrency import run_concurrently
from ebbline.operators import catalog
from ebbline.operators.member_days import member_day_rules
from ebbline.operators.members import snapshot_rules
from ebbline.operators.missions import filter_posting_lag
from ebbline.operators.quality import count_outcomes
from ebbline.operators.skew import KeySizeObserver
from ebbline.operators.validation import Rules, first_failed_rule
from ebbline.operators.views import (
    ORIGINAL,
    RECUT,
    VIEW_COLUMNS,
    LogLayout,
    validate_views,
    view_rules,
)
from ebbline.plans.inputs import KEY_SIZES_FILE, VIEW_KEYS, AppData
from ebbline.settings import LATEST_MONTH, MAX_POSTING_LAG_DAYS
from ebbline.sources.files import total_bytes, write_json
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.routing import Route, write_routed
from ebbline.sources.tables import table_path

# Upper bound on a raw log row's size in Parquet, used to derive a minimum row count from file size.
_MAX_ROW_BYTES = 64


def clean_applog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate and parse the page-view log, and write the clean views partitioned by month.

    A row is quarantined if it has a null, a malformed or 1970 timestamp, or no session id.
    Duplicate views are kept. The log is read once, without caching. A rerun replaces the clean
    and quarantine tables only after both have been fully written.
    """
    return _store_views(
        AppData(spark, data_dir), OutputFolder(spark, out_dir), ORIGINAL
    )


def clean_recut_applog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate the re-sessionized log and write it by month, with its new session ids and dwell."""
    data = AppData(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    return _store_views(data, out, RECUT, without=["file_month", "new_visit"])


def clean_page_catalog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the catalog by page, and report duplicate and missing page codes."""
    data = AppData(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    defects = out.write_table(
        "catalog_defects", catalog.catalog_defects(data.raw("page_catalog"))
    )
    null_code_entries = when(col("page_code").isNull(), col("entries"))
    metrics = defects.agg(
        count("page_code").alias("repeated_codes"),
        zeroifnull(F.sum(null_code_entries)).alias("entries_without_code"),
    )
    out.report("clean_page_catalog", metrics.first().asDict())
    return out.write_table("clean_page_catalog", data.pages)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories at both menu depths in the order used by every feature layout."""
    return catalog.category_vocabulary(AppData(spark, data_dir).pages)


def member_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    file_month: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Reduce one month's member file to one row per member, with signup date and paid flag."""
    data = AppData(spark, data_dir, snapshot_month=file_month)
    out = OutputFolder(spark, out_dir)
    members = out.write_table("member_snapshot", data.members)
    snapshot_rows = data.raw("member_days").filter(col("file_month") == file_month)
    metrics = count_outcomes(snapshot_rows, snapshot_rules())
    out.report("member_snapshot", {**metrics, "members": members.count()})
    return members


def member_day_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Derive each member's daily state: health checks, age gap, goal rate, tenure and tier.

    Invalid rows are quarantined, and missing signup dates are repaired month by month.
    """
    data = AppData(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    metrics, states = run_concurrently(
        spark,
        partial(_quarantine_members, data, out),
        partial(
            out.write_table, "member_day_features", data.member_states.drop("month")
        ),
    )
    out.report("member_day_features", {**metrics, "rows_out": states.count()})
    return states


def clean_missions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lag_days: int = MAX_POSTING_LAG_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate and parse the points events, and drop those that exceed the maximum posting lag."""
    data = AppData(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    events = out.write_table(
        "clean_missions", filter_posting_lag(data.missions, max_lag_days)
    )
    rows_in = data.raw("missions").count()
    rows_valid = data.missions.count()
    rows_out = events.count()
    metrics = {
        "rows_in": rows_in,
        "invalid": rows_in - rows_valid,
        "late": rows_valid - rows_out,
        "kept": rows_out,
    }
    out.report("clean_missions", metrics)
    return events


def _validation_metrics(failed_rule: Column, rules: Rules) -> list[Column]:
    failure_counts = [
        count_if(failed_rule == name).alias(f"failed_{name}") for name in rules
    ]
    return [
        count("*").alias("rows_in"),
        count(failed_rule).alias("rejected"),
        *failure_counts,
    ]


def _quarantine_members(data: AppData, out: OutputFolder) -> dict[str, int]:
    """Write invalid member rows partitioned by ``file_month``, and return validation metrics."""
    rules = member_day_rules()
    failed_rule = col("failed_rule")
    observation = Observation()
    validated = data.raw("member_days").withColumn(
        "failed_rule", first_failed_rule(rules)
    )
    invalid = validated.observe(
        observation, *_validation_metrics(failed_rule, rules)
    ).filter(failed_rule.isNotNull())
    out.write_table("quarantine/member_days", invalid, ["file_month"])
    return observation.get


def _store_views(
    data: AppData, out: OutputFolder, layout: LogLayout, without: Sequence[str] = ()
) -> DataFrame:
    """Write the clean and quarantine tables in one pass, collecting row counts and key sizes."""
    raw = data.raw(layout.table)
    name = layout.clean_table
    failed_rule = col("failed_rule")
    validated = validate_views(raw, layout)
    clean_columns = [column for column in VIEW_COLUMNS if column not in without]
    quarantine_columns = [*raw.columns, "failed_rule"]
    routes = [
        Route(out.path(name), failed_rule.isNull(), clean_columns, "month"),
        Route(
            out.path(layout.quarantine),
            failed_rule.isNotNull(),
            quarantine_columns,
            "file_month",
        ),
    ]
    min_rows = (
        total_bytes(data.spark, table_path(data.data_dir, layout.table))
        / _MAX_ROW_BYTES
    )
    sketches = {
        n: KeySizeObserver(data.spark, k, "row_seq", min_rows)
        for n, k in VIEW_KEYS.items()
    }
    metrics = write_routed(
        validated,
        routes,
        *_validation_metrics(failed_rule, view_rules(layout)),
        count_if(failed_rule.isNull()).alias("rows_out"),
        *(sketch.aggregate.alias(key) for key, sketch in sketches.items()),
    )
    rows_in = metrics["rows_in"]
    sizes = {
        key: asdict(sketch.sizes(metrics.pop(key), rows_in))
        for key, sketch in sketches.items()
    }
    write_json(data.spark, out.path(name, KEY_SIZES_FILE), sizes)
    out.report(name, metrics)
    return out.read(name, validated.select(*clean_columns).schema)
