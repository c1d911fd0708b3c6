"""Data quality jobs that audit the inputs before downstream processing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from ebbline.functions.parsing import COMPACT_DATE
from ebbline.operators import member_days, quality
from ebbline.operators.depth import pages_per_session
from ebbline.operators.members import attach_members
from ebbline.operators.validation import first_failed_rule, rejected
from ebbline.operators.views import USER_MONTH, view_rules
from ebbline.plans.inputs import AppData
from ebbline.settings import LATEST_MONTH
from ebbline.sources.workspace import materialize


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string columns, whose most frequent values reveal sentinels and skew."""
    data = AppData(spark, data_dir)
    tables = ("applog", "member_days", "missions", "page_catalog")
    return quality.union_tables(
        {t: quality.profile_values(data.raw(t)) for t in tables}, "table_name"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls by column and monthly file, since a single null can invalidate a row."""
    data = AppData(spark, data_dir)
    tables = ("applog", "applog_recut", "member_days", "missions")
    profiles = {
        table: quality.profile_nulls(data.raw(table), "file_month") for table in tables
    }
    return quality.union_tables(profiles, "table_name")


def rejected_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw log rows that fail validation, each with its first failed rule."""
    return rejected(AppData(spark, data_dir).raw("applog"), view_rules())


def cleaning_funnel(
    spark: SparkSession, data_dir: str, *, snapshot_month: date = LATEST_MONTH
) -> DataFrame:
    """Count rows per file at each filtering step, from the raw log to the analysed population."""
    data = AppData(spark, data_dir, snapshot_month=snapshot_month)
    row_rules = view_rules()
    member_rules = {
        "known_member": col("paid").isNotNull(),
        "unpaid": col("paid") == "N",
    }
    per_user = data.raw("applog").groupBy(
        "file_month",
        col("party_id").alias("user_id"),
        first_failed_rule(row_rules).alias("failure"),
    )
    outcomes = attach_members(per_user.count(), data.members, "paid").withColumn(
        "failure", coalesce("failure", first_failed_rule(member_rules))
    )
    return quality.cleaning_funnel(outcomes, [*row_rules, *member_rules], "file_month")


def join_cardinality_audit(
    spark: SparkSession, data_dir: str, *, snapshot_month: date = LATEST_MONTH
) -> DataFrame:
    """Count the views that a join to each raw table would drop or duplicate."""
    data = AppData(spark, data_dir)
    day_key = ["user_id", "month", "dt"]
    counts = data.views.groupingSets(
        [["page_code"], day_key], "page_code", *day_key
    ).count()
    counts = materialize(counts, "view-counts")
    per_page = counts.filter(col("user_id").isNull())
    per_day = counts.filter(col("user_id").isNotNull())

    catalog_codes = data.raw("page_catalog").select(col("page_cd").alias("page_code"))
    member_rows = data.raw("member_days").select(
        col("party_id").alias("user_id"),
        "file_month",
        COMPACT_DATE.parse("dt").alias("dt"),
    )
    snapshot_rows = member_rows.filter(col("file_month") == snapshot_month)
    audits = {
        "catalog": quality.join_cardinality(per_page, catalog_codes, ["page_code"]),
        "labels": quality.join_cardinality(per_day, data.labels, USER_MONTH),
        "member_file": quality.join_cardinality(per_day, snapshot_rows, ["user_id"]),
        "member_day": quality.join_cardinality(per_day, member_rows, ["user_id", "dt"]),
    }
    return quality.union_tables(audits, "join_name")


def user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly user overlap across the four sources, to show which users joins will drop."""
    data = AppData(spark, data_dir)

    def read_user_months(table: str) -> DataFrame:
        return data.raw(table).select("party_id", "file_month").toDF(*USER_MONTH)

    return quality.user_coverage(
        {
            "in_applog": read_user_months("applog"),
            "in_members": read_user_months("member_days"),
            "in_missions": read_user_months("missions"),
            "in_labels": data.labels,
        }
    )


def unlabelled_sessions(
    spark: SparkSession, data_dir: str, *, snapshot_month: date = LATEST_MONTH
) -> DataFrame:
    """List the unlabelled user-months dropped from the session dataset, each with the reason."""
    data = AppData(spark, data_dir, snapshot_month=snapshot_month)
    activity = pages_per_session(data.recut_views).select(
        *USER_MONTH, "sessions", "page_views"
    )
    return quality.explain_unlabelled(activity, data.labels, data.members)


def signup_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the member-months with missing or conflicting signup dates, and the repair outcome."""
    return member_days.signup_repair_audit(AppData(spark, data_dir).member_days)


def unknown_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the viewed pages that are missing from the catalog or have no top-level menu."""
    data = AppData(spark, data_dir)
    return quality.unknown_pages(data.views, data.pages)
