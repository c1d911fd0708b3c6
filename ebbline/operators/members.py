"""The member dimension: one row per member, built from the monthly member files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ebbline.functions.parsing import COMPACT_DATE
from ebbline.operators.bloom import bloom_semi_join
from ebbline.operators.ordering import keep_last
from ebbline.operators.validation import (
    Rules,
    is_complete,
    assert_unique_keys,
    filter_valid,
)
from ebbline.settings import MISSING_DATE


def snapshot_rules() -> Rules:
    """Return the validation rules for rows used to determine membership and paid status."""
    required_cols = [
        "party_id",
        "mbr_scrb_dt",
        "fee_yn",
        "fcip_yn",
        "ip_insr_cd",
        "lst_vst_dt",
    ]
    return {
        "complete": is_complete(required_cols),
        "valid_dates": COMPACT_DATE.matches("mbr_scrb_dt")
        & COMPACT_DATE.matches("lst_vst_dt"),
        "known_signup": col("mbr_scrb_dt") != MISSING_DATE,
    }


def paid_flag() -> Column:
    """Return ``Y`` if the member has either insurance plan, else ``N``, regardless of their fee."""
    is_insured = (col("fcip_yn") == "Y") | (col("ip_insr_cd") == "Y")
    return when(is_insured, "Y").otherwise("N")


def _usable_rows(raw: DataFrame) -> DataFrame:
    return filter_valid(raw, snapshot_rules()).select(
        col("party_id").alias("user_id"),
        "file_month",
        "row_seq",
        COMPACT_DATE.convert("mbr_scrb_dt").alias("signup_date"),
        COMPACT_DATE.convert("lst_vst_dt").alias("last_login_date"),
        col("fee_yn").alias("fee_unpaid"),
        paid_flag().alias("paid"),
    )


def monthly_snapshots(raw: DataFrame) -> DataFrame:
    """Return each member's latest valid row in each monthly file."""
    return keep_last(_usable_rows(raw), ["user_id", "file_month"], ["row_seq"])


def member_snapshot(raw: DataFrame, file_month: date) -> DataFrame:
    """Return each member's latest valid row in the file for ``file_month``."""
    month_rows = _usable_rows(raw.filter(col("file_month") == file_month)).drop(
        "file_month"
    )
    return keep_last(month_rows, ["user_id"], ["row_seq"]).drop("row_seq")


def unpaid_members(members: DataFrame) -> DataFrame:
    """Return the unpaid members (the analysis population) with their signup dates.

    An inner join with the result drops both paid and unknown users.
    """
    validated = assert_unique_keys(members, ["user_id"], "the member snapshot")
    return validated.filter(col("paid") == "N").select("user_id", "signup_date")


def prefilter_unpaid_users(df: DataFrame, raw_members: DataFrame) -> DataFrame:
    """Drop nearly all rows of paid and unknown users with a Bloom filter, avoiding a shuffle.

    A user is kept if any raw member row shows them as unpaid, so there are no false negatives. The
    exact join can then be deferred until after aggregation.
    """
    candidate_ids = raw_members.filter(paid_flag() == "N").select(
        col("party_id").alias("user_id")
    )
    return bloom_semi_join(df, candidate_ids, ["user_id"])


def attach_members(df: DataFrame, members: DataFrame, *columns: str) -> DataFrame:
    """Left-join member columns onto a DataFrame with few rows per user; null for unknown users."""
    member_dim = assert_unique_keys(
        members.select("user_id", *columns), ["user_id"], "the member snapshot"
    )
    return df.join(member_dim, "user_id", "left")


def cancelled_members(raw: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each member with a valid cancellation date on any row."""
    has_cancelled = COMPACT_DATE.matches("cancelled_dt") & (
        col("cancelled_dt") != MISSING_DATE
    )
    return (
        raw.filter(has_cancelled)
        .select(col("party_id").alias("user_id"))
        .dropna()
        .distinct()
    )


def member_records(raw: DataFrame) -> DataFrame:
    """Build records for the current-member table from any number of monthly files."""
    return merge_member_records(
        _usable_rows(raw).select(
            "user_id",
            "signup_date",
            "last_login_date",
            "paid",
            col("file_month").alias("first_file"),
            col("file_month").alias("last_file"),
            "row_seq",
        )
    )


def merge_member_records(records: DataFrame) -> DataFrame:
    """Merge to one record per member, keeping the latest state and the earliest file month.

    The result is unaffected by record order or duplicates, which makes upserts idempotent.
    """
    latest = F.max(
        struct("last_file", "row_seq", "signup_date", "last_login_date", "paid")
    )
    merged = records.groupBy("user_id").agg(
        F.min("first_file").alias("first_file"), latest.alias("newest")
    )
    return merged.select("user_id", "first_file", "newest.*").select(*records.columns)
