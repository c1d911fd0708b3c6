"""Daily member state: health checks, goals, tenure and tier.

Rows are first deduplicated to one per member and day, so every downstream window partition is
bounded by the number of days in the months it covers.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    last,
    lead,
    lit,
    map_from_arrays,
    size,
    struct,
    try_divide,
    when,
)

from ebbline.functions.months import truncate_to_month
from ebbline.functions.parsing import AGE_IN_YEARS, COMPACT_DATE
from ebbline.operators.ordering import keep_last
from ebbline.operators.validation import Rules, is_complete, filter_valid
from ebbline.settings import MISSING_DATE, MISSING_HEALTH_AGE, TIER_RANKS

# Minimum number of distinct known signup dates required to repair a missing one.
MIN_KNOWN_SIGNUPS = 2

_REQUIRED_COLUMNS = (
    "party_id",
    "dt",
    "mbr_scrb_dt",
    "gender_cd",
    "push_alarm_yn",
    "age",
    "vtlt_age",
    "vtlt_age_eff_dt",
    "cur_mbrsh_pd_goal_alct_cnt",
    "cur_mbrsh_pd_goal_achv_cnt",
    "cur_mbrsh_rwrd_st_cd",
)


def member_day_rules() -> Rules:
    """Return the validation rules for rows used to derive a member's daily state."""
    return {
        "complete": is_complete(_REQUIRED_COLUMNS),
        "valid_day": COMPACT_DATE.matches("dt"),
        "valid_signup": COMPACT_DATE.matches("mbr_scrb_dt"),
        "valid_check": _is_unknown("vtlt_age_eff_dt")
        | COMPACT_DATE.matches("vtlt_age_eff_dt"),
        "valid_health_age": _lacks_health_age() | AGE_IN_YEARS.matches("vtlt_age"),
        "known_tier": col("cur_mbrsh_rwrd_st_cd").isin(*TIER_RANKS),
    }


def _lacks_health_age() -> Column:
    return col("vtlt_age") == MISSING_HEALTH_AGE


def _is_unknown(column: str) -> Column:
    return col(column) == MISSING_DATE


def _known_date(column: str) -> Column:
    return when(~_is_unknown(column), COMPACT_DATE.convert(column))


def valid_member_rows(raw: DataFrame) -> DataFrame:
    """Filter to valid rows, parse their columns and add row-level derived features.

    A member without enough data for a health age gets 0, so their age gap is ``-age``.
    """
    health_age = when(_lacks_health_age(), 0).otherwise(
        AGE_IN_YEARS.convert("vtlt_age")
    )
    achievement_rate = try_divide(
        "cur_mbrsh_pd_goal_achv_cnt", "cur_mbrsh_pd_goal_alct_cnt"
    )
    tier_ranks = map_from_arrays(lit(list(TIER_RANKS)), lit(list(TIER_RANKS.values())))
    return filter_valid(raw, member_day_rules()).select(
        "row_seq",
        col("party_id").alias("user_id"),
        COMPACT_DATE.key("dt").alias("dt"),
        _known_date("mbr_scrb_dt").alias("signup_date"),
        _known_date("vtlt_age_eff_dt").alias("check_date"),
        col("gender_cd").alias("gender"),
        col("push_alarm_yn").alias("push_enabled"),
        "age",
        health_age.alias("health_age"),
        (health_age - col("age")).alias("age_gap"),
        achievement_rate.alias("achievement_rate"),
        tier_ranks[col("cur_mbrsh_rwrd_st_cd")].alias("tier_rank"),
    )


def member_attributes(raw: DataFrame) -> DataFrame:
    """Select ``gender`` and ``push_enabled`` from all rows, without validation or parsing."""
    return raw.select("gender_cd", "push_alarm_yn").toDF("gender", "push_enabled")


def member_days(raw: DataFrame) -> DataFrame:
    """Return the latest valid row per member and day, so corrections supersede earlier rows."""
    return keep_last(valid_member_rows(raw), ["user_id", "dt"], ["row_seq"]).drop(
        "row_seq"
    )


def member_days_in(raw: DataFrame, user_months: DataFrame) -> DataFrame:
    """Return ``member_days`` restricted to the given user-months, with a ``month`` column.

    The user-month join, the deduplication and the downstream monthly features share one shuffle.
    """
    join_keys = ["user_id", "month"]
    # Exploding dt stops predicate pushdown from copying the date conversion into the scan.
    rows = valid_member_rows(raw).withColumn("dt", explode(array("dt")))
    matched = rows.withColumn("month", truncate_to_month("dt")).join(
        user_months.select(join_keys).distinct(), join_keys
    )
    next_dt = lead("dt").over(Window.partitionBy(*join_keys).orderBy("dt", "row_seq"))
    latest = matched.withColumn("is_newest", ~next_dt.eqNullSafe(col("dt"))).filter(
        "is_newest"
    )
    return latest.drop("row_seq", "is_newest")


def _member_window(per_month: bool) -> WindowSpec:
    return (
        Window.partitionBy("user_id", "month")
        if per_month
        else Window.partitionBy("user_id")
    )


def _repair_outcome(
    null_count: Column, distinct_count: Column, min_known_dates: int
) -> Column:
    return (
        when(null_count == 0, "unchanged")
        .when(distinct_count >= min_known_dates, "repaired")
        .otherwise("dropped")
    )


def repair_signup(
    days: DataFrame, window: WindowSpec, min_known_dates: int = MIN_KNOWN_SIGNUPS
) -> DataFrame:
    """In each window partition with a null signup date, set all rows to the earliest known date.

    Such a partition is dropped instead if it has fewer than ``min_known_dates`` distinct dates.
    """
    signup = col("signup_date")
    outcome = col("outcome")
    null_count = count_if(signup.isNull()).over(window)
    distinct_count = size(collect_set(signup).over(window))
    with_outcome = days.withColumns(
        {
            "outcome": _repair_outcome(null_count, distinct_count, min_known_dates),
            "earliest_signup": F.min(signup).over(window),
        }
    )
    repaired_signup = when(outcome == "repaired", col("earliest_signup")).otherwise(
        signup
    )
    valid_days = with_outcome.filter(outcome != "dropped").withColumn(
        "signup_date", repaired_signup
    )
    return valid_days.select(*days.columns)


def signup_repair_audit(
    days: DataFrame, min_known_dates: int = MIN_KNOWN_SIGNUPS
) -> DataFrame:
    """Report member-months with missing or conflicting signup dates, and their repair outcome."""
    signup = col("signup_date")
    null_count = col("unknown_rows")
    distinct_count = col("known_dates")
    return (
        days.groupBy("user_id", truncate_to_month("dt").alias("month"))
        .agg(
            count("*").alias("member_rows"),
            count_if(signup.isNull()).alias("unknown_rows"),
            count_distinct(signup).alias("known_dates"),
            F.min(signup).alias("earliest_signup"),
        )
        .filter((null_count > 0) | (distinct_count > 1))
        .withColumn(
            "outcome", _repair_outcome(null_count, distinct_count, min_known_dates)
        )
    )


def running_assessment_count(window: WindowSpec) -> Column:
    """Count the distinct health checks in the window up to and including the current day."""
    running_window = window.orderBy("dt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return size(collect_set("check_date").over(running_window))


def member_day_features(
    days: DataFrame, *, per_month: bool = True, min_known_dates: int = MIN_KNOWN_SIGNUPS
) -> DataFrame:
    """Build the model features for each member-day.

    Signup repair and the health check count reset each month. If ``per_month`` is false, they are
    computed over all of a member's input days instead.
    """
    window = _member_window(per_month)
    with_month = (
        days
        if "month" in days.columns
        else days.withColumn("month", truncate_to_month("dt"))
    )
    return repair_signup(with_month, window, min_known_dates).select(
        "user_id",
        "month",
        "dt",
        "gender",
        "push_enabled",
        "age",
        "health_age",
        "age_gap",
        running_assessment_count(window).alias("assessments"),
        "achievement_rate",
        datediff("dt", "signup_date").alias("tenure_days"),
        "tier_rank",
    )


def join_state_as_of(user_days: DataFrame, states: DataFrame) -> DataFrame:
    """As-of join each distinct user-day to the latest state row on or before that day.

    Both inputs are unioned into one timeline per user, and the state is forward-filled. The matched
    state's date is returned as ``state_dt``; all state columns are null if there is no match.
    """
    state_cols = [name for name in states.columns if name not in ("user_id", "dt")]
    state = struct(col("dt").alias("state_dt"), *state_cols)
    state_rows = states.select(
        "user_id", "dt", lit(False).alias("asked"), state.alias("state")
    )
    query_rows = (
        user_days.select("user_id", "dt").distinct().withColumn("asked", lit(True))
    )
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("dt", "asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        state_rows.unionByName(query_rows, allowMissingColumns=True)
        .withColumn("state", last("state", ignorenulls=True).over(running_window))
        .filter("asked")
        .select("user_id", "dt", "state.*")
    )
