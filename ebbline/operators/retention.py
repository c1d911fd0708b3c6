"""Churn and retention metrics by session depth, reward scheme, member segment and signup cohort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.functions.months import (
    MonthRange,
    truncate_to_month,
    calendar_months_between,
)
from ebbline.functions.rewards import reward_days, reward_expiry
from ebbline.operators.ordering import keep_last
from ebbline.operators.views import USER_MONTH
from ebbline.sources.workspace import materialize

_ACTIVE_DAYS = (1, 7, 30)


def _reward_scheme() -> Column:
    return reward_days(col("signup_date")).alias("reward_days")


def _churn_figures(total_alias: str, churned_alias: str) -> list[Column]:
    return [
        count("*").alias(total_alias),
        F.sum("churned").alias(churned_alias),
        avg("churned").alias("churn_rate"),
    ]


def churn_by_session_depth(labelled_depths: DataFrame) -> DataFrame:
    """Compute mean pages per session by month and churn label, weighting users equally."""
    return labelled_depths.groupBy("month", "churned").agg(
        count("*").alias("users"),
        F.sum("page_views").alias("page_views"),
        F.sum("sessions").alias("sessions"),
        avg("pages_per_session").alias("mean_pages_per_session"),
    )


def churn_by_reward_status(labels: DataFrame) -> DataFrame:
    """Compute monthly churn per reward scheme before, during and after the expiry month."""
    groups = labels.groupBy("month", _reward_scheme(), "reward_status")
    return groups.agg(*_churn_figures("users", "churned_users"))


def churn_by_member_segment(
    labels: DataFrame, states: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute churn by five attributes, using each member's latest state in the month."""
    keys = list(USER_MONTH)
    attributes = states.select(
        "user_id",
        truncate_to_month("dt").alias("month"),
        "dt",
        "tier_rank",
        "gender",
        "push_enabled",
        "age",
    )
    samples = labels.join(keep_last(attributes, keys, ["dt"]), keys).join(
        points, keys, "left"
    )
    segments = [
        col("tier_rank").cast("string").alias("tier"),
        col("gender"),
        col("push_enabled").alias("push"),
        (floor(col("age") / 10) * 10).cast("string").alias("age_band"),
        when(col("points") > 0, "Y").otherwise("N").alias("points"),
    ]
    return (
        samples.select("churned", *segments)
        .unpivot("churned", None, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(*_churn_figures("user_months", "churned_months"))
    )


def activity_around_reward_expiry(
    views: DataFrame, members: DataFrame, history: MonthRange
) -> DataFrame:
    """Compute weekly activity relative to reward expiry; week 0 starts the day after expiry.

    A member is counted only in weeks that fall entirely within ``history`` and after their signup.
    """
    week_zero = date_add(reward_expiry(col("signup_date")), 1)
    first_day = greatest("signup_date", lit(history.start))
    first_week = col("first_week")
    last_week = col("last_week")
    week_no = col("week_no")
    week_ranges = members.select(
        "user_id",
        _reward_scheme(),
        week_zero.alias("week_zero"),
        ceil(datediff(first_day, week_zero) / 7).cast("int").alias("first_week"),
        (floor(datediff(lit(history.end), week_zero) / 7) - 1)
        .cast("int")
        .alias("last_week"),
    ).filter(first_week <= last_week)
    member_counts = (
        week_ranges.groupBy("reward_days", first_week, last_week)
        .count()
        .withColumn("week_no", explode(sequence(first_week, last_week)))
        .groupBy("reward_days", week_no)
        .agg(F.sum("count").alias("members"))
    )
    active_counts = (
        views.groupBy("user_id", "dt")
        .count()
        .join(week_ranges, "user_id")
        .withColumn("week_no", floor(datediff("dt", "week_zero") / 7).cast("int"))
        .filter(week_no.between(first_week, last_week))
        .groupBy("reward_days", week_no)
        .agg(
            count_distinct("user_id").alias("active_members"),
            F.sum("count").alias("page_views"),
        )
    )
    weeks = member_counts.join(
        active_counts, ["reward_days", "week_no"], "left"
    ).fillna(0)
    return weeks.withColumn("active_share", col("active_members") / col("members"))


def signup_cohort_retention(
    user_months: DataFrame, members: DataFrame, history: MonthRange
) -> DataFrame:
    """Compute the share of each cohort that is active in its signup month and each later month."""
    month = col("month")
    signup_month = col("signup_month")
    cohorts = members.select(
        "user_id", truncate_to_month("signup_date").alias("signup_month")
    )
    cohort_months = (
        cohorts.groupBy(signup_month)
        .agg(count("*").alias("cohort_size"))
        .withColumn("month", explode(history.as_array()))
        .filter(month >= signup_month)
    )
    active_counts = (
        user_months.join(cohorts, "user_id").groupBy(signup_month, month).count()
    )
    active_users = zeroifnull("count")
    return cohort_months.join(active_counts, ["signup_month", "month"], "left").select(
        signup_month,
        month,
        calendar_months_between(month, signup_month).alias("months_since_signup"),
        "cohort_size",
        active_users.alias("active_users"),
        (active_users / col("cohort_size")).alias("retention"),
    )


def time_to_first_churn(labels: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of active months until first churn, per reward scheme.

    Members who never churn are censored after their last labelled month.
    """
    month = col("month")
    month_no = col("month_no")
    duration = col("duration")
    first_churn = F.min(when(col("churned") == 1, month)).over(
        Window.partitionBy("user_id")
    )
    user_durations = (
        labels.withColumn("first_churn", first_churn)
        .filter(col("first_churn").isNull() | (month <= col("first_churn")))
        .groupBy("user_id", _reward_scheme())
        .agg(
            count("*").cast("int").alias("duration"), F.max("churned").alias("churned")
        )
    )
    exit_count = when(duration == month_no, col("count")).otherwise(0)
    life_table = (
        user_durations.groupBy("reward_days", duration, "churned")
        .count()
        .withColumn("month_no", explode(sequence(lit(1), duration)))
        .groupBy("reward_days", month_no)
        .agg(
            F.sum("count").alias("at_risk"),
            F.sum(exit_count * col("churned")).alias("churned_users"),
            F.sum(exit_count * (1 - col("churned"))).alias("censored_users"),
        )
    )
    cumulative_window = Window.partitionBy("reward_days").orderBy(month_no)
    survival_rate = 1 - col("churned_users") / col("at_risk")
    return life_table.withColumn(
        "survival", product(survival_rate).over(cumulative_window)
    )


def rolling_active_users(views: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active users, plus new, returned and lost users, per day.

    An active day counts until the user's next active day or until it leaves the window. Each one
    therefore emits a +1 and a -1 delta, and running sums over the calendar replace distinct counts.
    """
    day = col("dt")
    user_window = Window.partitionBy("user_id").orderBy("dt")
    days_since_prev = datediff(day, lag(day).over(user_window)).alias("since")
    days_to_next = datediff(lead(day).over(user_window), day).alias("until")
    user_days = (
        views.select("user_id", "dt")
        .distinct()
        .select(day, days_since_prev, days_to_next)
    )

    def build_delta(metric: str, day_offset: Column, amount: Column) -> Column:
        event_day = date_add(day, day_offset).alias("day")
        return struct(
            lit(metric).alias("figure"), event_day, amount.cast("int").alias("amount")
        )

    no_offset, max_days = lit(0), max(_ACTIVE_DAYS)
    window_days = {f"active_{days}d": days for days in _ACTIVE_DAYS}
    lifecycle_events = {
        "new_users": (no_offset, col("since").isNull()),
        "returned_users": (no_offset, col("since") > max_days),
        "lost_users": (lit(max_days), coalesce(col("until") > max_days, lit(True))),
    }
    deltas = array(
        *(build_delta(name, no_offset, lit(1)) for name in window_days),
        *(
            build_delta(name, least("until", lit(days)), lit(-1))
            for name, days in window_days.items()
        ),
        *(build_delta(name, *event) for name, event in lifecycle_events.items()),
    )
    sums = [
        F.sum(when(col("figure") == name, col("amount"))).alias(name)
        for name in (*window_days, *lifecycle_events)
    ]
    changes = (
        user_days.select(inline(deltas)).groupBy(col("day").alias("dt")).agg(*sums)
    )
    changes = materialize(changes, "daily-changes")
    calendar = changes.select(
        explode(sequence(F.min(day), F.max(day) - max_days)).alias("dt")
    )
    cumulative_window = Window.partitionBy(lit(0)).orderBy(day)
    days = calendar.join(changes, "dt", "left").fillna(0)
    counts = days.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in window_days}
    )
    return counts.withColumn("stickiness", try_divide("active_1d", "active_30d"))
