"""Pipeline stages shared by the session jobs.

The log is aggregated into a materialized session table, which is in turn aggregated into a
materialized user-day table enriched with labels, member state and points. Both use the same
bucketing, and joining them produces the session dataset.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from ebbline.concurrency import run_concurrently
from ebbline.errors import DataCheckError
from ebbline.operators import sessions as session_ops
from ebbline.operators.buckets import store_bucketed_by_user, with_salt
from ebbline.operators.catalog import attach_pages, drop_widget_pages
from ebbline.operators.labels import join_labels, with_reward_status
from ebbline.operators.layout import (
    CODE_COLUMNS,
    POSITIONS,
    FeatureLayout,
    Menus,
    encode_ordinal,
)
from ebbline.operators.members import attach_members
from ebbline.operators.missions import attach_daily_points, daily_points
from ebbline.operators.skew import repartition_by_month
from ebbline.operators.views import RECUT, SESSION, USER_MONTH
from ebbline.plans.inputs import AppData

DATASET_INPUTS = ("applog_recut", "member_days", "missions", "page_catalog")

SESSION_COLUMNS = ("dt", "gap_days", "page_views")
LABEL_COLUMNS = ("churned", "reward_expiry", "reward_status")

_DAY_COLUMNS = (
    "gender_code",
    "push_code",
    "age",
    "health_age",
    "age_gap",
    "assessments",
    "achievement_rate",
    "tenure_days",
    "tier_rank",
    "points",
)


def get_app_menus(data: AppData) -> Menus:
    """Return the menus of the session feature layout, excluding widget pages."""
    return Menus.of(drop_widget_pages(data.pages))


def profile_sessions(data: AppData, menus: Menus) -> DataFrame:
    """Materialize all re-cut session profiles, bucketed by user with a single shuffle of the log."""
    views, heavy_users, _ = run_concurrently(
        data.spark,
        lambda: data.recut_views,
        partial(data.heavy_users, RECUT),
        data.store_pages,
    )
    pages = menus.locate(drop_widget_pages(data.pages))
    salted_views = with_salt(
        data.attach_pages(views, pages, *POSITIONS, layout=RECUT), heavy_users
    )
    log_rows = data.log_rows(RECUT)
    profiles = session_ops.session_profiles(
        salted_views, data.heavy_sessions(RECUT), log_rows=log_rows
    )
    return store_bucketed_by_user(profiles, "sessions", log_rows)


def get_sessions_with_coverage(data: AppData) -> DataFrame:
    """Return all re-cut sessions with their catalog coverage. Much cheaper than full profiles."""
    views = attach_pages(data.recut_views, data.pages, "cat1", "cat2", "is_widget")
    return session_ops.session_coverage(views)


def build_basic_sessions(data: AppData) -> DataFrame:
    """Materialize the date and page view count of each categorised session."""
    sessions = session_ops.drop_uncategorised_sessions(get_sessions_with_coverage(data))
    salted_df = with_salt(
        sessions.select(*SESSION, "dt", "page_views"), data.heavy_users(RECUT)
    )
    return store_bucketed_by_user(salted_df, "sessions", data.log_rows(RECUT))


def count_dropped_views(profiles: DataFrame, labels: DataFrame) -> dict[str, int]:
    """Count labelled users' views before and after uncategorised sessions are dropped."""
    views = col("page_views")
    counts = {
        "views_before": views,
        "views_after": when(~session_ops.is_uncategorised(), views),
    }
    monthly_df = profiles.groupBy(*USER_MONTH).agg(
        *[F.sum(expr).alias(name) for name, expr in counts.items()]
    )
    labelled_df = join_labels(monthly_df, labels, spread_by=None)
    return (
        labelled_df.agg(*[zeroifnull(F.sum(name)).alias(name) for name in counts])
        .first()
        .asDict()
    )


def get_usable_days(data: AppData, sessions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return session days with a label and a member state. Gaps are computed before filtering."""
    labelled_df = join_labels(
        session_ops.session_days(sessions), labels, spread_by=None
    )
    return session_ops.attach_member_day(labelled_df, data.labelled_states)


def build_day_features(data: AppData, sessions: DataFrame) -> DataFrame:
    """Materialize the usable days with points and reward status."""
    labels = with_reward_status(
        attach_members(data.labels, data.members, "signup_date")
    )
    return _materialize_days(data, sessions, labels.drop("signup_date"))


def build_labelled_days(
    profiles: DataFrame, labels: DataFrame, log_rows: int = 0
) -> DataFrame:
    """Materialize the days with categorised sessions in labelled user-months."""
    sessions = session_ops.drop_uncategorised_sessions(profiles)
    days = join_labels(session_ops.session_days(sessions), labels, spread_by=None)
    return store_bucketed_by_user(days.drop("churned"), "days", log_rows)


def build_session_features(
    days: DataFrame, profiles: DataFrame, menus: Menus, *, by_month: bool = False
) -> DataFrame:
    """Return the categorised sessions on the given days, with gaps and feature arrays.

    ``by_month`` repartitions the result for writing to a month-partitioned table.
    """
    enriched_df = session_ops.attach_day_columns(
        session_ops.drop_uncategorised_sessions(profiles), days
    )
    partitioned_df = repartition_by_month(enriched_df) if by_month else enriched_df
    return session_ops.with_feature_vectors(partitioned_df, menus)


def encode_day_attributes(
    days: DataFrame, codes: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Add attribute codes to bucketed days, re-bucketing unless a broadcast join preserves it."""
    encoded_df = encode_ordinal(days, codes, "user_id", can_broadcast)
    return encoded_df if can_broadcast else store_bucketed_by_user(encoded_df, "days")


def build_wide_dataset(enriched_df: DataFrame, menus: Menus) -> DataFrame:
    """Convert sessions enriched with day columns to the storage format, one column per feature.

    Raw attributes are kept with their codes, so each partition can be re-encoded independently.
    """
    layout = FeatureLayout.for_sessions(menus)
    array_columns = [block.column for block in layout.blocks]
    dataset = session_ops.with_feature_vectors(repartition_by_month(enriched_df), menus)
    columns = [
        *SESSION,
        *SESSION_COLUMNS,
        *CODE_COLUMNS,
        *_DAY_COLUMNS,
        *LABEL_COLUMNS,
        *array_columns,
    ]
    return layout.widen(dataset.select(*columns))


def check_session_count(days: DataFrame, stored_df: DataFrame) -> None:
    """Raise if the row count after the joins differs from the session total in ``days``."""
    expected, actual = run_concurrently(
        days.sparkSession,
        days.agg(zeroifnull(F.sum("day_sessions"))).first,
        stored_df.count,
    )
    if actual != expected[0]:
        raise DataCheckError(
            f"{expected[0]} sessions went into the joins, but {actual} came out"
        )


def build_narrow_dataset(data: AppData) -> DataFrame:
    """Build the session dataset without category and reward columns."""
    return with_day_features(data, build_basic_sessions(data))


def with_day_features(data: AppData, sessions: DataFrame) -> DataFrame:
    """Add member state, points and label to categorised sessions, keeping only usable days."""
    return session_ops.attach_day_columns(
        sessions, _materialize_days(data, sessions, data.labels)
    )


def _materialize_days(
    data: AppData, sessions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Materialize usable days, filling null points and achievement rates (no goals) with 0."""
    points = daily_points(data.counted_missions)
    days = attach_daily_points(get_usable_days(data, sessions, labels), points)
    return store_bucketed_by_user(
        days.fillna({"achievement_rate": 0.0}), "days", data.log_rows(RECUT)
    )
