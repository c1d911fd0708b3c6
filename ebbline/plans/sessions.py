"""Jobs that build session-level features and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from ebbline.functions.months import MonthRange, truncate_to_month
from ebbline.operators import sessions as session_ops
from ebbline.operators import views as view_ops
from ebbline.operators.buckets import store_bucketed_by_user, with_salt
from ebbline.operators.catalog import attach_pages, drop_widget_views
from ebbline.operators.labels import assert_unique_labels
from ebbline.operators.layout import POSITIONS, Menus
from ebbline.operators.member_days import join_state_as_of, member_day_features
from ebbline.operators.missions import (
    attach_daily_points,
    daily_points,
    filter_posting_lag,
)
from ebbline.operators.sessions import POOLED_SCOPE, USER_DAY
from ebbline.operators.skew import HeavyKeys, lookup
from ebbline.operators.validation import rows_with_nulls
from ebbline.operators.views import SESSION
from ebbline.plans import session_tables as tables
from ebbline.plans.inputs import AppData
from ebbline.plans.session_store import SessionStore
from ebbline.plans.session_tables import LABEL_COLUMNS, SESSION_COLUMNS
from ebbline.settings import (
    LATEST_MONTH,
    LOOKBACK_MONTHS,
    LOOKBACK_TARGET,
    SESSION_GAP_SECONDS,
)
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.workspace import materialize

_CATEGORY_COLUMNS = ("views_d1", "views_d2", "dwell_d1", "dwell_d2", "exit_category")


def session_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute session features for labelled users: date, gap, length, views, dwell time and exit.

    Widget pages count towards a session's length but belong to no category. Sessions missing a
    category at either depth are dropped, and the view counts before and after are reported.
    """
    data = AppData(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    menus = tables.get_app_menus(data)
    profiles = tables.profile_sessions(data, menus)
    out.report("session_features", tables.count_dropped_views(profiles, data.labels))
    days = tables.build_labelled_days(
        profiles, data.labels, data.log_rows(view_ops.RECUT)
    )
    features = session_ops.decode_exit_category(
        tables.build_session_features(days, profiles, menus), menus
    )
    output_df = features.select(*SESSION, *SESSION_COLUMNS, *_CATEGORY_COLUMNS)
    stored_df = out.write_table("session_features", output_df)
    tables.check_session_count(days, stored_df)
    return stored_df


def session_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_month: date = LATEST_MONTH,
    label_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the modelling table of session features, daily member state, points and labels.

    The table is partitioned by month, with one column per metric, depth and category and the same
    schema in every partition. The returned DataFrame packs these features into arrays. Sessions
    without a same-day member row are dropped. If ``label_dir`` is set, labels are read from the
    output of the ``churn_labels`` job in that folder.
    """
    store = SessionStore(OutputFolder(spark, out_dir))
    store.replace(
        AppData(spark, data_dir, snapshot_month=snapshot_month, label_dir=label_dir)
    )
    return store.read()


def lookback_session_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: date = LOOKBACK_TARGET,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Build session features over a lookback window for the users labelled in the target month.

    Unlike the monthly dataset, this reads the original log and pools its months: sessions, gaps,
    signup repair and health checks span month boundaries. Views of the widget menu are removed,
    and only points from a connected device count.
    """
    data = AppData(
        spark, data_dir, months=MonthRange.lookback(target_month, lookback_months)
    )
    menus = Menus.of(data.pages)
    views = attach_pages(data.views, menus.locate(data.pages), "cat1", *POSITIONS)
    views = with_salt(drop_widget_views(views), data.heavy_users())
    profiles = session_ops.session_profiles(
        views, data.heavy_sessions(), POOLED_SCOPE, data.log_rows()
    )
    categorised_df = session_ops.drop_uncategorised_sessions(profiles).withColumn(
        "month", truncate_to_month("dt")
    )
    sessions = store_bucketed_by_user(categorised_df, "sessions", data.log_rows())

    labels = assert_unique_labels(
        data.labels.filter(col("month") == target_month)
    ).drop("month")
    state_columns = ["age_gap", "assessments", "tenure_days", "tier_rank"]
    states = member_day_features(data.member_days, per_month=False)
    device_missions = filter_posting_lag(data.missions).filter(
        col("device").isNotNull()
    )
    days = session_ops.session_days(sessions, POOLED_SCOPE).join(labels, "user_id")
    days = session_ops.attach_member_day(
        days, states.select(*USER_DAY, "month", *state_columns)
    )
    days = attach_daily_points(days, daily_points(device_missions))

    enriched_df = session_ops.attach_day_columns(
        sessions, store_bucketed_by_user(days, "days", data.log_rows())
    )
    features = session_ops.decode_exit_category(
        session_ops.with_feature_vectors(enriched_df, menus), menus
    )
    columns = [
        *SESSION_COLUMNS,
        *state_columns,
        "points",
        "churned",
        *_CATEGORY_COLUMNS,
    ]
    return features.select("user_id", "session_id", *columns)


def uncategorised_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions that the session jobs drop for missing a category at either depth."""
    sessions = tables.get_sessions_with_coverage(AppData(spark, data_dir))
    return sessions.filter(session_ops.is_uncategorised()).select(
        *SESSION,
        "lacks_cat1",
        "lacks_cat2",
        "page_views",
        "widget_views",
        "unlisted_views",
    )


def incomplete_session_labels(
    spark: SparkSession, data_dir: str, *, snapshot_month: date = LATEST_MONTH
) -> DataFrame:
    """List the dataset's sessions with a null label column, such as those of former members."""
    data = AppData(spark, data_dir, snapshot_month=snapshot_month)
    sessions = tables.build_basic_sessions(data)
    incomplete_days = rows_with_nulls(
        tables.build_day_features(data, sessions), LABEL_COLUMNS
    )
    return session_ops.attach_day_columns(sessions, incomplete_days).select(
        *SESSION, *LABEL_COLUMNS
    )


def session_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dataset's sessions per user and per active day, to size model sequences."""
    data = AppData(spark, data_dir)
    sessions = session_ops.drop_uncategorised_sessions(
        tables.get_sessions_with_coverage(data)
    )
    return session_ops.session_frequency(
        tables.get_usable_days(data, sessions, data.labels)
    )


def sessions_with_latest_member_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to the latest member state as of its date, with no staleness limit.

    This recovers the sessions that the dataset drops by requiring a same-day state.
    """
    data = AppData(spark, data_dir)
    state_columns = ["tier_rank", "achievement_rate", "age_gap"]
    sessions = session_ops.session_totals(data.recut_views).drop("page_views")
    sessions = materialize(sessions, "sessions")
    days = join_state_as_of(
        sessions, data.member_states.select(*USER_DAY, *state_columns)
    )
    enriched_df = lookup(
        sessions, materialize(days, "days"), USER_DAY, spread_by="session_id"
    )
    state_age = datediff("dt", "state_dt").alias("state_age_days")
    return enriched_df.select(*SESSION, "dt", "state_dt", state_age, *state_columns)


def session_exit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's views chronologically, and flag session exits in two ways.

    ``is_exit`` flags a session's last view by event time; ``is_run_exit`` flags each change of
    session in file order. They differ where sessions overlap or views arrive late.
    """
    data = AppData(spark, data_dir)
    views, heavy_users = _prepare_skew_split(data, data.views, *SESSION)
    ordered_views = view_ops.order_views(views, heavy_users, data.log_rows())
    return ordered_views.select(
        "row_seq", *SESSION, "view_no", "is_exit", "is_run_exit"
    )


def recut_sessions_by_gap(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize the log by inactivity gap, so that views without a session id can be used."""
    data = AppData(spark, data_dir)
    views, heavy_users = _prepare_skew_split(data, data.all_views, "user_id")
    return view_ops.cut_sessions_by_gap(views, heavy_users, gap_seconds)


def _prepare_skew_split(
    data: AppData, views: DataFrame, *keys: str
) -> tuple[DataFrame, HeavyKeys | None]:
    """Return the projected views and the heavy users (skewed keys).

    The views are materialized if there are heavy users, since those are processed separately.
    """
    projected_df = views.select("row_seq", *keys, "visit_ts")
    heavy_users = data.heavy_users()
    return (
        materialize(projected_df, "views") if heavy_users else projected_df
    ), heavy_users
