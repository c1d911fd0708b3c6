"""Groups of accounts that are connected through shared session ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from ebbline.operators.components import component_roots
from ebbline.operators.skew import lookup
from ebbline.sources.workspace import materialize


def linked_accounts(views: DataFrame) -> DataFrame:
    """Return each user's ``group_id`` (the smallest user id in the group) and ``group_size``."""
    session_users = materialize(
        views.select("session_id", "user_id").distinct(), "session-users"
    )
    roots = component_roots(_shared_session_links(session_users), "user_id", "group_id")
    group_sizes = roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    users = (
        session_users.select("user_id")
        .distinct()
        .join(roots, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    user_groups = lookup(users, group_sizes, ["group_id"], spread_by="user_id").fillna(
        {"group_size": 1}
    )
    return user_groups.select("user_id", "group_id", "group_size")


def _shared_session_links(session_users: DataFrame) -> DataFrame:
    """Build edges from a shared session's users to its smallest user id, rather than all pairs."""
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("low"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    shared_sessions = materialize(shared_sessions, "shared-sessions")
    linked_users = lookup(
        session_users, shared_sessions, ["session_id"], "inner", spread_by="user_id"
    )
    return linked_users.select(col("user_id").alias("high"), "low")
