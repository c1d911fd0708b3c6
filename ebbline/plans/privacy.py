"""Job that erases cancelled members from the output of other jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from ebbline.operators.members import cancelled_members
from ebbline.operators.views import ORIGINAL, RECUT
from ebbline.plans.inputs import FRESH_LABELS, AppData
from ebbline.plans.session_store import DATASET_TABLE
from ebbline.sources.erasure import UserStore, count_stored, erase_users
from ebbline.sources.outputs import OutputFolder

# Batch output tables that are partitioned by month and contain user-level rows.
MONTHLY_STORES = (
    *(UserStore(log.clean_table) for log in (ORIGINAL, RECUT)),
    *(UserStore(log.quarantine, "party_id", "file_month") for log in (ORIGINAL, RECUT)),
    UserStore("quarantine/member_days", "party_id", "file_month"),
    UserStore(FRESH_LABELS),
    UserStore("user_month_matrix_depth1"),
    UserStore("user_month_matrix_depth2"),
    UserStore(DATASET_TABLE),
    UserStore("churn_scoring"),
)


def erase_cancelled(
    spark: SparkSession, data_dir: str, *, stores: Sequence[str] = (), out_dir: str
) -> DataFrame:
    """Erase every member who has ever cancelled from an output folder's monthly tables.

    ``stores`` lists the tables as ``name``, ``name:user_column`` or ``name:user_column:partition``.
    It defaults to the clean views, quarantines, labels, matrices, sessions and scores. Later
    merges into the folder exclude these users. Returns the deleted and remaining counts.
    """
    out = OutputFolder(spark, out_dir)
    target_stores = [UserStore(*spec.split(":")) for spec in stores]
    users = cancelled_members(AppData(spark, data_dir).raw("member_days"))
    erased_counts = erase_users(out, users, target_stores or MONTHLY_STORES)
    return with_remaining_counts(erased_counts, out, target_stores or MONTHLY_STORES)


def with_remaining_counts(
    erased_counts: DataFrame, out: OutputFolder, stores: Sequence[UserStore]
) -> DataFrame:
    """Add the currently stored row and user counts as ``rows_after`` and ``users_after``."""
    joined = erased_counts.join(count_stored(out, stores), ["store", "month"], "left")
    remaining_counts = (
        zeroifnull(name).alias(f"{name}_after") for name in ("rows", "users")
    )
    return joined.select(*erased_counts.columns, *remaining_counts)
