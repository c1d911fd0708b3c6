"""Session audits: concurrent sessions, and differences between the original and re-cut logs."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.overlaps import session_overlaps, with_view_share
from ebbline.operators.reconciliation import pair_views, summarize_pairs, unpaired_views
from ebbline.operators.views import RECUT, clean_views
from ebbline.plans.inputs import AppData
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.workspace import materialize


def concurrent_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared and demo accounts from each user's concurrent sessions.

    ``view_share`` is the user's share of all views in the month, which indicates how much the
    account can skew the class averages.
    """
    return with_view_share(session_overlaps(AppData(spark, data_dir).views))


def reconcile_log_exports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the original and re-cut logs at the view level, for each user and month.

    The matrices use the original log and the session dataset uses the re-cut one, so this explains
    discrepancies between them. Views found in only one log are written to ``unpaired_views``.
    """
    data = AppData(spark, data_dir)
    recut_views = clean_views(data.raw(RECUT.table), RECUT, "sesn_id")
    pairs = materialize(pair_views(data.all_views, recut_views), "pairs")
    OutputFolder(spark, out_dir).write_table("unpaired_views", unpaired_views(pairs))
    return summarize_pairs(pairs)
