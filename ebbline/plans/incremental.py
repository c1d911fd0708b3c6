"""Incremental table updates as monthly files arrive, without reprocessing old files.

All merges are idempotent, so retries and accidental reruns are safe. Each has a function that
merges a single delivery and a job that applies it to the files in a data directory.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    struct,
    zeroifnull,
)

from ebbline.functions.months import MonthRange, shift_month
from ebbline.operators import member_history
from ebbline.operators.labels import active_months, churn_labels
from ebbline.operators.member_history import SNAPSHOT_KEY
from ebbline.operators.members import (
    member_records,
    merge_member_records,
    unpaid_members,
)
from ebbline.operators.ordering import keep_last
from ebbline.operators.validation import collect_bounded, build_month_filter
from ebbline.operators.views import ORIGINAL, USER_MONTH, clean_views
from ebbline.plans.inputs import KEY_SIZES_FILE, AppData
from ebbline.settings import FIRST_MONTH, LATEST_MONTH
from ebbline.sources.erasure import exclude_erased_users
from ebbline.sources.files import write_json
from ebbline.sources.keyed_table import KeyedTable
from ebbline.sources.monthly import list_stored_months
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.staging import recover
from ebbline.sources.workspace import materialize

_VIEW_TABLE = ORIGINAL.clean_table
_LABEL_TABLE = "labels"
_LABELLED_MONTHS = "progress/labelled_months"


def merge_views(out: OutputFolder, delivery: DataFrame) -> DataFrame:
    """Merge cleaned views into the stored log and return the newly inserted rows.

    Views are matched on ``row_seq``. Only month partitions with new views are rewritten, which
    keeps them compact however many deliveries contain late views. Erased users are excluded.
    """
    delivery = exclude_erased_users(out, delivery)
    recover(out.spark, out.path(_VIEW_TABLE))
    if not list_stored_months(out.spark, out.path(_VIEW_TABLE)):
        return out.write_partitions(_VIEW_TABLE, delivery)
    delivery = materialize(delivery, "delivery")
    stored = out.read(_VIEW_TABLE, delivery.schema)
    existing = stored.filter(build_month_filter(delivery))
    inserts = materialize(delivery.join(existing, "row_seq", "left_anti"), "new-views")
    if not inserts.isEmpty():
        # Invalidate the key sizes: they and the quarantine no longer cover the whole table.
        write_json(out.spark, out.path(_VIEW_TABLE, KEY_SIZES_FILE), None)
        out.write_partitions(
            _VIEW_TABLE, stored.filter(build_month_filter(inserts)).unionByName(inserts)
        )
    return inserts


def merge_view_files(
    spark: SparkSession,
    data_dir: str,
    *,
    first_file: date | None = None,
    last_file: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge a range of log files (default: all) into the stored views and summarise the changes."""
    out = OutputFolder(spark, out_dir)
    views = clean_views(AppData(spark, data_dir).raw(ORIGINAL.table))
    if first_file:
        views = views.filter(col("file_month") >= first_file)
    if last_file:
        views = views.filter(col("file_month") <= last_file)
    added = merge_views(out, views)
    out.report("merged_views", {"added": added.count()})

    by_month = out.read(_VIEW_TABLE, views.schema).groupBy("month")
    totals = by_month.agg(
        F.count("*").alias("views_after"),
        count_distinct("user_id").alias("users_after"),
        F.sum("dwell").alias("dwell_after"),
    )
    views_added = zeroifnull("count")
    return totals.join(added.groupBy("month").count(), "month", "left").select(
        "month",
        (col("views_after") - views_added).alias("views_before"),
        views_added.alias("views_added"),
        "views_after",
        "users_after",
        "dwell_after",
        (views_added > 0).alias("rewritten"),
    )


def upsert_members(out: OutputFolder, member_rows: DataFrame) -> DataFrame:
    """Upsert raw member rows into the current-member table and return the updated table.

    Only new or changed records are written, and members are never deleted.
    """
    incoming = materialize(
        exclude_erased_users(out, member_records(member_rows)), "member-records"
    )
    table = out.keyed_table("members", incoming.schema, ["user_id"])
    stored = table.read(among=incoming.select("user_id"))
    table.upsert(merge_member_records(stored.unionByName(incoming)).subtract(stored))
    return table.read().drop("row_seq")


def member_table_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    file_month: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert member files into the current-member table, retaining members no longer in the files.

    Pending files before ``file_month`` are merged first, then all files from that month onward.
    Finally, the previous month's file is merged again in case it was redelivered.
    """
    df = AppData(spark, data_dir).raw("member_days")
    out = OutputFolder(spark, out_dir)
    _merge_pending_files(out, "progress/members", upsert_members, df, file_month)
    return upsert_members(
        out, df.filter(col("file_month") == shift_month(file_month, -1))
    )


def update_state_history(out: OutputFolder, member_rows: DataFrame) -> DataFrame:
    """Merge raw member rows into the state history and return the updated history.

    Late-arriving rows can split or merge state runs, so daily snapshots are also stored. Only the
    affected months' snapshots are read; the rest of a member's history comes from monthly runs.
    """
    non_erased = exclude_erased_users(out, member_history.state_snapshots(member_rows))
    incoming = materialize(non_erased, "snapshots")
    snapshots = out.keyed_table("state_snapshots", incoming.schema, SNAPSHOT_KEY)
    existing = snapshots.read(among=incoming.select(*USER_MONTH))
    latest = materialize(
        keep_last(existing.unionByName(incoming), SNAPSHOT_KEY, ["row_seq"]), "days"
    )
    snapshots.upsert(latest.subtract(existing))

    runs = member_history.monthly_runs(latest)
    runs_table = out.keyed_table("state_months", runs.schema, USER_MONTH)
    runs_table.upsert(
        runs.subtract(runs_table.read(among=incoming.select(*USER_MONTH)))
    )

    users = incoming.select("user_id")
    recomputed = materialize(
        member_history.state_history(runs_table.read(among=users)), "history"
    )
    history = out.keyed_table(
        "member_state_history", recomputed.schema, ["user_id", "version"]
    )
    stored = history.read(among=users)
    stale_keys = stored.select(*history.keys).subtract(recomputed.select(*history.keys))
    changes = recomputed.subtract(stored).unionByName(
        stale_keys, allowMissingColumns=True
    )
    history.upsert(changes, remove_where=col("valid_from").isNull())
    return history.read()


def member_state_history(
    spark: SparkSession,
    data_dir: str,
    *,
    file_month: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each member's tier, push consent and paid status.

    Pending files before ``file_month`` are merged first, then all files from that month onward.
    """
    df = AppData(spark, data_dir).raw("member_days")
    out = OutputFolder(spark, out_dir)
    checkpoint = "progress/member_state_history"
    return _merge_pending_files(out, checkpoint, update_state_history, df, file_month)


def _merge_pending_files(
    out: OutputFolder,
    checkpoint: str,
    merge: Callable[[OutputFolder, DataFrame], DataFrame],
    df: DataFrame,
    file_month: date,
) -> DataFrame:
    """Merge pending files before ``file_month``, then all files from that month onward.

    Each earlier file's row count is checkpointed after it is merged. A file is therefore still
    pending if its run was skipped, it arrived late, or its row count has changed.
    """
    month_col = col("file_month")
    counts_df = (
        df.filter(month_col < file_month).groupBy(month_col.cast("string")).count()
    )
    counts = dict(collect_bounded(counts_df, "monthly files"))
    saved_counts = out.load(checkpoint) or {}
    if pending := [
        month for month, count in counts.items() if saved_counts.get(month) != count
    ]:
        merge(
            out,
            df.filter(month_col.isin([lit(month).cast("date") for month in pending])),
        )
        out.save(checkpoint, saved_counts | counts)
    return merge(out, df.filter(month_col >= file_month))


def update_labels(
    out: OutputFolder,
    new_views: DataFrame,
    members: DataFrame,
    months: MonthRange,
    run: int,
) -> DataFrame:
    """Update the stored labels for ``months`` from new views and return all labels.

    Labels are derived from a stored table of active user-months, so old logs are never read. A late
    view can add a label or change it from churned to retained. Each label records the ``run`` that
    first wrote it and its initial value. Labels of users no longer unpaid ``members`` are deleted.

    Only new months, changed members, and each new view's month and preceding month are relabelled.
    """
    key = list(USER_MONTH)
    incoming = materialize(active_months(new_views), "active-months")
    activity = out.keyed_table("active_months", incoming.schema, key)
    activity.upsert(incoming.join(activity.read(among=incoming), key, "left_anti"))

    unpaid = unpaid_members(members)
    member_table = out.keyed_table("labelled_members", unpaid.schema, ["user_id"])
    existing = member_table.read().withColumnRenamed("signup_date", "known_signup")
    changed_members = unpaid.join(existing, "user_id", "full").filter(
        "NOT signup_date <=> known_signup"
    )
    changed_members = materialize(changed_members, "changed-members")
    labelled_months = out.load(_LABELLED_MONTHS) or []
    new_months = [
        month.isoformat()
        for month in months
        if month.isoformat() not in labelled_months
    ]
    with_previous = explode(array("month", add_months("month", -1))).alias("month")
    pending = incoming.select("user_id", with_previous).union(
        activity.read(months=new_months)
    )
    if not changed_members.isEmpty():
        pending = pending.union(
            activity.read(
                among=changed_members.select("user_id"), months=labelled_months
            )
        )
    pending = materialize(
        pending.filter(months.covers("month")).distinct(), "due-labels"
    )

    with_next = explode(array("month", add_months("month", 1))).alias("month")
    user_months = activity.read(among=pending.select("user_id", with_next))
    recomputed = (
        churn_labels(user_months, members, months)
        .drop("signup_date")
        .join(pending, key, "left_semi")
    )
    audit_cols = {"first_run": lit(run), "first_churned": col("churned")}
    label_table = out.keyed_table(
        _LABEL_TABLE, recomputed.withColumns(audit_cols).schema, key
    )
    stored = label_table.read(among=pending)
    old = struct("churned", "reward_expiry", *audit_cols).alias("old")
    changed_labels = (
        recomputed.join(stored.select(*key, old), key, "full")
        .filter("NOT (churned <=> old.churned AND reward_expiry <=> old.reward_expiry)")
        .withColumns(
            {name: coalesce(f"old.{name}", new) for name, new in audit_cols.items()}
        )
    )
    label_table.upsert(changed_labels, remove_where=col("churned").isNull())
    member_table.upsert(changed_members, remove_where=col("signup_date").isNull())
    out.save(_LABELLED_MONTHS, [*labelled_months, *new_months])
    return label_table.read()


def churn_labels_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: int = 3,
    latest_month: date = LATEST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Update churn labels incrementally, tracking those added or corrected by late-arriving views.

    Runs once for each of the last ``runs`` months up to ``latest_month``, skipping months already
    checkpointed in the output directory. Each run reads the unprocessed files up to its month (the
    final run reads all remaining files), then labels the preceding months.
    """
    data = AppData(spark, data_dir, snapshot_month=latest_month)
    out = OutputFolder(spark, out_dir)
    members = materialize(data.members, "members")
    completed = [
        date.fromisoformat(month) for month in out.load("progress/labels") or []
    ]
    month_col = col("file_month")
    for month in MonthRange.lookback(latest_month, runs):
        if completed and month <= completed[-1]:
            continue
        pending = (
            data.views.filter(month_col > completed[-1]) if completed else data.views
        )
        new_views = (
            pending if month == latest_month else pending.filter(month_col <= month)
        )
        update_labels(
            out, new_views, members, MonthRange(FIRST_MONTH, month), len(completed) + 1
        )
        completed.append(month)
        out.save("progress/labels", completed)
    return KeyedTable.open(spark, out.path(_LABEL_TABLE)).read()
