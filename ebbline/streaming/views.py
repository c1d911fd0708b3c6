"""Streaming jobs on the page-view log: clean views, daily traffic and churn labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from ebbline.functions.months import calendar_months_between
from ebbline.operators.catalog import in_top_menus
from ebbline.operators.members import unpaid_members
from ebbline.operators.validation import collect_months, rejected
from ebbline.operators.views import USER_MONTH, clean_views, view_rules
from ebbline.plans.inputs import AppData
from ebbline.settings import LATEST_MONTH
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.workspace import materialize
from ebbline.streaming.runner import (
    BATCH_BYTES,
    append_sink,
    run_until_caught_up,
    incremental_merge_sink,
    read_feed,
)

_MENU_DAY_KEY = ["month", "dt", "cat1"]
_VISITOR_KEY = [*_MENU_DAY_KEY, "user_id"]
_TRAFFIC_METRICS = ["views", "users", "total_dwell", "late_views"]


def stream_clean_applog(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Append cleaned page views exactly once, partitioned by month, and quarantine invalid rows."""
    name = "streamed_applog"
    output = OutputFolder(spark, out_dir)
    raw_views = read_feed(spark, feed_dir or data_dir, "applog", batch_bytes)
    months_late = calendar_months_between(col("file_month"), col("month"))
    views = clean_views(raw_views).withColumn("months_late", months_late)
    views = views.drop("file_month", "dt", "new_visit")
    rejects = rejected(raw_views, view_rules())
    sinks = {
        name: append_sink(views, output.path(name), "month"),
        f"{name}_rejects": append_sink(
            rejects, output.path("quarantine", name), "file_month"
        ),
    }
    run_until_caught_up(output, sinks)
    return output.read(name, views.schema)


def stream_daily_category_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain daily views, distinct visitors and dwell time per top menu.

    Late views update past days. Exact distinct counts are not additive, so a second table tracks
    the visitors that have already been counted.
    """
    name = "daily_category_traffic"
    output = OutputFolder(spark, out_dir)
    pages = AppData(spark, data_dir).pages
    views = in_top_menus(
        clean_views(read_feed(spark, feed_dir or data_dir, "applog", batch_bytes)),
        pages,
    )
    totals = _traffic_per_visitor(views)
    traffic_table = output.keyed_table(
        name, totals.select(*_MENU_DAY_KEY, *_TRAFFIC_METRICS).schema, _MENU_DAY_KEY
    )
    visitors_table = output.keyed_table(
        "counted_visitors", totals[_VISITOR_KEY].schema, _VISITOR_KEY
    )

    def merge_batch(visits: DataFrame, batch_id: int) -> None:
        known_visitors = visitors_table.read(
            among=visits.select(*_VISITOR_KEY)
        ).withColumn("known", lit(True))
        is_new = col("known").isNull()
        increments = visits.join(known_visitors, _VISITOR_KEY, "left").withColumn(
            "users", is_new.cast("int")
        )
        existing = traffic_table.read(among=visits.select(*_MENU_DAY_KEY))
        combined = existing.unionByName(increments.select(*existing.columns))
        daily_totals = combined.groupBy(*_MENU_DAY_KEY).agg(
            *[F.sum(metric).alias(metric) for metric in _TRAFFIC_METRICS]
        )
        # Upsert totals first so a failure between writes cannot mark an uncounted visitor as known.
        traffic_table.upsert(daily_totals, batch_id=batch_id)
        visitors_table.upsert(increments.filter(is_new), batch_id=batch_id)

    run_until_caught_up(
        output, {name: incremental_merge_sink(views, _traffic_per_visitor, merge_batch)}
    )
    return traffic_table.read().drop("month")


def _traffic_per_visitor(views: DataFrame) -> DataFrame:
    return views.groupBy(*_VISITOR_KEY).agg(
        count("*").alias("views"),
        lit(1).cast("bigint").alias("users"),
        F.sum("dwell").alias("total_dwell"),
        count_if(col("file_month") > col("month")).alias("late_views"),
    )


def stream_churn_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_month: date = LATEST_MONTH,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain monthly churn labels for unpaid members.

    A user-month counts as churned until a view from the following month arrives. The outcome of
    the latest month is not yet known, so its label is null until a later month begins.
    """
    name = "live_churn_labels"
    output = OutputFolder(spark, out_dir)
    data = AppData(spark, data_dir, snapshot_month=snapshot_month)
    members = materialize(unpaid_members(data.members), "members")
    views = clean_views(read_feed(spark, feed_dir or data_dir, "applog", batch_bytes))

    def get_last_visits(batch_df: DataFrame) -> DataFrame:
        visits = batch_df.groupBy(*USER_MONTH).agg(
            F.max("visit_ts").alias("last_visit_ts")
        )
        return visits.join(members, "user_id", "left_semi")

    table = output.keyed_table(
        name, get_last_visits(views).withColumn("churned", lit(0)).schema, USER_MONTH
    )

    def merge_batch(visits: DataFrame, batch_id: int) -> None:
        open_months = table.months[-1:]
        latest_month = max([*open_months, *collect_months(visits)], default=None)
        lookup_month = explode(
            array(*(add_months("month", offset) for offset in (-1, 0, 1)))
        )
        existing = table.read(
            among=visits.select("user_id", lookup_month.alias("month"))
        )
        if open_months != [latest_month]:
            existing = existing.union(table.read(months=open_months))
        table.upsert(_changed_labels(existing, visits, latest_month), batch_id=batch_id)

    run_until_caught_up(
        output, {name: incremental_merge_sink(views, get_last_visits, merge_batch)}
    )
    return table.read()


def _changed_labels(
    existing: DataFrame, visits: DataFrame, latest_month: str | None
) -> DataFrame:
    """Recompute churn labels with the new visits and return only the new or changed rows.

    Each input row marks the user as active in its own month and as retained for the previous one.
    """
    label = struct("last_visit_ts", "churned")
    is_same_month = col("months_back") == 0
    activity = (
        existing.withColumn("old", label)
        .unionByName(visits, allowMissingColumns=True)
        .withColumn("months_back", explode(lit([0, 1])))
        .groupBy("user_id", add_months("month", -col("months_back")).alias("month"))
        .agg(
            F.max(when(is_same_month, col("last_visit_ts"))).alias("last_visit_ts"),
            F.max(when(is_same_month, col("old"))).alias("old"),
            bool_or(~is_same_month | col("churned").eqNullSafe(0)).alias("returned"),
        )
    )
    is_past_month = col("month") < lit(latest_month).cast("date")
    labelled = activity.withColumn(
        "churned", when(col("returned"), 0).when(is_past_month, 1)
    )
    return labelled.filter(
        col("last_visit_ts").isNotNull() & ~label.eqNullSafe(col("old"))
    )
