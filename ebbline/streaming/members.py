"""Streaming jobs for member snapshots and points events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ebbline.operators.member_days import valid_member_rows
from ebbline.operators.missions import (
    counted_missions,
    daily_points,
    late_missions,
    valid_missions,
)
from ebbline.sources.outputs import OutputFolder
from ebbline.streaming.runner import (
    BATCH_BYTES,
    append_sink,
    run_until_caught_up,
    update_sink,
    read_feed,
)


def stream_member_state(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each member's latest tier, push consent, age gap and goal achievement rate.

    Late rows for earlier days do not overwrite the state; same-day corrections do.
    """
    name = "member_state"
    out = OutputFolder(spark, out_dir)
    state = struct(
        "dt", "row_seq", "tier_rank", "push_enabled", "age_gap", "achievement_rate"
    )
    members_df = (
        valid_member_rows(
            read_feed(spark, feed_dir or data_dir, "member_days", batch_bytes)
        )
        .groupBy("user_id")
        .agg(F.min("dt").alias("first_dt"), F.max(state).alias("state"))
        .select("user_id", "first_dt", "state.*")
        .drop("row_seq")
    )
    table = out.keyed_table(name, members_df.schema, ["user_id"])
    run_until_caught_up(out, {name: update_sink(members_df, table.upsert)})
    return table.read()


def stream_daily_points(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert members' daily points and append valid but uncounted events to a separate table.

    Lateness is determined by an event's dates and source file, never by processing time.
    """
    name = "live_daily_points"
    out = OutputFolder(spark, out_dir)
    events_df = valid_missions(
        read_feed(spark, feed_dir or data_dir, "missions", batch_bytes)
    )
    totals_df = daily_points(counted_missions(events_df))
    table = out.keyed_table(name, totals_df.schema, ["user_id", "dt"])
    uncounted_sink = append_sink(
        late_missions(events_df), out.path("uncounted_missions"), "reason"
    )
    run_until_caught_up(
        out,
        {
            name: update_sink(totals_df, table.upsert),
            "uncounted_missions": uncounted_sink,
        },
    )
    return table.read()
