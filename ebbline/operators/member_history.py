"""SCD Type 2 history of each member's tier, push consent and paid status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
)

from ebbline.functions.months import truncate_to_month
from ebbline.functions.parsing import COMPACT_DATE
from ebbline.operators.members import paid_flag
from ebbline.operators.ordering import keep_last
from ebbline.operators.validation import is_complete
from ebbline.operators.views import USER_MONTH
from ebbline.settings import MISSING_DATE

SNAPSHOT_KEY = [*USER_MONTH, "dt"]

_STATE_COLUMNS = ("tier", "push_enabled", "paid")
_RUN_COLUMNS = ("valid_from", "last_seen", "snapshots", *_STATE_COLUMNS)


def state_snapshots(raw: DataFrame) -> DataFrame:
    """Return each member's daily state from the latest valid row, without normalizing strings."""
    required_cols = [
        "party_id",
        "cur_mbrsh_rwrd_st_cd",
        "push_alarm_yn",
        "fcip_yn",
        "ip_insr_cd",
    ]
    has_valid_date = COMPACT_DATE.matches("dt") & (col("dt") != MISSING_DATE)
    day = COMPACT_DATE.convert("dt")
    valid_rows = raw.filter(is_complete(required_cols) & has_valid_date).select(
        col("party_id").alias("user_id"),
        truncate_to_month(day).alias("month"),
        day.alias("dt"),
        "row_seq",
        col("cur_mbrsh_rwrd_st_cd").alias("tier"),
        col("push_alarm_yn").alias("push_enabled"),
        paid_flag().alias("paid"),
    )
    return keep_last(valid_rows, SNAPSHOT_KEY, ["row_seq"])


def monthly_runs(snapshots: DataFrame) -> DataFrame:
    """Collapse snapshots to one row per member and month, with its ``runs`` of unchanged state."""
    days = snapshots.withColumns(dict.fromkeys(["valid_from", "last_seen"], col("dt")))
    runs = _merge_adjacent_runs(days.withColumn("snapshots", lit(1)), USER_MONTH)
    return runs.groupBy(*USER_MONTH).agg(
        sort_array(collect_list(struct(*_RUN_COLUMNS))).alias("runs")
    )


def state_history(runs_by_month: DataFrame) -> DataFrame:
    """Merge each member's monthly runs into numbered versions, each valid until the next begins."""
    window = Window.partitionBy("user_id").orderBy("valid_from")
    return _merge_adjacent_runs(
        runs_by_month.select("user_id", inline("runs")), ["user_id"]
    ).select(
        "user_id",
        row_number().over(window).alias("version"),
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        "last_seen",
        "snapshots",
        *_STATE_COLUMNS,
    )


def _merge_adjacent_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive runs with the same state.

    A member has at most one run per day, which bounds the size of each window partition.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    state = struct(*_STATE_COLUMNS)
    return (
        runs.withColumn("is_change", lag(state).over(window) != state)
        .withColumn("changes", count_if("is_change").over(window))
        .groupBy(*keys, "changes", *_STATE_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("snapshots").alias("snapshots"),
        )
    )
