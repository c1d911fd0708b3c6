"""Jobs that write the session dataset with monthly checkpoints, so interrupted runs can resume."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    size,
)

from ebbline.functions.months import MonthRange, day_literal, shift_month
from ebbline.operators.layout import Menus
from ebbline.operators.validation import collect_months
from ebbline.plans.inputs import AppData
from ebbline.plans.session_store import DATASET_TABLE, SessionStore
from ebbline.settings import LATEST_MONTH
from ebbline.sources.files import list_folder, read_json
from ebbline.sources.outputs import OutputFolder

# Batch size, which limits the work lost when a run is interrupted.
_MONTHS_PER_STEP = 4

_PROGRESS_PATH = f"progress/{DATASET_TABLE}"
_SUMMARY_INPUT_SCHEMA = (
    "user_id bigint, page_views bigint, points double, churned int, month date"
)


def write_session_months(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date,
    end: date | None = None,
    max_months: int | None = None,
    snapshot_month: date = LATEST_MONTH,
    catalog: str | None = None,
    label_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the unfinished months of the session dataset, and return a summary of the stored data.

    If ``end`` is omitted, only the ``start`` month is written. ``max_months`` limits the run, for
    example to fit a maintenance window. A month is checkpointed only after it is written, so the
    next run overwrites any partially written month.

    Existing partitions are widened and re-encoded if new menus or attribute values have appeared.
    ``catalog`` is the path of a catalog that overrides the data folder's. If ``label_dir`` is set,
    labels are read from the ``churn_labels`` output in that directory.
    """
    out = OutputFolder(spark, out_dir)
    months = MonthRange(start, end or shift_month(start, 1))
    if months.start == months.end or (max_months is not None and max_months < 1):
        raise ValueError("a run must be allowed at least one month")
    input_options = {
        "snapshot_month": snapshot_month,
        "label_dir": label_dir,
        "catalog": catalog,
    }
    unfinished = sorted(set(months) - _read_finished_months(out).keys())
    store_session_months(
        partial(AppData, spark, data_dir, **input_options), out, unfinished, max_months
    )
    return _summarize(out, months)


def write_labelled_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    end: date | None = None,
    snapshot_month: date = LATEST_MONTH,
    catalog: str | None = None,
    label_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every unfinished month that has labels, and return the full session dataset.

    Only labelled months can have sessions. ``end`` is an exclusive upper bound. See
    ``write_session_months`` for the other options.
    """
    out = OutputFolder(spark, out_dir)
    input_options = {
        "snapshot_month": snapshot_month,
        "label_dir": label_dir,
        "catalog": catalog,
    }
    load_data = partial(AppData, spark, data_dir, **input_options)
    labelled_months = set(map(date.fromisoformat, collect_months(load_data().labels)))
    unfinished = sorted(labelled_months - _read_finished_months(out).keys())
    store_session_months(
        load_data, out, [month for month in unfinished if not end or month < end]
    )
    return stored_sessions(spark, out.folder)


def store_session_months(
    reading: Callable[..., AppData],
    out: OutputFolder,
    months: Sequence[date],
    max_months: int | None = None,
) -> None:
    """Write the first ``max_months`` months (all if None) in batches, and checkpoint each month.

    ``reading`` is a factory that takes a ``months`` range and returns its input data.
    """
    store = SessionStore(out)
    to_write = months[:max_months]
    run_id = (
        max(
            (checkpoint["run"] for checkpoint in _read_finished_months(out).values()),
            default=0,
        )
        + 1
    )

    def save_checkpoints(batch: Sequence[date], menus: Menus) -> None:
        for month in batch:
            category_count = len(menus.top) + len(menus.sub)
            out.save(
                f"{_PROGRESS_PATH}/{month}",
                {"run": run_id, "categories": category_count},
            )

    if to_write or not store.is_settled:
        batches = [
            to_write[i : i + _MONTHS_PER_STEP]
            for i in range(0, len(to_write), _MONTHS_PER_STEP)
        ]
        deferred = months[len(to_write) :]
        deferred_data = reading(months=_get_month_range(deferred)) if deferred else None
        store.extend(
            reading(months=_get_month_range(to_write)),
            batches or [[]],
            months,
            save_checkpoints,
            deferred_data,
        )


def stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the session dataset from an output folder, and add lineage columns.

    ``first_run`` is the run that wrote the row. ``categories_added`` counts the menus added since.
    """
    out = OutputFolder(spark, data_dir)
    checkpoints = _read_finished_months(out)
    category_count = size("views_d1") + size("views_d2")
    lineage_cols = {
        "first_run": _lookup_by_month(checkpoints, "run"),
        "categories_added": category_count
        - _lookup_by_month(checkpoints, "categories"),
    }
    return SessionStore(out).read().withColumns(lineage_cols)


def _get_month_range(months: Sequence[date]) -> MonthRange | None:
    """Return the range covering sorted ``months``, or None (all months) if its end would overflow."""
    if not months:
        return MonthRange.of_length(LATEST_MONTH, 0)
    has_end = months[-1] < date.max.replace(day=1)
    return MonthRange.through(months[0], months[-1]) if has_end else None


def _lookup_by_month(checkpoints: dict[date, dict[str, int]], field: str) -> Column:
    months = array(*map(day_literal, checkpoints)).cast("array<date>")
    values = lit([checkpoint[field] for checkpoint in checkpoints.values()]).cast(
        "array<int>"
    )
    return map_from_arrays(months, values)[col("month")]


def _read_finished_months(out: OutputFolder) -> dict[date, dict[str, int]]:
    """Read each finished month's checkpoint: its ``run`` id and ``categories`` count when written."""
    entries = list_folder(out.spark, out.path(_PROGRESS_PATH))
    checkpoints = {
        entry.name.removesuffix(".json"): read_json(out.spark, entry.path)
        for entry in entries
    }
    return {
        date.fromisoformat(month): checkpoint
        for month, checkpoint in checkpoints.items()
        if checkpoint
    }


def _summarize(out: OutputFolder, months: MonthRange) -> DataFrame:
    stored = out.spark.read.schema(_SUMMARY_INPUT_SCHEMA).parquet(
        out.path(DATASET_TABLE)
    )
    totals = stored.groupBy("month").agg(
        count("*").alias("sessions"),
        count_distinct("user_id").alias("users"),
        F.sum("page_views").alias("page_views"),
        F.sum("points").alias("points"),
        F.sum("churned").alias("churned_sessions"),
    )
    summary = months.as_table(out.spark).join(totals, "month", "left").fillna(0)
    return summary.withColumn(
        "written_by_run", _lookup_by_month(_read_finished_months(out), "run")
    )
