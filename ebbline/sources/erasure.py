"""Erase users from month-partitioned tables and exclude them from later writes.

Users are recorded in a ledger first, and every erasure applies the whole ledger, so a rerun
completes an interrupted run. Only partitions containing these users are rewritten, in the table and
in each archived version. The retained rows are first written to a staging folder; the partitions
are then truncated and the staged files moved in. If a run is interrupted between these steps, the
next erasure restores the partition from staging, so it must run before any other job uses the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from ebbline.concurrency import run_concurrently
from ebbline.operators.skew import lookup
from ebbline.operators.validation import collect_months
from ebbline.sources.files import (
    exists,
    hadoop_path,
    join_path,
    list_folder,
    read_json,
    rename,
    write_bytes,
    write_json,
)
from ebbline.sources.monthly import read_months, union_months
from ebbline.sources.outputs import (
    OutputFolder,
    overwrite_partitions,
    write_partitions_separately,
)
from ebbline.sources.staging import (
    hidden_sibling_path,
    recover,
    archive_version,
    list_archived_versions,
)
from ebbline.sources.tables import literal_table
from ebbline.sources.workspace import materialize

ERASED_USERS_TABLE = "erased_users"

_ASIDE = "_erasing"
_PLAN = "_plan.json"
_EMPTIED = "_emptied"
_IS_ERASED, _SPREAD = "_is_erased", "_spread"


@dataclass(frozen=True)
class UserStore:
    """An output table and the names of its user id and partition columns."""

    name: str
    user: str = "user_id"
    month: str = "month"


def erase_users(
    out: OutputFolder, users: DataFrame, stores: Sequence[UserStore]
) -> DataFrame:
    """Delete all rows for each ``user_id`` from the given stores, ignoring missing stores.

    Returns one row per non-empty ``store`` and ``month``, with ``rows_before``, ``rows_erased`` and
    ``users_erased``. All other rows are preserved, including duplicates and rows with a null user.
    """
    new_users = exclude_erased_users(
        out, users.select(col("user_id").cast("bigint")).dropna().distinct()
    )
    new_users.write.mode("append").parquet(out.path(ERASED_USERS_TABLE))
    return union_months(
        run_concurrently(
            out.spark, *(partial(_erase_from_store, out, store) for store in stores)
        )
    )


def exclude_erased_users(
    out: OutputFolder, df: DataFrame, user: str = "user_id"
) -> DataFrame:
    """Filter out rows whose user is in the output folder's erasure ledger."""
    if not exists(out.spark, out.path(ERASED_USERS_TABLE)):
        return df
    return (
        _flag_erased_users(out, df, user).filter(col(_IS_ERASED).isNull()).to(df.schema)
    )


def count_stored(out: OutputFolder, stores: Sequence[UserStore]) -> DataFrame:
    """Count the current ``rows`` and distinct ``users`` per ``store`` and ``month``."""
    keys = union_months(
        _read_keys(out.spark, out.path(store.name), store) for store in stores
    )
    user_count = count_distinct("user_id").alias("users")
    return keys.groupBy("store", "month").agg(count("*").alias("rows"), user_count)


def _erase_from_store(out: OutputFolder, store: UserStore) -> DataFrame:
    spark = out.spark
    table_path = out.path(store.name)
    recover(spark, table_path)
    for staged_copy in list_folder(spark, hidden_sibling_path(table_path, _ASIDE)):
        _replace_months_from_copy(spark, staged_copy.path, store)
        # An earlier run owns this copy, so archive it rather than delete it. Archives stay erasable.
        archive_version(spark, staged_copy.path, table_path)
    for version in list_archived_versions(spark, table_path):
        _erase_from_version(out, version, store)
    return _erase_from_version(out, table_path, store)


def _erase_from_version(out: OutputFolder, folder: str, store: UserStore) -> DataFrame:
    spark = out.spark
    table_path = out.path(store.name)
    erased_user = when(col(_IS_ERASED), col("user_id"))
    grouped_keys = _flag_erased_users(
        out, _read_keys(spark, folder, store), "user_id"
    ).groupBy("store", "month")
    counts = grouped_keys.agg(
        count("*").alias("rows_before"),
        count(erased_user).alias("rows_erased"),
        count_distinct(erased_user).alias("users_erased"),
    )
    counts = materialize(counts, "erasure-counts")
    if affected_months := collect_months(
        counts.filter(col("rows_erased") > 0).dropna(subset="month")
    ):
        df = read_months(spark, folder)
        plan = {
            "folder": folder,
            "months": affected_months,
            "schema": df.schema.jsonValue(),
        }
        staging_path = join_path(hidden_sibling_path(table_path, _ASIDE), uuid4().hex)
        write_partitions_separately(
            exclude_erased_users(out, df, store.user),
            staging_path,
            store.month,
            affected_months,
        )
        write_json(spark, join_path(staging_path, _PLAN), plan)
        _replace_months_from_copy(spark, staging_path, store)
        file_system, jvm_path = hadoop_path(spark, staging_path)
        file_system.delete(jvm_path, True)
    return counts


def _replace_months_from_copy(
    spark: SparkSession, aside: str, store: UserStore
) -> None:
    """Replace month partitions with the staged copy at ``aside``.

    A copy without a plan is either incomplete or already applied, and is skipped.
    """
    plan = read_json(spark, join_path(aside, _PLAN))
    if not plan:
        return
    # Truncate only once: after the marker is written, a partition may hold the only copy of a file.
    if not exists(spark, join_path(aside, _EMPTIED)):
        empty_df = literal_table(spark, [], StructType.fromJson(plan["schema"]))
        overwrite_partitions(
            empty_df, plan["folder"], [store.month], list(zip(plan["months"]))
        )
        write_bytes(spark, join_path(aside, _EMPTIED), b"")
    for partition in list_folder(spark, aside):
        for file in list_folder(spark, partition.path):
            rename(
                spark, file.path, join_path(plan["folder"], partition.name, file.name)
            )
    write_json(spark, join_path(aside, _PLAN), None)


def _read_keys(spark: SparkSession, folder: str, store: UserStore) -> DataFrame:
    """Read the ``store``, ``month`` and ``user_id`` of each row in a folder."""
    entries = list_folder(spark, folder)
    if all(entry.is_folder and not list_folder(spark, entry.path) for entry in entries):
        return literal_table(spark, [], "store string, month date, user_id bigint")
    keys = read_months(spark, folder).select(lit(store.name), store.month, store.user)
    return keys.toDF("store", "month", "user_id")


def _flag_erased_users(out: OutputFolder, df: DataFrame, user: str) -> DataFrame:
    """Add a flag column that is true for erased users and null otherwise."""
    ledger = (
        out.spark.read.schema("user_id bigint")
        .parquet(out.path(ERASED_USERS_TABLE))
        .distinct()
    )
    erased_users = ledger.select(
        col("user_id").alias(user), lit(True).alias(_IS_ERASED)
    )
    salted_df = df.withColumn(_SPREAD, spark_partition_id())
    return lookup(salted_df, erased_users, [user], spread_by=_SPREAD).drop(_SPREAD)
