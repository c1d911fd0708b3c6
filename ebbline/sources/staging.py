"""Replace a table or some of its partitions without losing data on failure.

The new table is written to a sibling ``_staging`` folder and swapped in with two renames once it is
complete. The old table is archived in ``_retired``, from which it can be restored manually. Its
owner deletes it once no reader needs it. Only one writer may be active at a time.

Partitions are staged in the same way. A single rename to ``_incoming`` commits them atomically, and
they are then swapped with the old ones. The contents of that folder track the pending work, so
``recover`` can complete a swap interrupted at any point without recomputing anything.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from ebbline.sources.files import exists, hadoop_path, join_path, list_folder, rename

_INCOMING, _NEW = "_incoming", "_new"


def hidden_sibling_path(table: str, sibling_name: str) -> str:
    """Return the table's path under a hidden sibling folder, which is on the same file system."""
    parent, slash, name = str(table).rstrip("/").rpartition("/")
    return f"{parent}{slash}{sibling_name}/{name}"


@contextmanager
def staging_folder(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a new staging path next to the table and delete anything left there on exit."""
    path = f"{hidden_sibling_path(table, '_staging')}-{uuid4().hex[:12]}"
    try:
        yield path
    finally:
        _delete_folder(spark, path)


@contextmanager
def replacing(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a staging path whose contents replace the table if the block succeeds."""
    with staging_folder(spark, table) as staged:
        yield staged
        publish(spark, staged, table)


@contextmanager
def replacing_partitions(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a staging path whose partitions are swapped into the table if the block succeeds.

    The replaced partitions are archived together as one version.
    """
    recover(spark, table)
    with staging_folder(spark, table) as staged:
        yield join_path(staged, _NEW)
        if not exists(spark, table):
            rename(spark, join_path(staged, _NEW), table)
            return
        incoming = hidden_sibling_path(table, _INCOMING)
        rename(spark, staged, incoming)
    _swap_partitions(spark, incoming, table)
    if list_folder(spark, incoming):
        archive_version(spark, incoming, table)
    else:
        _delete_folder(spark, incoming)


def publish(spark: SparkSession, staged: str, table: str) -> None:
    """Replace a table with a fully written staging folder."""
    recover(spark, table)
    if exists(spark, table):
        rename(spark, table, hidden_sibling_path(table, "_outgoing"))
    try:
        rename(spark, staged, table)
    finally:
        recover(spark, table)


def recover(spark: SparkSession, table: str) -> None:
    """Complete an interrupted swap, restoring the old table if no new one was published."""
    outgoing = hidden_sibling_path(table, "_outgoing")
    incoming = hidden_sibling_path(table, _INCOMING)
    if exists(spark, outgoing):
        if exists(spark, table):
            archive_version(spark, outgoing, table)
        else:
            rename(spark, outgoing, table)
    if exists(spark, incoming):
        _swap_partitions(spark, incoming, table)
        archive_version(spark, incoming, table)


def archive_version(spark: SparkSession, folder: str, table: str) -> None:
    """Move a folder into the table's archive as a timestamped version."""
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    rename(spark, folder, join_path(hidden_sibling_path(table, "_retired"), timestamp))


def list_archived_versions(spark: SparkSession, table: str) -> list[str]:
    """List the paths of a table's archived versions, oldest first."""
    return [
        entry.path
        for entry in list_folder(spark, hidden_sibling_path(table, "_retired"))
    ]


def _swap_partitions(spark: SparkSession, incoming: str, table: str) -> None:
    """Move each new partition into the table, after moving the old one out to ``incoming``."""
    source_root = join_path(incoming, _NEW)
    for partition in _list_partitions(spark, source_root):
        target_path = join_path(table, partition)
        if exists(spark, target_path):
            rename(spark, target_path, join_path(incoming, partition))
        rename(spark, join_path(source_root, partition), target_path)


def _list_partitions(spark: SparkSession, root: str, *within: str) -> list[str]:
    """Recursively list the folders that contain data files, as paths relative to ``root``."""
    entries = list_folder(spark, join_path(root, *within))
    if not all(entry.is_folder for entry in entries):
        return ["/".join(within)]
    return [
        path
        for entry in entries
        for path in _list_partitions(spark, root, *within, entry.name)
    ]


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, fs_path = hadoop_path(spark, own_folder)
    file_system.delete(fs_path, True)
