"""Upsert support for plain Parquet tables.

An upsert writes only the changed rows as a new part, followed by a small commit file that lists the
parts of each month. Readers take the latest row per key from the parts in the last commit. A
failure before the commit leaves the table unchanged. Only one writer may be active at a time.

When a month has too many parts, its newest and smallest are compacted, so each row is rewritten
only a logarithmic number of times. Superseded folders written by this run are deleted. Those from
earlier runs may still have readers, so they are listed under ``retired`` in the superseding commit.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from ebbline.operators.skew import lookup
from ebbline.operators.validation import collect_months
from ebbline.sources.files import (
    hadoop_path,
    join_path,
    list_folder,
    read_json,
    write_json,
)
from ebbline.sources.tables import literal_table

MAX_PARTS = 8

_DEFINITION_FILE = "table.json"
_REMOVED = "_removed"
_PART = "table_part"
_SLICE = "table_slice"

# Partition value used when the table's key does not include the month.
_UNPARTITIONED_SLICE = "all"


@dataclass(frozen=True)
class _Commit:
    """Commit metadata. ``slices`` maps each month to its parts (oldest first) and byte sizes."""

    version: int = 0
    batch_id: int = -1
    slices: dict[str, dict[str, int]] = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)


class KeyedTable:
    """A Parquet table with one row per key, partitioned by ``month`` if that is a key column."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema.toNullable()
        self.keys = list(keys)
        self._commit = self._last_commit()
        self._written_here: set[str] = set()
        if not self._commit.version:
            definition = {"schema": schema.jsonValue(), "keys": self.keys}
            write_json(spark, join_path(folder, _DEFINITION_FILE), definition)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing table from its stored definition."""
        definition = read_json(spark, join_path(folder, _DEFINITION_FILE))
        if definition is None:
            raise FileNotFoundError(f"{folder} holds no keyed table")
        return cls(
            spark, folder, StructType.fromJson(definition["schema"]), definition["keys"]
        )

    @property
    def months(self) -> list[str]:
        """The months that have parts, as sorted ISO dates."""
        return sorted(self._commit.slices)

    def read(
        self, among: DataFrame | None = None, months: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted to the given months.

        With ``among``, return only keys for which any stored version matches it on its columns. If
        it has a ``month`` column, all other months are pruned.
        """
        if (
            months is None
            and among is not None
            and "month" in set(among.columns) & set(self.keys)
        ):
            months = collect_months(among)
        slices = self._commit.slices
        selected = slices.keys() if months is None else slices.keys() & set(months)
        df = self._scan({name: slices[name] for name in selected})
        if among is not None and selected:
            spread_by = next(
                (key for key in self.keys if key not in among.columns), self.keys[0]
            )
            matched_df = lookup(
                df, among.distinct(), among.columns, "left_semi", spread_by=spread_by
            )
            is_key_filter = set(among.columns) <= set(self.keys)
            df = (
                matched_df
                if is_key_filter
                else df.join(matched_df, self.keys, "left_semi")
            )
        if any(len(slices[name]) > 1 for name in selected):
            df = self._newest(df)
        return df.filter(~col(_REMOVED)).select(*self.schema.names)

    def upsert(
        self,
        df: DataFrame,
        *,
        remove_where: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically insert or replace rows, one per key. Empty input is a no-op.

        Rows matching ``remove_where`` delete their key instead. An already committed ``batch_id``
        is skipped, since a stream may replay a batch when it restarts.
        """
        if batch_id is not None and batch_id <= self._commit.batch_id:
            return
        is_tombstone = lit(False) if remove_where is None else remove_where
        self._write(df.withColumn(_REMOVED, is_tombstone), {}, batch_id)
        slices = self._commit.slices
        to_compact = {
            name: _select_parts_to_compact(parts)
            for name, parts in slices.items()
            if len(parts) > MAX_PARTS
        }
        if to_compact:
            # A tombstone is needed only while an older part may still contain its key.
            is_full_compaction = col(_SLICE).isin(
                [n for n in to_compact if len(to_compact[n]) == len(slices[n])]
            )
            compacted_df = self._newest(self._scan(to_compact))
            self._write(
                compacted_df.filter(~(col(_REMOVED) & is_full_compaction)),
                to_compact,
                batch_id,
            )

    def _write(
        self, df: DataFrame, replaced: dict[str, list[str]], batch_id: int | None
    ) -> None:
        version = self._commit.version + 1
        old_slices = self._commit.slices
        new_part = f"{version:010d}-{uuid4().hex[:8]}"
        typed_cols = [col(column.name).cast(column.dataType) for column in self.schema]
        slice_col = (
            col("month").cast("string")
            if "month" in self.keys
            else lit(_UNPARTITIONED_SLICE)
        )
        output_df = df.select(*typed_cols, _REMOVED, slice_col.alias(_SLICE)).hint(
            "rebalance", _SLICE
        )
        output_df.write.partitionBy(_SLICE).parquet(self._path(new_part))

        slices = {
            name: {
                part: size
                for part, size in parts.items()
                if part not in replaced.get(name, ())
            }
            for name, parts in old_slices.items()
        }
        for entry in list_folder(self.spark, self._path(new_part)):
            size = sum(file.size for file in list_folder(self.spark, entry.path))
            slices.setdefault(entry.name.removeprefix(f"{_SLICE}="), {})[
                new_part
            ] = size
            self._written_here.add(entry.path)
        if slices == old_slices:
            self._remove(self._path(new_part))
            return
        superseded = {
            self._path(part, name) for name, parts in replaced.items() for part in parts
        }
        last_batch_id = self._commit.batch_id if batch_id is None else batch_id
        commit = _Commit(
            version, last_batch_id, slices, sorted(superseded - self._written_here)
        )
        write_json(
            self.spark,
            join_path(self.folder, "commits", f"{version:010d}.json"),
            asdict(commit),
        )
        self._commit = commit
        for folder in self._written_here & superseded:
            self._remove(folder)

    def _scan(self, slices: dict[str, Iterable[str]]) -> DataFrame:
        schema = StructType(list(self.schema)).add(_REMOVED, "boolean")
        schema = schema.add(_PART, "string").add(_SLICE, "string")
        paths = [
            self._path(part, name) for name, parts in slices.items() for part in parts
        ]
        if not paths:
            return literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest = max_by(struct(*value_cols, _REMOVED, _SLICE), _PART).alias("_newest")
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "_newest.*")

    def _path(self, part: str, *slice_name: str) -> str:
        return join_path(
            self.folder, f"{_PART}={part}", *(f"{_SLICE}={n}" for n in slice_name)
        )

    def _remove(self, folder: str) -> None:
        file_system, fs_path = hadoop_path(self.spark, folder)
        file_system.delete(fs_path, True)

    def _last_commit(self) -> _Commit:
        for entry in reversed(
            list_folder(self.spark, join_path(self.folder, "commits"))
        ):
            document = read_json(self.spark, entry.path)
            if document is not None:
                return _Commit(**document)
        return _Commit()


def _select_parts_to_compact(parts: dict[str, int]) -> list[str]:
    """Return at least the two newest parts, skipping old ones larger than all newer combined."""
    names = list(parts)
    while len(names) > 2 and parts[names[0]] > sum(parts[name] for name in names[1:]):
        names.pop(0)
    return names
