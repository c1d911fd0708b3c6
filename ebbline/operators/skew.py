"""Heavy key detection and skew-aware joins of large tables to dimensions.

Three Spark settings tune this module. They affect how work is distributed, never the results:

``spark.ebbline.heavyKeyRows``
    A key with more rows than this is salted across several tasks. If unset, a key is salted when
    it alone exceeds the average partition size.
``spark.ebbline.broadcastBytes``
    Maximum measured size at which a dimension is broadcast.
``spark.ebbline.taskRows``
    Target rows per task for stages that sort or count rows in memory.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.operators.validation import assert_unique_keys
from ebbline.sources.workspace import materialize

HEAVY_KEY_ROWS = "spark.ebbline.heavyKeyRows"
BROADCAST_BYTES = "spark.ebbline.broadcastBytes"
TASK_ROWS = "spark.ebbline.taskRows"

_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_DEFAULT_TASK_ROWS = 500_000

# Up to this many rows, processing a key in a single task is faster than salting it.
_NEGLIGIBLE_ROWS = 20_000

# Expected number of sampled rows for a key at the heavy key threshold.
_SAMPLED_ROWS_PER_HEAVY_KEY = 100

# Salt buckets are this many times smaller than an average partition, to balance load across tasks.
_SLICES_PER_TASK = 4

# A stream cannot be sampled in advance, so every key gets this many salt buckets.
_STREAM_SLICES = 16

# With this many counters per task, frequent-items sketch error is a tenth of an average partition.
_COUNTERS_PER_TASK = 32
_FEWEST_COUNTERS = 10_000
_MOST_COUNTERS = 1_000_000

_ROW_OVERHEAD_BYTES = 32
_SALT = "_salt"


@dataclass(frozen=True)
class HeavyKeys:
    """A predicate matching rows with heavy keys, and the number of salt buckets they need."""

    test: Column
    slices: int

    def slice_by(self, column: str) -> Column:
        """Return a 1-based salt from the hash of ``column`` for heavy keys, and 0 otherwise."""
        return when(self.test, 1 + pmod(xxhash64(column), self.slices)).otherwise(0)


@dataclass(frozen=True)
class KeySizes:
    """A table's estimated row count, with the hashes and row counts of its ``largest`` keys.

    These can be stored with the table and reused by sessions with up to four times as many tasks.
    """

    keys: Sequence[str]
    rows: float
    largest: Sequence[tuple[int, float]]

    def heavy_in(self, spark: SparkSession) -> HeavyKeys | None:
        """Return the keys above this Spark session's heavy key threshold, or None if none are."""
        num_tasks = estimate_partition_count(spark, self.rows)
        threshold = _heavy_key_threshold(spark, self.rows)
        heavy = {key_hash: size for key_hash, size in self.largest if size > threshold}
        if not heavy:
            return None
        tasks_needed = min(math.ceil(sum(heavy.values()) / threshold), num_tasks)
        return HeavyKeys(
            xxhash64(*self.keys).isin(list(heavy)), _SLICES_PER_TASK * tasks_needed
        )


class KeySizeObserver:
    """Estimates row counts per key through an observed metric, avoiding a separate scan.

    ``min_rows`` is a low estimate of the row count. It sets the sampling rate for the sketches, so
    the amount of data sent to the driver scales with the cluster rather than the table.
    """

    def __init__(
        self, spark: SparkSession, keys: Sequence[str], row_id: str, min_rows: float
    ):
        self.keys = keys
        self._every = max(
            1, int(_heavy_key_threshold(spark, min_rows) / _SAMPLED_ROWS_PER_HEAVY_KEY)
        )
        num_tasks = _get_shuffle_partitions(spark)
        num_counters = min(
            max(_COUNTERS_PER_TASK * num_tasks, _FEWEST_COUNTERS), _MOST_COUNTERS
        )
        top_k = min(_SLICES_PER_TASK * num_tasks + 1, num_counters)
        sampled_hash = when(pmod(xxhash64(row_id), self._every) == 0, xxhash64(*keys))
        largest = call_function(
            "approx_top_k", sampled_hash, lit(top_k), lit(num_counters)
        )
        self.aggregate = to_json(largest)

    def sizes(self, observed_json: str, rows: int) -> KeySizes:
        """Parse the observed ``aggregate`` value into key sizes for a table of ``rows`` rows."""
        entries = [
            entry
            for entry in json.loads(observed_json)
            if entry.get("item") is not None
        ]
        largest = [(entry["item"], entry["count"] * self._every) for entry in entries]
        return KeySizes(self.keys, rows, largest)


def _get_int_conf(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(name, str(default)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's Spark session."""
    return _get_shuffle_partitions(rows.sparkSession)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return _get_int_conf(spark, TASK_ROWS, _DEFAULT_TASK_ROWS)


def estimate_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return the shuffle partition count, increased if needed to meet the target rows per task."""
    return max(
        _get_shuffle_partitions(spark), math.ceil(row_count / rows_per_task(spark))
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by ``keys``, using the estimated ``row_count`` to bound the partition size.

    Spark would size partitions by compressed bytes, which greatly understate in-memory row size.
    """
    spark = rows.sparkSession
    if row_count <= rows_per_task(spark):
        return rows.repartition(*keys)
    return rows.repartition(estimate_partition_count(spark, row_count), *keys)


def _heavy_key_threshold(spark: SparkSession, rows: float) -> float:
    """Return the row count above which a key is heavy, for a table of ``rows`` rows."""
    avg_partition_rows = rows / estimate_partition_count(spark, rows)
    return _get_int_conf(spark, HEAVY_KEY_ROWS, 0) or max(
        _NEGLIGIBLE_ROWS, avg_partition_rows
    )


def find_heavy_keys(rows: DataFrame, keys: Sequence[str]) -> HeavyKeys | None:
    """Return the keys with too many rows for one task, or None if there are none."""
    if rows.isStreaming:
        return HeavyKeys(lit(True), _STREAM_SLICES)
    return sample_key_sizes(rows, keys)[0].heavy_in(rows.sparkSession)


def plan_single_key_split(spark: SparkSession, rows: int) -> HeavyKeys | None:
    """Plan salting for a single-key table of known size, or return None if it fits in one task."""
    tasks_needed = min(
        math.ceil(rows / _heavy_key_threshold(spark, rows)),
        _get_shuffle_partitions(spark),
    )
    return (
        HeavyKeys(lit(True), _SLICES_PER_TASK * tasks_needed)
        if tasks_needed > 1
        else None
    )


def sample_key_sizes(rows: DataFrame, *key_sets: Sequence[str]) -> list[KeySizes]:
    """Estimate key sizes for several sets of key columns from a single sample.

    Only a few key hashes per shuffle partition are collected. Any other key is smaller than a salt
    bucket, so salting it would not help.
    """
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_HEAVY_KEY / _heavy_key_threshold(rows.sparkSession, 0)
    )
    columns = dict.fromkeys(column for keys in key_sets for column in keys)
    hashes = posexplode(array(*(xxhash64(*keys) for keys in key_sets))).alias(
        "set", "key"
    )
    sample = rows.select(*columns).sample(fraction=fraction, seed=0).select(hashes)
    counts = sample.groupingSets([["set", "key"], ["set"]], "set", "key").count()
    top_k = len(key_sets) * (_SLICES_PER_TASK * shuffle_partitions(rows) + 1)
    sizes_by_set: list[dict] = [{} for _ in key_sets]
    for set_index, key_hash, sample_count in counts.orderBy(desc("count"), "key").take(
        top_k
    ):
        sizes_by_set[set_index][key_hash] = sample_count / fraction
    return [
        KeySizes(keys, sizes.pop(None, 0), list(sizes.items()))
        for keys, sizes in zip(key_sets, sizes_by_set)
    ]


def fits_broadcast(dimension: DataFrame) -> bool:
    """Scan a table and return whether its estimated size is within the broadcast threshold."""
    return dimension.agg(_is_small(dimension)).first()[0]


def store_dimension(dimension: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Materialize a table and report whether it can be broadcast, as measured during the write."""
    metrics = Observation()
    stored = materialize(
        dimension.observe(metrics, _is_small(dimension).alias("is_small")), label
    )
    return stored, metrics.get["is_small"]


def _is_small(dimension: DataFrame) -> Column:
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(dimension.columns)).cast("bigint")
    for name, dtype in dimension.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += zeroifnull(octet_length(col(name).cast("string")))
    limit = _get_int_conf(
        dimension.sparkSession, BROADCAST_BYTES, _DEFAULT_BROADCAST_BYTES
    )
    return zeroifnull(F.sum(row_bytes)) <= limit


def salted_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Run a shuffle join, salting heavy keys to distribute their rows across tasks.

    Only dimension rows with heavy keys are replicated. The salt is a hash of ``spread_by`` rather
    than a random number, so a retried task sends each row to the same partition.
    """
    return salted_join_with_heavy_keys(
        rows, dimension, keys, how, spread_by, find_heavy_keys(rows, keys)
    )


def salted_join_with_heavy_keys(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    heavy: HeavyKeys | None,
) -> DataFrame:
    """Run a salted join with precomputed heavy keys. See ``salted_join``."""
    if heavy is None:
        return rows.join(dimension, list(keys), how)
    num_salts = when(heavy.test, heavy.slices).otherwise(1).cast("bigint")
    salt = pmod(xxhash64(spread_by), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    # Align the join key types: equal values hash the same only if their types match.
    aligned = dimension.withColumns(
        {k: col(k).try_cast(rows.schema[k].dataType) for k in keys}
    )
    return (
        rows.withColumn(_SALT, salt)
        .join(aligned.withColumn(_SALT, explode(all_salts)), [*keys, _SALT], how)
        .drop(_SALT)
    )


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None,
    check_as: str | None = None,
    is_small: bool | None = None,
    heavy_keys: Callable[[], HeavyKeys | None] | None = None,
) -> DataFrame:
    """Join rows to a dimension, using a broadcast join if it is small and a salted join otherwise.

    ``spread_by`` is the column of ``rows`` to salt on, and must vary within a key. Pass None if the
    keys are not skewed, to leave the join strategy to Spark. If ``check_as`` is set, duplicate
    dimension keys fail the join, and the error refers to the dimension by that name.

    ``is_small`` is the result of an earlier size check. ``heavy_keys`` is called only when salting
    is needed, instead of sampling the rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched dimension rows, as a {how} join would"
        )
    if is_small is None:
        is_small = spread_by is not None and fits_broadcast(dimension)
    if check_as:
        dimension = assert_unique_keys(dimension, keys, check_as)
    if is_small:
        return rows.join(broadcast(dimension), list(keys), how)
    if spread_by is None:
        return rows.join(dimension, list(keys), how)
    heavy_keys = heavy_keys or partial(find_heavy_keys, rows, keys)
    return salted_join_with_heavy_keys(
        rows, dimension, keys, how, spread_by, heavy_keys()
    )


def repartition_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance rows so that each partition holds few months, while still splitting large months.

    A table partitioned by month then gets few, well-sized files. Call this while rows are still
    narrow: the output is already in write order, which avoids sorting the wide rows later.
    """
    return rows.hint("rebalance", "month").sortWithinPartitions("month")
