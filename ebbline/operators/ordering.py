"""Skew-aware deduplication and window operations that spread heavy keys across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from ebbline.operators.skew import (
    HeavyKeys,
    repartition_by_keys,
    sample_key_sizes,
    rows_per_task,
)
from ebbline.sources.workspace import materialize

_SLICE = "_slice"
_CARRY = "_carry"


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``.

    Each task runs a sort-based partial aggregation before the shuffle, which is fastest when the
    highest-cardinality key comes first.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    last_rows = df.groupBy(*keys).agg(F.max(struct(*order, *value_cols)).alias("_last"))
    return last_rows.select(*keys, "_last.*").select(*df.columns)


def flag_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    heavy_keys: HeavyKeys | None,
    output_col: str,
) -> DataFrame:
    """Add a flag column that is 1 for each key's last row and 0 otherwise.

    The last column in ``order`` must be unique. The input is read and shuffled once, with no joins.
    Heavy keys are salted into slices, and only each slice's last row goes through a second window.
    """

    def is_last(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return lead(lit(0), 1, 1).over(window)

    if heavy_keys is None:
        return df.withColumn(output_col, is_last(*keys))
    sliced = df.withColumn(_SLICE, heavy_keys.slice_by(order[-1]))
    flagged = sliced.withColumn(output_col, is_last(*keys, _SLICE))
    # Using a product prevents predicate pushdown below the window, so both branches reuse its shuffle.
    is_candidate = col(output_col) * col(_SLICE) > 0
    candidates = flagged.filter(is_candidate).withColumn(output_col, is_last(*keys))
    return flagged.filter(~is_candidate).unionByName(candidates).drop(_SLICE)


@dataclass(frozen=True)
class SkewAwareWindow:
    """Ordered window functions that handle skewed partition keys.

    Non-skewed keys use a standard window. Heavy keys are range-partitioned into evenly sized
    slices, each with its own window. State is carried across slices through a summary table with
    one row per slice. Results match those of a standard window.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Create a window, detecting heavy keys by sampling.

        Rows are sorted ascending by ``order``, which must be unique within each key.
        """
        spark, (key_sizes,) = df.sparkSession, sample_key_sizes(df, keys)
        window = cls.split(df, keys, order, key_sizes.heavy_in(spark))
        if key_sizes.rows <= rows_per_task(spark):
            return window
        return replace(
            window, ordinary=repartition_by_keys(window.ordinary, keys, key_sizes.rows)
        )

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        heavy_keys: HeavyKeys | None,
    ) -> Self:
        """Create a window like ``of``, using precomputed heavy keys."""
        if heavy_keys is None:
            return cls(keys, order, df, None)
        slice_id = struct(
            struct(*keys).alias("key"), spark_partition_id().alias("number")
        )
        sliced = (
            df.filter(heavy_keys.test)
            .repartitionByRange(heavy_keys.slices, *keys, *order)
            .withColumn(_SLICE, slice_id)
        )
        # Range boundaries are sampled, so materialize to keep slice assignments stable.
        return cls(
            keys, order, df.filter(~heavy_keys.test), materialize(sliced, "slices")
        )

    def with_next(self, column: str, output_col: str) -> Self:
        """Add the next row's value of ``column``, or null for a key's last row."""
        ordinary = self.ordinary.withColumn(
            output_col, lead(column).over(self._within(*self.keys))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        first_value = min_by(column, struct(*self.order))
        with_carry = self._carry(first_value, lead(_CARRY).over(self._across_slices()))
        window = self._within(_SLICE)
        has_next = lead(lit(True), 1, False).over(window)
        value = when(has_next, lead(column).over(window)).otherwise(col(_CARRY))
        return replace(
            self,
            ordinary=ordinary,
            sliced=with_carry.withColumn(output_col, value).drop(_CARRY),
        )

    def with_previous(self, value: Column, output_col: str) -> Self:
        """Add the last non-null ``value`` from the key's preceding rows, or null if none exists."""
        frame = (Window.unboundedPreceding, -1)
        last_non_null = last(value, ignorenulls=True)
        previous_in_key = last_non_null.over(
            self._within(*self.keys).rowsBetween(*frame)
        )
        ordinary = self.ordinary.withColumn(output_col, previous_in_key)
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        last_value = max_by(value, when(value.isNotNull(), struct(*self.order)))
        preceding_slices = self._across_slices().rowsBetween(*frame)
        with_carry = self._carry(
            last_value, last(_CARRY, ignorenulls=True).over(preceding_slices)
        )
        previous = coalesce(
            last_non_null.over(self._within(_SLICE).rowsBetween(*frame)), _CARRY
        )
        return replace(
            self,
            ordinary=ordinary,
            sliced=with_carry.withColumn(output_col, previous).drop(_CARRY),
        )

    def with_running_total(self, amount: Column, output_col: str) -> Self:
        """Add the cumulative sum of ``amount`` within each key. ``amount`` must not be null."""
        frame = (Window.unboundedPreceding, Window.currentRow)
        total = F.sum(amount)
        running_total = total.over(self._within(*self.keys).rowsBetween(*frame))
        ordinary = self.ordinary.withColumn(output_col, running_total)
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        slice_offset = F.sum(_CARRY).over(self._across_slices()) - col(_CARRY)
        with_carry = self._carry(total, slice_offset)
        value = col(_CARRY) + total.over(self._within(_SLICE).rowsBetween(*frame))
        return replace(
            self,
            ordinary=ordinary,
            sliced=with_carry.withColumn(output_col, value).drop(_CARRY),
        )

    def with_position(self, output_col: str) -> Self:
        """Add a 1-based row number within each key, as a bigint."""
        return self.with_running_total(lit(1), output_col)

    def rows(self) -> DataFrame:
        """Return all rows with the added window columns."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def _within(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @staticmethod
    def _across_slices() -> WindowSpec:
        return Window.partitionBy(f"{_SLICE}.key").orderBy(f"{_SLICE}.number")

    def _carry(self, agg_expr: Column, carry_expr: Column) -> DataFrame:
        """Aggregate each slice, evaluate ``carry_expr`` over the summaries and join it to the rows.

        The summaries are safe to broadcast: there are only a few per shuffle task for any input.
        """
        summaries = self.sliced.groupBy(_SLICE).agg(agg_expr.alias(_CARRY))
        return self.sliced.join(
            broadcast(summaries.withColumn(_CARRY, carry_expr)), _SLICE
        )
