"""Running totals within keys of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct


def with_exclusive_prefix_sum(
    rows: DataFrame,
    amount: str,
    name: str,
    *,
    keys: Sequence[str],
    levels: Sequence[str],
    ties: Sequence[str],
    narrow: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``amount`` over a key's earlier rows, in order of ``levels``, then ``ties``.

    Rows that agree on the keys and levels form a cell. Where a cell starts follows from the cells'
    totals, which are summed up in the same way, one level higher. So no window spans more than
    one cell's rows, or the distinct values of one level. If the same rows can be read more cheaply
    with fewer columns, pass those as ``narrow`` for the totals.
    """
    # If the sides of the join differed in nullability, it would cast its key, and the window could
    # not share its shuffle.
    cell = struct(*keys, *levels).cast(
        rows.select(*keys, *levels).schema.simpleString()
    )
    placed = rows.withColumn("_cell", cell)
    earlier = (
        Window.partitionBy("_cell")
        .orderBy(*ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = coalesce(F.sum(amount).over(earlier), lit(0))
    exact_type = rows.schema[amount].dataType
    if levels:
        grouped = (rows if narrow is None else narrow).groupBy(*keys, *levels)
        cells = grouped.agg(F.sum(amount).cast(exact_type).alias(amount))
        starts = with_exclusive_prefix_sum(
            cells, amount, name, keys=keys, levels=levels[:-1], ties=levels[-1:]
        )
        starts = starts.select(cell.alias("_cell"), col(name).alias("_start"))
        placed = placed.join(starts, "_cell")
        total = total.cast(exact_type) + col("_start")
    return placed.withColumn(name, total.cast(exact_type)).drop("_cell", "_start")
