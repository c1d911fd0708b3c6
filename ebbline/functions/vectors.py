"""Column expressions for per-category vectors.

A session uses only a few of the roughly 90 categories. Vectors are therefore shuffled in sparse
form, as lists of positions and values, and converted to dense arrays only in a job's last step.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    coalesce,
    lit,
    map_from_arrays,
    transform,
    when,
)


def string_array(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return lit(list(values)).cast("array<string>")


def position_in(values: Sequence[str], value: Column) -> Column:
    """Return the 1-based position of ``value`` in ``values``, or null if not found."""
    position = array_position(string_array(values), value).cast("int")
    return when(position > 0, position)


def array_sum(values: Column) -> Column:
    """Return the sum of an array's elements as a double."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def dense_vector(positions: Column, values: Column, size: int) -> Column:
    """Expand a sparse vector to ``size`` zero-filled entries. Positions are 1-based and unique."""
    # array_repeat builds the map once; referencing it in the lambda would rebuild it per element.
    repeated_map = array_repeat(map_from_arrays(positions, values), size)
    return transform(repeated_map, lambda sparse, i: coalesce(sparse[i + 1], lit(0)))
