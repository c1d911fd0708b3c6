"""Column expressions for rounding and normalisation."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, rint, stddev_pop, stddev_samp, try_divide, when


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale by a power of ten, round to the nearest integer with ties to even, and scale back.

    This matches NumPy, so results agree with what analysts compute in pandas. Spark's built-in
    rounding functions operate on decimal digits and occasionally give different results.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return round_half_even(try_divide(part, total) * 100, 2)


def z_score(value: Column, window: WindowSpec, *, sample: bool = False) -> Column:
    """Return the z-score within the window, or null if all its values are equal."""
    stddev = stddev_samp(value) if sample else stddev_pop(value)
    has_variance = F.max(value).over(window) > F.min(value).over(window)
    return when(has_variance, (value - avg(value).over(window)) / stddev.over(window))


def min_max(value: Column, window: WindowSpec) -> Column:
    """Min-max scale to [0, 1] within the window, or return null if all its values are equal."""
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    return try_divide(value - min_value, max_value - min_value)
