"""Feature scaling that is fitted on training rows only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, stddev_pop, struct

SCALINGS = ("raw", "min_max", "standard")


@dataclass(frozen=True)
class Scaler:
    """Scaling statistics for one feature; all are None if there were no training rows."""

    minimum: float | None
    maximum: float | None
    mean: float | None
    deviation: float | None

    def scale(self, value: Column, scaling: str) -> Column:
        """Apply one of ``SCALINGS`` without clipping; constant features are null unless ``raw``."""
        if scaling not in SCALINGS:
            raise ValueError(f"the scaling must be one of {SCALINGS}, not {scaling!r}")
        if scaling == "raw":
            return value.cast("double")
        if self.minimum == self.maximum:
            return lit(None).cast("double")
        if scaling == "min_max":
            return (value - self.minimum) / (self.maximum - self.minimum)
        return (value - self.mean) / self.deviation


def fit_scalers(training_df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Fit a scaler for each column in a single pass over the training rows."""

    def aggregate_stats(name: str) -> Column:
        value = col(name).cast("double")
        return struct(F.min(value), F.max(value), avg(value), stddev_pop(value))

    stats_row = training_df.agg(*[aggregate_stats(name) for name in columns]).first()
    return {name: Scaler(*stats) for name, stats in zip(columns, stats_row)}


def scale_to_long_format(
    df: DataFrame, keys: Sequence[str], scalers: dict[str, Scaler]
) -> DataFrame:
    """Return one row per key and feature, with its ``raw_value``, ``min_max`` and ``z_score``."""
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            scaler.scale(col(name), "raw").alias("raw_value"),
            scaler.scale(col(name), "min_max").alias("min_max"),
            scaler.scale(col(name), "standard").alias("z_score"),
        )
        for name, scaler in scalers.items()
    ]
    return df.select(*keys, inline(array(*feature_structs)))
