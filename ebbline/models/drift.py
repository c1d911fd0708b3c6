"""Feature drift relative to a model's training distribution.

Features are keyed by ``feature`` name and ``category``, which is empty for a plain column.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    log,
    size,
    when,
    zip_with,
)

from ebbline.functions.vectors import array_sum, string_array
from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.skew import lookup
from ebbline.sources.workspace import materialize

FEATURE_KEY = ["feature", "category"]

_QUANTILES = 10

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_BIN_SHARE = 0.0001


def value_counts(samples: DataFrame, features: Sequence[tuple[str, str]]) -> DataFrame:
    """Count ``sessions`` per month, feature and ``value``.

    Each sample has a ``month`` and an ``entries`` array of feature values. Zeros may be omitted:
    their counts are derived by subtraction, which avoids shuffling them.
    """
    grouped_entries = samples.select("month", inline("entries")).groupBy(
        "month", *FEATURE_KEY, "value"
    )
    counts = materialize(
        grouped_entries.agg(F.count("*").alias("sessions")), "value-counts"
    )
    key_arrays = (
        string_array(values).alias(name)
        for name, values in zip(FEATURE_KEY, zip(*features))
    )
    monthly_totals = samples.groupBy("month").agg(F.count("*").alias("sessions"))
    zero_counts = (
        monthly_totals.select("month", inline(arrays_zip(*key_arrays)), "sessions")
        .unionByName(counts.drop("value").withColumn("sessions", -col("sessions")))
        .groupBy("month", *FEATURE_KEY, lit(0.0).alias("value"))
        .agg(F.sum("sessions").alias("sessions"))
    )
    return counts.unionByName(
        materialize(zero_counts.filter(col("sessions") > 0), "zero-counts")
    )


def population_stability(counts: DataFrame, last_baseline_month: date) -> DataFrame:
    """Compute each feature's PSI for each post-baseline month, binned by the baseline's deciles."""
    in_baseline = col("month") <= last_baseline_month
    cut_points = materialize(_cut_points(counts.filter(in_baseline)), "cut-points")
    bin_index = size(F.filter("cuts", lambda cut: cut < col("value")))
    bin_counts = [
        F.sum(when(col("bin") == n, col("sessions"))) for n in range(_QUANTILES)
    ]
    shares = [
        greatest(count / F.sum("sessions"), lit(_MIN_BIN_SHARE)) for count in bin_counts
    ]
    histograms = materialize(
        lookup(counts, cut_points, FEATURE_KEY, "inner", spread_by="value")
        .withColumns({"bin": bin_index, "bins": size("cuts") + 1})
        .groupBy(when(~in_baseline, col("month")).alias("month"), *FEATURE_KEY, "bins")
        .agg(F.sum("sessions").alias("sessions"), array(*shares).alias("shares")),
        "histograms",
    )
    baseline = histograms.filter("month IS NULL").select(
        *FEATURE_KEY, col("shares").alias("expected")
    )
    psi_terms = zip_with("shares", "expected", lambda q, p: (q - p) * log(q / p))
    with_baseline = histograms.filter("month IS NOT NULL").join(baseline, FEATURE_KEY)
    return with_baseline.select(
        "month", *FEATURE_KEY, "sessions", "bins", array_sum(psi_terms).alias("psi")
    )


def _cut_points(counts: DataFrame) -> DataFrame:
    """Return the values at which each feature's cumulative count first reaches a new decile."""
    frequencies = materialize(
        counts.groupBy(*FEATURE_KEY, "value").agg(F.sum("sessions").alias("own")),
        "values",
    )
    totals = frequencies.groupBy(*FEATURE_KEY).agg(F.sum("own").alias("total"))
    cumulative = SkewAwareWindow.of(
        frequencies, FEATURE_KEY, ["value"]
    ).with_running_total(col("own"), "so_far")

    def to_decile(count_expr: str) -> Column:
        return expr(f"least({_QUANTILES} * ({count_expr}) div total, {_QUANTILES - 1})")

    with_totals = lookup(
        cumulative.rows(), totals, FEATURE_KEY, "inner", spread_by="value"
    )
    boundaries = with_totals.filter(to_decile("so_far") > to_decile("so_far - own"))
    return boundaries.groupBy(*FEATURE_KEY).agg(collect_list("value").alias("cuts"))
