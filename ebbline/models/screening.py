"""Univariate feature screening by exact area under the ROC curve (AUC).

AUC is the fraction of (churned, retained) sample pairs in which the churned sample has the higher
value, with ties counting as half. To avoid a cross join, samples are counted per feature and value,
and a running total gives the number of retained samples below each value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count_if,
    inline,
    lit,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.operators.ordering import SkewAwareWindow

FEATURE_KEY = ["feature", "depth", "position"]

_CURVE_KEY = [*FEATURE_KEY, "part"]
_CLASSES = ("retained", "churned")

# The product of two counts can overflow a 64-bit integer.
_COUNT_TYPE = "decimal(18, 0)"


def value_counts(
    samples: DataFrame, array_columns: Sequence[str], depth: int
) -> DataFrame:
    """Count ``retained`` and ``churned`` samples per split (``part``), array element and ``value``.

    Null arrays contribute no samples. The arrays are sparse, so zeros are not exploded: a feature's
    zero count is its array's sample count minus the feature's non-zero count.
    """

    def to_sparse_entries(values: Column) -> Column:
        indexed = transform(
            values, lambda x, i: struct(i.alias("position"), x.alias("value"))
        )
        size_marker = struct(size(values).alias("position"), lit(None).alias("value"))
        return concat(
            F.filter(indexed, lambda entry: entry["value"] != 0), array(size_marker)
        )

    double_arrays = [
        col(name).cast("array<double>").alias(name) for name in array_columns
    ]
    unpivoted = samples.unpivot(["part", "churned"], double_arrays, "feature", "values")
    entries = unpivoted.select(
        "part", "churned", "feature", inline(to_sparse_entries(col("values")))
    )
    class_counts = (
        count_if(col("churned") == label).alias(name)
        for label, name in enumerate(_CLASSES)
    )
    entry_counts = entries.groupBy("part", "feature", "position", "value").agg(
        *class_counts
    )

    # A null value marks a row that counts whole arrays; its position holds the array size.
    position = col("position")
    value = col("value")
    zero_terms = transform(
        array_repeat(lit(0.0), position), lambda zero, i: _term(i, zero, 1)
    )
    adjustment_terms = array(_term(position, value, 1), _term(position, lit(0.0), -1))
    terms = inline(when(value.isNull(), zero_terms).otherwise(adjustment_terms))
    signed_counts = entry_counts.select(
        "part", "feature", lit(depth).alias("depth"), *_CLASSES, terms
    )
    class_totals = (F.sum(col("sign") * col(name)).alias(name) for name in _CLASSES)
    return signed_counts.groupBy(*_CURVE_KEY, "value").agg(*class_totals)


def compute_feature_auc(counts: DataFrame) -> DataFrame:
    """Compute ``samples`` and ``auc`` per feature and split; AUC is null if a class is absent."""
    cumulative = SkewAwareWindow.of(counts, _CURVE_KEY, ["value"]).with_running_total(
        col("retained"), "so_far"
    )
    retained, churned = (F.sum(name).cast(_COUNT_TYPE) for name in _CLASSES)
    doubled_sample_score = (2 * col("so_far") - col("retained")).cast(_COUNT_TYPE)
    doubled_score = col("churned").cast(_COUNT_TYPE) * doubled_sample_score
    auc = (
        try_divide(
            F.sum(doubled_score).cast("double"), (retained * churned).cast("double")
        )
        / 2
    )
    sample_count = F.sum(col("retained") + col("churned")).alias("samples")
    return cumulative.rows().groupBy(*_CURVE_KEY).agg(sample_count, auc.alias("auc"))


def rank_features(features: DataFrame, auc_scores: DataFrame) -> DataFrame:
    """Add train and test AUC to each feature and rank by the train AUC's distance from 0.5.

    The feature count is bounded by the catalog, so an unpartitioned window is safe.
    """
    by_split = auc_scores.groupBy(*FEATURE_KEY).pivot("part", ["train", "test"])
    split_metrics = by_split.agg(
        F.max("samples").alias("samples"), F.max("auc").alias("auc")
    )
    strength = F.round(F.abs(col("train_auc") - 0.5), 9)
    rank_window = Window.orderBy(
        strength.desc_nulls_last(), "depth", "feature", "category"
    )
    return features.join(split_metrics, FEATURE_KEY, "left").select(
        "feature",
        "depth",
        "category",
        *(zeroifnull(name).alias(name) for name in ("train_samples", "test_samples")),
        "train_auc",
        "test_auc",
        row_number().over(rank_window).alias("rank_no"),
    )


def _term(position: Column, value: Column, sign: int) -> Column:
    return struct(
        position.alias("position"), value.alias("value"), lit(sign).alias("sign")
    )
