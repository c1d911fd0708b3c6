"""Walk-forward validation and ROC AUC evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.concurrency import run_concurrently
from ebbline.functions.months import MonthRange, shift_month
from ebbline.models.logistic import LogisticModel
from ebbline.models.scaling import SCALINGS, fit_scalers
from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.views import USER_MONTH
from ebbline.settings import FIRST_MONTH, FOLDS, LAST_TRAINING_MONTH, TEST_LEAD_MONTHS

# A sequence spans two months, so the first complete one ends in the second month of data.
FIRST_SEQUENCE_MONTH = shift_month(FIRST_MONTH, 1)


@dataclass(frozen=True)
class Fold:
    """A range of training months and a later test month."""

    number: int
    training: MonthRange
    test_month: date

    def split(self) -> Column:
        """Label each sample ``train`` or ``test`` by month, or null if it is outside the fold."""
        is_test = col("month") == self.test_month
        return when(self.training.covers("month"), "train").when(is_test, "test")


def expanding_window_folds(
    num_folds: int = FOLDS, first_cutoff: date = LAST_TRAINING_MONTH
) -> list[Fold]:
    """Build folds that each add one training month. The first trains through ``first_cutoff``."""
    cutoffs = MonthRange.of_length(first_cutoff, num_folds)
    return [
        Fold(
            n,
            MonthRange.through(FIRST_SEQUENCE_MONTH, cutoff),
            shift_month(cutoff, TEST_LEAD_MONTHS),
        )
        for n, cutoff in enumerate(cutoffs, start=1)
    ]


def assign_folds(samples: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each sample into one row per fold that uses it, adding ``fold`` and ``split``."""
    assignments = [
        struct(lit(f.number).alias("fold"), f.split().alias("split")) for f in folds
    ]
    return samples.select(inline(array(*assignments)), "*").filter(
        col("split").isNotNull()
    )


def walk_forward(
    samples: DataFrame, feature_cols: Sequence[str], folds: Sequence[Fold]
) -> DataFrame:
    """Score each fold's test samples, returning a ``probability`` per feature ``scaling`` method.

    Scalers and models are fitted only on their fold's training months.
    """

    def score_fold(fold: Fold) -> DataFrame:
        train_samples = samples.filter(fold.training.covers("month"))
        scalers = fit_scalers(train_samples, feature_cols)
        scores = []
        for scaling in SCALINGS:
            features = {
                n: zeroifnull(s.scale(col(n), scaling)) for n, s in scalers.items()
            }
            probability = LogisticModel.fit(train_samples, features).probability(
                features
            )
            scores.append(
                struct(lit(scaling).alias("scaling"), probability.alias("probability"))
            )
        return samples.filter(col("month") == fold.test_month).select(
            lit(fold.number).alias("fold"),
            *USER_MONTH,
            "churned",
            inline(array(*scores))
        )

    results = run_concurrently(
        samples.sparkSession, *[partial(score_fold, fold) for fold in folds]
    )
    predictions = reduce(lambda acc, df: acc.unionByName(df), results)
    return predictions.select("fold", "scaling", *USER_MONTH, "churned", "probability")


def evaluate_auc(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the sample count, churn rate and exact ROC AUC for each group.

    AUC is the probability that a churned sample scores higher than a retained one, with ties
    counting as half. It is null unless both classes are present.
    """
    churned = col("churned")
    retained = col("retained")
    score_counts = predictions.groupBy(*group_cols, "probability").agg(
        F.sum(churned).alias("churned"), F.sum(1 - churned).alias("retained")
    )
    cumulative = SkewAwareWindow.of(
        score_counts, group_cols, ["probability"]
    ).with_running_total(retained, "retained_upto")
    u_statistic = F.sum(churned * (col("retained_upto") - retained / 2))
    sample_count = F.sum(churned + retained)
    return (
        cumulative.rows()
        .groupBy(*group_cols)
        .agg(
            sample_count.alias("samples"),
            (F.sum(churned) / sample_count).alias("churn_rate"),
            try_divide(try_divide(u_statistic, F.sum(churned)), F.sum(retained)).alias(
                "auc"
            ),
        )
    )
