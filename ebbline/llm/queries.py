"""Queries that run the operators on full tables in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, trim

from ebbline.llm.conversation_repair import repair_conversations, explode_repaired_turns
from ebbline.llm.credentials import (
    RULES,
    extract_labelled_tokens,
    generate_synthetic_credentials,
)
from ebbline.llm.decontamination import flag_contaminated
from ebbline.llm.exact_dedup import find_exact_duplicates
from ebbline.llm.expressions import assign_fold, collapse_whitespace
from ebbline.llm.language_model import score_documents
from ebbline.llm.mixing import MixConfig, cycled_weights, plan_mix
from ebbline.llm.near_dedup import find_near_duplicates
from ebbline.llm.periodic_runs import find_periodic_runs
from ebbline.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from ebbline.llm.quality import fit_quality, score_quality
from ebbline.llm.reports import build_span_report
from ebbline.llm.secret_scan import find_secrets, fit_secret_model
from ebbline.llm.substring_dedup import remove_repeated_passages
from ebbline.llm.tables import read_corpus_table
from ebbline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

MIX_CONFIG = MixConfig(cycled_weights((5, 2, 1)), volume=1.5, max_copies=2)

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# Folds held out from training for model evaluation.
_CLASSIFIER_TEST_FOLD = 0
_LANGUAGE_MODEL_TEST_FOLD = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(_read_documents(spark, data_dir), MIX_CONFIG)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, training on 80% of the corpus."""
    is_training = assign_fold(col("doc_id")) != _LANGUAGE_MODEL_TEST_FOLD
    return score_documents(_read_documents(spark, data_dir), is_training)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the core kinds."""
    kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return build_span_report(
        find_personal_data(_read_documents(spark, data_dir)), kinds
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for rule-based matches.

    Formats are learned from synthetic credentials in common formats and rule matches in the corpus.
    """
    docs = _read_documents(spark, data_dir)
    model = fit_secret_model(
        extract_labelled_tokens(docs).union(generate_synthetic_credentials(spark))
    )
    return build_span_report(find_secrets(docs, model), [rule.kind for rule in RULES])


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``."""
    return fit_toxicity(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scores = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _to_predictions(scores, TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates, and hash the remaining text."""
    digest = sha2(trim(collapse_whitespace(col("text"))), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with each run collapsed to one period."""
    return find_periodic_runs(_read_documents(spark, data_dir))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make roles alternate."""
    return explode_repaired_turns(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(docs, _read_training_labels(spark, data_dir, "quality"))
    return _to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return assign_fold(col("doc_id")) == _CLASSIFIER_TEST_FOLD


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", col(column).cast("int").alias("label"))


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
