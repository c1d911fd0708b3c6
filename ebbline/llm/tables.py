"""Helpers for reading corpus tables and materializing an operator's intermediate results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.llm.expressions import null_to_empty
from ebbline.sources.tables import table_path
from ebbline.sources.workspace import materialize

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), null_to_empty("text")
    )


def store(df: DataFrame, label: str, parent_dir: str | None = None) -> DataFrame:
    """Materialize a step's output to a scratch table and clean up its shuffle files.

    An operator's peak disk usage is then that of its largest step, not the sum of all steps.
    """
    with _override_spark_conf(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, label, parent_dir)


@contextmanager
def _override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
