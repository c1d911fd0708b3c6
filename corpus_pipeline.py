"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate and mix.

Each stage reads the previous stage's output and is materialised as Parquet in the shared scratch
directory. All stages but the last are filters that leave the remaining rows unchanged, including
any extra columns. An empty input produces an empty result.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm.decontamination import drop_contaminated
from ebbline.llm.exact_dedup import drop_exact_duplicates
from ebbline.llm.mixing import mix_sources
from ebbline.llm.near_dedup import drop_near_duplicates
from ebbline.llm.queries import MIX_CONFIG, TOXICITY_THRESHOLD, toxicity_model
from ebbline.llm.tables import read_corpus_table, store
from ebbline.llm.toxicity import drop_toxic
from ebbline.session import build_session
from ebbline.sources.workspace import release_scratch


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``data_dir``. Keep null texts."""
    return drop_toxic(docs, toxicity_model(spark, data_dir), TOXICITY_THRESHOLD)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, and all rows with no words or no id."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps with the benchmark in ``data_dir``. Keep null texts."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows by source weight, numbering each row's copies in ``copy_no``.

    Null is treated as a separate source, and duplicate rows are sampled individually.
    """
    return mix_sources(docs, MIX_CONFIG)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline, write the training mix and clean up scratch tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the mix")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.out_dir)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
