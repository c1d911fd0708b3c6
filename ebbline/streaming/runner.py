"""Helpers for reading raw tables as streams and running queries over all available data."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ebbline.sources.files import is_folder
from ebbline.sources.outputs import OutputFolder
from ebbline.sources.schemas import SCHEMAS, as_ddl
from ebbline.sources.tables import read_table, table_path
from ebbline.sources.workspace import materialize, temporary_folder

BATCH_BYTES = 256 * 1024**3

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, batch_bytes: int
) -> DataFrame:
    """Read a raw table as a file stream using its declared schema.

    Each micro-batch reads as many whole files as fit in ``batch_bytes``, and always at least one.
    """
    read_table(spark, folder, table)
    path = table_path(folder, table)
    if not is_folder(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        path = table_path(folder, f"{{{table}}}")
    reader = spark.readStream.schema(as_ddl(SCHEMAS[table]))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def append_sink(df: DataFrame, folder: str, partition_col: str) -> DataStreamWriter:
    """Build a sink that appends each row to a partitioned Parquet table exactly once."""
    return (
        df.writeStream.format("parquet")
        .partitionBy(partition_col)
        .option("path", folder)
    )


def update_sink(
    agg_df: DataFrame, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a sink that passes the groups updated by each micro-batch to ``write_batch``.

    Rows carry the new totals rather than increments, so writing a batch is idempotent.
    """
    return agg_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: write_batch(df)
    )


def incremental_merge_sink(
    df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a sink that aggregates each micro-batch and passes it to ``merge_batch`` with its ID.

    The query is stateless. ``merge_batch`` adds the increments to stored tables and must apply
    each batch ID only once. It can read the increments repeatedly because they are materialized
    in a scratch table that survives executor loss.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(batch_df.sparkSession, "micro-batch") as temp_dir:
            merge_batch(
                materialize(aggregate_batch(batch_df), "increments", temp_dir), batch_id
            )

    return df.writeStream.foreachBatch(process_batch)


def run_until_caught_up(
    output: OutputFolder, sinks: Mapping[str, DataStreamWriter]
) -> None:
    """Run the named sinks concurrently from their checkpoints until all files are processed."""
    queries = []
    try:
        with _apply_default_conf(output.spark, _STATE_DEFAULTS):
            for name, sink in sinks.items():
                writer = sink.option(
                    "checkpointLocation", output.path("checkpoints", name)
                )
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
