"""A SparkSession factory with defaults tuned for these jobs. Any other session works as well."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Recording the Python call site of every column makes plans several times slower to build.
_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sparse features are tiny in a shuffle, but expand to hundreds of columns in downstream tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``conf`` and cluster settings override the SQL defaults."""
    builder = SparkSession.builder.appName("ebbline").config(map=_STARTUP_OPTIONS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(conf or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (conf or {}):
            spark.conf.set(key, value)
    return spark
