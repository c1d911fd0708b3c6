"""Spark session settings that exercise large-scale code paths with small test data."""

from pyspark.sql import SparkSession

from ebbline.operators.skew import BROADCAST_BYTES, HEAVY_KEY_ROWS


def build_stress_session(spark: SparkSession, heavy_key_rows: int) -> SparkSession:
    """Create a session with broadcasts disabled, a low skew threshold and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(HEAVY_KEY_ROWS, heavy_key_rows)
    session.conf.set(BROADCAST_BYTES, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session
