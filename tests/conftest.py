"""Shared fixtures for Spark sessions, sample data and generated test tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ebbline.session import build_session
from ebbline.sources.tables import literal_table
from ebbline.sources.workspace import release_scratch
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables
from tests.support.sessions import build_stress_session

# Test queries are too short-lived to benefit from the JVM's optimising JIT compiler.
_JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_JIT_OPTIONS,
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.ui.retainedExecutions": "200",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch(session)


@pytest.fixture
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that disables broadcasts and treats keys with over ten rows as skewed."""
    return build_stress_session(spark, heavy_key_rows=10)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample data at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables in which one user has a third of the rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Provide a function that writes raw tables and returns their directory. Each call appends."""
    return lambda **rows_by_table: write_tables(tmp_path / "data", **rows_by_table)


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Provide a function that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: literal_table(spark, rows, schema)
