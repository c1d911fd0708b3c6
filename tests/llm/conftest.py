"""Fixtures that build test documents."""

from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    "_cell",
    "_salt",
    "block",
    "copies",
    "doc",
    "kept",
    "label",
    "lot",
    "margin",
    "origin",
    "row",
    "score",
    "size",
    "spans",
    "text_sha256",
    "training",
    "values",
    "verdict",
    "words",
)


@pytest.fixture
def corpus(frame) -> Callable[..., DataFrame]:
    """Provide a function that builds documents from IDs, texts and optional sources.

    Extra columns are added to test for collisions with the operators' internal column names.
    """

    def build_corpus(rows: Sequence[tuple]) -> DataFrame:
        docs = frame("doc_id bigint, text string, source string", *rows)
        return docs.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))

    return build_corpus


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Return the sample document texts keyed by document ID."""
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
