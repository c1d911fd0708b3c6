"""Helpers for applying Python functions to Arrow batches."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_DIGEST_TYPE = pa.struct({"key": pa.int64(), "sha256": pa.string()})
_DIGESTS_PER_BATCH = 10_000


def map_values(
    values: Column, mapper_factory: Callable[[], Callable], return_type: str
) -> Column:
    """Map a column with a function created once per task. ``return_type`` is a SQL type string.

    Values are converted to Python objects one at a time to avoid copying a whole batch of long
    texts.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            yield pa.array([mapper(value.as_py()) for value in batch], arrow_type)

    return apply(values)


def compute_ordered_digests(chunks: DataFrame, separator: str) -> DataFrame:
    """Compute a ``sha256`` per bigint ``key`` over its ``text``, concatenated in ``place`` order.

    A digest cannot be split across tasks, but chunks are hashed incrementally, so the concatenated
    text is never materialised.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["key"].to_pylist(), batch["text"])
        )
        for key, group in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for i, (_, text) in enumerate(group):
                digest.update(f"{separator if i else ''}{text.as_py()}".encode())
            yield key, digest.hexdigest()

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, _DIGEST_TYPE))

    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "place")
    return sorted_chunks.mapInArrow(iter_digest_batches, "key bigint, sha256 string")
