"""Batch NumPy records into packets for shuffling, with one Spark row per sender-receiver pair.

At one row per word, word-level steps would shuffle many times the size of the corpus. They batch
their records by receiver instead, and Spark's ``groupBy`` and ``cogroup`` route the packets.
Responses are returned in request order, so they do not need to repeat any keys.

More groups means fewer records per packet. Packets too small to compress are sliced from a single
buffer with no per-packet Python call, so they never cost more than one row per record would.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

PACKET_SCHEMA = "receiver int, sender int, size bigint, packed binary, plain binary"

# A field with this name is mostly ascending, so it is delta-encoded.
_SORTED_FIELD = "key"

_MIN_COMPRESSION_SIZE = 32


def make_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine equal-length columns into a structured array of the given dtype."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def pack(records: np.ndarray) -> bytes:
    """Serialize records into a single compressed payload."""
    return _pack_runs(records, np.zeros(1, np.int64))[0]


def unpack(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records in a payload produced by ``pack``."""
    size = zstandard.frame_content_size(payload) // dtype.itemsize
    return _unpack_runs([payload], np.array([size]), dtype)


def send(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Build one packet per receiver. The records must be sorted by receiver."""
    receivers = receivers.astype(np.int32)
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    offsets = np.append(starts, len(records))
    packed = plain = pa.nulls(len(starts), pa.binary())
    if len(records) >= _MIN_COMPRESSION_SIZE * len(starts):
        packed = pa.array(_pack_runs(records, starts), pa.binary())
    else:
        buffers = (offsets * records.itemsize).astype(np.int32), records.tobytes()
        plain = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": np.full(len(starts), sender, np.int32),
            "size": np.diff(offsets),
            "packed": packed,
            "plain": plain,
        }
    )


def receive(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode one receiver's packets into records sorted by sender, and each record's sender."""
    ordered = packets.sort_by("sender")
    sizes = ordered["size"].to_numpy()
    is_packed = ordered["packed"].is_valid().to_numpy()
    records = _unpack_runs(
        ordered["packed"].drop_null().to_pylist(), sizes[is_packed], dtype
    )
    if not is_packed.all():
        plain = ordered["plain"].drop_null().combine_chunks()
        buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(plain)], plain), b"")[
            0
        ].as_py()
        insert_positions = np.repeat(np.cumsum(sizes * is_packed), sizes * ~is_packed)
        records = np.insert(records, insert_positions, np.frombuffer(buffer, dtype))
    return records, np.repeat(ordered["sender"].to_numpy(), sizes)


def send_per_row(df: DataFrame, make_packets: Callable[[dict], pa.Table]) -> DataFrame:
    """Apply ``make_packets`` to each row and return the resulting packets."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position in range(batch.num_rows):
                yield from make_packets(
                    batch.slice(position, 1).to_pylist()[0]
                ).to_batches()

    return df.mapInArrow(map_batches, PACKET_SCHEMA)


def address(group_id: int) -> pa.Array:
    """Return a group id as a single-element Arrow array."""
    return pa.array([group_id], pa.int32())


def group_by_address(
    df: DataFrame, id_col: str, n_groups: int | None = None
) -> GroupedData:
    """Group rows by a zero-based id, with one partition per group if ``n_groups`` is given.

    Pass ``n_groups`` for large groups, which hash partitioning would spread unevenly across tasks.
    """
    return (df.repartitionById(n_groups, id_col) if n_groups else df).groupBy(id_col)


def deliver(
    packets: DataFrame,
    df: DataFrame,
    id_col: str,
    handler: Callable[[dict, pa.Table], pa.Table],
    schema: str,
    n_groups: int | None = None,
) -> DataFrame:
    """Apply ``handler`` to each row and the packets addressed to its unique id in ``id_col``."""
    cogrouped = group_by_address(df, id_col, n_groups).cogroup(
        group_by_address(packets, "receiver", n_groups)
    )
    return cogrouped.applyInArrow(
        lambda row, inbox: handler(row.to_pylist()[0], inbox), schema
    )


def _pack_runs(records: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Compress each run of records, byte-shuffling first so unused high bytes compress away."""
    if _SORTED_FIELD in records.dtype.names and len(records):
        keys = records[_SORTED_FIELD]
        records = records.copy()
        records[_SORTED_FIELD][1:] -= keys[:-1]
        records[_SORTED_FIELD][starts] = keys[starts]
    byte_matrix = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    runs = map(slice, starts, [*starts[1:], len(records)])
    return [
        compressor.compress(np.ascontiguousarray(byte_matrix[run].T).ravel())
        for run in runs
    ]


def _unpack_runs(
    payloads: list[bytes], sizes: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    starts = np.cumsum(sizes) - sizes
    records = np.empty(sizes.sum(), dtype)
    byte_matrix = records.view(np.uint8).reshape(len(records), dtype.itemsize)
    decompressor = zstandard.ZstdDecompressor()
    for payload, start, size in zip(payloads, starts, sizes):
        planes = np.frombuffer(decompressor.decompress(payload), np.uint8)
        byte_matrix[start : start + size] = planes.reshape(dtype.itemsize, size).T
    if _SORTED_FIELD in dtype.names:
        sums = np.cumulative_sum(
            records[_SORTED_FIELD], dtype=dtype[_SORTED_FIELD], include_initial=True
        )
        records[_SORTED_FIELD] = sums[1:] - np.repeat(sums[starts], sizes)
    return records
