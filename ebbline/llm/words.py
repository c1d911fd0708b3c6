"""Vectorized word tokenization and hashing for Arrow text batches, with no per-word Python loop."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19

# Longer words are hashed individually, so one outlier cannot prolong the vectorized loop.
_MAX_SHORT_WORD_BYTES = 64

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# SplitMix64 constants.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two unsigned 64-bit values into a well-mixed, order-dependent hash."""
    mixed = first * _GOLDEN_RATIO + second
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_ranges(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    chunk_ids = lengths_to_offsets(lengths)[:-1] // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def pieces(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        for rows in chunk_ranges(batch["text"], chunk_bytes):
            yield batch[rows]


class Words:
    """Whitespace-tokenized texts, with words stored as UTF-8 byte ranges. Null texts have no words.

    ``counts`` holds each text's word count, and ``bounds`` the index of each text's first word.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self._offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        # Pad the buffer so an eight-byte read from the start of any word stays in bounds.
        self._bytes = np.frombuffer(b" ".join([*encoded, b" " * 8]), np.uint8)
        is_space = (self._bytes == 0x20) | (self._bytes - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self._offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def outer_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last byte of each word."""
        return self._bytes[self.starts], self._bytes[self.ends - 1]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        lengths = self.ends - self.starts
        salted = lengths.view(np.uint64) ^ np.uint64(xxhash.xxh64_intdigest(b"", seed))
        hashes = combine_hashes(
            salted, uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], block)
            pending = pending[bytes_left > 8]
        for word_index in pending:
            word_bytes = self._bytes[self.starts[word_index] : self.ends[word_index]]
            hashes[word_index] = xxhash.xxh3_64_intdigest(word_bytes, seed)
        return hashes

    def texts_without(self, remove_mask: np.ndarray) -> list[bytes]:
        """Return the texts with the masked words and their trailing whitespace removed."""
        text_ends = self._offsets[1:] - 1
        next_starts = np.append(self.starts[1:], len(self._bytes))
        span_ends = np.minimum(next_starts, np.repeat(text_ends, self.counts))
        deltas = np.zeros(len(self._bytes), np.int8)
        deltas[self.starts[remove_mask]] += 1
        deltas[span_ends[remove_mask]] -= 1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        text_spans = map(slice, self._offsets[:-1], text_ends)
        return [self._bytes[span][keep_mask[span]].tobytes() for span in text_spans]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding past the end.

    The window width doubles at each step, so the cost is logarithmic in ``width``.
    """
    windows = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        windows = combine_hashes(windows[:-step], windows[step:])
        current_width = current_width + step
    return windows
