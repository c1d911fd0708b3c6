"""Shingle sets, bottom-k sketches and Jaccard similarity matching.

Each set is a sorted array of 64-bit shingle hashes, so its sketch is its first k elements.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.words import Words, lengths_to_offsets, window_hashes


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Sketches are only a prefilter to avoid exact comparisons. ``miss_chance`` bounds their false
    negative probability for a pair exactly at the threshold; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_chance: float = 1e-9

    @cached_property
    def fewest_agreeing(self) -> int:
        """Minimum number of shared hashes in a full union sketch, derived from the binomial tail."""
        k, p = self.sketch_size, self.percent / 100
        pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(1, sum(tail <= self.miss_chance for tail in accumulate(pmf)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle set of each text after ASCII lowercasing.

        A text that has words, but fewer than ``shingle_words``, produces a single shingle.
        """
        words = Words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad between texts so a short text's only window does not extend into the next text.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        shingles = window_hashes(padded, self.shingle_words).view(np.int64)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        return [
            _distinct(shingles[start : start + n]) for start, n in zip(starts, counts)
        ]

    def partners(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the indices of sets matching ``query``, prefiltered by sketch, then verified."""
        if not candidates:
            return np.zeros(0, np.int64)
        indices = np.flatnonzero(self._pass_estimate(query, candidates))
        if not len(indices):
            return indices
        sizes = np.array([len(candidates[i]) for i in indices])
        _, in_both = _search_sorted(
            np.concatenate([candidates[i] for i in indices]), query
        )
        n_shared = np.add.reduceat(
            in_both, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return indices[100 * n_shared >= self.percent * (len(query) + sizes - n_shared)]

    def _pass_estimate(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of candidates that share enough of the union's k smallest hashes."""
        k = self.sketch_size
        query_sketch = query[:k]
        sketches = [candidate[:k] for candidate in candidates]
        sizes = np.array([len(sketch) for sketch in sketches])
        offsets = lengths_to_offsets(sizes)
        query_rank, in_both = _search_sorted(np.concatenate(sketches), query_sketch)
        cum_unmatched = lengths_to_offsets(~in_both)
        union_rank = (
            query_rank
            + cum_unmatched[:-1]
            - np.repeat(cum_unmatched[offsets[:-1]], sizes)
        )
        n_shared = np.add.reduceat(
            in_both & (union_rank < k), offsets[:-1], dtype=np.int64
        )
        union_sizes = len(query_sketch) + np.diff(cum_unmatched[offsets])
        is_exact = union_sizes < k
        return np.where(
            is_exact,
            100 * n_shared >= self.percent * union_sizes,
            n_shared >= self.fewest_agreeing,
        )


def to_list_array(sets: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert shingle sets to an Arrow list array."""
    offsets = pa.array(lengths_to_offsets([len(values) for values in sets]), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets))


def from_list_array(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column to shingle sets. Inverse of ``to_list_array``."""
    values = pc.list_flatten(column).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(column).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets)]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _search_sorted(
    values: np.ndarray, sorted_set: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in ``sorted_set`` and whether it is present."""
    indices = np.searchsorted(sorted_set, values)
    return indices, sorted_set.take(indices, mode="clip") == values
