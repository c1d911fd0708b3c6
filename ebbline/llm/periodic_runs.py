"""Detect and collapse periodic runs: consecutive repetitions of the same word sequence.

Every run has a period that is the longest Lyndon word at its position under one of two opposite
word orderings (Bannai et al., "The Runs Theorem", 2017). A text therefore has two candidates per
word, regardless of period. Each is extended right using the suffix tree of the text, and left using
that of the reversed text. To keep the trees small, each span that cannot be part of a run is
replaced with a single symbol.

Texts are processed independently, with no shuffle or broadcast. A task holds the trees of one text
at a time, using up to about 700 bytes per word. Words are split on whitespace and compared exactly.
Null text is treated as empty. Each row is processed on its own, regardless of its id.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from ebbline.llm.batches import map_values
from ebbline.llm.expressions import null_to_empty
from ebbline.llm.suffix_tree import CommonExtensions
from ebbline.llm.tables import select_id_and_text
from ebbline.llm.words import Words, window_hashes

# Sentinel that terminates a sequence of word ids and sorts before all of them in both orderings.
_END = -1

_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped bigint, collapsed string"
)


class Run(NamedTuple):
    """A maximal periodic span of words, with its smallest period."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` repetitions."""

    min_words: int = 24
    min_repeats: float = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum qualifying run length for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and collapsed ``text``.

    Runs are sorted by start and period. The collapsed text omits the ``n_dropped`` words that lie
    in a run after its first period, along with their trailing whitespace.
    """
    analyzed = select_id_and_text(docs).withColumn("found", _analyze_text(rule))
    text = coalesce("found.collapsed", "text").alias("text")
    return analyzed.select(
        "doc_id", "found.n_words", "found.runs", "found.n_dropped", text
    )


def collapse_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse each run in ``text`` to its first period, preserving all rows, columns and nulls."""
    return docs.withColumn("text", coalesce(_analyze_text(rule)["collapsed"], "text"))


def find_runs(words: Sequence[bytes], rule: RunRule) -> list[Run]:
    """Return the runs in one text that satisfy ``rule``, sorted by start and period."""
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    symbols, positions = _compact(word_ids, rule)
    return [
        run._replace(start=positions.item(run.start))
        for run in find_runs_with_suffix_trees(symbols, rule)
    ]


def find_runs_with_suffix_trees(text: np.ndarray, rule: RunRule) -> list[Run]:
    """Find runs by extending each position's longest Lyndon word both ways, under both orderings.

    A run's first Lyndon root starts less than one period into the run, so the suffix tree of the
    reversed text is only built if some candidate extends far enough to the right.
    """
    symbols, size = text.tolist(), len(text)
    if size < max(rule.min_words, 2):
        return []
    forward = CommonExtensions([*symbols, _END])
    orders = symbols, (text.max() - text).tolist()
    roots = [
        _find_candidate_roots(_lyndon_ends(ranks, forward), forward, rule)
        for ranks in orders
    ]
    starts, periods, right_extensions = np.concatenate(roots, axis=1)
    if not len(starts):
        return []

    backward = CommonExtensions([*reversed(symbols), _END])
    left_extensions = backward.of_pairs(size - starts, size - starts - periods)
    lengths = left_extensions + periods + right_extensions
    candidates = np.stack([starts - left_extensions, lengths, periods], axis=1)
    runs = set(map(Run._make, candidates[lengths >= rule.shortest(periods)].tolist()))
    return sorted(runs, key=lambda run: (run.start, run.period))


def _compact(symbols: np.ndarray, rule: RunRule) -> tuple[np.ndarray, np.ndarray]:
    """Return a shorter sequence with exactly the same runs, and each symbol's original position.

    A run without its first period equals the run without its last, so each of its words lies in a
    long window that occurs at least twice. Any other span can only terminate extensions, so it is
    replaced with one unique symbol. Hash collisions only make the compaction less effective.
    """
    width = max(1, math.floor(rule.min_words * (1 - 1 / rule.min_repeats)))
    hashes = window_hashes(symbols.view(np.uint64) + 1, width)
    order = hashes.argsort()
    repeats = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(symbols) + 1)
    is_repeated[order[repeats] + 1] = is_repeated[order[repeats + 1] + 1] = 1
    is_covered = np.convolve(is_repeated, np.ones(width))[: len(is_repeated)] > 0
    indices = np.flatnonzero(is_covered[1:] | is_covered[:-1])
    return (
        np.where(is_covered[indices + 1], symbols[indices], len(symbols) + indices),
        indices,
    )


def _find_candidate_roots(
    ends: Sequence[int], forward: CommonExtensions, rule: RunRule
) -> np.ndarray:
    """Return the starts, periods and right extensions of Lyndon words that may begin a run."""
    starts = np.arange(len(ends))
    ends = np.fromiter(ends, np.int64, len(ends))
    periods = ends - starts
    right_extensions = forward.of_pairs(starts, ends)
    candidates = np.flatnonzero(2 * periods + right_extensions > rule.shortest(periods))
    return np.array([candidates, periods[candidates], right_extensions[candidates]])


def _lyndon_ends(ranks: Sequence[int], extensions: CommonExtensions) -> list[int]:
    """Return the end of the longest Lyndon word at each position, i.e. the next smaller suffix."""
    ends, ranks = [0] * len(ranks), [*ranks, _END]
    for start in reversed(range(len(ends))):
        start_rank, end = ranks[start], start + 1
        while ranks[end] >= start_rank:
            if ranks[end] == start_rank:
                prefix_length = extensions.of_pair(start, end)
                if ranks[end + prefix_length] < ranks[start + prefix_length]:
                    break
            end = ends[end]
        ends[start] = end
    return ends


def _analyze_text(rule: RunRule) -> Column:
    """Build a struct column with the runs, word counts and collapsed form of ``text``.

    ``collapsed`` is null if there are no runs, to avoid sending unchanged text back to the JVM.
    """

    def analyze(text: bytes) -> tuple:
        words = text.split()
        runs = find_runs(words, rule)
        if not runs:
            return len(words), runs, 0, None
        is_dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            is_dropped[start + period : start + length] = True
        (collapsed,) = Words(pa.array([text])).texts_without(is_dropped)
        return len(words), runs, np.count_nonzero(is_dropped), collapsed

    return map_values(
        null_to_empty("text").cast("binary"), lambda: analyze, _RESULT_SCHEMA
    )
