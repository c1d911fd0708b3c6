"""Brute-force reference implementation of periodic run detection."""

import hashlib
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def find_runs_brute_force(
    words: Sequence, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return (start, length, period) for each run, keeping the smallest period for each span."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_repeat = word_ids[period:] == word_ids[:-period]
        edges = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def expected_report(words: Sequence[str]) -> tuple:
    """Return the expected run report row, excluding ``doc_id``."""
    runs = find_runs_brute_force(words)
    dropped_indices = {
        start + i for start, length, period in runs for i in range(period, length)
    }
    top_run = min(
        runs, key=lambda run: (-Fraction(*run[1:]), run[0], run[2]), default=None
    )
    texts_to_hash = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for i, word in enumerate(words) if i not in dropped_indices),
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts_to_hash),
        len(dropped_indices),
    )
