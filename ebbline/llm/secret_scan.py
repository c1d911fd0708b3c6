"""Detect secrets using formats learned from labelled credentials.

One probabilistic automaton is fitted per label. A candidate's score is the log likelihood of its
best format minus that of the better of two null models: an ordinary corpus token, or a random
string over the same character classes. This detects keys without a preceding keyword, while
ignoring card numbers, long names and random ids. Rule matches are kept regardless of score.

The model's size is bounded by its training sample, and it is shipped with the tasks, so the scan
needs no shuffle. Span offsets are in code points, with an exclusive end. Null text is treated as
empty, and each row is scanned independently, regardless of its id. Without labelled credentials,
only the rules apply.
"""

import json
import math
import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, length, row_number, xxhash64

from ebbline.llm.automata import SIGNIFICANCE, Automaton, infer_automaton
from ebbline.llm.batches import map_values
from ebbline.llm.credentials import (
    CANDIDATE_PATTERN,
    CANDIDATE_PART_PATTERNS,
    ORDINARY,
    RULES,
)
from ebbline.llm.expressions import null_to_empty
from ebbline.operators.validation import collect_bounded

MAX_EXAMPLES = 1_000
MAX_EXAMPLE_CHARS = 256

# Span kind for secrets detected by a learned format rather than a rule.
BY_FORMAT = "format"

_SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, format: string, score: double>>"
)

_CHAR_CLASSES = tuple(
    map(frozenset, (string.digits, string.ascii_lowercase, string.ascii_uppercase))
)
_MEAN_RANDOM_LENGTH = 32


class Span(NamedTuple):
    """A detected secret, with its most likely ``format`` and the corresponding ``score``."""

    kind: str
    start: int
    end: int
    format: str | None
    score: float | None


@dataclass(frozen=True)
class SecretModel:
    """Automata for credential ``formats`` and for ``ordinary`` tokens, if any were seen.

    A candidate scoring at least ``threshold`` is a secret. The default corresponds to a likelihood
    ratio of about 22,000 to 1.
    """

    formats: Mapping[str, Automaton]
    ordinary: Automaton | None
    threshold: float = 10.0

    def judge(self, token: str) -> tuple[str | None, float | None]:
        """Return a token's most likely format and score, or (None, None) if no formats exist."""
        if not self.formats:
            return None, None
        fits = (
            (automaton.log_likelihood(token), name)
            for name, automaton in self.formats.items()
        )
        format_log_prob, name = max(fits)
        ordinary_log_prob = (
            self.ordinary.log_likelihood(token) if self.ordinary else -math.inf
        )
        return name, format_log_prob - max(
            ordinary_log_prob, _random_string_log_likelihood(token)
        )

    def spans_of(self, text: str) -> list[Span]:
        """Return the secret spans in ``text``, sorted by start offset and then by rule order."""
        rule_spans = [
            Span(rule.kind, *match.span(), *self.judge(match[rule.group]))
            for rule in RULES
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.shortest
        ]
        rule_spans.sort(key=lambda span: span.start)
        starts = [span.start for span in rule_spans]
        max_ends = list(accumulate((span.end for span in rule_spans), max, initial=0))
        format_spans = self._by_format(
            text, 0, len(text), (CANDIDATE_PATTERN, *CANDIDATE_PART_PATTERNS)
        )
        uncovered = [
            span
            for span in format_spans
            if span.end > max_ends[bisect_right(starts, span.start)]
        ]
        return sorted(rule_spans + uncovered, key=lambda span: span.start)

    def _by_format(
        self, text: str, start: int, end: int, patterns: Sequence[str]
    ) -> list[Span]:
        """Find format matches in a range, keeping a candidate or its parts by highest score."""
        if not (patterns and self.formats):
            return []
        spans = []
        for candidate in re.compile(patterns[0], re.ASCII).finditer(text, start, end):
            full_span = Span(BY_FORMAT, *candidate.span(), *self.judge(candidate[0]))
            part_patterns = () if candidate[0].isalnum() else patterns[1:]
            parts = self._by_format(text, *candidate.span(), part_patterns)
            if full_span.score >= max(
                (part.score for part in parts), default=self.threshold
            ):
                spans.append(full_span)
            else:
                spans += parts
        return spans


def fit_secret_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_chars: int = MAX_EXAMPLE_CHARS,
    significance: float = SIGNIFICANCE,
) -> SecretModel:
    """Infer an automaton for each ``label`` from its ``value`` rows, each label in its own task.

    Each label is trained on up to ``max_examples`` distinct values, sampled by hash, of at most
    ``max_example_chars`` characters. Rows with nulls are dropped. The ``ORDINARY`` label marks
    non-credentials. The model stores counts derived from the values, so it is just as sensitive.
    """

    def fit_automaton(examples: pa.Table) -> pa.Table:
        states = infer_automaton(examples["value"].to_pylist(), significance).states
        return pa.table(
            {"label": examples["label"][:1], "states": [json.dumps(states)]}
        )

    values = labelled.select("label", "value").dropna()
    sample_window = Window.partitionBy("label").orderBy(xxhash64("value"), "value")
    sample = (
        values.filter(length("value").between(1, max_example_chars))
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= max_examples)
    )
    inferred = sample.groupBy("label").applyInArrow(
        fit_automaton, "label string, states string"
    )
    automata = {
        label: Automaton(json.loads(states))
        for label, states in sorted(
            collect_bounded(inferred, "labels of credentials", limit=1_000)
        )
    }
    ordinary = automata.pop(ORDINARY, None)
    return SecretModel(automata, ordinary)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id`` and detected secret ``spans``.

    Each span has a ``kind``, ``start``, ``end``, ``format`` and ``score``.
    """
    return docs.select("doc_id", _map_text(model.spans_of, _SPANS_TYPE).alias("spans"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlaps. Null texts stay null."""

    def redact(text: str) -> str | None:
        spans = model.spans_of(text)
        return (
            placeholder.join(_iter_text_outside_spans(text, spans)) if spans else None
        )

    return docs.withColumn("text", coalesce(_map_text(redact, "string"), "text"))


def _iter_text_outside_spans(text: str, spans: Sequence[Span]) -> Iterator[str]:
    """Yield the text segments outside ``spans``, which must be sorted by start and may overlap."""
    offset = 0
    for span in spans:
        if span.start >= offset:
            yield text[offset : span.start]
        offset = max(offset, span.end)
    yield text[offset:]


def _random_string_log_likelihood(token: str) -> float:
    """Return a token's log likelihood as a uniform random string over its character classes."""
    chars = set(token)
    alphabet = chars.union(
        *(char_class for char_class in _CHAR_CLASSES if char_class & chars)
    )
    char_log_prob = math.log1p(-1 / _MEAN_RANDOM_LENGTH) - math.log(
        max(len(alphabet), 1)
    )
    return len(token) * char_log_prob - math.log(_MEAN_RANDOM_LENGTH)


def _map_text(function: Callable[[str], object], return_type: str) -> Column:
    return map_values(null_to_empty("text"), lambda: function, return_type)
