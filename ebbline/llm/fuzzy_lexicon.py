"""Fuzzy matching of lexicon terms using Levenshtein automata over a trie.

A state of the product automaton is a set of trie nodes, each with its minimum edit distance from
the input read so far. States are built lazily and cached in a transition table, so all words in a
batch advance together, one letter per array lookup, and most are rejected after a few letters.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ebbline.llm.words import lengths_to_offsets

# Marks a term as a stem, which matches any word with that prefix.
SUFFIX_WILDCARD = "*"

# Minimum term lengths at which one and two edits are allowed, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 9)

# Symbols used to obfuscate words: a homoglyph replaces the letter it resembles, a mask any letter.
_HOMOGLYPHS = {"@": "a", "!": "i", "$": "s"}
_MASK_CHARS = "*#"
_MAX_CONSECUTIVE_SYMBOLS = 2

_DEAD, _START, _UNBUILT = 0, 1, -1
_ROOT = 0

# A trie node, and the letter required next to complete a pending transposition, if any.
_TrieState = tuple[int, str | None]


class Match(NamedTuple):
    """A matched word, with its ``text`` index, span, ``term`` index and edit distance."""

    text: int
    start: int
    end: int
    term: int
    edits: int


def allowed_edits(term: str) -> int:
    """Return the maximum number of insertions, deletions, substitutions or adjacent transpositions.

    Stems must match exactly.
    """
    return (
        0
        if term.endswith(SUFFIX_WILDCARD)
        else sum(len(term) >= n for n in _EDIT_LENGTH_THRESHOLDS)
    )


class FuzzyLexicon:
    """Case-insensitive matcher of lowercase terms against alphanumeric runs.

    A run is also tried together with runs joined to it by symbols, as in ``cr@zy`` or ``cr*zy``,
    and with a leading homoglyph, as in ``$illy``. The candidate with the fewest edits is used.
    """

    def __init__(self, terms: Sequence[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._terms: dict[int, tuple[int, int]] = {}
        self._endings: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._add(term_id, term)
        self._longest = max(map(len, terms), default=0) + len(_EDIT_LENGTH_THRESHOLDS)

        self._letters = ["", *sorted(set("".join(terms)) - {SUFFIX_WILDCARD})]
        all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._is_in_word = np.strings.isalnum(all_chars)
        self._alphabet = np.zeros(len(all_chars), np.uint16)
        for letter_id, letter in enumerate(self._letters):
            case_variants = [
                ord(char) for char in (letter, letter.upper()) if len(char) == 1
            ]
            self._alphabet[case_variants], self._is_in_word[case_variants] = (
                letter_id,
                True,
            )
        for symbol, letter in _HOMOGLYPHS.items():
            if symbol not in self._letters:
                self._alphabet[ord(symbol)] = self._alphabet[ord(letter)]

        initial_state: dict[_TrieState, int] = {}
        self._reach(_ROOT, 0, initial_state)
        self._states = [frozenset(), frozenset(initial_state.items())]
        self._numbers = {state: state_id for state_id, state in enumerate(self._states)}
        self._accepted: list[tuple[int, int] | None] = [None, None]
        self._edits = np.zeros(0)
        self._table = np.full((64, len(self._letters)), _UNBUILT, np.int32)

    def find(self, texts: Sequence[str]) -> Iterator[Match]:
        """Yield matches in order, each with its closest term. Ties go to the earliest term."""
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        encoded = " ".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
        starts, ends, final_states = self._accepted_words(
            np.frombuffer(encoded, np.uint32)
        )
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        match_columns = (
            text_ids,
            starts - offsets[text_ids],
            ends - offsets[text_ids],
            final_states,
        )
        for text_id, start, end, state in zip(
            *(column.tolist() for column in match_columns)
        ):
            edits, term_id = self._accepted[state]
            yield Match(text_id, start, end, term_id, edits)

    def _accepted_words(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offsets, end offsets and final states of the matching words."""
        letter_ids = self._alphabet.take(code_points)
        boundaries = np.flatnonzero(
            np.diff(self._is_in_word.take(code_points), prepend=False)
        )
        starts, ends = boundaries[0::2], boundaries[1::2]
        final_states = self._run(letter_ids, starts, ends)

        def update_best_matches(
            runs: np.ndarray, new_starts: np.ndarray, new_ends: np.ndarray
        ) -> None:
            states = self._run(letter_ids, new_starts, new_ends)
            edits = self._edits_by_state()
            is_closer = edits[states] < edits[final_states[runs]]
            for column, new_values in (
                (starts, new_starts),
                (ends, new_ends),
                (final_states, states),
            ):
                column[runs[is_closer]] = new_values[is_closer]

        first, last = _find_joined_runs(code_points, starts, ends)
        has_prefix = np.isin(
            code_points[starts - 1], [ord(symbol) for symbol in _HOMOGLYPHS]
        )
        prefixed = np.flatnonzero(has_prefix)
        prefix_starts = starts - has_prefix
        chain_ends = ends[last]
        chain_spans = [
            (first, starts[first], chain_ends),
            (first, prefix_starts[first], chain_ends),
        ]
        for spans in (
            (prefixed, prefix_starts[prefixed], ends[prefixed]),
            *chain_spans,
        ):
            if len(spans[0]):
                update_best_matches(*spans)
        matched = np.flatnonzero(np.isfinite(self._edits_by_state())[final_states])
        max_previous_end = np.maximum.accumulate(np.append(0, ends[matched]))[:-1]
        matched = matched[starts[matched] >= max_previous_end]
        return starts[matched], ends[matched], final_states[matched]

    def _edits_by_state(self) -> np.ndarray:
        """Return each state's edit distance to its term, or infinity for non-accepting states."""
        new_edits = [
            best[0] if best else np.inf for best in self._accepted[len(self._edits) :]
        ]
        self._edits = np.append(self._edits, new_edits)
        return self._edits

    def _run(
        self, letter_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each word's final state. States no longer change beyond the longest term."""
        final_states = np.full(len(starts), _START, np.int32)
        active = np.arange(len(starts))
        for step in range(self._longest + 1):
            if not len(active):
                break
            states = final_states[active]
            inputs = letter_ids[starts[active] + step]
            next_states = self._table[states, inputs]
            unbuilt = np.flatnonzero(next_states == _UNBUILT)
            for state, letter_id in set(
                zip(states[unbuilt].tolist(), inputs[unbuilt].tolist())
            ):
                self._build(state, letter_id)
            next_states[unbuilt] = self._table[states[unbuilt], inputs[unbuilt]]
            final_states[active] = next_states
            active = active[next_states != _DEAD]
            active = active[starts[active] + step + 1 < ends[active]]
        return final_states

    def _build(self, state: int, letter_id: int) -> None:
        reached: dict[_TrieState, int] = {}
        for (node, pending), edits in self._states[state]:
            if pending is None:
                self._read(self._letters[letter_id], node, edits, reached)
            elif pending == self._letters[letter_id]:
                self._reach(node, edits, reached)
        next_state = self._number(frozenset(reached.items()))
        self._table[state, letter_id] = next_state

    def _read(
        self, letter: str, node: int, edits: int, reached: dict[_TrieState, int]
    ) -> None:
        """Consume a letter as an insertion, match, substitution or start of a transposition."""
        self._reach(node, edits + (self._endings.get(node) != node), reached)
        for expected, child in self._children[node].items():
            if expected == letter:
                self._reach(child, edits, reached)
            else:
                self._reach(child, edits + 1, reached)
                if letter in self._children[child]:
                    self._note(
                        (self._children[child][letter], expected), edits + 1, reached
                    )

    def _reach(self, node: int, edits: int, reached: dict[_TrieState, int]) -> None:
        """Record a node and the descendants reachable by deletions (its epsilon closure)."""
        if self._note((node, None), edits, reached):
            if node in self._endings:
                self._reach(self._endings[node], edits, reached)
            for child in self._children[node].values():
                self._reach(child, edits + 1, reached)

    def _note(
        self, trie_state: _TrieState, edits: int, reached: dict[_TrieState, int]
    ) -> bool:
        """Record a trie state if ``edits`` is within its subtree's budget and a new minimum."""
        is_better = edits <= self._budgets[trie_state[0]] and edits < reached.get(
            trie_state, edits + 1
        )
        if is_better:
            reached[trie_state] = edits
        return is_better

    def _number(self, state: frozenset[tuple[_TrieState, int]]) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            resolved = [
                (node, edits) for (node, pending), edits in state if pending is None
            ]
            terminals = [
                (edits, *self._terms[node])
                for node, edits in resolved
                if node in self._terms
            ]
            matches = [
                (edits, term_id)
                for edits, term_id, budget in terminals
                if edits <= budget
            ]
            self._accepted.append(min(matches, default=None))
            if len(self._states) > len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNBUILT)]
                )
        return self._numbers[state]

    def _add(self, term_id: int, term: str) -> None:
        node, budget = _ROOT, allowed_edits(term)
        self._budgets[_ROOT] = max(self._budgets[_ROOT], budget)
        for letter in term.removesuffix(SUFFIX_WILDCARD):
            if letter not in self._children[node]:
                self._children[node][letter] = self._new_node()
            node = self._children[node][letter]
            self._budgets[node] = max(self._budgets[node], budget)
        if term.endswith(SUFFIX_WILDCARD):
            wildcard_node = self._new_node()
            self._endings[node] = self._endings[wildcard_node] = wildcard_node
            node = wildcard_node
        self._terms[node] = term_id, budget

    def _new_node(self) -> int:
        self._children.append({})
        self._budgets.append(0)
        return len(self._children) - 1


def _find_joined_runs(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each chain of runs separated only by a few symbols."""
    symbols = [ord(symbol) for symbol in (*_HOMOGLYPHS, *_MASK_CHARS)]
    joined = np.flatnonzero(np.isin(code_points[ends[:-1]], symbols))
    joined = joined[starts[joined + 1] - ends[joined] <= _MAX_CONSECUTIVE_SYMBOLS]
    joined = joined[np.isin(code_points[starts[joined + 1] - 1], symbols)]
    return np.setdiff1d(joined, joined + 1), np.setdiff1d(joined + 1, joined)
