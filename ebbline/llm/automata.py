"""Infer a probabilistic automaton from examples by merging the states of their prefix tree.

Two states are merged if their next-character distributions, and recursively those of their
successors, are indistinguishable under Hoeffding's bound (Carrasco and Oncina, "Learning Stochastic
Regular Grammars by Means of a State Merging Method", 1994). Only states at the same depth are
compared, as in Ron, Singer and Tishby's acyclic automata (1995), because formats are largely
defined by lengths and positions.

Edges are labelled with character classes, so a few hundred examples are enough to populate the
tree. States still count individual characters to distinguish a fixed prefix from a random body.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

SIGNIFICANCE = 0.01

# End-of-text marker.
_END = ""

# Hexadecimal letters have separate classes. Each unlisted character forms its own class.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

# Characters outside this alphabet are mapped to its last entry.
_ALPHABET = (_END, *string.ascii_letters, *string.digits, *string.punctuation, " ")


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    following: Counter = field(default_factory=Counter)
    edges: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A transition table mapping each state and character to a log probability and next state.

    The first state is the start state. Unseen transitions lead to the last state, a fallback
    unigram model of the examples' characters, so every text has a nonzero probability.
    """

    states: Sequence[dict[str, tuple[float, int]]]

    def log_likelihood(self, text: str) -> float:
        """Return the natural log of the probability of generating exactly this text."""
        total, transitions = 0.0, self.states[0]
        for char in text:
            log_probability, state = transitions.get(char) or transitions[_ALPHABET[-1]]
            total = total + log_probability
            transitions = self.states[state]
        return total + transitions[_END][0]


def infer_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Infer an automaton, independent of example order. Lower significance merges more states."""
    margin = math.sqrt(math.log(2 / significance) / 2)
    states = []
    level = [_build_prefix_tree(sorted(examples))]
    while level:
        states += level
        level = _merge_successors(level, margin)
    return _build_smoothed_automaton(states)


def _get_char_class(char: str) -> str:
    return _CHAR_TO_CLASS.get(char, char)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root, alphabet = _State(), set(_ALPHABET)
    for example in examples:
        state = root
        for char in (*(c if c in alphabet else _ALPHABET[-1] for c in example), _END):
            state.visits += 1
            state.following[char] += 1
            if char != _END:
                state = state.edges.setdefault(_get_char_class(char), _State())
    return root


def _merge_successors(level: Sequence[_State], margin: float) -> list[_State]:
    """Build the next level, merging each successor into the most visited compatible state."""
    edges = [
        (parent, label, child)
        for parent in level
        for label, child in parent.edges.items()
    ]
    next_level: list[_State] = []
    for parent, label, child in sorted(edges, key=lambda edge: -edge[2].visits):
        target = next(
            (state for state in next_level if _are_compatible(state, child, margin)),
            None,
        )
        if target is None:
            next_level.append(child)
        else:
            parent.edges[label] = target
            _merge_state(child, into=target)
    return next_level


def _are_compatible(left: _State, right: _State, margin: float) -> bool:
    """Check recursively that character and class frequencies agree within Hoeffding's bound."""
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        bound = margin * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        differences = Counter()
        for char in left.following.keys() | right.following.keys():
            p_left, p_right = (
                state.following[char] / state.visits for state in (left, right)
            )
            for event in {char, _get_char_class(char)}:
                differences[event] += p_left - p_right
        if max(map(abs, differences.values())) > bound:
            return False
        stack += [
            (left.edges[label], right.edges[label])
            for label in left.edges
            if label in right.edges
        ]
    return True


def _merge_state(state: _State, into: _State) -> None:
    """Merge a state's counts and subtree into another state, in place."""
    stack = [(state, into)]
    while stack:
        state, into = stack.pop()
        into.visits += state.visits
        into.following.update(state.following)
        for label, child in state.edges.items():
            if label in into.edges:
                stack.append((child, into.edges[label]))
            else:
                into.edges[label] = child


def _build_smoothed_automaton(states: Sequence[_State]) -> Automaton:
    """Apply Witten-Bell smoothing, backing off to the unigram and then the uniform distribution."""

    def smooth(counts: Counter, backoff: dict[str, float]) -> dict[str, float]:
        distinct_count = max(len(counts), 1)
        total = counts.total() + distinct_count
        return {c: (counts[c] + distinct_count * backoff[c]) / total for c in _ALPHABET}

    uniform = dict.fromkeys(_ALPHABET, 1 / len(_ALPHABET))
    unigram = smooth(sum((state.following for state in states), Counter()), uniform)
    state_ids = {state: i for i, state in enumerate(states)}
    fallback_id = len(states)
    return Automaton(
        [
            {
                char: (
                    math.log(p),
                    state_ids.get(state.edges.get(_get_char_class(char)), fallback_id),
                )
                for char, p in smooth(state.following, unigram).items()
            }
            for state in (*states, _State())
        ]
    )
