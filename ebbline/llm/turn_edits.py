"""A state machine for well-formed conversations, with the edits that can repair each row.

Roles are encoded by their initial. A valid conversation is empty, or has an optional system turn
followed by user/assistant pairs: ``(s?(ua)+)?``. An audit string encodes edits by their initials:
Keep, Rerole, Delete and Insert. Each state accepts only one of user and assistant, so the audit
string does not need to record which role an edit assigns.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from ebbline.llm.route_search import Transition

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, END = range(5)

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

VALID_ROLE_PAIRS = ("su", "ua", "au")

# Maps each state to the expected role and the next state.
_EXPECTED_TRANSITIONS = {
    START: ("user", _AFTER_USER),
    _AFTER_SYSTEM: ("user", _AFTER_USER),
    _AFTER_USER: ("assistant", _AFTER_ASSISTANT),
    _AFTER_ASSISTANT: ("user", _AFTER_USER),
}

# Number of turns needed to complete a conversation whose input ends in each state.
_MISSING_TURNS = {START: 0, _AFTER_ASSISTANT: 0, _AFTER_USER: 1, _AFTER_SYSTEM: 2}


class Edit(NamedTuple):
    """An edit's one-letter opcode, its row index (None for inserts) and the assigned role, if any."""

    edit: str
    row: int | None
    role: str | None


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for retaining a ``truncated`` row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    def row_moves(self, role_initial: str, fault: str | None) -> list[Transition]:
        """Return a row's transitions, including any preceding insertions, sorted by audit string.

        Blank and duplicate rows can only be deleted. Insertions never precede a deletion, since
        inserting afterwards costs no more and gives a lexicographically smaller audit string.
        """
        transitions = [
            Transition(state, state, self.delete, "D")
            for state in _EXPECTED_TRANSITIONS
        ]
        if fault not in (BLANK, DUPLICATE):
            penalty = self.truncated if fault == TRUNCATED else 0
            transitions += [
                t
                for state in _EXPECTED_TRANSITIONS
                for t in self._stays(state, role_initial, penalty)
            ]
        return sorted(transitions, key=lambda t: t.audit)

    def closing_moves(self) -> list[Transition]:
        """Return the transitions that end a conversation after its last row, in audit string order."""
        return [
            Transition(state, END, n * self.insert, n * "I")
            for state, n in _MISSING_TURNS.items()
        ]

    def _stays(
        self, from_state: int, role_initial: str, penalty: int
    ) -> Iterator[Transition]:
        """Yield transitions that retain the row, with at most one insertion, as two never help."""
        if from_state == START and role_initial == "s":
            yield Transition(from_state, _AFTER_SYSTEM, penalty, "K")
        state = from_state
        for num_inserted in range(2):
            role, state = _EXPECTED_TRANSITIONS[state]
            opcode, cost = ("K", 0) if role_initial == role[0] else ("R", self.rerole)
            total_cost = num_inserted * self.insert + cost + penalty
            yield Transition(from_state, state, total_cost, num_inserted * "I" + opcode)


def expand_moves(transitions: Sequence[Transition]) -> list[Edit]:
    """Expand the transitions for consecutive rows into individual edits."""
    edits = []
    for row_index, transition in enumerate(transitions):
        state = transition.entry
        for opcode in transition.audit:
            role, state = _EXPECTED_TRANSITIONS[state]
            edits.append(
                Edit(
                    opcode,
                    None if opcode == "I" else row_index,
                    role if opcode in "IR" else None,
                )
            )
    return edits
