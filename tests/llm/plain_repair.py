"""Reference conversation repair in Python: brute force, and dynamic programming for long inputs."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
ROLES = ("user", "assistant")


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        stripped = text.strip(" \t\n\v\f\r")
        truncation_fault = None if stripped.endswith((".", "!", "?")) else "truncated"
        nonblank_fault = "duplicate" if (role, text) in seen else truncation_fault
        faults.append(nonblank_fault if stripped else "blank")
        seen.add((role, text))
    return faults


def allowed_edits_at(
    turns: list, faults: list, index: int
) -> Iterator[tuple[int, str, tuple, int]]:
    """Yield (cost, edit code, emitted turns, next index) for each edit allowed at ``index``."""
    for role in ROLES:
        yield 5, "I", ((role, ""),), index
    if index < len(turns):
        yield 2, "D", (), index + 1
        if faults[index] in (None, "truncated"):
            penalty = 5 if faults[index] else 0
            yield penalty, "K", (turns[index],), index + 1
            for role in ROLES:
                yield penalty + 1, "R", ((role, turns[index][1]),), index + 1


def role_initials(turns: Iterable[tuple[str, str]]) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def by_every_script(turns: list, faults: list) -> tuple[int, str, tuple]:
    """Find the cheapest edit script by brute force.

    Scripts that cost more than deleting every turn cannot be optimal and are pruned.
    """

    def enumerate_scripts(
        index: int, cost: int, audit: str, output: tuple
    ) -> Iterator[tuple]:
        if cost <= 2 * len(turns) and VALID_ROLE_PREFIX.fullmatch(
            role_initials(output)
        ):
            if index == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(
                role_initials(output)
            ):
                yield cost, audit, output
            for edit_cost, edit, emitted, next_index in allowed_edits_at(
                turns, faults, index
            ):
                yield from enumerate_scripts(
                    next_index, cost + edit_cost, audit + edit, output + emitted
                )

    return min(enumerate_scripts(0, 0, "", ()))


def by_table(turns: list, faults: list) -> tuple[int, str, tuple]:
    """Find the cheapest edit script by backward dynamic programming over (index, role prefix)."""
    best = {(len(turns), ""): (0, "", ()), (len(turns), "ua"): (0, "", ())}
    for index in reversed(range(len(turns) + 1)):
        for prefix in 3 * ("ua", "u", "s", ""):
            for edit_cost, edit, emitted, next_index in allowed_edits_at(
                turns, faults, index
            ):
                next_prefix = prefix + role_initials(emitted)
                suffix = best.get(
                    (next_index, {"a": "ua"}.get(next_prefix[-1:], next_prefix[-1:]))
                )
                if suffix and VALID_ROLE_PREFIX.fullmatch(next_prefix):
                    candidate = (
                        edit_cost + suffix[0],
                        edit + suffix[1],
                        emitted + suffix[2],
                    )
                    best[index, prefix] = min(
                        candidate, best.get((index, prefix), candidate)
                    )
    return best[0, ""]


def expected_report(rows: Iterable[tuple], conv_ids: Iterable, solver=by_table) -> dict:
    """Return the expected repair report by ``conv_id``, given (conv_id, turn, role, text) rows."""
    rows_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        rows_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    report = {}
    for conv_id in conv_ids:
        turns = [row[2:] for row in sorted(rows_by_id[conv_id])]
        turn_numbers = {
            turn for has_turn, turn, _, _ in rows_by_id[conv_id] if has_turn
        }
        faults = find_faults(turns)
        cost, audit, output = solver(turns, faults)
        report[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a + b not in ("su", "ua", "au")
                for a, b in pairwise(role_initials(turns))
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, output)).encode()).hexdigest(),
        )
    return report
