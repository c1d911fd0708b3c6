"""Find the minimum-cost route through a sequence of steps using depth-first branch and bound.

Each step lists state transitions, each with a cost and an audit entry. Cost ties go to the route
with the lexicographically smallest audit. Transitions are explored in audit order, so when two
prefixes reach a node at the same cost, the one visited first is preferred.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A single-step transition from state ``entry`` to state ``exit``."""

    entry: int
    exit: int
    cost: int
    audit: str | int


class Route(NamedTuple):
    """A path with one transition per step. Routes compare by cost, and then by audit."""

    cost: float
    audit: tuple
    moves: tuple[Transition, ...]


NO_ROUTE = Route(math.inf, (), ())

_Branches = dict[int, list[Transition]]


def find_cheapest_route(
    steps: Sequence[Sequence[Transition]], start: int, goal: int
) -> Route:
    """Return the minimum-cost route from ``start`` to ``goal``, or ``NO_ROUTE`` if none exists.

    Each step's transitions must be sorted by audit. A prefix is pruned if its cost plus a lower
    bound on the remaining cost exceeds the incumbent's, or if its node was already reached at an
    equal or lower cost. Once the stack is empty, the incumbent is optimal.
    """
    branches = _find_viable_branches(steps, goal)
    if start not in branches[0]:
        return NO_ROUTE
    suffix_bounds = _suffix_lower_bounds(branches, goal)
    best_costs: list[dict[int, int]] = [{} for _ in steps]
    incumbent = _find_greedy_route(branches, suffix_bounds, start)
    prefix = []
    stack = [(0, move, move.cost) for move in reversed(branches[0][start])]
    while stack:
        i, move, cost = stack.pop()
        is_dominated = best_costs[i].get(move.exit, math.inf) <= cost
        if is_dominated or cost + suffix_bounds[i][move.exit] > incumbent.cost:
            continue
        best_costs[i][move.exit] = cost
        prefix[i:] = [move]
        if i + 1 < len(steps):
            stack += [
                (i + 1, m, cost + m.cost) for m in reversed(branches[i + 1][move.exit])
            ]
        else:
            incumbent = min(incumbent, _build_route(prefix))
    return incumbent


def condense(steps: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Merge steps into one, with a transition for the best route between each pair of states.

    Each transition's audit is the rank of its route's audit, so searching the condensed steps
    selects the same route as searching the original steps.
    """
    starts = {move.entry for move in steps[0]}
    goals = {move.exit for move in steps[-1]}
    routes = {
        (a, b): find_cheapest_route(steps, a, b)
        for a in sorted(starts)
        for b in sorted(goals)
    }
    ranked = sorted(
        (r.audit, ends, r.cost) for ends, r in routes.items() if r is not NO_ROUTE
    )
    return [
        Transition(*ends, cost, rank) for rank, (_, ends, cost) in enumerate(ranked)
    ]


def _find_viable_branches(
    steps: Sequence[Sequence[Transition]], goal: int
) -> list[_Branches]:
    """Group each step's transitions by entry state, dropping those that cannot reach the goal."""
    branches, viable = [], {goal}
    for step in reversed(steps):
        by_entry: _Branches = {}
        for move in step:
            if move.exit in viable:
                by_entry.setdefault(move.entry, []).append(move)
        branches.append(by_entry)
        viable = by_entry.keys()
    return branches[::-1]


def _suffix_lower_bounds(
    branches: Sequence[_Branches], goal: int
) -> list[dict[int, int]]:
    """Compute a lower bound on the remaining cost for each state after each step.

    The bound sums the cheapest transition out of that state and the cheapest transition of every
    later step, whether or not they form a connected route.
    """
    bounds = [{goal: 0}]
    for step in reversed(branches[1:]):
        suffix = min(bounds[-1].values())
        bounds.append(
            {
                state: suffix + min(m.cost for m in moves)
                for state, moves in step.items()
            }
        )
    return bounds[::-1]


def _find_greedy_route(
    branches: Sequence[_Branches], bounds: Sequence[dict], start: int
) -> Route:
    """Build the initial incumbent by taking the transition with the lowest bound at each step."""
    moves, state = [], start
    for step, bound in zip(branches, bounds):
        moves.append(min(step[state], key=lambda move: move.cost + bound[move.exit]))
        state = moves[-1].exit
    return _build_route(moves)


def _build_route(moves: Sequence[Transition]) -> Route:
    return Route(
        sum(m.cost for m in moves), tuple(m.audit for m in moves), tuple(moves)
    )
