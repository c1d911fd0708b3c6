"""Tests for conversation repair. All turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import lit

from ebbline.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
    summarize_repairs,
)
from ebbline.llm.reports import build_repair_report
from ebbline.llm.route_search import NO_ROUTE, Transition, find_cheapest_route, condense
from ebbline.llm.turn_edits import END, START, EditCosts, expand_moves
from ebbline.sources.tables import literal_table
from tests.llm.plain_repair import by_every_script, by_table, expected_report

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_dirty_rows(conv_id: int | None, num_rows: int) -> list[tuple]:
    rng = random.Random(conv_id or -1)
    roles = ["user", "assistant"] * 4 + ["system", "usr", "User", "", None]

    def make_random_text(i: int) -> str | None:
        edge_cases = [
            f"cut {i}",
            "Again!",
            " \t\n",
            "",
            None,
            f"{i}?\v ",
            f"{i}.\xa0",
            f"😀{i}!",
        ]
        return rng.choice(edge_cases + [f"Fine {i}."] * 10)

    turn_numbers = [rng.choice([None, i // 2, *[2 * i] * 8]) for i in range(num_rows)]
    return [
        (conv_id, turn, rng.choice(roles), make_random_text(i))
        for i, turn in enumerate(turn_numbers)
    ]


def build_repair_steps(turn_types, costs=EditCosts()):
    return [
        *(costs.row_moves(*turn_type) for turn_type in turn_types),
        costs.closing_moves(),
    ]


def test_route_search_matches_brute_force():
    all_turn_types = [*product("suax", (None, "truncated")), ("u", "blank")]
    rng = random.Random(0)
    cases = [
        turn_types
        for length in range(4)
        for turn_types in product(all_turn_types, repeat=length)
    ]
    for turn_types in cases + [rng.choices(all_turn_types, k=7) for _ in range(200)]:
        turns = [(initial, "") for initial, _ in turn_types]
        faults = [fault for _, fault in turn_types]
        route = find_cheapest_route(build_repair_steps(turn_types), START, END)
        expected = by_every_script(turns, faults)
        assert (route.cost, "".join(route.audit)) == expected[:2]
        assert by_table(turns, faults) == expected


def test_inserts_missing_turns_when_insert_cost_is_low():
    steps = build_repair_steps(
        [("s", None), ("a", None), ("u", None)], EditCosts(9, 9, 1)
    )
    assert expand_moves(find_cheapest_route(steps, START, END).moves) == [
        ("K", 0, None),
        ("I", None, "user"),
        ("K", 1, None),
        ("K", 2, None),
        ("I", None, "assistant"),
    ]
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


def test_unreachable_states_have_no_route_or_transition():
    steps = [
        [Transition(0, 1, 3, "a"), Transition(2, 2, 1, "b")],
        [Transition(1, 1, 4, "a")],
    ]
    assert find_cheapest_route(steps, 2, 1) is NO_ROUTE
    assert condense(steps) == [Transition(0, 1, 7, 0)]


def test_report_matches_reference_on_dirty_rows(frame):
    rows = [
        row for conv_id in [None, *range(1, 150)] for row in make_dirty_rows(conv_id, 6)
    ]
    rows += [
        *rows[:20],
        (200, 0, "user", "long " * 200_000 + "?"),
        (200, 1, "assistant", "Yes."),
    ]
    clashing_columns = dict.fromkeys(
        ["block", "rows", "position", "conversation", "_slice"], lit("x")
    )
    df = frame(TURNS_SCHEMA, *rows).withColumns(clashing_columns)
    conv_ids = {row[0] for row in rows} | {999}
    report = build_repair_report(
        df, frame("conv_id bigint", *zip([*conv_ids, *conv_ids]))
    ).collect()
    assert len(report) == len(conv_ids)
    assert {row[0]: row[1:] for row in report} == expected_report(
        rows, conv_ids, by_every_script
    )


def test_blockwise_repair_matches_whole_conversation_repair(strained):
    rows = (
        make_dirty_rows(1, 150)
        + make_dirty_rows(None, 36)
        + make_dirty_rows(3, 7)
        + make_dirty_rows(4, 2)
    )
    rows += [(1, 40, "user", "Again!")] * 60
    blocks = repair_conversations(
        literal_table(strained, rows, TURNS_SCHEMA), block_rows=6
    )
    expected = expected_report(rows, (1, None, 3, 4))
    summary = {row[0]: row[1:] for row in summarize_repairs(blocks).collect()}
    assert summary == {conv_id: values[:-1] for conv_id, values in expected.items()}
    assert blocks.filter("conv_id = 1").count() == 35


def test_digest_is_computed_across_blocks(frame):
    rows = make_dirty_rows(1, 70) + [(1, 60, "user", "")] * 70
    df = frame(TURNS_SCHEMA, *rows)
    assert build_repair_report(df, df).collect() == [
        (1, *expected_report(rows, [1])[1])
    ]


def test_repair_preserves_text_and_handles_empty_input(frame):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello."),
    ]
    df = frame(TURNS_SCHEMA, *((7, 10 * i, *turn) for i, turn in enumerate(turns)))
    assert explode_repaired_turns(repair_conversations(df)).collect() == [
        (7, 0, 0, 0, "system", "Be brief.", "K"),
        (7, 0, 1, 10, "user", "Hi?", "K"),
        (7, 0, 2, 30, "assistant", "Hello.", "R"),
    ]
    assert build_repair_report(frame(TURNS_SCHEMA), frame(TURNS_SCHEMA)).collect() == []
