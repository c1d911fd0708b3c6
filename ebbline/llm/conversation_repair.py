"""Repair conversation structure with minimum-cost edits, found by branch and bound.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. A row's fault is the first that
applies: ``blank`` if it has only whitespace, ``duplicate`` if its role and text appeared earlier in
the conversation, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``. See ``turn_edits``
for the grammar and edits, and ``route_search`` for the search. Python workers receive only role
initials and faults, never the texts.

Conversations are split into small blocks, and most fit in one. For longer conversations, each block
is searched for every possible entry and exit state. Groups of blocks are then searched recursively,
and the selected states are propagated back down. The result equals that of a single search over all
rows, but no task holds more than a block, regardless of conversation length.

Rows are ordered by turn (nulls first), then by role and text. Null roles and texts are treated as
empty. Rows with a null ``conv_id`` form one conversation, and a repeated row is a duplicate.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    greatest,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    try_subtract,
    when,
)

from ebbline.llm.batches import map_values
from ebbline.llm.expressions import null_to_empty
from ebbline.llm.route_search import Transition, find_cheapest_route, condense
from ebbline.llm.tables import store
from ebbline.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    END,
    FAULTS,
    VALID_ROLE_PAIRS,
    START,
    TRUNCATED,
    EditCosts,
    expand_moves,
)
from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.skew import find_heavy_keys

BLOCK_ROWS = 32

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal")

# Short conversations have few distinct role and fault patterns, so each task caches search results.
_SEARCH_CACHE_SIZE = 1 << 14

_CONVERSATION_KEY = ["conversation"]
_ORDER_COLUMNS = ["turn", "role", "text"]
_CONTENT_KEY = [*_CONVERSATION_KEY, "role", "digest"]
_BLOCK_KEY = [*_CONVERSATION_KEY, "block"]

_TRANSITIONS_TYPE = "array<struct<entry: int, exit: int, cost: bigint, audit: int>>"
_REPAIR_TYPE = (
    "struct<cost: bigint, edits: array<struct<edit: string, row: int, role: string>>>"
)

_Steps = Sequence[Sequence[Transition]]


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Repair conversations, returning one row per ``conv_id`` and ``block``.

    Each row has the ``COUNT_COLUMNS``, ``cost``, ``audit`` and ``turns``. ``turns`` holds the
    repaired turns, each with its ``edit``; inserted turns have a null ``turn`` and empty text.
    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid pairs of adjacent roles.
    ``block_rows`` only controls how the work is distributed and never changes a repair.
    """
    if block_rows < 2:
        raise ValueError("a block has at least two rows")
    blocks = store(_split_into_blocks(df, block_rows), "turn-blocks")

    def repair_block(steps: _Steps, entry_state: int, exit_state: int) -> tuple:
        route = find_cheapest_route(steps, entry_state, exit_state)
        return route.cost, expand_moves(route.moves)

    def apply_edit(edit: Column) -> Column:
        row = get("rows", edit["row"])
        return struct(
            row["turn"].alias("turn"),
            coalesce(edit["role"], row["role"]).alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
            edit["edit"].alias("edit"),
        )

    resolved_blocks = _with_boundary_states(
        blocks, _search_rows(condense, _TRANSITIONS_TYPE, costs), block_rows
    )
    non_delete_edits = F.filter("repair.edits", lambda edit: edit["edit"] != "D")
    return resolved_blocks.withColumn(
        "repair", _search_rows(repair_block, _REPAIR_TYPE, costs, "entry", "exit")
    ).select(
        "conversation.conv_id",
        "block",
        *COUNT_COLUMNS,
        "repair.cost",
        array_join("repair.edits.edit", "").alias("audit"),
        transform(non_delete_edits, apply_edit).alias("turns"),
    )


def explode_repaired_turns(blocks: DataFrame) -> DataFrame:
    """Return one row per repaired turn. ``block`` and ``place`` define the turn order."""
    turns = posexplode("turns").alias("place", "repaired")
    return (
        blocks.select("conv_id", "block", turns)
        .select("*", "repaired.*")
        .drop("repaired")
    )


def summarize_repairs(blocks: DataFrame) -> DataFrame:
    """Aggregate ``COUNT_COLUMNS``, ``cost`` and ``audit`` (one letter per edit) by conversation."""
    totals = (F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "cost"))
    audits = sort_array(collect_list(struct("block", "audit")))["audit"]
    return blocks.groupBy("conv_id").agg(*totals, array_join(audits, "").alias("audit"))


def _split_into_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Split conversations into blocks of up to ``block_rows`` rows.

    Regular conversations are shuffled once. Only those too large for one task span partitions.
    """
    # Wrap the id in a struct to make the join key null-safe.
    conversation = struct(col("conv_id").cast("bigint").alias("conv_id")).alias(
        "conversation"
    )
    turn = col("turn").cast("bigint").alias("turn")
    turn_header = struct("turn", _role_initial(col("role")).alias("initial"))
    turns = df.select(conversation, turn, null_to_empty("role"), null_to_empty("text"))
    turns = turns.withColumn("heading", turn_header)
    heavy_keys = find_heavy_keys(turns, _CONVERSATION_KEY)
    regular_turns = (
        turns.filter(~heavy_keys.test) if heavy_keys else turns
    ).repartition(*_CONVERSATION_KEY)
    numbered = _compare_with_next_row(
        SkewAwareWindow.split(regular_turns, _CONVERSATION_KEY, _ORDER_COLUMNS, None)
    )
    blocks = _aggregate_blocks(
        SkewAwareWindow.split(numbered, _CONTENT_KEY, ["position"], None), block_rows
    )
    if heavy_keys is None:
        return blocks
    skewed_turns = turns.filter(heavy_keys.test).withColumn(
        "serial", monotonically_increasing_id()
    )
    all_heavy = replace(heavy_keys, test=lit(True))
    skewed_window = SkewAwareWindow.split(
        store(skewed_turns, "turns"),
        _CONVERSATION_KEY,
        [*_ORDER_COLUMNS, "serial"],
        all_heavy,
    )
    numbered = store(_compare_with_next_row(skewed_window), "placed-turns")
    return blocks.unionByName(
        _aggregate_blocks(
            SkewAwareWindow.of(numbered, _CONTENT_KEY, ["position"]), block_rows
        )
    )


def _compare_with_next_row(turn_window: SkewAwareWindow) -> DataFrame:
    """Add each row's ``position`` and text ``digest``, and compare it with the next row.

    The comparison produces the ``gap``, ``is_illegal`` and ``is_last`` columns.
    """
    numbered = turn_window.with_position("position").with_next("heading", "next").rows()
    role_pair = concat("heading.initial", "next.initial")
    return numbered.select(
        "conversation",
        "position",
        *_ORDER_COLUMNS,
        sha2("text", 256).alias("digest"),
        greatest(try_subtract("next.turn", "turn") - 1, lit(0)).alias("gap"),
        (~role_pair.isin(*VALID_ROLE_PAIRS)).alias("is_illegal"),
        col("next").isNull().alias("is_last"),
    )


def _aggregate_blocks(content_window: SkewAwareWindow, block_rows: int) -> DataFrame:
    """Classify each row's fault, then aggregate ``rows`` and ``COUNT_COLUMNS`` by block."""
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("sighting") > 1, DUPLICATE)
        .when(~last_char.isin(".", "!", "?"), TRUNCATED)
    )
    classified = (
        content_window.with_position("sighting").rows().withColumn("fault", fault)
    )
    block = expr(f"(position - 1) div {block_rows}").alias("block")
    return classified.groupBy("conversation", block).agg(
        sort_array(collect_list(struct("position", *_ORDER_COLUMNS, "fault"))).alias(
            "rows"
        ),
        F.sum("gap").alias("gaps"),
        *(count_if(col("fault") == name).alias(name) for name in FAULTS),
        count_if("is_illegal").alias("illegal"),
        bool_or("is_last").alias("is_last"),
    )


def _with_boundary_states(
    blocks: DataFrame, transitions: Column, fan_in: int
) -> DataFrame:
    """Add each block's ``entry`` and ``exit`` state on its conversation's cheapest route.

    ``transitions`` computes a block's condensed transitions. Each group of ``fan_in`` blocks forms
    a parent block, which is resolved recursively.
    """
    is_only_block = (col("block") == 0) & col("is_last")
    root_blocks = blocks.filter(is_only_block).withColumns(
        {"entry": lit(START), "exit": lit(END)}
    )
    child_blocks = blocks.filter(~is_only_block)
    if child_blocks.isEmpty():
        return root_blocks
    block_transitions = child_blocks.select(
        *_BLOCK_KEY, "is_last", transitions.alias("moves")
    )
    groups = block_transitions.groupBy(
        "conversation", expr(f"block div {fan_in}").alias("group")
    ).agg(
        sort_array(collect_list(struct("block", "moves")))["moves"].alias("steps"),
        bool_or("is_last").alias("is_last"),
    )
    parent_blocks = store(groups.withColumnRenamed("group", "block"), "block-groups")
    resolved_parents = _with_boundary_states(
        parent_blocks, _search_groups(condense), fan_in
    )
    best_route = _search_groups(
        lambda *args: find_cheapest_route(*args).moves, "entry", "exit"
    )
    exploded_route = posexplode(best_route).alias("place", "move")
    child_index = (col("block") * fan_in + col("place")).alias("block")
    boundary_states = resolved_parents.select(*_BLOCK_KEY, exploded_route).select(
        "conversation", child_index, "move.entry", "move.exit"
    )
    return root_blocks.unionByName(
        child_blocks.join(store(boundary_states, "end-states"), _BLOCK_KEY)
    )


def _search_rows(
    search_fn: Callable, return_type: str, costs: EditCosts, *state_columns: str
) -> Column:
    """Apply ``search_fn`` to the steps built from a block's ``rows`` and to ``state_columns``."""

    def make_searcher() -> Callable:
        row_moves = cache(costs.row_moves)

        @lru_cache(_SEARCH_CACHE_SIZE)
        def search_pattern(kinds: tuple, is_last: bool, *states: int) -> object:
            steps = [row_moves(*kind) for kind in kinds] + is_last * [
                costs.closing_moves()
            ]
            return search_fn(steps, *states)

        return lambda block: search_pattern(
            tuple(map(tuple, block.pop("kinds"))), *block.values()
        )

    kinds = transform(
        "rows", lambda row: array(_role_initial(row["role"]), row["fault"])
    )
    return map_values(
        struct(kinds.alias("kinds"), "is_last", *state_columns),
        make_searcher,
        return_type,
    )


def _search_groups(search_fn: Callable, *state_columns: str) -> Column:
    """Apply ``search_fn`` to a group's ``steps`` and ``state_columns``, returning transitions."""

    def search_group(group: dict) -> Sequence[Transition]:
        steps = [
            [Transition(**fields) for fields in step] for step in group.pop("steps")
        ]
        return search_fn(steps, *group.values())

    return map_values(
        struct("steps", *state_columns), lambda: search_group, _TRANSITIONS_TYPE
    )


def _role_initial(role: Column) -> Column:
    return left(role, lit(1))
