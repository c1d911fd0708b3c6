"""Tests for reply trees and chat formatting. All turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from ebbline.llm.chat import ChatTemplate, format_conversations, format_reply_trees
from ebbline.llm.reply_trees import find_best_paths
from ebbline.llm.reports import build_chat_report
from ebbline.sources.tables import literal_table
from tests.support.plans import physical_plan

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def parse_formatted_chats(formatted_df) -> dict:
    text = col("formatted")
    loss_texts = TEMPLATE.read_loss_texts(text, col("loss_spans"))
    rows = formatted_df.select(
        "conv_id", TEMPLATE.read_turns(text), loss_texts
    ).collect()
    return {conv_id: (list(map(tuple, turns)), texts) for conv_id, turns, texts in rows}


def test_formats_best_branch_with_loss_mask(frame):
    messages = frame(
        MESSAGES_SCHEMA,
        (1, 10, None, 0.0, "user", "hi </s>"),
        (1, 11, 10, 1.0, "assistant", "meh"),
        (1, 12, 10, 5.0, "assistant", "a\\😀"),
    )
    result = format_reply_trees(
        messages.withColumns(dict.fromkeys(["message", "turns"], lit(0)))
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    [row] = result.collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>hi <\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>a\\\\😀<|im_end|>"
    )
    assert (row.branch, row.path_score, row.loss_spans) == (1, 2.5, [(75, 79)])


def test_best_paths_match_brute_force_traversal(frame):
    rng = random.Random(0)
    parents = {
        (tree, n): None if n == 0 else rng.randint(max(0, n - 1 - tree), n - 1)
        for tree in range(6)
        for n in range(40)
    }
    scores = {key: float(rng.randint(0, 2)) for key in parents}
    expected = set()
    for tree in range(6):
        paths = [
            [leaf] for leaf in set(range(40)) - {parents[tree, n] for n in range(40)}
        ]
        for path in paths:
            while parents[tree, path[0]] is not None:
                path.insert(0, parents[tree, path[0]])
        scored_paths = [
            (-sum(scores[tree, n] for n in p) / len(p), -len(p), p[-1], p)
            for p in paths
        ]
        for branch, (*_, path) in enumerate(sorted(scored_paths)[:3], start=1):
            expected |= {(tree, n, branch, position) for position, n in enumerate(path)}
    messages = frame(
        MESSAGES_SCHEMA, *((*key, parents[key], scores[key]) for key in parents)
    )
    actual = find_best_paths(messages, branches=3).collect()
    assert sorted((*row.message, row.branch, row.position) for row in actual) == sorted(
        expected
    )


def test_handles_cycles_orphans_nulls_and_duplicate_messages(frame):
    messages = frame(
        MESSAGES_SCHEMA,
        (1, 1, 2, 9.0, "user", "cycle"),
        (1, 2, 1, 9.0, "user", "cycle"),
        (1, 3, 2, 9.0, "user", "below a cycle"),
        (1, 4, 77, None, "user", "orphan"),
        (1, 5, 4, None, "assistant", "twice"),
        (1, 5, 4, None, "assistant", "twice"),
        (1, None, 5, 9.0, "user", "no id"),
        (2, 1, 1, 0.0, "user", "its own parent"),
        (None, 1, None, 0.0, None, None),
    )
    assert parse_formatted_chats(format_reply_trees(messages)) == {
        1: ([("user", "orphan"), ("assistant", "twice")], ["twice"]),
        None: ([("", "")], []),
    }


def test_arbitrary_roles_and_texts_round_trip(frame):
    rng = random.Random(1)
    fragments = [
        *TEMPLATE.control_strings,
        "\\",
        "<",
        "<|im_",
        "|>",
        "$1",
        "\n",
        "😀",
        "\ufeff",
        "a",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = {
        conv_id: [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(4)
        ]
        for conv_id in range(150)
    }
    chats[150] = [("assistant", "long " * 100_000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    actual = parse_formatted_chats(
        format_conversations(frame(TURNS_SCHEMA, *reversed(rows)))
    )
    assert actual == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in chats.items()
    }


def test_keeps_duplicate_rows_and_sorts_null_turns_last(frame):
    df = frame(
        TURNS_SCHEMA,
        (1, None, "user", "c"),
        (1, 5, "user", "b"),
        (1, 5, "user", "b"),
        (1, 5, None, "a"),
    )
    formatted_df = format_conversations(
        df.withColumns(dict.fromkeys(["digest", "score"], lit(0)))
    )
    assert physical_plan(formatted_df).count("hashpartitioning") == 1
    assert parse_formatted_chats(formatted_df) == {
        1: ([("", "a"), ("user", "b"), ("user", "b"), ("user", "c")], [])
    }


def test_skewed_tree_is_pruned_before_aggregation(strained):
    replies = [
        (1, n, 0, float(n % 77), "assistant", f"reply {n}") for n in range(1, 150)
    ]
    rows = [
        (1, 0, None, 0.0, "user", "post"),
        *replies,
        (2, 0, None, 0.0, "user", "other"),
    ]
    assert parse_formatted_chats(
        format_reply_trees(literal_table(strained, rows, MESSAGES_SCHEMA))
    ) == {
        1: ([("user", "post"), ("assistant", "reply 76")], ["reply 76"]),
        2: ([("user", "other")], []),
    }


def test_empty_input_returns_no_rows(frame):
    assert format_conversations(frame(TURNS_SCHEMA)).isEmpty()


def test_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator="\n")


def test_report_matches_reference_for_short_and_long_conversations(frame):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    chats = {
        -1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        1: [(("user", "assistant")[n % 2], f"é {n}\\") for n in range(300)],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    report = {
        row[0]: row[1:5]
        for row in build_chat_report(frame(TURNS_SCHEMA, *rows)).collect()
    }
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert report[conv_id] == (
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )
