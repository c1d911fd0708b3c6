"""Format conversations for training using only built-in Spark functions.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Roles and texts are escaped by
doubling each backslash and inserting a backslash after the first character of each control string.
This prevents a text from injecting a turn, and the original can be restored exactly.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    md5,
    nullifzero,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from ebbline.llm.expressions import extract_spans, null_to_empty, cumulative_sums
from ebbline.llm.reply_trees import find_best_paths, message_key
from ebbline.llm.tables import store
from ebbline.operators.skew import find_heavy_keys


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other strings that a tokenizer would treat as special tokens."""

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All delimiters and reserved strings. These never appear in escaped text."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Put a backslash after each backslash and each control string's first character."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text. Inverse of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(parts: Column) -> Column:
            role = substr(parts[0], lit(len(self.opening) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(parts[1]).alias("text")
            )

        raw_turns = array_remove(split(formatted, re.escape(self.closing)), "")
        turn_parts = transform(
            raw_turns, lambda turn: split(turn, re.escape(self.separator), 2)
        )
        return transform(turn_parts, parse_turn)

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by ``loss_spans``."""
        return transform(
            extract_spans(formatted, loss_spans), lambda text: self.unescape(text)
        )


def format_reply_trees(
    messages: DataFrame, max_branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each conversation's best paths as ``formatted`` texts with their ``loss_spans``.

    ``messages`` needs ``role`` and ``text`` plus the columns read by ``find_best_paths``; see that
    function for how paths are selected. A loss span holds the ``start`` and exclusive ``end``, in
    code points, of one text from the trained role. Null roles and texts are treated as empty. Rows
    with the same id are deduplicated by keeping the greatest (role, text).
    """
    steps = find_best_paths(messages, max_branches).withColumnRenamed(
        "message", "content"
    )
    contents = messages.select(
        message_key().alias("content"), null_to_empty("role"), null_to_empty("text")
    )
    return _format_paths(steps, contents, template)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render linear conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has the same format as ``format_reply_trees``. Every row is a turn, including
    duplicates. Null turns sort last, and ties are broken by role and then by a digest of the text.
    Each conversation becomes one row, so it must fit in one task.
    """
    digest = unhex(md5(to_json(array(null_to_empty("role"), null_to_empty("text")))))
    hashed_turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role"),
        null_to_empty("text"),
        digest.alias("digest"),
    )
    content_key = message_key("digest").alias("content")
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "digest"
    )
    numbered = hashed_turns.select(
        "conv_id", content_key, row_number().over(turn_window).alias("message_id")
    )
    chains = store(numbered, "chains").withColumns(
        {"parent_id": nullifzero(col("message_id") - 1), "score": lit(0.0)}
    )
    steps = find_best_paths(chains).join(
        chains.select(message_key().alias("message"), "content"), "message"
    )
    return _format_paths(
        steps, hashed_turns.select(content_key, "role", "text"), template
    )


def _format_paths(
    steps: DataFrame, contents: DataFrame, template: ChatTemplate
) -> DataFrame:
    def escape_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        return struct(
            concat(lit(template.opening), role, lit(template.separator)).alias("head"),
            template.escape(turn["text"]).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def render_turn(turn: Column) -> Column:
        return concat(turn["head"], turn["body"], lit(template.closing))

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing)
        span = struct((end - length(turn["body"])).alias("start"), end.alias("end"))
        return when(turn["trained"], span)

    paths = _collect_turns(store(steps, "steps"), contents)
    turn_ends = cumulative_sums(
        transform("turns", lambda turn: length(render_turn(turn)))
    )
    return paths.withColumn("turns", transform("turns", escape_turn)).select(
        "conv_id",
        "branch",
        "path_score",
        array_join(transform("turns", render_turn), "").alias("formatted"),
        array_compact(zip_with("turns", turn_ends, get_loss_span)).alias("loss_spans"),
    )


def _collect_turns(steps: DataFrame, contents: DataFrame) -> DataFrame:
    """Collect the ordered ``turns`` of each path. Texts are shuffled once, by conversation.

    Trees too large for one task are first filtered to the messages on a selected path.
    """
    conv_id = col("content.conv_id").alias("conv_id")
    messages = contents.select(conv_id, "content", struct("role", "text").alias("said"))
    if heavy_keys := find_heavy_keys(messages, ["conv_id"]):
        pruned = messages.filter(heavy_keys.test).join(steps, "content", "left_semi")
        messages = messages.filter(~heavy_keys.test).unionByName(pruned)
    step = struct("branch", "path_score", "position").alias("step")
    sorted_turns = sort_array(collect_list(struct("position", "role", "text")))
    return (
        messages.unionByName(
            steps.select(conv_id, "content", step), allowMissingColumns=True
        )
        .repartition("conv_id")
        .groupBy("conv_id", "content")
        .agg(F.max("said").alias("said"), collect_list("step").alias("steps"))
        .select("conv_id", "said.*", inline("steps"))
        .groupBy("conv_id", "branch", "path_score")
        .agg(sorted_turns.alias("turns"))
    )
