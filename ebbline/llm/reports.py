"""Summaries of operator results as counts and digests, for easy comparison and storage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    trim,
    when,
    zeroifnull,
)

from ebbline.llm.batches import compute_ordered_digests
from ebbline.llm.chat import ChatTemplate, format_conversations
from ebbline.llm.conversation_repair import (
    COUNT_COLUMNS,
    repair_conversations,
    summarize_repairs,
)
from ebbline.llm.expressions import collapse_whitespace
from ebbline.llm.periodic_runs import find_periodic_runs
from ebbline.llm.tables import store


def build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report each document's ``spans`` as a string, with counts and a digest for ``kinds``."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def build_chat_report(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed from the output."""
    formatted = col("formatted")
    parsed = format_conversations(turns, template).select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        array_join(template.read_loss_texts(formatted, col("loss_spans")), "").alias(
            "loss"
        ),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def build_repair_report(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Report fault counts, repair cost, audit and digest for each ``conv_id`` in ``expected``.

    The digest covers the repaired turns formatted as ``role:text`` lines. A conversation with no
    rows gets zeros, an empty audit and the digest of the empty string.
    """
    blocks = store(repair_conversations(turns), "repairs")
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    chunks = blocks.filter(size("turns") > 0).select(
        "conv_id", "block", array_join(lines, "\n")
    )
    digests = compute_ordered_digests(chunks.toDF("key", "place", "text"), "\n")
    totals = summarize_repairs(blocks).withColumnRenamed("conv_id", "repaired")
    conv_id = col("conv_id")
    return (
        expected.select(conv_id)
        .distinct()
        .join(totals, conv_id.eqNullSafe(col("repaired")), "left")
        .join(digests, conv_id.eqNullSafe(col("key")), "left")
        .select(
            conv_id,
            *(zeroifnull(name).alias(name) for name in (*COUNT_COLUMNS, "cost")),
            coalesce("audit", lit("")).alias("audit"),
            coalesce("sha256", sha2(lit(""), 256)).alias("repaired_sha256"),
        )
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, top run, and digests of its runs and collapsed text.

    The top run has the highest exponent (length / period). Ties go to the first run.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_exponent, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    top_run = aggregate("runs", get("runs", 0), max_by_exponent)
    doc_runs = find_periodic_runs(docs).withColumn("top", top_run)
    return doc_runs.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(trim(collapse_whitespace(col("text"))), 256).alias("collapsed_sha256"),
        "n_dropped",
    )
