"""Mix sources to target weights using systematic sampling.

Within a source, documents get consecutive intervals, each as long as its expected copy count and
all shifted by one random offset. A document is emitted once per integer in its interval, so its
copy count is the expected value rounded up or down. Because documents are sorted by size, a
source's sampled word count differs from its target by less than its longest document. Ties on size
are broken by a seeded hash of the id, then by the id, and in ``mix_sources`` by a hash of the text.

A null source is treated as a separate source, and a null text has size 0. Every row is a document,
including duplicates and rows with no id. A source with no weight or no words contributes nothing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.llm.expressions import null_to_empty, word_count
from ebbline.llm.prefix_sums import with_exclusive_prefix_sum
from ebbline.llm.tables import store
from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.skew import lookup

# Decimal sums do not depend on the order of addition, so reruns and task retries are deterministic.
_COPIES_TYPE = "decimal(28, 14)"

# Hash buckets per source and document size, and also the number of sub-buckets per bucket.
_NUM_BUCKETS = 256

_OFFSET_STEPS = 1 << 40


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weigh`` takes one row per ``source`` with its ``source_size``, and adds a ``weight`` column.
    A budget of ``volume`` times the corpus word count is allocated by weight. Each source is capped
    at ``max_copies`` times its own size, and any excess is redistributed among the other sources.
    """

    weigh: Callable[[DataFrame], DataFrame]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0


def named_weights(weights: dict[str | None, float]) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that assigns weights by source name."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0)))


def cycled_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that weights sources round-robin, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed_df = sources.withColumns(
            {"line": lit(0), "unnamed": col("source").isNull()}
        )
        ranked_df = (
            SkewAwareWindow.of(keyed_df, ["line"], ["unnamed", "source"])
            .with_position("rank")
            .rows()
        )
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn("weight", lit(list(weights))[weight_index])

    return assign_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``size`` in words, number of ``copies`` and total words ``taken``.

    ``source_size`` and ``target`` refer to the document's source. No text is shuffled.
    """
    sizes_df = _sizes(docs)
    copy_counts_df = _count_copies(sizes_df, sizes_df, config, ties=["doc_id"])
    sampled_words = (col("copies") * col("size")).alias("taken")
    return copy_counts_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, copy_column: str = "copy_no"
) -> DataFrame:
    """Return the mixed dataset with one row per copy, numbered from 1 in ``copy_column``.

    An existing column with that name is replaced.
    """
    packed_df = docs.select(
        *_size_columns(), xxhash64("text").alias("tie"), struct("*").alias("row")
    )
    copy_counts_df = _count_copies(
        packed_df, _sizes(docs), config, ties=["doc_id", "tie"]
    )
    copy_number = explode(sequence(lit(1), "copies")).alias("number")
    exploded_df = copy_counts_df.filter(col("copies") > 0).select("row", copy_number)
    columns = {name.lower(): col("row")[name].alias(name) for name in docs.columns}
    columns[copy_column.lower()] = col("number").alias(copy_column)
    return exploded_df.select(*columns.values())


def compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count from rows with a ``source`` and a ``size``."""
    sources = store(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    weights_df = store(
        config.weigh(sources).select("source", "source_size", weight), "weights"
    )
    max_words = col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * config.volume - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        ratio_df = weights_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        )
        next_words_per_weight = ratio_df.first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = least(max_words.cast("double"), col("weight") * words_per_weight)
            return weights_df.select("source", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def _size_columns() -> list[Column]:
    source = col("source").cast("string").alias("source")
    return [col("doc_id"), source, word_count(null_to_empty("text")).alias("size")]


def _sizes(docs: DataFrame) -> DataFrame:
    return store(docs.select(*_size_columns()), "sizes")


def _count_copies(
    docs: DataFrame, sizes_df: DataFrame, config: MixConfig, ties: Sequence[str]
) -> DataFrame:
    """Add ``copies`` to ``docs``. ``sizes_df`` is a narrow, materialized projection of ``docs``."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("origin")
    expected_copies = (
        zeroifnull(try_divide("target", "source_size"))
        .cast(_COPIES_TYPE)
        .alias("expected")
    )
    offset = pmod(xxhash64(lit(config.seed), "source"), _OFFSET_STEPS) / _OFFSET_STEPS
    rates_df = compute_source_targets(sizes_df, config).select(
        join_key,
        "source_size",
        "target",
        expected_copies,
        offset.cast(_COPIES_TYPE).alias("offset"),
    )
    bucket_columns = [
        pmod(xxhash64(lit(config.seed), lit(level), "doc_id"), _NUM_BUCKETS).alias(
            level
        )
        for level in ("heap", "lot")
    ]

    def join_sampling_rates(df: DataFrame) -> DataFrame:
        return lookup(
            df.select("*", join_key, *bucket_columns),
            rates_df,
            ["origin"],
            spread_by="doc_id",
        )

    cumulative_df = with_exclusive_prefix_sum(
        join_sampling_rates(docs),
        "expected",
        "before",
        keys=["source"],
        levels=["size", "heap", "lot"],
        ties=ties,
        narrow=join_sampling_rates(sizes_df),
    )
    start = col("before") + col("offset")
    num_copies = floor(start + col("expected")) - floor(start)
    return cumulative_df.withColumn("copies", num_copies.cast("int"))
