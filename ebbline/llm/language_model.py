"""Perplexity scoring with a hierarchical Pitman-Yor bigram model (Teh, 2006).

In Chinese restaurant process terms, each token is a customer in the restaurant of its context (the
preceding token). Each table in a context restaurant is a customer in one shared parent restaurant,
whose base distribution is uniform over the training vocabulary plus one unknown word.

A Gibbs sweep samples the parent seating in the word shards, then all context seatings in the pair
shards. A bigram that occurs once always has one table, so sweeps only process repeated bigrams. A
token's probability is the mean of its predictive probabilities over the sweeps after burn-in.
Only a few totals per sweep are collected to the driver, and nothing is broadcast.

Tokens are the words, with A to Z lowercased, plus one end-of-text token. A null text is treated as
empty, so it has only that token. Every row is a document, including duplicates and rows with no
id. With no training documents, every token is the unknown word and has probability 1.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from ebbline.llm.bigrams import (
    KEY_DTYPE,
    NUMBER_DTYPE,
    PAIR_DTYPE,
    POSITION_DTYPE,
    Bigrams,
    Block,
    sum_by_position,
    fetch_from_word_shards,
    count_bigrams,
    order_by_shard,
    send_to_word_shards,
)
from ebbline.llm.expressions import null_to_empty
from ebbline.llm.packets import (
    PACKET_SCHEMA,
    address,
    group_by_address,
    deliver,
    pack,
    receive,
    make_records,
    send,
    send_per_row,
    unpack,
)
from ebbline.llm.seating import RestaurantParams
from ebbline.llm.tables import store
from ebbline.llm.words import lengths_to_offsets
from ebbline.sources.workspace import temporary_folder

TASK_TOKENS = 1_500_000

# Additive smoothing constant for the unigram baseline.
_BASELINE_SMOOTHING = 0.5

# Per word: the table count of its own restaurant, and the tables serving it across all contexts.
_COUNTS_DTYPE = np.dtype(
    [("key", np.uint32), ("tables", np.int64), ("served", np.int64)]
)
_INITIAL_COUNTS_DTYPE = np.dtype([*_COUNTS_DTYPE.descr, ("customers", np.int64)])
_WORD_DTYPE = np.dtype([(name, np.int64) for name in ("customers", "tables", "served")])
_WORD_SEATING_DTYPE = np.dtype(
    [(name, np.int64) for name in ("tables", "served", "parent_tables")]
)
_DRAWS_DTYPE = np.dtype([("parent_mass", np.float32), ("share", np.float32)])
_LOG_PROBABILITY_DTYPE = np.dtype([("log10", np.float32)])

_SEATING_SCHEMA = (
    "shard int, words binary, pairs binary, tables binary, summed_tables binary"
)
_TOTAL_COLUMNS = ("served", "parent_tables", "shares")

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    "base_score double, score double"
)


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters for both model levels, and the numbers of burn-in and averaged sweeps."""

    context: RestaurantParams = RestaurantParams(discount=0.85, strength=20.0)
    parent: RestaurantParams = RestaurantParams(discount=0.7, strength=100.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "at least one sweep must be averaged, after zero or more others"
            )


class _Samples(NamedTuple):
    """The final bigram seating, and the parent seating and totals of each sweep after burn-in."""

    seating: DataFrame
    parents: list[DataFrame]
    totals: list[Row]


def score_documents(
    docs: DataFrame,
    train_condition: Column,
    model: PitmanYor = PitmanYor(),
    task_tokens: int = TASK_TOKENS,
) -> DataFrame:
    """Train on the rows where ``train_condition`` is true, and score all rows.

    ``score`` is the log10 probability of a text and ``perplexity`` its per-token perplexity.
    ``base_score`` is the log10 probability under a smoothed unigram model. ``n_known`` counts
    in-vocabulary tokens, and ``train_tokens`` is the total number of training tokens. Each task
    processes about ``task_tokens`` tokens at a time, using roughly 150 bytes per token.
    """
    is_training = coalesce(train_condition, lit(False)).alias("training")
    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text"), is_training
    )
    corpus = count_bigrams(texts, task_tokens)
    words = store(_count_words(corpus.shards), "words")
    train_stats = _sum_columns(words, "tokens", "known")
    sampler = _Sampler(model, train_stats.tokens, train_stats.known, corpus.shard_count)
    with temporary_folder(docs.sparkSession, "samples") as samples_dir:
        samples = _run_chain(corpus, words, sampler, samples_dir)
        log_probs = store(
            _predict(corpus, words, sampler, samples), "log-probabilities"
        )
    scores = deliver(
        log_probs,
        corpus.blocks,
        "block",
        sampler.score,
        _SCORES_SCHEMA,
        corpus.block_count,
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _sum_columns(df: DataFrame, *columns: str) -> Row:
    return df.agg(*(zeroifnull(F.sum(name)).alias(name) for name in columns)).first()


def _count_words(shards: DataFrame) -> DataFrame:
    """Build the word shards with sweep-invariant counts: customers, and one table per bigram."""

    def emit_counts(row: dict) -> pa.Table:
        pairs = unpack(row["pairs"], PAIR_DTYPE)
        num_words = len(unpack(row["words"], KEY_DTYPE))
        customers = sum_by_position(pairs["key"], pairs["count"], num_words)
        return send_to_word_shards(
            row,
            _INITIAL_COUNTS_DTYPE,
            *_sum_tables_by_word(pairs, pairs["count"] > 0, num_words),
            customers,
        )

    def merge_counts(packets: pa.Table) -> pa.Table:
        counts = receive(packets, _INITIAL_COUNTS_DTYPE)[0]
        words = make_records(
            _WORD_DTYPE,
            *(
                sum_by_position(counts["key"], counts[name], 0)
                for name in _WORD_DTYPE.names
            ),
        )
        return pa.table(
            {
                "shard": packets["receiver"][:1],
                "fixed": [pack(words)],
                "tokens": [words["customers"].sum()],
                "known": [np.count_nonzero(words["customers"])],
            }
        )

    partial_counts = send_per_row(
        shards.select("shard", "words", "pairs"), emit_counts
    ).groupBy("receiver")
    return partial_counts.applyInArrow(
        merge_counts, "shard int, fixed binary, tokens bigint, known bigint"
    )


def _sum_tables_by_word(
    pairs: np.ndarray, tables: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_position(pairs["key"], tables, num_words), sum_by_position(
        pairs["word"], tables, num_words
    )


@dataclass(frozen=True)
class _Sampler:
    """Executor-side logic for one shard or block. Random streams are seeded by sweep and shard."""

    model: PitmanYor
    train_tokens: int
    known_words: int
    shard_count: int

    def first_seating(self, row: pa.Table) -> pa.Table:
        pairs = unpack(row["pairs"][0].as_py(), PAIR_DTYPE)
        tables = self.model.context.first_tables(pairs["count"])
        return _build_seating_row(row.to_pylist()[0], tables, np.zeros_like(tables))

    def seat_parent(
        self, row: dict, packets: pa.Table, sweep: int, total_tables: float
    ) -> pa.Table:
        """Sample the parent seating and unnormalized word probabilities for one word shard."""
        parent = self.model.parent
        fixed = unpack(row["fixed"], _WORD_DTYPE)
        counts = receive(packets, _COUNTS_DTYPE)[0]
        tables = fixed["tables"] + sum_by_position(
            counts["key"], counts["tables"], len(fixed)
        )
        served = fixed["served"] + sum_by_position(
            counts["key"], counts["served"], len(fixed)
        )
        # The parent restaurant is shared, so all shards draw the same gamma variable for it.
        base_weight = parent.draw_parent_mass(total_tables, self._random(sweep)) / (
            self.known_words + 1
        )
        rng = self._random(sweep, 1, row["shard"])
        parent_tables = parent.draw_tables(
            served, np.full(len(served), base_weight), rng
        )
        shares = rng.gamma(parent.own_mass(served, parent_tables))
        parent_masses = self.model.context.draw_parent_mass(tables, rng)
        return pa.table(
            {
                "shard": address(row["shard"]),
                "sweep": [sweep],
                "seating": [
                    pack(
                        make_records(_WORD_SEATING_DTYPE, tables, served, parent_tables)
                    )
                ],
                "draws": [
                    pack(
                        make_records(_DRAWS_DTYPE, parent_masses, shares + base_weight)
                    )
                ],
                "served": [float(served.sum())],
                "parent_tables": [float(parent_tables.sum())],
                "shares": [shares.sum()],
            }
        )

    def seat_contexts(
        self, row: dict, packets: pa.Table, sweep: int, totals: Row
    ) -> pa.Table:
        """Sample table counts for the repeated bigrams in one shard."""
        pairs = unpack(row["pairs"], PAIR_DTYPE)
        draws = receive(packets, _DRAWS_DTYPE)[0]
        total_mass = totals.shares + self.model.parent.parent_mass(totals.parent_tables)
        base_weights = draws["parent_mass"][pairs["key"]] * (
            draws["share"][pairs["word"]] / total_mass
        )
        rng = self._random(sweep, 2, row["shard"])
        tables = self.model.context.draw_tables(pairs["count"], base_weights, rng)
        summed_tables = unpack(row["summed_tables"], NUMBER_DTYPE)["number"]
        return _build_seating_row(
            row, tables, summed_tables + tables * (sweep > self.model.burn_in)
        )

    def forecast_layout(self) -> np.dtype:
        per_sample = (np.float32, (self.model.samples,))
        return np.dtype(
            [
                ("customers", np.float32),
                *((name, *per_sample) for name in _WORD_SEATING_DTYPE.names),
            ]
        )

    def describe_words(self, row: dict) -> np.ndarray:
        """Return each word's customer count and its seating in every sample."""
        seatings = np.stack(
            [unpack(payload, _WORD_SEATING_DTYPE) for payload in row["seatings"]],
            axis=1,
        )
        customers = unpack(row["fixed"], _WORD_DTYPE)["customers"]
        return make_records(
            self.forecast_layout(),
            customers,
            *(seatings[n] for n in _WORD_SEATING_DTYPE.names),
        )

    def predict(self, row: dict, packets: pa.Table, totals: list[Row]) -> pa.Table:
        """Send each block the log10 mean predictive probabilities of its bigrams in one shard."""
        context = self.model.context
        parent = self.model.parent
        pairs = unpack(row["pairs"], PAIR_DTYPE)
        words = receive(packets, self.forecast_layout())[0]
        tables = np.minimum(pairs["count"], 1.0)
        tables[pairs["count"] > 1] = unpack(row["summed_tables"], NUMBER_DTYPE)[
            "number"
        ] / len(totals)
        mass = context.own_mass(pairs["count"], tables)
        for sample, total in enumerate(totals):
            discounted_counts = parent.own_mass(
                words["served"][:, sample], words["parent_tables"][:, sample]
            )
            uniform_mass = parent.parent_mass(total.parent_tables) / (
                self.known_words + 1
            )
            parent_probs = (discounted_counts + uniform_mass) / (
                parent.strength + total.served
            )
            backoff = context.parent_mass(words["tables"][:, sample])
            mass += backoff[pairs["key"]] * parent_probs[pairs["word"]] / len(totals)
        log_probs = np.log10(
            mass / (context.strength + words["customers"][pairs["key"]])
        )
        records = make_records(
            _LOG_PROBABILITY_DTYPE,
            log_probs[unpack(row["read_pairs"], POSITION_DTYPE)["key"]],
        )
        return send(
            records, np.repeat(row["readers"], row["read_counts"]), row["shard"]
        )

    def score(self, row: dict, packets: pa.Table) -> pa.Table:
        """Sum the token log probabilities for each document in one block."""
        block = Block(row)
        context, word, token_to_pair = block.pairs()
        shard_order, _ = order_by_shard(context, word, self.shard_count)
        log_probs = np.empty(len(word))
        log_probs[shard_order] = receive(packets, _LOG_PROBABILITY_DTYPE)[0]["log10"]
        total_mass = self.train_tokens + _BASELINE_SMOOTHING * (self.known_words + 1)
        baseline = np.log10((block.counts + _BASELINE_SMOOTHING) / total_mass)
        starts = lengths_to_offsets(row["lengths"])[:-1]
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": np.logical_not(row["training"]),
                "n_tokens": row["lengths"],
                "n_known": np.add.reduceat(
                    (block.counts > 0)[block.tokens], starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), self.train_tokens),
                "base_score": np.add.reduceat(baseline[block.tokens], starts),
                "score": np.add.reduceat(log_probs[token_to_pair], starts),
            }
        )

    def _random(self, *stream: int) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, *stream])


def _build_seating_row(
    row: dict, tables: np.ndarray, summed_tables: np.ndarray
) -> pa.Table:
    passthrough = {
        "shard": address(row["shard"]),
        "words": [row["words"]],
        "pairs": [row["pairs"]],
    }
    counts = {"tables": tables, "summed_tables": summed_tables}
    return pa.table(
        passthrough
        | {name: [pack(make_records(NUMBER_DTYPE, n))] for name, n in counts.items()}
    )


def _send_extra_tables(row: dict) -> pa.Table:
    """Send table counts to the word shards, excluding each bigram's first table."""
    extra_tables = unpack(row["tables"], NUMBER_DTYPE)["number"] - 1
    num_words = len(unpack(row["words"], KEY_DTYPE))
    return send_to_word_shards(
        row,
        _COUNTS_DTYPE,
        *_sum_tables_by_word(unpack(row["pairs"], PAIR_DTYPE), extra_tables, num_words),
    )


def _sample_parent_seating(
    seating: DataFrame,
    words: DataFrame,
    sampler: _Sampler,
    sweep: int,
    total_tables: float,
) -> DataFrame:
    return deliver(
        send_per_row(seating.drop("summed_tables"), _send_extra_tables),
        words,
        "shard",
        lambda row, packets: sampler.seat_parent(row, packets, sweep, total_tables),
        "shard int, sweep bigint, seating binary, draws binary,"
        "served double, parent_tables double, shares double",
    )


def _sample_context_seating(
    seating: DataFrame, parent: DataFrame, sampler: _Sampler, sweep: int, totals: Row
) -> DataFrame:
    draws = fetch_from_word_shards(
        seating,
        parent.select("shard", "draws"),
        lambda r: unpack(r["draws"], _DRAWS_DTYPE),
    )
    return deliver(
        draws,
        seating.drop("tables"),
        "shard",
        lambda row, packets: sampler.seat_contexts(row, packets, sweep, totals),
        _SEATING_SCHEMA,
    )


def _run_chain(
    corpus: Bigrams, words: DataFrame, sampler: _Sampler, samples_dir: str
) -> _Samples:
    """Run the Gibbs sweeps, keeping only the data needed for prediction in ``samples_dir``."""
    model = sampler.model
    repeated = corpus.shards.select("shard", "repeated_words", "repeated")
    seating = (
        repeated.toDF("shard", "words", "pairs")
        .groupBy("shard")
        .applyInArrow(lambda row: sampler.first_seating(row), _SEATING_SCHEMA)
    )
    parents = []
    totals = []
    last_sweep = model.burn_in + model.samples
    with temporary_folder(words.sparkSession, "chain") as scratch_dir:
        for sweep in range(last_sweep + 1):
            if sweep:
                seating = _sample_context_seating(
                    seating, parents[-1], sampler, sweep, totals[-1]
                )
            seating = store(
                seating, "seating", samples_dir if sweep == last_sweep else scratch_dir
            )
            total_tables = totals[-1].parent_tables if sweep else sampler.known_words
            parent = _sample_parent_seating(
                seating, words, sampler, sweep, total_tables
            )
            parents.append(
                store(
                    parent,
                    "parent",
                    samples_dir if sweep > model.burn_in else scratch_dir,
                )
            )
            totals.append(_sum_columns(parents[-1], *_TOTAL_COLUMNS))
    return _Samples(seating, parents[-model.samples :], totals[-model.samples :])


def _predict(
    corpus: Bigrams, words: DataFrame, sampler: _Sampler, samples: _Samples
) -> DataFrame:
    """Return packets of bigram log probabilities, addressed to each block."""
    seatings = reduce(DataFrame.union, samples.parents).groupBy("shard")
    sorted_seatings = sort_array(collect_list(struct("sweep", "seating")))["seating"]
    vocabulary = words.join(seatings.agg(sorted_seatings.alias("seatings")), "shard")
    totals = samples.totals

    def predict_shard(partial_rows: pa.Table, packets: pa.Table) -> pa.Table:
        row = {
            name: partial_rows[name].drop_null()[0].as_py()
            for name in partial_rows.column_names
        }
        return sampler.predict(row, packets, totals)

    pairs = corpus.shards.select(
        "shard", "pairs", "readers", "read_counts", "read_pairs"
    )
    tables = samples.seating.select("shard", "summed_tables")
    num_shards = corpus.shard_count
    shard_rows = pairs.unionByName(tables, allowMissingColumns=True)
    word_stats = fetch_from_word_shards(
        corpus.shards, vocabulary, sampler.describe_words
    )
    cogrouped = group_by_address(shard_rows, "shard", num_shards).cogroup(
        group_by_address(word_stats, "receiver", num_shards)
    )
    return cogrouped.applyInArrow(predict_shard, PACKET_SCHEMA)
