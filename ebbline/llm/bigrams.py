"""Counting all pairs of neighbouring tokens in a corpus, into shards that each fit in a task.

There are three kinds of rows. A *block* holds some documents as token numbers. A *word shard*
holds a range of the vocabulary. A *pair shard* holds the pairs that hash to it, so the pairs of
even the most frequent word are spread evenly. No word and no pair is pruned.

A word's id is its shard in the upper 32 bits and its position there in the lower. Blocks and pair
shards list the ids that they use in ascending order, and refer to positions in that list.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ebbline.llm.packets import (
    PACKET_SCHEMA,
    group_by_address,
    deliver,
    pack,
    receive,
    make_records,
    send,
    send_per_row,
    unpack,
)
from ebbline.llm.tables import store
from ebbline.llm.words import Words, combine_hashes, pieces
from ebbline.operators.ordering import SkewAwareWindow
from ebbline.operators.skew import lookup
from ebbline.sources.workspace import temporary_folder

KEY_DTYPE = np.dtype([("key", np.uint64)])
POSITION_DTYPE = np.dtype([("key", np.uint32)])
NUMBER_DTYPE = np.dtype([("number", np.int64)])
PAIR_DTYPE = np.dtype([("key", np.uint32), ("word", np.uint32), ("count", np.int64)])

_TOKEN_DTYPE = np.dtype([("word", np.uint32)])
_WORD_COUNT_DTYPE = np.dtype([("key", np.uint64), ("count", np.int64)])
_PAIR_COUNT_DTYPE = np.dtype(
    [("key", np.uint64), ("word", np.uint64), ("count", np.uint32)]
)

# The token that ends a text. It is also the context of a text's first word.
_END = 0

# A vocabulary is far smaller than its corpus.
_PAIR_SHARDS_PER_WORD_SHARD = 3

_DOCUMENTS_SCHEMA = (
    "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>"
)


@dataclass(frozen=True)
class Bigrams:
    """A corpus as ``blocks``, and its pairs as ``shards``.

    A pair shard has its ``words`` and its ``pairs``, counted in the training documents, and the
    same for only the ``repeated`` pairs. It also notes which pairs each block reads.
    """

    blocks: DataFrame
    block_count: int
    shards: DataFrame
    shard_count: int


class Block:
    """A stored block: its word ``ids``, their training ``counts``, and its ``tokens``."""

    def __init__(self, row: dict):
        words = unpack(row["words"], _WORD_COUNT_DTYPE)
        self.ids = words["key"]
        self.counts = words["count"]
        self.tokens = unpack(row["tokens"], _TOKEN_DTYPE)["word"]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the context and the word of each distinct pair, and each token's pair."""
        context, word, pair_of_token = _distinct_pairs(
            np.roll(self.tokens, 1), self.tokens
        )
        return self.ids[context], self.ids[word], pair_of_token


def count_bigrams(texts: DataFrame, task_tokens: int) -> Bigrams:
    """Count the pairs in rows of ``doc_id``, ``text`` and ``training``."""
    schema = f"{_DOCUMENTS_SCHEMA}, words binary, tokens binary, size bigint"
    spelled = texts.mapInArrow(
        lambda batches: _split_into_blocks(batches, task_tokens), schema
    )
    with temporary_folder(texts.sparkSession, "spelled") as folder:
        spelled = store(
            spelled.withColumn("id", monotonically_increasing_id()), "blocks", folder
        )
        block_count, size = spelled.agg(count("*"), zeroifnull(F.sum("size"))).first()
        shard_count = max(1, math.ceil(size / task_tokens))
        word_shards = math.ceil(shard_count / _PAIR_SHARDS_PER_WORD_SHARD)
        blocks = store(
            _assign_word_ids(_assign_block_ids(spelled), block_count, word_shards),
            "blocks",
        )
    counted = send_per_row(
        blocks.drop("doc_ids"), lambda row: _send_pairs(row, shard_count)
    )
    shards = group_by_address(counted, "receiver", shard_count).applyInArrow(
        _merge_pairs,
        "shard int, words binary, pairs binary, repeated_words binary, repeated binary,"
        "readers array<int>, read_counts array<bigint>, read_pairs binary",
    )
    return Bigrams(blocks, block_count, store(shards, "pair-shards"), shard_count)


def order_by_shard(
    context: np.ndarray, word: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """The order in which a block sends its pairs and gets answers, and the pairs' shards."""
    shard = (combine_hashes(context, word) % np.uint64(shards)).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard, kind="stable")
    return order, shard[order]


def send_to_word_shards(row: dict, layout: np.dtype, *values: np.ndarray) -> pa.Table:
    """Packets from a pair shard to the word shards, with some values for each of its words."""
    ids = unpack(row["words"], KEY_DTYPE)["key"]
    return send(make_records(layout, ids, *values), ids >> 32, row["shard"])


def fetch_from_word_shards(
    shards: DataFrame, vocabulary: DataFrame, describe: Callable[[dict], np.ndarray]
) -> DataFrame:
    """Packets that bring each pair shard a record for each of its words.

    ``describe`` makes the records of all words of a word shard.
    """

    def answer(row: dict, questions: pa.Table) -> pa.Table:
        asked, senders = receive(questions, POSITION_DTYPE)
        return send(describe(row)[asked["key"]], senders, row["shard"])

    asking = send_per_row(
        shards.select("shard", "words"),
        lambda row: send_to_word_shards(row, POSITION_DTYPE),
    )
    return deliver(asking, vocabulary, "shard", answer, PACKET_SCHEMA)


def sum_by_position(
    positions: np.ndarray, amounts: np.ndarray, size: int
) -> np.ndarray:
    """The sum of the amounts at each of ``size`` positions."""
    return np.bincount(positions, amounts, minlength=size).astype(np.int64)


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], task_tokens: int
) -> Iterator[pa.RecordBatch]:
    documents, hashes, size = [], [], 0
    for piece in pieces(batches, min(1 << 19, task_tokens)):
        words = Words(pc.ascii_lower(piece["text"]))
        documents += zip(
            piece["doc_id"].to_pylist(), piece["training"].to_pylist(), words.counts + 1
        )
        hashes.append(np.insert(words.hashes(), words.bounds[1:], _END))
        size += len(hashes[-1])
        if size >= task_tokens:
            yield _build_hashed_block(documents, np.concatenate(hashes))
            documents, hashes, size = [], [], 0
    if documents:
        yield _build_hashed_block(documents, np.concatenate(hashes))


def _build_hashed_block(documents: list[tuple], hashes: np.ndarray) -> pa.RecordBatch:
    """A block whose words are still known by their hashes, with its own counts of them."""
    doc_ids, training, lengths = zip(*documents)
    tokens, words = pd.factorize(hashes, sort=True)
    counts = sum_by_position(tokens, np.repeat(training, lengths), len(words))
    return pa.record_batch(
        {
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "training": [training],
            "lengths": [lengths],
            "words": [pack(make_records(_WORD_COUNT_DTYPE, words, counts))],
            "tokens": [pack(make_records(_TOKEN_DTYPE, tokens))],
            "size": [len(tokens)],
        }
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Replace the blocks' ids, which have gaps, by a ``block`` number from 0."""
    ids = blocks.select("id", lit(0).alias("line"))
    ranked = SkewAwareWindow.of(ids, ["line"], ["id"]).with_position("rank").rows()
    numbers = store(
        ranked.select("id", (col("rank") - 1).cast("int").alias("block")), "numbers"
    )
    return lookup(blocks, numbers, ["id"], "inner", spread_by="id").drop("id", "size")


def _assign_word_ids(
    spelled: DataFrame, block_count: int, word_shards: int
) -> DataFrame:
    """Replace each block's hashes and own counts by ids and the counts of the whole corpus.

    Shards are ranges of hashes, so ids ascend as the hashes do and the tokens stay as they are.
    """

    def announce(row: dict) -> pa.Table:
        words = unpack(row["words"], _WORD_COUNT_DTYPE)
        return send(words, (words["key"] >> 32) * word_shards >> 32, row["block"])

    def number(packets: pa.Table) -> pa.Table:
        shard = packets["receiver"][0].as_py()
        words, blocks = receive(packets, _WORD_COUNT_DTYPE)
        positions, distinct = pd.factorize(words["key"], sort=True)
        counts = sum_by_position(positions, words["count"], len(distinct))[positions]
        return send(
            make_records(_WORD_COUNT_DTYPE, (shard << 32) + positions, counts),
            blocks,
            shard,
        )

    def rewrite(row: dict, packets: pa.Table) -> pa.Table:
        numbered = row | {"words": pack(receive(packets, _WORD_COUNT_DTYPE)[0])}
        return pa.Table.from_pylist([numbered], block_schema)

    columns = spelled.schema.toNullable()
    block_schema = to_arrow_schema(columns)
    announced = send_per_row(spelled.select("block", "words"), announce)
    ids = group_by_address(announced, "receiver", word_shards).applyInArrow(
        number, PACKET_SCHEMA
    )
    return deliver(
        ids, spelled.drop("words"), "block", rewrite, columns.toDDL(), block_count
    )


def _distinct_pairs(context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """Both halves of the distinct pairs of 32-bit numbers, ascending, and each pair's place."""
    joined = context.astype(np.int64) << 32 | word
    distinct, places = np.unique(joined, return_inverse=True)
    return distinct >> 32, distinct & 0xFFFFFFFF, places


def _send_pairs(row: dict, shards: int) -> pa.Table:
    context, word, pair_of_token = Block(row).pairs()
    counts = sum_by_position(
        pair_of_token, np.repeat(row["training"], row["lengths"]), len(word)
    )
    order, shard = order_by_shard(context, word, shards)
    return send(
        make_records(_PAIR_COUNT_DTYPE, context[order], word[order], counts[order]),
        shard,
        row["block"],
    )


def _merge_pairs(packets: pa.Table) -> pa.Table:
    sent, senders = receive(packets, _PAIR_COUNT_DTYPE)
    places, ids = pd.factorize(np.concatenate([sent["key"], sent["word"]]), sort=True)
    context, word, pair_of_sent = _distinct_pairs(*np.split(places, 2))
    counts = sum_by_position(pair_of_sent, sent["count"], len(word))
    again = counts > 1
    places, used = pd.factorize(
        np.concatenate([context[again], word[again]]), sort=True
    )
    readers, read_counts = np.unique(senders, return_counts=True)
    return pa.table(
        {
            "shard": packets["receiver"][:1],
            "words": [pack(make_records(KEY_DTYPE, ids))],
            "pairs": [pack(make_records(PAIR_DTYPE, context, word, counts))],
            "repeated_words": [pack(make_records(KEY_DTYPE, ids[used]))],
            "repeated": [
                pack(make_records(PAIR_DTYPE, *np.split(places, 2), counts[again]))
            ],
            "readers": [readers],
            "read_counts": [read_counts],
            "read_pairs": [pack(make_records(POSITION_DTYPE, pair_of_sent))],
        }
    )
