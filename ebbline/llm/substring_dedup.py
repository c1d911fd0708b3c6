"""Substring deduplication, using a count-min sketch to prefilter windows before exact grouping.

The corpus is hash-partitioned into blocks. Each block counts its word windows in a sparse sketch,
the sketches are merged, and each block receives flags for the windows estimated to occur more than
once. Count-min never underestimates, so only these candidates need exact grouping by 128-bit
fingerprint.

A fixed-size sketch would saturate and flag every window. This one scales with the corpus and is
sharded into stripes, each merged and queried within its own partition, so it is never broadcast.

A word is removed if it is covered by a window that also occurs earlier, either in a document with
a smaller id or in the same document. Words are not normalized, and duplicates are detected on the
original input. Null text is treated as empty. Rows that share an id are ordered by text, so a
duplicate row has all its windows removed. Rows with a null id are ignored and returned unchanged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    min_by,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
    zeroifnull,
)

from ebbline.llm.packets import (
    PACKET_SCHEMA,
    group_by_address,
    pack,
    receive,
    make_records,
    send,
    unpack,
)
from ebbline.llm.tables import select_id_and_text, store
from ebbline.llm.words import (
    Words,
    combine_hashes,
    lengths_to_offsets,
    chunk_ranges,
    window_hashes,
)

WINDOW_WORDS = 20
BLOCK_BYTES = 8 << 20

_SKETCH_ROWS = 3
_CELLS_PER_ENTRY = 8

_ENTRY_DTYPE = np.dtype([("key", np.uint32), ("count", np.uint8)])
_REPEAT_FLAG_DTYPE = np.dtype([("repeated", np.bool_)])
_POSITION_DTYPE = np.dtype([("key", np.uint32)])


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for every row.

    Retained words keep their trailing whitespace. Each task needs about twenty times
    ``block_bytes`` of memory; the block size does not affect the result.
    """
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text") + 1))).first()[0]
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    passes = _BlockPasses(window_words, stripes=num_blocks)
    block_id = pmod(xxhash64(coalesce("doc_id", xxhash64("text"))), num_blocks).cast(
        "int"
    )
    blocks = group_by_address(texts.withColumn("block", block_id), "block", num_blocks)

    sketches = blocks.applyInArrow(lambda rows: passes.sketch(rows), PACKET_SCHEMA)
    repeat_flags = group_by_address(sketches, "receiver", num_blocks).applyInArrow(
        _merge_stripe, PACKET_SCHEMA
    )
    candidates = blocks.cogroup(
        group_by_address(repeat_flags, "receiver", num_blocks)
    ).applyInArrow(
        lambda rows, flags: passes.suspects(rows, flags),
        "block bigint, high bigint, low bigint, doc_id bigint, start int, all_starts binary",
    )
    occurrences = _with_first_occurrences(store(candidates, "suspect-windows"))
    return blocks.cogroup(
        group_by_address(occurrences, "block", num_blocks)
    ).applyInArrow(
        lambda rows, block_occurrences: passes.cut(rows, block_occurrences),
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


def count_min_estimates(keys: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Build a count-min sketch with ``width`` cells per row and estimate each key's total count."""
    keys = keys.astype(np.uint64)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for row in range(_SKETCH_ROWS):
        cells = (combine_hashes(keys, np.uint64(row)) % np.uint64(width)).view(np.int64)
        totals = np.zeros(width, np.uint32)
        np.add.at(totals, cells, counts)
        estimates = np.minimum(estimates, totals[cells])
    return estimates


def _with_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Union each block's ``all_starts`` row with the ``first`` occurrence of each fingerprint."""
    packed_position = col("place")
    first_occurrences = (
        candidates.where(col("start").isNotNull())
        .groupBy("high", "low")
        .agg(min_by(shiftleft("block", 32) + col("start"), "doc_id").alias("place"))
        .select(
            shiftright(packed_position, 32).alias("block"),
            (packed_position % 2**32).alias("first"),
        )
    )
    candidate_starts = candidates.select("block", "all_starts").where(
        col("all_starts").isNotNull()
    )
    occurrences = candidate_starts.unionByName(
        first_occurrences, allowMissingColumns=True
    )
    return occurrences.withColumn("block", col("block").cast("int"))


def _merge_stripe(sketches: pa.Table) -> pa.Table:
    entries, block_ids = receive(sketches, _ENTRY_DTYPE)
    estimates = count_min_estimates(
        entries["key"], entries["count"], _CELLS_PER_ENTRY * len(entries)
    )
    return send(
        make_records(_REPEAT_FLAG_DTYPE, estimates > 1),
        block_ids,
        sketches["receiver"][0].as_py(),
    )


class _Block:
    """A block's documents in deterministic order. Windows are identified by start word offset."""

    def __init__(self, rows: pa.Table):
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = sorted_rows["text"].combine_chunks()
        self.number = rows["block"][0].as_py()
        self.ids = sorted_rows["doc_id"]
        self.pieces = [Words(texts[chunk]) for chunk in chunk_ranges(texts)]
        self.counts = np.concatenate([words.counts for words in self.pieces])

    def window_starts(self, width: int) -> np.ndarray:
        is_full_window = np.concatenate(
            [words.remaining() >= width for words in self.pieces]
        )
        return np.flatnonzero(
            is_full_window & np.repeat(self.ids.is_valid().to_numpy(), self.counts)
        )

    def window_hashes(self, width: int, seed: int) -> np.ndarray:
        return np.concatenate(
            [window_hashes(words.hashes(seed), width) for words in self.pieces]
        )


@dataclass(frozen=True)
class _BlockPasses:
    """The three passes over a block: build the sketch, find candidates and remove duplicates."""

    width: int
    stripes: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Return one sketch packet per stripe. Counts are capped at 2, enough to detect repeats."""
        block = _Block(rows)
        hashes = block.window_hashes(self.width, seed=0)[
            block.window_starts(self.width)
        ]
        slots, counts = np.unique(self._slots(hashes), return_counts=True)
        return send(
            make_records(_ENTRY_DTYPE, slots, np.minimum(counts, 2)),
            slots >> 32,
            block.number,
        )

    def suspects(self, rows: pa.Table, repeat_flags: pa.Table) -> pa.Table:
        """Return each candidate window's first occurrence in the block, plus a row of all starts."""
        block = _Block(rows)
        starts = block.window_starts(self.width)
        high = block.window_hashes(self.width, seed=0)
        entry_indices = np.unique(self._slots(high[starts]), return_inverse=True)[1]
        starts = starts[
            receive(repeat_flags, _REPEAT_FLAG_DTYPE)[0]["repeated"][entry_indices]
        ]
        low = block.window_hashes(self.width, seed=1)
        first_starts = starts[
            ~pd.DataFrame({"high": high[starts], "low": low[starts]}).duplicated()
        ]
        doc_indices = (
            np.searchsorted(
                lengths_to_offsets(block.counts), first_starts, side="right"
            )
            - 1
        )
        windows = {
            "block": np.full(len(first_starts), block.number),
            "high": high[first_starts].view(np.int64),
            "low": low[first_starts].view(np.int64),
            "doc_id": block.ids.take(doc_indices),
            "start": first_starts.astype(np.int32),
        }
        summary = {
            "block": [block.number],
            "all_starts": [pack(make_records(_POSITION_DTYPE, starts))],
        }
        return pa.concat_tables(
            [pa.table(windows), pa.table(summary)], promote_options="default"
        )

    def cut(self, rows: pa.Table, occurrences: pa.Table) -> pa.Table:
        """Remove all candidate windows except the first occurrence of each fingerprint."""
        block = _Block(rows)
        doc_offsets = lengths_to_offsets(block.counts)
        is_repeat = np.zeros(doc_offsets[-1], bool)
        is_repeat[
            unpack(occurrences["all_starts"].drop_null()[0].as_py(), _POSITION_DTYPE)[
                "key"
            ]
        ] = True
        is_repeat[occurrences["first"].drop_null().to_numpy()] = False
        cumulative_repeats = np.cumsum(is_repeat)
        remove_mask = (
            cumulative_repeats
            > np.pad(cumulative_repeats, (self.width, 0))[: len(cumulative_repeats)]
        )
        chunk_masks = np.split(
            remove_mask, np.cumsum([len(words.starts) for words in block.pieces])
        )
        texts = [
            text
            for words, mask in zip(block.pieces, chunk_masks)
            for text in words.texts_without(mask)
        ]
        return pa.table(
            {
                "doc_id": block.ids,
                "n_words": block.counts,
                "n_removed": np.diff(lengths_to_offsets(remove_mask)[doc_offsets]),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a stripe (upper 32 bits) and a key within that stripe (lower 32 bits)."""
        return hashes % np.uint64(self.stripes << 32)
