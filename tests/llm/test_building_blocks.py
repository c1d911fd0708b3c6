"""Tests for word hashing, packets, prefix sums and array expressions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from ebbline.llm.expressions import extract_spans, cumulative_sums
from ebbline.llm.packets import pack, receive, make_records, send, unpack
from ebbline.llm.prefix_sums import with_exclusive_prefix_sum
from ebbline.llm.tables import store
from ebbline.llm.words import Words, chunk_ranges, window_hashes
from tests.llm.texts import words_of

FRAGMENTS = [
    "a",
    "b",
    " ",
    "\t",
    "\x0b",
    "\x00",
    "\x1c",
    "\u00a0",
    "é",
    "😀",
    "x" * 8,
    "x" * 63,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6
)
RECORD_DTYPE = np.dtype([("key", np.uint64), ("value", np.float32)])


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_only_for_equal_words(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(st.lists(st.integers(1, 2), max_size=60), st.integers(1, 20))
def test_window_hashes_match_only_for_equal_windows(values, width):
    word_hashes = Words(pa.array([" ".join(map(str, values))])).hashes()
    windows = [tuple(values[start : start + width]) for start in range(len(values))]
    actual = window_hashes(word_hashes, width).tolist()
    assert len(set(actual)) == len(set(windows)) == len(set(zip(actual, windows)))


@given(TEXTS)
def test_chunk_ranges_cover_each_text_once(texts):
    column = pa.array(texts, pa.string())
    assert [
        text for chunk in chunk_ranges(column, 20) for text in texts[chunk]
    ] == texts


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 3, 200]), min_size=3, max_size=3), min_size=1
    )
)
@settings(deadline=None)
def test_packets_of_any_size_round_trip_in_sender_order(packet_sizes):
    sent = []
    expected = {receiver: [] for receiver in range(3)}
    for sender, counts in enumerate(packet_sizes):
        keys = np.random.default_rng(sender).integers(0, 2**64, sum(counts), np.uint64)
        records = make_records(RECORD_DTYPE, keys, np.arange(len(keys)))
        receivers = np.repeat(range(3), counts)
        assert unpack(pack(records), RECORD_DTYPE).tolist() == records.tolist()
        sent.append(send(records, receivers, sender))
        for receiver, record in zip(receivers, records.tolist()):
            expected[receiver].append((record, sender))
    packets = pa.concat_tables(reversed(sent))
    for receiver, expected_pairs in expected.items():
        records, senders = receive(
            packets.filter(pc.field("receiver") == receiver), RECORD_DTYPE
        )
        assert list(zip(records.tolist(), senders)) == expected_pairs


def test_multilevel_prefix_sum_matches_single_window(frame):
    rows = [(None if n % 4 == 0 else "hot", n % 3, n % 5, n) for n in range(60)]
    df = frame("key string, coarse int, fine int, n bigint", *rows)
    result = with_exclusive_prefix_sum(
        df, "n", "before", keys=["key"], levels=["coarse", "fine"], ties=["n"]
    )
    expected = {
        row[3]: sum(
            other[3] for other in rows if other[0] == row[0] and other[1:] < row[1:]
        )
        for row in rows
    }
    assert {row.n: row.before for row in result.collect()} == expected


def test_array_expressions(frame):
    spans = expr(
        "array(named_struct('start', 1, 'end', 3), named_struct('start', 4, 'end', 4))"
    )
    df = frame("numbers array<int>", ([],), ([5],), (list(range(1, 10)),))
    actual = df.select(
        cumulative_sums(col("numbers")), extract_spans(lit("a😀éb"), spans)
    ).collect()
    assert [row[0] for row in actual] == [[], [5], [1, 3, 6, 10, 15, 21, 28, 36, 45]]
    assert actual[0][1] == ["😀é", ""]


def test_store_leaves_session_conf_unchanged(spark):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert store(spark.range(3), "numbers").count() == 3
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
