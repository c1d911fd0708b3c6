"""An approximate semi-join that never shuffles the probe side, regardless of build side size.

The keys are hashed into a split-block Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007): each key maps to one block of eight words and sets one bit in
each word. The filter is a table with one row per block. Its size is fixed in advance, so it can
always be broadcast; adding keys only raises the false positive rate.

``spark.ebbline.filterBlocks``
    The number of blocks. Each non-empty block takes about 100 bytes on every executor; empty blocks
    take none. The false positive rate is 1% at 50 keys per block and about 16% at 100.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

FILTER_BLOCKS = "spark.ebbline.filterBlocks"

_DEFAULT_BLOCKS = 1 << 20
_WORDS = range(8)

# Gives a false positive rate of about 0.1%.
_TARGET_KEYS_PER_BLOCK = 32


def bloom_semi_join(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    num_blocks: int | None = None,
) -> DataFrame:
    """Keep probe rows with a key in ``build_df``. An exact join must remove the false positives."""
    num_blocks = num_blocks or _max_blocks(probe_df.sparkSession)
    block_hash, hash0, hash1 = (F.hash(lit(seed), *keys) for seed in range(3))
    hashes = {"_block": pmod(block_hash, num_blocks), "_hash0": hash0, "_hash1": hash1}
    # Cast to the probe side's types: equal keys only hash the same if their types match.
    build_keys = build_df.select(
        *(col(k).try_cast(probe_df.schema[k].dataType).alias(k) for k in keys)
    )
    words = [
        expr(f"bit_or(shiftleft(1L, {_bit_position_sql(word)})) AS _word{word}")
        for word in _WORDS
    ]
    bitmap = build_keys.withColumns(hashes).groupBy("_block").agg(*words)
    all_bits_set = " & ".join(
        f"shiftright(_word{word}, {_bit_position_sql(word)})" for word in _WORDS
    )
    candidates = probe_df.withColumns(hashes).join(broadcast(bitmap), "_block")
    return candidates.filter(f"({all_bits_set} & 1) = 1").drop(*hashes, *bitmap.columns)


def estimate_block_count(spark: SparkSession, max_keys: int) -> int:
    """Return the block count for up to ``max_keys`` keys, capped at the configured maximum."""
    return min(1 + max_keys // _TARGET_KEYS_PER_BLOCK, _max_blocks(spark))


def _max_blocks(spark: SparkSession) -> int:
    return int(spark.conf.get(FILTER_BLOCKS, str(_DEFAULT_BLOCKS)))


def _bit_position_sql(word: int) -> str:
    """Return SQL for a key's bit position in a word. Shifts only use its lowest six bits."""
    return f"shiftright(_hash{word % 2}, {6 * (word // 2)})"
