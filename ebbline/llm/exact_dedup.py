"""Skew-aware exact deduplication that keeps very frequent texts out of the shuffle.

Misra-Gries summaries find candidate heavy hitters, and an exact count confirms them. The canonical
record of each frequent digest is broadcast, so its duplicates are resolved map-side. All remaining
digests are too rare to overload a task, and are grouped by a regular shuffle.

Texts are compared after collapsing whitespace, with null treated as empty. Within each group of
duplicates, the row with the smallest ``doc_id`` is kept. Null ids sort last, and exactly one row
is kept in case of a tie.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
)

from ebbline.llm.expressions import null_to_empty, collapse_whitespace
from ebbline.llm.tables import store
from ebbline.operators.skew import shuffle_partitions

_COUNTERS_PER_TASK = 8
_MIN_COUNTERS = 1024


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    A text is frequent if it accounts for more than 1 / (``counters`` + 1) of the rows. With the
    default, no shuffled group exceeds one eighth of the average partition size.
    """
    digests = _materialize_digests(docs)
    marked_df = _mark_frequent(digests, frequent_digests(digests, counters))
    is_frequent = col("group_size").isNotNull()
    frequent_df = marked_df.where(is_frequent).withColumn(
        "kept", col("row_no") == col("keep_row_no")
    )
    window = Window.partitionBy("text_sha256")
    infrequent_df = marked_df.where(~is_frequent).withColumns(
        {
            "keep_id": F.min("doc_id").over(window),
            "group_size": count("*").over(window),
            "kept": _row_number_in_group() == 1,
        }
    )
    result_df = frequent_df.unionByName(infrequent_df)
    return result_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Drop exact duplicates and return the remaining rows unchanged.

    Rows that tie with a frequent text's canonical row are also shuffled, but only one per task.
    """
    hashed_df = docs.select("doc_id", _text_digest(), struct("*").alias("row"))
    marked_df = _mark_frequent(
        hashed_df, frequent_digests(_materialize_digests(docs), counters)
    )
    ranked_df = marked_df.where(~_is_frequent_duplicate()).withColumn(
        "place", _row_number_in_group()
    )
    return ranked_df.where(col("place") == 1).select("row.*")


def frequent_digests(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return up to ``counters`` frequent digests with their exact ``group_size`` and ``keep_id``.

    ``keep_row_no`` is the canonical row's ``row_no``, which disambiguates rows with the same id.

    Summaries merge by addition (Agarwal et al., "Mergeable Summaries", 2012), and every frequent
    digest is among the ``counters`` largest sums.
    """
    counters = counters or max(
        _MIN_COUNTERS, _COUNTERS_PER_TASK * shuffle_partitions(digests)
    )

    def summarise_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = misra_gries((batch["text_sha256"] for batch in batches), counters)
        yield pd.DataFrame(
            {"text_sha256": summary.index.astype(str), "at_least": summary.values}
        )

    candidates_df = (
        digests.select("text_sha256")
        .mapInPandas(summarise_partition, "text_sha256 string, at_least bigint")
        .groupBy("text_sha256")
        .agg(F.sum("at_least").alias("at_least"))
        .orderBy(desc("at_least"), "text_sha256")
        .limit(counters)
    )
    canonical_row = F.min(struct(col("doc_id").isNull(), "doc_id", "row_no"))
    frequent_df = (
        digests.join(broadcast(candidates_df), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(
            canonical_row["doc_id"].alias("keep_id"),
            canonical_row["row_no"].alias("keep_row_no"),
            count("*").alias("group_size"),
        )
        .where(col("group_size") > digests.count() / (counters + 1))
    )
    return store(frequent_df, "frequent-digests")


def misra_gries(batches: Iterable[pd.Series], counters: int) -> pd.Series:
    """Estimate counts of up to ``counters`` values, undercounting by at most n / (counters + 1)."""
    summary = pd.Series(dtype="int64")
    for batch in batches:
        summary = summary.add(batch.value_counts(), fill_value=0).astype("int64")
        if len(summary) > counters:
            summary -= summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > 0]
    return summary


def _text_digest() -> Column:
    return sha2(collapse_whitespace(null_to_empty("text")), 256).alias("text_sha256")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    """Materialize each row's id, digest and unique row number, so that the numbers are stable."""
    row_no = monotonically_increasing_id().alias("row_no")
    return store(docs.select("doc_id", _text_digest(), row_no), "digests")


def _mark_frequent(df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    return df.join(broadcast(frequent_df), "text_sha256", "left")


def _is_frequent_duplicate() -> Column:
    """Check whether a row has a frequent text and an id other than the canonical one."""
    return col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(col("keep_id"))


def _row_number_in_group() -> Column:
    window = Window.partitionBy("text_sha256")
    return row_number().over(window.orderBy(asc_nulls_last("doc_id")))
