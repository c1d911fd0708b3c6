"""Detect benchmark contamination with spaced seeds, using only built-in Spark functions.

A seed mask selects some words of a short span and ignores the rest, so its hash is unaffected by a
substitution at an ignored position. Documents and benchmark items are joined on these hashes, after
a fixed-size Bloom filter has dropped nearly all corpus hashes before the shuffle.

The windows around the seed hits are then verified. Two windows match if they differ only at an
allowed set of wildcard positions, so each distinct window is hashed once per such set, excluding
those positions, and the hashes are joined again. This avoids pairing documents with items: for a
phrase shared by many of both, the cost is the sum of their counts rather than the product,
regardless of the surrounding words.

Words are lowercased runs of letters and digits. Null and empty texts never match. Rows are keyed by
both id and text, so rows with null or duplicate ids are evaluated on their own text, and duplicate
rows get the same result.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.llm.expressions import null_to_empty
from ebbline.llm.spaced_seeds import SpacedSeeds, get_match_positions
from ebbline.llm.tables import store
from ebbline.operators.bloom import estimate_block_count, bloom_semi_join
from ebbline.operators.skew import lookup

# Maximum number of items listed per hash. Larger groups are referenced by a group id (``crowd``).
_MAX_LISTED_ITEMS = 16

_log = logging.getLogger(__name__)


class _SeedShape(NamedTuple):
    """A seed mask and the width of the windows it detects."""

    mask: str
    width: int

    @property
    def slack(self) -> int:
        """Maximum number of words between the start of a window and its seed hit."""
        return self.width - len(self.mask)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    filter_blocks: int | None = None,
) -> DataFrame:
    """Return one row per span of a ``doc``, formed by merging overlapping verified windows.

    ``start`` and the exclusive ``end`` are word offsets in the document. ``item`` is the smallest
    key among the items matching the span's first window, and ``item_start`` is the offset in that
    item. Both ``doc`` and ``item`` are structs of ``id`` and ``digest``. ``benchmark`` needs
    ``item_id`` and ``text`` columns. Lowering ``filter_blocks`` shuffles more data but never misses
    a match.
    """
    return _merge_windows_into_spans(
        _find_matching_windows(docs, benchmark, seeds, filter_blocks)[0]
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag and overlap statistics.

    ``n_items`` is the number of overlapping benchmark items, and ``longest_overlap`` is the length
    of the longest matching span in words.
    """
    verified, item_hashes = _find_matching_windows(docs, benchmark, seeds)
    verified = store(verified, "verified")
    longest_overlap = (
        F.max(col("end") - col("start")).cast("bigint").alias("longest_overlap")
    )
    doc_stats = _merge_windows_into_spans(verified).groupBy("doc").agg(longest_overlap)
    doc_stats = doc_stats.join(_count_items(verified, item_hashes), "doc")
    keyed_docs = docs.select("doc_id", _record_key("doc_id").alias("doc"))
    return keyed_docs.join(store(doc_stats, "totals"), "doc", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("longest_overlap").alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap with any benchmark item, leaving the rest unchanged."""
    contaminated = store(
        _find_matching_windows(docs, benchmark, seeds)[0].select("doc").distinct(),
        "leaking",
    )
    keyed_docs = docs.select(
        _record_key("doc_id").alias("doc"), struct("*").alias("row")
    )
    return lookup(
        keyed_docs, contaminated, ["doc"], "left_anti", spread_by="doc"
    ).select("row.*")


def find_skipped_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the benchmark rows that are skipped for having too few words."""
    return benchmark.filter(size(_word_hashes()) < seeds.min_words)


def _find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    filter_blocks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified windows of each ``doc`` and the hashes of the matching item windows."""
    widths = _window_widths(benchmark, seeds)
    shapes = [
        _SeedShape(mask, width) for width in widths for mask in seeds.masks_for(width)
    ]
    items = benchmark.filter(size(_word_hashes()) >= seeds.min_words)
    matches_item_width = _lookup_by_shape(
        [shape.width for shape in shapes]
    ) == _effective_window_width(col("words"), seeds)
    item_seeds = _with_contexts(
        _explode_seeds(items, "item_id", shapes).filter(matches_item_width), shapes
    )
    candidates = bloom_semi_join(
        _explode_seeds(docs, "doc_id", shapes), item_seeds, ["seed"], filter_blocks
    )
    doc_seeds = store(_with_contexts(candidates, shapes), "doc-seeds")

    shared_seeds = store(
        doc_seeds.select("seed").distinct().intersect(item_seeds.select("seed")), "hits"
    )
    doc_windows, item_windows = (
        store(
            _extract_hit_windows(
                lookup(df, shared_seeds, ["seed"], "inner", spread_by="text"), shapes
            ),
            "windows",
        )
        for df in (doc_seeds, item_seeds)
    )
    matches, item_hashes = _verify_windows(doc_windows, item_windows, seeds, widths)
    window_offsets = doc_windows.select(
        col("text").alias("doc"), "start", "end", "wording"
    )
    return (
        lookup(window_offsets, matches, ["wording"], "inner", spread_by="doc"),
        item_hashes,
    )


def _window_widths(benchmark: DataFrame, seeds: SpacedSeeds) -> list[int]:
    """Return the full window width and the widths of shorter items. Log the skipped item count."""
    width = when(
        size("words") >= seeds.min_words, _effective_window_width(col("words"), seeds)
    )
    counts = dict(
        benchmark.select(_word_hashes().alias("words")).groupBy(width).count().collect()
    )
    if n_skipped := counts.pop(None, 0):
        _log.warning(
            "%d items of under %d words are not searched for",
            n_skipped,
            seeds.min_words,
        )
    return sorted({*counts, seeds.window})


def _verify_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    seeds: SpacedSeeds,
    widths: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Return each window digest (``wording``) that matches an item, and the item hashes used.

    Matching items are listed individually in ``items`` or by group id in ``crowds``. ``origin``
    holds the smallest matching item key and its offset.
    """
    first_occurrences = item_windows.groupBy("text", "words").agg(
        F.min("start").alias("start")
    )
    item_variants = _explode_wildcard_hashes(first_occurrences, seeds, widths)
    doc_variants = _explode_wildcard_hashes(
        doc_windows.select("wording", "words").distinct(), seeds, widths
    )
    max_hashes = item_windows.count() * len(seeds.replaceable(seeds.window))
    filter_blocks = estimate_block_count(doc_windows.sparkSession, max_hashes)
    candidates = bloom_semi_join(
        doc_variants, item_variants, ["hash"], filter_blocks
    ).select("wording", "hash")
    candidates = store(candidates, "hashes")

    hash_window = Window.partitionBy("hash")
    item = xxhash64("text").alias("item")
    group_id = when(
        count("*").over(hash_window) > _MAX_LISTED_ITEMS,
        bit_xor("item").over(hash_window),
    )
    candidate_items = (
        bloom_semi_join(item_variants, candidates, ["hash"], filter_blocks)
        .groupBy("hash", "text")
        .agg(F.min("start").alias("start"))
        .select("hash", item, struct("text", "start").alias("origin"))
    )
    item_hashes = store(candidate_items.withColumn("crowd", group_id), "item-hashes")
    items_by_hash = item_hashes.groupBy("hash", "crowd").agg(
        collect_list(when(col("crowd").isNull(), col("item"))).alias("items"),
        F.min("origin").alias("origin"),
    )
    matches = (
        lookup(candidates, items_by_hash, ["hash"], "inner", spread_by="wording")
        .groupBy("wording")
        .agg(
            _collect_array_union("items"),
            collect_set("crowd").alias("crowds"),
            F.min("origin"),
        )
    )
    return (
        store(matches.toDF("wording", "items", "crowds", "origin"), "matches"),
        item_hashes,
    )


def _merge_windows_into_spans(verified: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = verified.withColumn("is_first", col("start") >= zeroifnull(prev_max_end))
    numbered = flagged.withColumn("stretch", count_if("is_first").over(window_spec))
    first_match = F.min(struct("start", "origin"))
    spans = numbered.groupBy("doc", "stretch").agg(
        first_match["start"].alias("start"),
        F.max("end").alias("end"),
        first_match["origin"]["text"].alias("item"),
        first_match["origin"]["start"].alias("item_start"),
    )
    return spans.drop("stretch")


def _count_items(verified: DataFrame, item_hashes: DataFrame) -> DataFrame:
    """Count the distinct matching items per document as ``n_items``.

    Each distinct set of item groups (``profile``) is expanded once for all documents that match it.
    """
    doc_matches = verified.groupBy("doc").agg(
        _collect_array_union("items"), _collect_array_union("crowds")
    )
    doc_matches = store(doc_matches.withColumn("profile", xxhash64("crowds")), "found")
    profiles = doc_matches.select(
        "profile", explode("crowds").alias("crowd")
    ).distinct()
    group_members = (
        item_hashes.filter(col("crowd").isNotNull()).select("crowd", "item").distinct()
    )
    profile_items = lookup(
        profiles, group_members, ["crowd"], "inner", spread_by="profile"
    )
    profile_items = store(
        profile_items.select("profile", "item").distinct(), "crowd-items"
    )

    listed_items = doc_matches.select("doc", "profile", explode("items").alias("item"))
    ungrouped_items = lookup(
        listed_items, profile_items, ["profile", "item"], "left_anti", spread_by="doc"
    )
    profile_sizes = profile_items.groupBy("profile").count()
    grouped_counts = lookup(
        doc_matches, profile_sizes, ["profile"], "inner", spread_by="doc"
    )
    partial_counts = grouped_counts.select("doc", "count").union(
        ungrouped_items.select("doc", lit(1))
    )
    return partial_counts.groupBy("doc").agg(F.sum("count").alias("n_items"))


def _collect_array_union(column: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(column)))).alias(column)


def _record_key(id_column: str) -> Column:
    return struct(
        col(id_column).alias("id"), xxhash64(null_to_empty("text")).alias("digest")
    )


def _word_hashes() -> Column:
    words = regexp_extract_all(
        lower(null_to_empty("text")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return transform(words, lambda word: xxhash64(word))


def _effective_window_width(words: Column, seeds: SpacedSeeds) -> Column:
    return least(size(words), lit(seeds.window))


def _lookup_by_shape(values: Sequence[int]) -> Column:
    return lit(list(values))[col("shape")]


def _explode_seeds(
    df: DataFrame, id_column: str, shapes: Sequence[_SeedShape]
) -> DataFrame:
    """Return one row per ``shape`` and position (``at``) where it fits, with its ``seed`` hash."""
    words, position = col("words"), col("at")
    max_position = size(words) - min(len(shape.mask) for shape in shapes)

    def hash_seed(shape_index: int, mask: str) -> Column:
        seed_words = [words[position + offset] for offset in get_match_positions(mask)]
        return when(
            position + len(mask) <= size(words), xxhash64(lit(shape_index), *seed_words)
        )

    hashes = array(*(hash_seed(i, shape.mask) for i, shape in enumerate(shapes)))
    return (
        df.select(_record_key(id_column).alias("text"), _word_hashes().alias("words"))
        .withColumn(
            "at", explode(when(max_position >= 0, sequence(lit(0), max_position)))
        )
        .select("*", posexplode(hashes).alias("shape", "seed"))
        .filter(col("seed").isNotNull())
    )


def _with_contexts(seed_rows: DataFrame, shapes: Sequence[_SeedShape]) -> DataFrame:
    """Return each seed with its ``context`` (the words of all enclosing windows) and its offset."""
    context_start = greatest(
        col("at") - _lookup_by_shape([shape.slack for shape in shapes]), lit(0)
    )
    length = (
        col("at") + _lookup_by_shape([shape.width for shape in shapes]) - context_start
    )
    context = F.slice("words", context_start + 1, length).alias("context")
    return seed_rows.select(
        "text", "shape", "seed", context_start.alias("first"), context
    )


def _extract_hit_windows(hits: DataFrame, shapes: Sequence[_SeedShape]) -> DataFrame:
    """Return the distinct windows containing a seed hit, with their ``words`` and digest."""
    width = _lookup_by_shape([shape.width for shape in shapes])
    max_shift = size("context") - width
    shifted = hits.withColumn(
        "shift", explode(when(max_shift >= 0, sequence(lit(0), max_shift)))
    )
    start = (col("first") + col("shift")).alias("start")
    words = F.slice("context", col("shift") + 1, width).alias("words")
    derived_columns = {
        "end": col("start") + size("words"),
        "wording": xxhash64("words"),
    }
    return shifted.select("text", start, words).distinct().withColumns(derived_columns)


def _explode_wildcard_hashes(
    windows: DataFrame, seeds: SpacedSeeds, widths: Sequence[int]
) -> DataFrame:
    """Return one row per window and wildcard position set, with the ``hash`` of the other words."""

    def build_bitmask_entry(width: int) -> str:
        bitmasks = (
            f"{sum(1 << i for i in positions)}L"
            for positions in seeds.replaceable(width)
        )
        return f"{width}, array({', '.join(bitmasks)})"

    wildcard_mask = expr(
        f"explode(map({', '.join(map(build_bitmask_entry, widths))})[size(words)])"
    )
    word_exprs = (
        f"IF(getbit(ignored, {i}) = 0, get(words, {i}), NULL)"
        for i in range(seeds.window)
    )
    wildcard_hash = expr(f"xxhash64(ignored, size(words), {', '.join(word_exprs)})")
    return windows.withColumn("ignored", wildcard_mask).withColumn(
        "hash", wildcard_hash
    )
