"""Near-duplicate detection using bottom-k sketches.

1. Group documents with identical shingle sets into equivalence classes.
2. Build an inverted index over the sketches to find overlapping classes. Prefix filtering drops
   as many of each class's most frequent values as possible without missing a match, so boilerplate
   does not create large candidate groups.
3. Pick the most representative member of each posting list as its leader and compare it with the
   other members (its followers), first on the union sketch and then on the full sets. This
   resolves a group of duplicates with one comparison per member.
4. Regroup candidate groups with many unresolved members, such as texts from one template, by the
   rarest shingles of their full sets, and pick new leaders. No matches are lost.
5. Compare members still not connected to their leader with its other followers, in tiles of
   bounded size. Set sizes and unique shingle counts prune most of these pairs beforehand.

Posting lists are never expanded into pairs, and tasks only emit edges that add a new connection.

Null and empty texts never match. Rows with the same id are treated as one document, represented by
the text with the most shingles. Rows with a null id are not reported and never dropped.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.llm.bottom_k import Similarity, from_list_array, to_list_array
from ebbline.llm.prefix_sums import with_exclusive_prefix_sum
from ebbline.llm.tables import select_id_and_text, store
from ebbline.llm.words import pieces
from ebbline.operators.components import component_roots
from ebbline.operators.ordering import keep_last
from ebbline.operators.skew import lookup, salted_join

BLOCK_SHINGLES = 1 << 18

# Each text counts as at least this many shingles, which also bounds the rows per block.
_MIN_LOAD = 256

_NUM_BUCKETS = 1024

# Up to this many unresolved followers, comparing them with their whole group is cheaper than
# regrouping.
_UNRESOLVED_THRESHOLD = 32


def find_near_duplicates(
    docs: DataFrame,
    rule: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether the document has that id). Each comparison tile holds two blocks of about
    ``block_shingles`` shingles; this setting does not affect the result.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    sketches = store(_compute_sketches(texts, rule, rule.sketch_size), "sketches")
    classes = store(_group_identical_sets(sketches), "classes")
    edges = store(_find_edges(classes, texts, rule, block_shingles), "links")
    roots = component_roots(edges, "doc_id", "root")
    component = coalesce("root", "doc_id").alias("root")
    class_roots = classes.join(roots, "doc_id", "left").select("set_key", component)
    with_roots = salted_join(
        sketches, class_roots, ["set_key"], "left", spread_by="doc_id"
    )
    component_id = coalesce("root", "doc_id")
    is_kept = (col("doc_id") == component_id).alias("kept")
    return with_roots.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest id in each component unchanged."""
    dup_ids = find_near_duplicates(docs, rule).filter(~col("kept")).select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = lookup(
        rows, store(dup_ids, "surplus"), ["doc_id"], "left_anti", spread_by="doc_id"
    )
    return deduped.select("row.*")


def _find_edges(
    classes: DataFrame, texts: DataFrame, rule: Similarity, block_shingles: int
) -> DataFrame:
    """Find enough edges to connect all matching classes.

    Full shingle sets are only computed for classes that appear in a posting list.
    """
    followers = store(_assign_followers(_sketch_postings(classes, rule)), "followers")
    candidate_ids = followers.select("doc_id").distinct()
    candidate_texts = lookup(
        texts, candidate_ids, ["doc_id"], "left_semi", spread_by="doc_id"
    )
    sets = store(_compute_sketches(candidate_texts, rule, None).drop("set_key"), "sets")
    compared = store(
        _with_anchors(_compare_with_leaders(followers, sets, rule)), "compared"
    )
    members = _find_unresolved_groups(compared, sets, rule)
    members, edges = _split_large_groups(
        members, _to_edges(compared.filter("linked"), "leader"), sets, rule
    )
    return edges.union(
        _to_edges(_compare_followers(members, sets, rule, block_shingles), "other")
    )


def _to_edges(pairs: DataFrame, other: str) -> DataFrame:
    endpoints = ("doc_id", other)
    return pairs.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )


def _split_large_groups(
    members: DataFrame, edges: DataFrame, sets: DataFrame, rule: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Split large candidate groups under new leaders and return the updated members and edges.

    The inputs are returned unchanged if regrouping would not reduce the number of candidate pairs.
    """
    n_unresolved = count_if(~col("settled")).alias("unsettled")
    groups = members.groupBy("leader").agg(n_unresolved, F.count("*").alias("count"))
    large_groups = store(
        groups.filter(col("unsettled") > _UNRESOLVED_THRESHOLD), "large-crowds"
    )
    if large_groups.isEmpty():
        return members, edges

    def join_large(how: str) -> DataFrame:
        return lookup(
            members, large_groups.select("leader"), ["leader"], how, spread_by="doc_id"
        )

    postings = _prefix_postings(
        sets.join(join_large("left_semi"), "doc_id", "left_semi"), rule
    )
    followers = store(_assign_followers(postings), "followers")
    if _count_candidate_pairs(
        followers.groupBy("leader").count(), "count"
    ) >= _count_candidate_pairs(large_groups, "unsettled"):
        return members, edges
    compared = store(_compare_with_leaders(followers, sets, rule), "compared")
    edges = edges.union(_to_edges(compared.filter("linked"), "leader"))
    roots = component_roots(edges, "doc_id", "root")
    anchored = compared.join(roots, "doc_id", "left").select(
        *compared.columns, coalesce("root", "doc_id").alias("anchor")
    )
    regrouped = _find_unresolved_groups(anchored, sets, rule)
    return join_large("left_anti").unionByName(regrouped), _to_edges(roots, "root")


def _count_candidate_pairs(groups: DataFrame, n_probes_col: str) -> float:
    """Count candidate pairs as the sum over groups of probe count times group size (``count``)."""
    return (
        groups.agg(F.sum(col(n_probes_col).cast("double") * col("count"))).first()[0]
        or 0.0
    )


def _compute_sketches(
    texts: DataFrame, rule: Similarity, sketch_size: int | None
) -> DataFrame:
    """Compute each document's shingle count, 128-bit set digest and bottom-k sketch.

    The sketch holds the ``sketch_size`` smallest values, or the full set if that is None.
    """

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            sets = rule.shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(values) for values in sets],
                    "set_key": [xxhash.xxh3_128_digest(values) for values in sets],
                    "values": to_list_array([values[:sketch_size] for values in sets]),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, set_key binary, values array<bigint>"
    return keep_last(
        texts.mapInArrow(sketch_batches, schema), ["doc_id"], ["n_shingles", "set_key"]
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, identified by its smallest ``doc_id``."""
    grouped = sketches.filter(col("n_shingles") > 0).groupBy("set_key", "n_shingles")
    return grouped.agg(F.min("doc_id").alias("doc_id"), first("values").alias("values"))


def _sketch_postings(classes: DataFrame, rule: Similarity) -> DataFrame:
    """Build inverted index postings from the sketches, with a ``weight`` for leader selection.

    Matching classes share at least n sketch values. The rarest of those cannot be among the n - 1
    most frequent values of either class, so these do not need to be indexed.
    """
    value = explode(_drop_most_frequent(_min_sketch_overlap(rule) - 1)).alias("value")
    return store(
        _find_shared_values(classes).select("doc_id", "weight", value), "postings"
    )


def _prefix_postings(sets: DataFrame, rule: Similarity) -> DataFrame:
    """Build postings from full shingle sets, using exact prefix and positional filtering.

    Matching sets share the posting list of their rarest common shingle, and their overlap is
    bounded by the shingles remaining in either set from that position. A posting is therefore only
    needed if some set in its list is small enough for that bound and has enough shingles remaining
    itself. This prunes template shingles from texts that differ by more than the threshold allows.
    """
    size = col("n_shingles")
    prefix = _drop_most_frequent(ceil(size * rule.percent / 100) - 1)
    ranked = _find_shared_values(sets).withColumn("shared", F.size("values"))
    postings = ranked.select("*", posexplode(prefix).alias("rank", "value")).select(
        "doc_id",
        "n_shingles",
        "value",
        floor(col("weight") / size).alias("weight"),
        _reach(col("shared") - col("rank"), rule).alias("reach"),
    )
    postings = store(postings, "prefixes")
    list_stats = postings.groupBy("value").agg(
        F.min(size).alias("smallest"),
        F.max("reach").alias("furthest"),
        F.count("*").alias("length"),
    )
    shared = list_stats.filter(col("length") > 1)
    with_stats = salted_join(postings, shared, ["value"], "inner", spread_by="doc_id")
    can_match = (col("smallest") <= col("reach")) & (size <= col("furthest"))
    return store(
        with_stats.filter(can_match).select("doc_id", "weight", "value"), "postings"
    )


def _find_shared_values(sets: DataFrame) -> DataFrame:
    """Collect the ``values`` each set shares with other sets, rarest first.

    ``weight`` is the sum of their document frequencies.
    """
    postings = sets.select("doc_id", "n_shingles", explode("values").alias("value"))
    doc_freqs = postings.groupBy("value").agg(F.count("*").alias("length"))
    shared = store(doc_freqs.filter(col("length") > 1), "shared-values")
    rarest_first = sort_array(collect_list(struct("length", "value")))
    return (
        salted_join(postings, shared, ["value"], "inner", spread_by="doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(rarest_first["value"].alias("values"), F.sum("length").alias("weight"))
    )


def _drop_most_frequent(count: Column) -> Column:
    return F.slice("values", 1, greatest(F.size("values") - count, lit(0)).cast("int"))


def _reach(overlap: Column, rule: Similarity) -> Column:
    """Return the largest set size that can match this set given ``overlap`` common shingles."""
    max_combined_size = floor(
        overlap.cast("bigint") * (100 + rule.percent) / rule.percent
    )
    return max_combined_size - col("n_shingles")


def _min_sketch_overlap(rule: Similarity) -> Column:
    """Return a lower bound on the sketch overlap with any match. It is tighter for small sets."""
    size = col("n_shingles")
    max_differing = floor(size * (100 - rule.percent) / rule.percent)
    full_sketch_bound = greatest(
        lit(rule.fewest_agreeing), rule.sketch_size - max_differing
    )
    return least(ceil(size * rule.percent / 100), full_sketch_bound)


def _assign_followers(postings: DataFrame) -> DataFrame:
    """Pair each ``leader`` with the members of its posting lists, including itself.

    Matching classes always share a leader.
    """
    best = F.max(struct("weight", col("doc_id").alias("leader"))).alias("best")
    leaders = store(
        postings.groupBy("value").agg(best).select("value", "best.*"), "leaders"
    )
    assigned = salted_join(
        postings.drop("weight"), leaders, ["value"], "inner", spread_by="doc_id"
    )
    return assigned.select("leader", "weight", "doc_id").distinct()


def _compare_with_leaders(
    followers: DataFrame, sets: DataFrame, rule: Similarity
) -> DataFrame:
    """Add a ``linked`` column indicating whether each follower matches its leader."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                from_list_array(batch["leading"]), from_list_array(batch["values"])
            )
            is_match = [
                len(rule.partners(leader, [follower])) > 0 for leader, follower in pairs
            ]
            result = batch.select(["leader", "weight", "doc_id"])
            yield result.append_column("linked", pa.array(is_match, pa.bool_()))

    is_leader = col("doc_id") == col("leader")
    leaders = sets.select(col("doc_id").alias("leader"), col("values").alias("leading"))
    return (
        salted_join(
            followers.filter(~is_leader),
            leaders,
            ["leader"],
            "inner",
            spread_by="doc_id",
        )
        .join(sets.drop("n_shingles"), "doc_id")
        .mapInArrow(
            compare, "leader bigint, weight bigint, doc_id bigint, linked boolean"
        )
        .unionByName(followers.filter(is_leader).withColumn("linked", lit(True)))
    )


def _with_anchors(compared: DataFrame) -> DataFrame:
    """Add ``anchor``: each class's highest-weight matching leader, or its own id if none matches.

    Classes with the same anchor are in the same connected component.
    """
    best = F.max(when(col("linked"), struct("weight", "leader")))
    anchor = best.over(Window.partitionBy("doc_id"))["leader"]
    return compared.withColumn("anchor", coalesce(anchor, "doc_id"))


def _find_unresolved_groups(
    compared: DataFrame, sets: DataFrame, rule: Similarity
) -> DataFrame:
    """Return the followers of leaders that have several and are not yet connected to all of them.

    ``reach`` is the largest set size a follower can match, given that only shingles shared with
    another such follower can count toward the overlap.
    """
    is_leader = col("doc_id") == col("leader")
    unmatched_anchor = when(~col("linked"), col("anchor"))
    leader_anchor = F.max(when(is_leader, col("anchor")))
    has_unresolved = (F.min(unmatched_anchor) != leader_anchor) | (
        F.max(unmatched_anchor) != leader_anchor
    )
    groups = (
        compared.groupBy("leader")
        .agg(
            leader_anchor.alias("home"),
            (has_unresolved & (F.count("*") > 2)).alias("is_open"),
        )
        .filter("is_open")
    )
    groups = store(groups, "crowds")
    members = lookup(
        compared.filter(~is_leader), groups, ["leader"], "inner", spread_by="doc_id"
    )
    shingles = sets.join(members, "doc_id", "left_semi").select(
        "doc_id", explode("values")
    )
    unique_counts = (
        shingles.groupBy("col")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    size = col("n_shingles")
    max_overlap = size - zeroifnull("private")
    candidates = (
        members.join(sets.drop("values"), "doc_id")
        .join(unique_counts, "doc_id", "left")
        .filter(100 * max_overlap >= rule.percent * size)
        .select(
            "leader",
            "doc_id",
            "n_shingles",
            (col("linked") | (col("anchor") == col("home"))).alias("settled"),
            _reach(max_overlap, rule).alias("reach"),
        )
    )
    return store(candidates, "unsettled")


def _compare_followers(
    members: DataFrame, sets: DataFrame, rule: Similarity, block_shingles: int
) -> DataFrame:
    """Find edges between each leader's unresolved followers (the probes) and all its followers.

    Both sides are split into blocks by set size. Two blocks are only compared if their size
    bounds allow a match.
    """
    sides = members.withColumns(
        {
            "is_probe": explode(array_distinct(array(lit(False), ~col("settled")))),
            "load": greatest("n_shingles", lit(_MIN_LOAD)),
            "lot": col("n_shingles") * _NUM_BUCKETS
            + pmod(xxhash64("doc_id"), _NUM_BUCKETS),
        }
    )
    with_offsets = with_exclusive_prefix_sum(
        sides,
        "load",
        "before",
        keys=["leader", "is_probe"],
        levels=["lot"],
        ties=["doc_id"],
    )
    block = struct(
        "leader", "is_probe", floor(col("before") / block_shingles).alias("number")
    )
    blocked = store(with_offsets.withColumn("block", block), "blocks")
    block_bounds = blocked.groupBy("block").agg(
        F.min("n_shingles").alias("size"), F.max("reach").alias("reach")
    )
    probes = block_bounds.filter("block.is_probe").toDF(
        "probes", "probe_size", "probe_reach"
    )
    can_match = (
        (col("probes.leader") == col("block.leader"))
        & (col("size") <= col("probe_reach"))
        & (col("probe_size") <= col("reach"))
    )
    tiles = probes.join(block_bounds.filter(~col("block.is_probe")), can_match).select(
        struct("probes", "block").alias("tile"),
        explode(array("probes", "block")).alias("block"),
    )
    tile_rows = tiles.join(blocked, "block").join(sets.drop("n_shingles"), "doc_id")
    return tile_rows.groupBy("tile").applyInArrow(
        lambda tile: _find_tile_edges(tile, rule), "doc_id bigint, other bigint"
    )


def _find_tile_edges(tile: pa.Table, rule: Similarity) -> pa.Table:
    """Return a spanning forest of a tile's matches, skipping pairs that are already connected."""
    ids, sizes, max_sizes, is_probe, is_resolved = (
        tile[name].to_numpy()
        for name in ("doc_id", "n_shingles", "reach", "is_probe", "settled")
    )
    sets = from_list_array(tile["values"])
    roots = np.where(is_resolved, tile["leader"].to_numpy(), ids)
    edges = []
    for probe in np.flatnonzero(is_probe):
        can_match = (sizes <= max_sizes[probe]) & (sizes[probe] <= max_sizes)
        others = np.flatnonzero(can_match & ~is_probe & (roots != roots[probe]))
        matched = np.unique(
            roots[others[rule.partners(sets[probe], [sets[i] for i in others])]]
        )
        edges += [(ids[probe], root) for root in matched]
        roots[np.isin(roots, matched)] = roots[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"doc_id": endpoints[:, 0], "other": endpoints[:, 1]})
