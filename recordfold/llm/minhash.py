"""MinHash near-duplicate detection with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each text gets a left and a right collection of half keys, and each left-right pair is its key in
one LSH table. With m half keys of r minhashes on each side, the m * m tables cost 2 * m * r
minhashes instead of 2 * m * m * r. Two texts can collide only through shared half keys, so unshared
ones are dropped first, and most texts never produce a table key.

Buckets are never expanded into all pairs. Each text is verified, using the full shingle sets,
against the most central text in any of its buckets. A bucket is resolved if its texts then belong
to one cluster.

Texts in unresolved buckets are indexed by their rarest shingles (prefix filtering), so any matching
pair shares a posting list. In each round, a few leaders per list are verified against the list's
texts from other clusters and then removed from it. Matching clusters are merged, and lists with
only one cluster are dropped. A group of near duplicates is thus connected in a linear number of
comparisons. Only non-matching pairs that pass the size and prefix filters must be compared
exhaustively, once per pair.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from recordfold.llm.classes import distinct_contents, relabel, assign_components
from recordfold.llm.hashing import mix64
from recordfold.llm.verdicts import DOCUMENT_KEYS, join_on_document_keys, text_hash
from recordfold.llm.words import Words, list_array, map_texts, struct_array
from recordfold.operators.components import connected_components
from recordfold.operators.dedupe import keep_first
from recordfold.operators.joins import broadcast_if_small, anti_join, join_lookup
from recordfold.operators.rollup import MAX_PARTIAL_LIMIT
from recordfold.scratch import ScratchSpace, materialize, scratch_space

# Leaders per posting list in the first round, and the growth factor for each later round.
FIRST_LEADERS, LEADER_GROWTH = 2, 8

_POSTING_COLUMNS = ("shingle", "node", "cluster", "size", "reach")
_PAIR_COLUMNS = ("a", "b", "cluster_a", "cluster_b")
_LEADER_SIZE_FILTER = "size_a <= least(size, reach) AND size <= reach_a"


@dataclass(frozen=True)
class Settings:
    """MinHash settings. Texts match if their shingle Jaccard similarity is at least `min_percent`.

    Two texts of similarity s collide in some table with probability (1 - (1 - s^r)^m)^2, where m is
    `half_keys` and r is `hashes_per_half`. The defaults give 0.9996 at 0.8 and 0.0001 at 0.1.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 12
    hashes_per_half: int = 3


def build_shingle_sets(texts: pa.Array, n: int) -> pa.ListArray:
    """Return each text's sorted, distinct shingle hashes. A text under `n` words is one shingle."""
    words = Words.of(texts, lower=True)
    is_shingle = (words.remaining() >= n) | words.is_first()
    hashes = words.ngrams(n)[is_shingle].view(np.int64)
    text_idx = words.owners()[is_shingle]
    for start, end in pairwise(np.searchsorted(text_idx, np.arange(len(texts) + 1))):
        hashes[start:end].sort()
    is_distinct = (np.diff(hashes, prepend=0) != 0) | (
        np.diff(text_idx, prepend=-1) != 0
    )
    return list_array(
        hashes[is_distinct], np.bincount(text_idx[is_distinct], minlength=len(texts))
    )


def half_keys(sets: pa.ListArray, settings: Settings) -> np.ndarray:
    """Compute each shingle set's left half keys, followed by its right half keys."""
    n_half_keys = 2 * settings.half_keys
    seeds = mix64(np.arange(n_half_keys * settings.hashes_per_half, dtype=np.uint64))
    # Shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
    multipliers = (seeds.astype(np.uint32) | 1).reshape(n_half_keys, -1)
    shingles = sets.values.to_numpy().astype(np.uint32)
    is_nonempty = sets.value_lengths().to_numpy() > 0
    starts = sets.offsets.to_numpy()[:-1][is_nonempty]
    keys = np.tile(mix64(np.arange(n_half_keys, dtype=np.uint64)), (len(sets), 1))
    for column in multipliers.T:
        minhashes = [
            np.minimum.reduceat(shingles * multiplier, starts) for multiplier in column
        ]
        keys[is_nonempty] = mix64(keys[is_nonempty] ^ np.stack(minhashes, axis=1))
    return keys.view(np.int64)


def _compute_signatures(docs: DataFrame, settings: Settings) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, settings.shingle_words)
        hashes = sets.values.to_numpy()
        keys = half_keys(sets, settings)
        spans = pairwise(sets.offsets.to_numpy())
        return struct_array(
            n_shingles=sets.value_lengths().cast(pa.int64()),
            fingerprint=pa.array(
                [xxh3_128_digest(hashes[start:end]) for start, end in spans]
            ),
            halves=list_array(keys.ravel(), np.full(len(keys), keys.shape[1])),
        )

    schema = "n_shingles long, fingerprint binary, halves array<long>"
    signature = map_texts(compute_batch_signatures, F.col("text"), schema).alias(
        "signature"
    )
    return docs.select("doc_id", text_hash(), signature).select(
        *DOCUMENT_KEYS, "signature.*"
    )


def _skew_aware_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join to a lookup with one row per key, letting adaptive execution split skewed keys."""
    return (
        join_lookup(rows, lookup.withColumn("found", F.lit(True)), [key])
        .filter("found")
        .drop("found")
    )


def _find_shared_half_keys(contents: DataFrame, settings: Settings) -> DataFrame:
    """Return texts with shared half keys on both sides, with those keys and a centrality score."""
    exploded_keys = contents.select(
        "node", F.posexplode("halves").alias("place", "half")
    )
    shared_keys = _skew_aware_join(
        exploded_keys, exploded_keys.groupBy("half").count().filter("count > 1"), "half"
    )
    is_left = F.col("place") < settings.half_keys
    keys_by_node = shared_keys.groupBy("node").agg(
        F.collect_list(F.when(is_left, F.col("half"))).alias("left"),
        F.collect_list(F.when(~is_left, F.col("half"))).alias("right"),
        F.sum(F.floor(1000 * F.log("count"))).alias("popularity"),
    )
    # The original in a group of near duplicates has the most frequent half keys. Break ties by hash.
    centrality = F.shiftleft("popularity", 32) + F.hash("fingerprint")
    candidates = keys_by_node.filter((F.size("left") > 0) & (F.size("right") > 0)).join(
        contents, "node"
    )
    return candidates.select(
        "node", "example.*", "left", "right", centrality.alias("centrality")
    )


def _assign_lsh_buckets(candidates: DataFrame, passthrough_col: str) -> DataFrame:
    left_keys = candidates.select(
        "node", passthrough_col, "right", F.explode("left").alias("left")
    )
    key_pairs = left_keys.withColumn("right", F.explode("right"))
    return key_pairs.select(
        "node", passthrough_col, F.xxhash64("left", "right").alias("bucket")
    )


def _find_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """For each text with an LSH collision, find the most central text across its buckets."""
    members = _assign_lsh_buckets(candidates, "centrality")
    buckets = members.groupBy("bucket").agg(
        F.max_by("node", "centrality").alias("leader"),
        F.max("centrality").alias("lead"),
        F.count("*").alias("count"),
    )
    candidate_leaders = _skew_aware_join(members, buckets.filter("count > 1"), "bucket")
    return candidate_leaders.groupBy("node").agg(
        F.max_by("leader", "lead").alias("leader")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the `pairs` (`a`, `b`) whose exact Jaccard similarity is at least `percent`."""
    with_sets = pairs.join(sets.toDF("a", "set_a"), "a").join(
        sets.toDF("b", "set_b"), "b"
    )
    n_common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total_size = F.size("set_a").cast("long") + F.size("set_b")
    return with_sets.filter((100 + percent) * n_common >= percent * total_size).select(
        pairs.columns
    )


def _filter_cross_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in more than one `cluster`, and add the key's `count`."""
    spans_clusters = F.min("cluster") != F.max("cluster")
    key_stats = rows.groupBy(key).agg(
        F.count("*").alias("count"), spans_clusters.alias("is_mixed")
    )
    return _skew_aware_join(rows, key_stats.filter("is_mixed").drop("is_mixed"), key)


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index each text by its rarest shingles. Any match in another cluster must contain one.

    `reach` is the maximum size of a matching set if that shingle is the rarest one the two share.
    Shingles that occur in no other cluster sort first and need no index entry. The remaining
    shingles form the text's core: `core` is their digest and `n_core` is their count.
    """
    size = F.size("shingles").cast("long").alias("size")
    shingles = sets.select(
        "node", "cluster", size, F.explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = _filter_cross_cluster_keys(shingles, "shingle").withColumns(
        {
            "rest": F.row_number().over(frequency_window).cast("long"),
            "core": F.bit_xor("shingle").over(full_window),
            "n_core": F.count("*").over(full_window),
        }
    )
    max_match_size = F.floor((100 + percent) * F.col("rest") / percent) - F.col("size")
    return ranked.filter(100 * F.col("rest") >= percent * F.col("size")).select(
        "shingle",
        "node",
        "cluster",
        "size",
        max_match_size.alias("reach"),
        "core",
        "n_core",
    )


def _find_dominated_texts(prefixes: DataFrame, percent: int) -> DataFrame:
    """Find texts `b` that match the smallest text `a` with the same core, on that core alone.

    Any text in another cluster is at least as similar to `a` as to `b`, so `b` need not be indexed.
    """
    texts = prefixes.select("node", "cluster", "size", "core", "n_core").distinct()
    smallest = texts.groupBy("core").agg(
        F.min(F.struct("size", "node", "cluster")).alias("first")
    )
    is_match = (100 + percent) * F.col("n_core") >= percent * (
        F.col("size") + F.col("first.size")
    )
    dominated = (
        join_lookup(texts, smallest, ["core"])
        .filter(is_match)
        .filter("node != first.node")
    )
    return dominated.select("first.node", "node", "first.cluster", "cluster").toDF(
        *_PAIR_COLUMNS
    )


def _filter_posting_lists(postings: DataFrame) -> DataFrame:
    """Keep postings in multi-cluster lists that are within the eligible leaders' size bounds."""
    is_eligible = F.col("reach") >= F.col("size")
    list_stats = postings.groupBy("shingle").agg(
        (F.min("cluster") != F.max("cluster")).alias("is_mixed"),
        F.min(F.when(is_eligible, F.col("size"))).alias("size_a"),
        F.max(F.when(is_eligible, F.col("reach"))).alias("reach_a"),
    )
    with_bounds = _skew_aware_join(
        postings, list_stats.filter("is_mixed AND size_a IS NOT NULL"), "shingle"
    )
    return with_bounds.filter(_LEADER_SIZE_FILTER).select(*_POSTING_COLUMNS)


def _choose_leaders(postings: DataFrame, n_leaders: int) -> DataFrame:
    """Select each list's smallest texts as leaders, so they pair with all their possible matches.

    Tie-breaking is consistent across lists, so two texts that share several lists form one pair.
    """
    eligible = postings.filter("reach >= size").withColumn("lot", F.xxhash64("node"))
    return keep_first(eligible, ["shingle"], ["size", "lot"], n_leaders).drop("lot")


def _generate_leader_pairs(
    postings: DataFrame, leaders: DataFrame, n_leaders: int
) -> DataFrame:
    """Pair leaders with size-compatible texts from other clusters in their lists, as `a` < `b`."""
    leaders = leaders.toDF("shingle", "a", "cluster_a", "size_a", "reach_a")
    joined = postings.repartition("node").join(
        broadcast_if_small(leaders, n_leaders), "shingle"
    )
    candidates = joined.filter("cluster_a != cluster").filter(_LEADER_SIZE_FILTER)
    endpoints = F.array("a", "cluster_a"), F.array("node", "cluster")
    low = F.least(*endpoints)
    high = F.greatest(*endpoints)
    return (
        candidates.select(low[0], high[0], low[1], high[1])
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )


def _merge_in_rounds(
    clusters: DataFrame,
    prefixes: DataFrame,
    sets: DataFrame,
    percent: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Iteratively merge `clusters` (node, cluster) until all matching indexed texts are connected."""
    dominated, n_dominated = scratch.save(_find_dominated_texts(prefixes, percent))
    postings = anti_join(
        prefixes, dominated.select(F.col("b").alias("node")), n_dominated
    )
    pending = [dominated] if n_dominated else []
    seen_pairs = dominated.limit(0)
    leaders_per_list = FIRST_LEADERS
    while True:
        active_postings, n_active = scratch.save(_filter_posting_lists(postings))
        if n_active:
            leaders, n_leaders = scratch.save(
                _choose_leaders(active_postings, leaders_per_list)
            )
            leader_pairs = _generate_leader_pairs(active_postings, leaders, n_leaders)
            pairs, n_pairs = scratch.save(
                leader_pairs.join(seen_pairs, ["a", "b"], "left_anti")
            )
            if n_pairs:
                pending = [*pending, pairs]
                seen_pairs = seen_pairs.union(pairs)
            postings = anti_join(
                active_postings, leaders.select("shingle", "node"), n_leaders
            )
        if pending:
            edges = _verified(reduce(DataFrame.union, pending), sets, percent)
            components = scratch.save(
                connected_components(edges.select("cluster_a", "cluster_b"))
            )
            clusters, _ = scratch.save(relabel(clusters, "cluster", *components))
            postings = relabel(postings, "cluster", *components)
        if not n_active:
            return clusters
        pending = []
        leaders_per_list = min(leaders_per_list * LEADER_GROWTH, MAX_PARTIAL_LIMIT)


def _build_clusters(
    docs: DataFrame, contents: DataFrame, settings: Settings, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the `cluster` of each node with an LSH collision, and the number of such nodes."""
    percent = settings.min_percent
    n_words = settings.shingle_words
    candidates, _ = scratch.save(_find_shared_half_keys(contents, settings))
    colliding_nodes, n_colliding = scratch.save(
        candidates.join(_find_bucket_leaders(candidates), "node")
    )
    shingles = map_texts(
        lambda texts: build_shingle_sets(texts, n_words), F.col("text"), "array<long>"
    )
    texts = join_on_document_keys(
        docs, colliding_nodes.select("node", *DOCUMENT_KEYS), n_colliding, "inner"
    )
    sets, n_sets = scratch.save(texts.select("node", shingles.alias("shingles")))
    if n_sets > n_colliding:
        sets, _ = scratch.save(sets.dropDuplicates(["node"]))

    leader_pairs = (
        colliding_nodes.filter("node != leader").select("node", "leader").toDF("a", "b")
    )
    colliding_nodes = relabel(
        colliding_nodes,
        "node",
        connected_components(_verified(leader_pairs, sets, percent)),
        n_colliding,
    )

    unresolved = _filter_cross_cluster_keys(
        _assign_lsh_buckets(colliding_nodes, "cluster"), "bucket"
    ).select("node", "cluster")
    unresolved_sets = sets.join(
        broadcast_if_small(*scratch.save(unresolved.distinct())), "node"
    )
    prefixes, _ = scratch.save(_build_prefix_index(unresolved_sets, percent))
    return (
        _merge_in_rounds(
            colliding_nodes.select("node", "cluster"), prefixes, sets, percent, scratch
        ),
        n_colliding,
    )


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Cluster near duplicates in `docs` (doc_id, text) and flag the rows to keep.

    Returns `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` for each input row.
    Words are compared after ASCII lowercasing. `component_id` is the smallest id in the connected
    component, and the text with that id is kept, with ties broken by text hash. A row with a null
    id is kept only if no row in its component has an id.

    A text shorter than the shingle size is one shingle, and long texts are not truncated. A null
    text or one without words has no shingles, matches nothing and is kept. Duplicate rows produce
    duplicate results, other columns are ignored, and empty input produces an empty result.
    """
    docs = docs.select("doc_id", "text")
    with scratch_space(docs.sparkSession, "minhash") as scratch:
        signatures, _ = scratch.save(_compute_signatures(docs, settings))
        signatures = signatures.withColumn(
            "rank", F.struct(F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEYS)
        )
        agg_exprs = F.first("halves").alias("halves"), F.min(
            F.struct(*DOCUMENT_KEYS)
        ).alias("example")
        contents = distinct_contents(
            signatures.filter("n_shingles > 0"), "rank", *agg_exprs
        )
        contents, n_contents = scratch.save(contents)
        clustered = relabel(
            contents, "node", *_build_clusters(docs, contents, settings, scratch)
        )
        clustered = clustered.select("fingerprint", "cluster", "first_id")
        result = assign_components(signatures, "rank", clustered, n_contents)
        component_id = F.col("component_id.doc_id").alias("component_id")
        columns = "doc_id", "n_shingles", component_id, "kept", "text_hash"
        return materialize(result.select(*columns), "near-duplicates")
