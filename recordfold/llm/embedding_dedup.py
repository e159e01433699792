"""Near-duplicate vector detection using an inverted multi-index and exact cosine verification.

Each distinct vector is indexed in its nearest cell (`home`) and, as a query, probes the nearest
few. Consecutive cells form partitions (`district`) of a few thousand indexed vectors, and a query
is shuffled once to each partition it probes. A partition with too many indexed or query vectors is
split into tiles, so no task holds a large group.

The first pass shuffles only compact codes. They identify the cells in which a vector may have a
link, and full vectors are compared only in those cells. A tile emits each vector's link count and
one edge connecting it to its cluster, never the individual pairs.

Large dense groups of near duplicates (`crowd`) are detected in the index's training sample. By the
triangle inequality, all vectors within half the threshold angle of a group's centre are linked to
each other, so those links are counted without comparison. Group members are still searched for
links to all other vectors.

A large but looser group would span more cells than a query probes, so it gets a dedicated hub cell.
All vectors within the threshold angle of its centre are indexed there, and all within twice that
angle probe it. By the triangle inequality, this finds every link of the vectors indexed in the hub.

Finally, each cluster that is small, or compact and densely linked, is assigned to a single cell and
compared exhaustively. This finds all links within the cluster, whether or not it was sampled, at a
cost proportional to their number. Long chain-like clusters keep the links that the index found.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from recordfold.llm.classes import distinct_contents, relabel, assign_components
from recordfold.llm.multi_index import MultiIndex, find_similar_pairs, l2_normalize
from recordfold.llm.vector_codes import CODES_PER_VECTOR, Codes, encode
from recordfold.llm.words import list_array, struct_array
from recordfold.operators.components import connected_components
from recordfold.operators.joins import (
    broadcast_if_small,
    semi_join,
    is_broadcastable,
    anti_join,
    join_lookup,
)
from recordfold.operators.sampling import uniform_sample
from recordfold.scratch import ScratchSpace, materialize, scratch_space

VECTORS_PER_CELL = 32
CELLS_PER_PARTITION = 48
MIN_SAMPLE_PER_CODE = 16
# Approximate limit on the number of cosine similarities a tile computes per batch.
MAX_COSINES = 1 << 19
# A dense group needs at least MIN_CROWD members among CROWD_SAMPLE sampled vectors.
MIN_CROWD, CROWD_SAMPLE = 4, 2048
# Each vector length gets its own index. Except for the most common one, a length with fewer vectors
# than this uses a single cell instead.
MIN_VECTORS_TO_INDEX = 256
# A cluster is dense if its size is at most this multiple of its typical link count per vector.
MAX_SPARSENESS = 1000
# Clusters up to this size are compared exhaustively regardless of shape.
MAX_SMALL_CLUSTER_SIZE = 100

_PARTITION_KEYS = ["label", "length", "district"]
_TILE_KEYS = [*_PARTITION_KEYS, "ward", "row", "column"]
_DENSE_GROUP_KEYS = ["label", "length", "crowd"]
_NO_DENSE_GROUP = -1
_PROBE_SCHEMA = "node long, home int, crowd long, cell int"
_SUMMARY_SCHEMA = "node long, n_links long, anchor long"


@dataclass(frozen=True)
class Settings:
    """Search settings. Vectors are linked if their cosine similarity is at least `min_cosine`.

    The search probes enough cells to reach `target_recall`, both for pairs exactly at the threshold
    and for the sample's linked pairs outside hubs. The index is trained on at most `max_sample`
    vectors but contains all of them. A tile is limited to roughly `tile_residents` indexed vectors
    and `tile_visitors` query vectors.
    """

    min_cosine: float = 0.93
    target_recall: float = 0.995
    max_sample: int = 32_768
    tile_residents: int = 2048
    tile_visitors: int = 4096


def _to_unit_vectors(embeddings: pa.ListArray, length: int) -> np.ndarray:
    return l2_normalize(embeddings.flatten().to_numpy().reshape(-1, length))


def _find_dense_group_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the centres of the dense groups in a sample, largest group first."""
    is_near = sample @ sample.T >= min_cosine
    centres = []
    is_unassigned = np.ones(len(sample), bool)
    for seed in np.argsort(-is_near.sum(axis=1), kind="stable"):
        members = is_near[seed] & is_unassigned
        if members.sum() >= MIN_CROWD:
            centres.append(sample[members].mean(axis=0))
            is_unassigned &= ~members
    return l2_normalize(np.reshape(centres, (-1, sample.shape[1])))


def _find_first_matching_centre(cosines: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the index of each row's first centre that meets `min_cosine`, or `_NO_DENSE_GROUP`."""
    return (
        np.pad(cosines >= min_cosine, ((0, 0), (1, 0))).argmax(axis=1) + _NO_DENSE_GROUP
    )


def _double_angle_cosine(cosine: float) -> float:
    return math.cos(min(2 * math.acos(cosine), math.pi))


def _select_probe_cells(
    index: MultiIndex,
    unit_vectors: np.ndarray,
    hub_cosines: np.ndarray,
    min_cosine: float,
) -> pa.Array:
    """Return each vector's cells: its own hub or else its nearest cells, then other nearby hubs."""
    # The threshold includes a rounding tolerance, and hub cells start on a partition boundary.
    probe_threshold = _double_angle_cosine(min_cosine) - 1e-12
    n_cells = CELLS_PER_PARTITION * CODES_PER_VECTOR
    first_hub = math.ceil(len(index.codebooks[0]) ** 2 / n_cells) * n_cells
    home_hub = _find_first_matching_centre(hub_cosines, min_cosine)[:, None]
    hub_ids = np.indices(hub_cosines.shape)[1]
    cells = np.hstack(
        [index.visits(unit_vectors), first_hub + home_hub, first_hub + hub_ids],
        dtype=np.int32,
    )
    has_no_hub = home_hub == _NO_DENSE_GROUP
    is_near = (hub_cosines >= probe_threshold) & (hub_ids != home_hub)
    is_probed = np.hstack(
        [has_no_hub.repeat(index.n_visits, axis=1), ~has_no_hub, is_near]
    )
    return list_array(cells[is_probed], is_probed.sum(axis=1))


def _index_vectors(contents: DataFrame, size: Row, settings: Settings) -> DataFrame:
    """Compute the `code`, probe `cells` and dense group (`crowd`) for all vectors of one length."""
    length = size.length
    keyed = contents.select(
        F.col("fingerprint.low").alias("lot"), F.xxhash64("label"), "embedding"
    )
    sample = uniform_sample(keyed, "lot", settings.max_sample, size.n_vectors)
    _, label_hashes, embeddings = sample.toArrow().sort_by("lot").columns
    # Labels share codebooks but are searched separately, so size them for the largest label.
    target_codes = math.ceil(math.sqrt(size.n_of_largest_label / VECTORS_PER_CELL))
    n_codes = max(1, min(target_codes, len(label_hashes) // MIN_SAMPLE_PER_CODE))
    points = _to_unit_vectors(embeddings.combine_chunks(), length)
    index = MultiIndex.fit(points, n_codes, settings.min_cosine, settings.target_recall)

    # Cosine of half the threshold angle, plus a rounding tolerance.
    half_angle_cosine = math.sqrt((1 + settings.min_cosine) / 2) + 1e-12
    centres = _find_dense_group_centres(points[:CROWD_SAMPLE], half_angle_cosine)
    hubs = _find_dense_group_centres(points[:CROWD_SAMPLE], settings.min_cosine)
    has_no_hub = (points @ hubs.T < settings.min_cosine).all(axis=1)
    pairs = find_similar_pairs(
        points[has_no_hub], label_hashes.to_numpy()[has_no_hub], settings.min_cosine
    )
    index = index.reaching(pairs, settings.target_recall)

    @F.arrow_udf("code binary, cells array<int>, crowd long")
    def index_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors, length)
        cells = _select_probe_cells(
            index, unit_vectors, unit_vectors @ hubs.T, settings.min_cosine
        )
        dense_group = _find_first_matching_centre(
            unit_vectors @ centres.T, half_angle_cosine
        )
        return struct_array(code=encode(unit_vectors), cells=cells, crowd=dense_group)

    indexed = contents.withColumn("place", index_batch("embedding"))
    return indexed.select("node", "label", "length", "place.*")


def _plan_subpartitions(
    assignments: DataFrame, settings: Settings, scale: int
) -> DataFrame:
    """Compute the tile grid dimensions for each subpartition (`ward`).

    A subpartition holds a partition's indexed vectors from one dense group, or those in no group.
    """
    counts = assignments.groupBy(*_PARTITION_KEYS, F.col("crowd").alias("ward")).agg(
        F.count_if("resides").alias("n_residents"),
        F.count_if(~F.col("resides")).alias("n_own"),
    )
    n_skipped = F.when(F.col("ward") != _NO_DENSE_GROUP, F.col("n_own")).otherwise(0)
    n_queries = F.sum("n_own").over(Window.partitionBy(_PARTITION_KEYS)) - n_skipped
    return counts.select(
        *_PARTITION_KEYS,
        "ward",
        F.ceil(F.col("n_residents") / (scale * settings.tile_residents)).alias(
            "n_rows"
        ),
        F.ceil(n_queries / (scale * settings.tile_visitors)).alias("n_columns"),
    ).filter("n_rows > 0 AND n_columns > 0")


def _assign_tiles(
    vectors: DataFrame, settings: Settings, scale: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign vectors to tiles so that each indexed/query pair in a partition shares one tile.

    Pairs within the same dense group are skipped. Partitions and tiles hold `scale` times as many
    rows as they would with full vectors.
    """

    def get_partition_id(cell: Column) -> Column:
        return F.floor(cell / (scale * CELLS_PER_PARTITION))

    def explode_buckets(count_col: str, is_hashed: Column) -> Column:
        bucket = F.pmod(F.xxhash64("node"), count_col)
        all_buckets = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(F.when(is_hashed, F.array(bucket)).otherwise(all_buckets))

    # A vector's first assignment is its indexed entry; the rest are queries.
    probed_partitions = F.array_distinct(F.transform("cells", get_partition_id))
    assignments = F.posexplode(
        F.array_prepend(probed_partitions, get_partition_id(F.col("home")))
    )
    assignments = vectors.withColumn("home", F.col("cells")[0]).select(
        "*", assignments.alias("n", "district")
    )
    assignments = assignments.withColumn("resides", F.col("n") == 0)

    is_indexed = F.col("resides")
    is_same_group = F.col("ward") == F.col("crowd")
    partition_cells = F.filter(
        "cells", lambda cell: get_partition_id(cell) == F.col("district")
    )
    return (
        assignments.join(
            broadcast_if_small(
                *scratch.save(_plan_subpartitions(assignments, settings, scale))
            ),
            _PARTITION_KEYS,
        )
        .filter(
            F.when(is_indexed, is_same_group).otherwise(
                ~is_same_group | (F.col("ward") == _NO_DENSE_GROUP)
            )
        )
        .withColumn(
            "cells", F.when(is_indexed, F.col("cells")).otherwise(partition_cells)
        )
        .withColumn("row", explode_buckets("n_rows", is_indexed))
        .withColumn("column", explode_buckets("n_columns", ~is_indexed))
        .drop("n", "n_rows", "n_columns")
    )


def _summarise_dense_groups(vectors: DataFrame) -> DataFrame:
    """Summarise the links within each dense group and label, using the tile summary schema."""
    members = vectors.filter(F.col("crowd") != _NO_DENSE_GROUP)
    groups = members.groupBy(_DENSE_GROUP_KEYS).agg(
        F.sum("copies").alias("total"), F.min("node").alias("anchor")
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return join_lookup(members, groups, _DENSE_GROUP_KEYS).select(
        "node", n_links, "anchor"
    )


def _explode_probes(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a tile's `cells` lists into parallel arrays of row indices and cell ids."""
    cell_lists = tile["cells"].combine_chunks()
    return (
        pc.list_parent_indices(cell_lists).to_numpy(),
        cell_lists.flatten().to_numpy(),
    )


def _iter_comparison_batches(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of each cell's query rows, paired with all of that cell's indexed rows."""
    home_cells = tile["home"].to_numpy()
    is_indexed = tile["resides"].to_numpy()
    rows, cells = _explode_probes(tile)
    cells = np.append(home_cells[is_indexed], cells[~is_indexed[rows]])
    rows = np.append(np.flatnonzero(is_indexed), rows[~is_indexed[rows]])
    order = np.argsort(cells)
    for cell_rows in np.split(rows[order], np.flatnonzero(np.diff(cells[order])) + 1):
        indexed = cell_rows[is_indexed[cell_rows]]
        queries = cell_rows[~is_indexed[cell_rows]]
        if n_cosines := len(queries) * len(indexed):
            for batch in np.array_split(queries, n_cosines // MAX_COSINES + 1):
                yield batch, indexed


def _prefilter_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return one row per vector and `cell` in which its compact code indicates a possible link."""
    nodes = tile["node"].to_numpy()
    home_cells = tile["home"].to_numpy()
    codes = Codes(tile["code"].combine_chunks())
    packed_probes = [np.zeros(0, np.int64)]
    for queries, indexed in _iter_comparison_batches(tile):
        may_link = codes.may_link(queries, indexed, min_cosine) & (
            nodes[queries, None] != nodes[indexed]
        )
        rows = np.append(queries[may_link.any(axis=1)], indexed[may_link.any(axis=0)])
        packed_probes.append(rows << 32 | home_cells[indexed[0]])
    rows, cells = np.divmod(np.unique(np.concatenate(packed_probes)), 1 << 32)
    candidates = tile.select(["node", "home", "crowd"]).take(rows)
    return candidates.append_column("cell", pa.array(cells, pa.int32()))


def _find_candidates(
    encoded: DataFrame, settings: Settings, scratch: ScratchSpace
) -> DataFrame:
    """Return the nodes that may have a link, with their `crowd` and probe `cells`, home first."""
    tiles = _assign_tiles(encoded, settings, CODES_PER_VECTOR, scratch)
    tiles = tiles.withColumn(
        "cells", F.when(~F.col("resides"), F.col("cells"))
    ).groupBy(_TILE_KEYS)
    probes = tiles.applyInArrow(
        lambda tile: _prefilter_tile(tile, settings.min_cosine), _PROBE_SCHEMA
    )
    home_cell = F.col("cells")[0]
    group_members = encoded.filter(F.col("crowd") != _NO_DENSE_GROUP).select(
        "node", home_cell, "crowd", home_cell
    )
    probes, n_probes = scratch.save(probes.union(group_members))
    cells = F.array_union(F.array("home"), F.collect_set("cell")).alias("cells")
    candidates = probes.groupBy("node", "crowd", "home").agg(cells).drop("home")
    return broadcast_if_small(candidates, n_probes)


def _candidates(
    contents: DataFrame, settings: Settings, scratch: ScratchSpace
) -> DataFrame:
    """Return the vectors to verify, with `cells` and `crowd` from the index for their length."""
    sizes = contents.groupBy("length", "label").count().groupBy("length")
    sizes = sizes.agg(
        F.sum("count").alias("n_vectors"), F.max("count").alias("n_of_largest_label")
    )
    # Safe to collect: n lengths with this many vectors each require at least n^2 input values.
    common = sizes.filter(F.col("n_vectors") >= MIN_VECTORS_TO_INDEX).collect()
    common = common or sizes.orderBy(F.desc("n_vectors"), "length").take(1)
    length = F.col("length")
    encoded_by_length = [
        _index_vectors(contents.filter(length == size.length), size, settings)
        for size in common
    ]
    encoded, _ = scratch.save(reduce(DataFrame.union, encoded_by_length))
    indexed = contents.join(_find_candidates(encoded, settings, scratch), "node")
    unindexed = contents.filter(~length.isin([size.length for size in common]))
    unindexed = unindexed.withColumns(
        {"cells": F.array(F.lit(0)), "crowd": F.lit(_NO_DENSE_GROUP)}
    )
    return indexed.unionByName(unindexed).drop("fingerprint", "first_id")


def _links(tile: pa.Table, min_cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query rows, indexed rows and the adjacency matrix between them.

    If two vectors probe each other's home cell, only the query from the lower node id is counted.
    """
    nodes, home_cells, is_indexed = (
        tile[name].to_numpy() for name in ("node", "home", "resides")
    )
    unit_vectors = _to_unit_vectors(
        tile["embedding"].combine_chunks(), tile["length"][0].as_py()
    )
    rows, cells = _explode_probes(tile)
    indexed_probes = np.sort((rows << 32 | cells)[is_indexed[rows]])
    for queries, indexed in _iter_comparison_batches(tile):
        is_link = unit_vectors[queries] @ unit_vectors[indexed].T >= min_cosine
        has_link = is_link.any(axis=1)
        linked = queries[has_link]
        query_cells, query_cell_idx = np.unique(home_cells[linked], return_inverse=True)
        reverse_probes = indexed << 32 | query_cells[:, None]
        is_mutual = (
            indexed_probes.take(
                indexed_probes.searchsorted(reverse_probes), mode="clip"
            )
            == reverse_probes
        )
        should_count = ~is_mutual[query_cell_idx] | (
            nodes[linked, None] < nodes[indexed]
        )
        yield linked, indexed, is_link[has_link] & should_count


def _summarise_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node's link count and lowest connected node (`anchor`) within the tile."""
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for queries, indexed, is_link in _links(tile, min_cosine):
        src, dst = node_idx[queries], node_idx[indexed]
        n_links[src] += np.einsum("gh,h->g", is_link, copies[indexed])
        n_links[dst] += np.einsum("gh,g->h", is_link, copies[queries])
        while (is_unmerged := is_link & (roots[src, None] != roots[dst])).any():
            # Merge one link per vector per round to avoid enumerating all links of a dense group.
            src_idx = np.append(np.arange(len(src)), is_unmerged.argmax(axis=0))
            dst_idx = np.append(is_unmerged.argmax(axis=1), np.arange(len(dst)))
            should_merge = is_unmerged[src_idx, dst_idx]
            endpoint_roots = (
                roots[src[src_idx[should_merge]]],
                roots[dst[dst_idx[should_merge]]],
            )
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    summary = pa.table({"node": nodes, "n_links": n_links, "anchor": nodes[roots]})
    return summary.filter(n_links > 0)


def _compare(
    vectors: DataFrame, settings: Settings, scratch: ScratchSpace
) -> DataFrame:
    """Compare each vector with those indexed in its `cells` and return the link summaries."""
    tiles = _assign_tiles(vectors, settings, 1, scratch).groupBy(_TILE_KEYS)
    summaries = tiles.applyInArrow(
        lambda tile: _summarise_tile_links(tile, settings.min_cosine), _SUMMARY_SCHEMA
    )
    return scratch.save(summaries.union(_summarise_dense_groups(vectors)))[0]


def _compute_mean_cosines(members: DataFrame) -> DataFrame:
    """Compute each cluster's mean pairwise `cosine` as the squared norm of its mean unit vector."""
    squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x**2)
    with_norm = members.withColumn("norm", F.sqrt(squared_norm))
    values = with_norm.select(
        "cluster", "norm", F.posexplode("embedding").alias("axis", "value")
    )
    mean = F.avg(F.try_divide("value", "norm")).alias("mean")
    means = values.groupBy("cluster", "axis").agg(mean)
    return means.groupBy("cluster").agg(F.sum(F.col("mean") ** 2).alias("cosine"))


def _select_dense_cluster_nodes(
    vectors: DataFrame, summaries: DataFrame, n_contents: int, settings: Settings
) -> DataFrame:
    """Return the `node` and `cluster` of vectors whose cluster should be compared exhaustively."""
    clusters = connected_components(summaries.select("node", "anchor"))
    degrees = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    # The geometric mean limits the influence of a few links to a heavily duplicated vector.
    typical_degree = 2 ** F.avg(F.ceil(F.log2(F.col("n_links") + 1)))
    aggregates = F.count("*").alias("size"), (
        F.count("*") <= MAX_SPARSENESS * typical_degree
    ).alias("dense")
    cluster_stats = (
        join_lookup(clusters, degrees, ["node"], n_contents)
        .groupBy("cluster")
        .agg(*aggregates)
    )
    dense = join_lookup(clusters, cluster_stats, ["cluster"], n_contents).filter(
        "dense"
    )

    large = broadcast_if_small(
        dense.filter(F.col("size") > MAX_SMALL_CLUSTER_SIZE), n_contents
    )
    is_dispersed = F.col("cosine") < _double_angle_cosine(settings.min_cosine)
    chains = (
        _compute_mean_cosines(vectors.join(large, "node"))
        .filter(is_dispersed)
        .select("cluster")
    )
    return anti_join(dense, chains, n_contents // MAX_SMALL_CLUSTER_SIZE).select(
        "node", "cluster"
    )


def _search_similar_vectors(
    contents: DataFrame, n_contents: int, settings: Settings, scratch: ScratchSpace
) -> DataFrame:
    if not n_contents:
        return contents.sparkSession.createDataFrame([], _SUMMARY_SCHEMA)
    vectors, _ = scratch.save(_candidates(contents, settings, scratch))
    summaries = _compare(vectors, settings, scratch)
    dense, n_dense = scratch.save(
        _select_dense_cluster_nodes(vectors, summaries, n_contents, settings)
    )

    # Hash clusters into shared cells so that one tile can process many small clusters.
    cell = F.pmod(F.xxhash64("cluster"), F.lit(n_dense // VECTORS_PER_CELL + 1))
    members = vectors.join(broadcast_if_small(dense, n_dense), "node")
    colocated = members.withColumn("cells", F.array(cell.cast("int"))).drop("cluster")
    sparse = anti_join(summaries, dense.select("node"), n_dense)
    return sparse.unionByName(_compare(colocated, settings, scratch))


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that all values are finite and at least one is nonzero."""
    # Avoid higher-order functions, which do not support codegen. Spark orders NaN above all other
    # values, and array_contains returns null if there is no match and the array contains a null.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (max_abs > 0) & (max_abs < math.inf) & ~F.array_contains(vector, math.inf)


def _deduplicate_vectors(
    rows: DataFrame, fingerprints: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate rows as `distinct_contents` does, adding `copies`, `label` and `embedding`.

    `fingerprints` holds the rows' fingerprints without their embeddings. If the repeated ones are
    few enough to broadcast, only vectors with duplicates are shuffled.
    """
    aggregates = F.count("*").alias("copies"), *(
        F.first(c).alias(c) for c in ("label", "embedding")
    )
    hash_key = F.col("fingerprint.low").alias("lot")
    duplicate_keys = (
        fingerprints.groupBy(hash_key).count().filter("lot IS NOT NULL AND count > 1")
    )
    duplicate_keys, n_duplicate_keys = scratch.save(duplicate_keys.select("lot"))
    if not is_broadcastable(n_duplicate_keys):
        return distinct_contents(rows, "vec_id", *aggregates)
    rows = rows.select("*", hash_key)
    deduplicated = distinct_contents(
        semi_join(rows, duplicate_keys, n_duplicate_keys), "vec_id", *aggregates
    )
    singletons = anti_join(rows, duplicate_keys, n_duplicate_keys).selectExpr(
        "fingerprint", "vec_id AS first_id", "1L AS copies", "label", "embedding"
    )
    contents = deduplicated.drop("node").unionByName(singletons)
    return contents.withColumn("node", F.monotonically_increasing_id())


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` per row of `vectors` (vec_id, embedding, label).

    Only vectors with the same label and length are compared, in double precision. `n_links` counts
    the other directly linked rows, and `component_id` is the smallest id in the connected
    component. Every row with that id is kept. All links within a small or dense component are
    counted. Other links are subject to the search's recall; see `Settings`.

    A row has no links and is kept if its label or vector is null, or if the vector is empty, all
    zeros, or contains a null or non-finite value. Identical vectors, including duplicate rows, are
    always linked. A row with a null id is kept only if all ids in its component are null. Vectors
    are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    is_valid = F.isnotnull("label") & _is_finite_nonzero(F.col("embedding"))
    hashes = (
        F.xxhash64(F.lit(part), "label", "embedding").alias(part)
        for part in ("high", "low")
    )
    rows = vectors.select(
        "vec_id", "label", "embedding", F.struct(*hashes).alias("fingerprint")
    )
    fingerprint = F.when(is_valid, F.col("fingerprint")).alias("fingerprint")
    with scratch_space(vectors.sparkSession, "embeddings") as scratch:
        fingerprints, _ = scratch.save(rows.select("vec_id", fingerprint))
        contents = _deduplicate_vectors(rows.filter(is_valid), fingerprints, scratch)
        contents, n_contents = scratch.save(
            contents.withColumn("length", F.size("embedding"))
        )

        summaries = _search_similar_vectors(contents, n_contents, settings, scratch)
        components = connected_components(summaries.select("node", "anchor"))
        degrees = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked = join_lookup(
            relabel(contents, "node", components, n_contents),
            degrees,
            ["node"],
            n_contents,
        )
        n_links = F.zeroifnull("n_links") + F.col("copies") - 1
        linked = linked.select(
            "fingerprint", "cluster", "first_id", n_links.alias("n_links")
        )
        result = assign_components(fingerprints, "vec_id", linked, n_contents)
        columns = (
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            "component_id",
            "kept",
        )
        return materialize(result.select(*columns), "near-duplicates")
