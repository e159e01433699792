"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks as its parent the node with the smallest hash among itself and
its neighbours, then merges into its grandparent. This removes a constant fraction of the nodes
regardless of graph shape, so even long chains converge in a logarithmic number of iterations. Each
iteration is checkpointed to shared storage, so losing an executor only recomputes part of one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.operators.joins import join_lookup
from recordfold.scratch import materialize, scratch_space


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, n_labels: int | None = None
) -> DataFrame:
    """Replace each node in `column` with its cluster label, leaving unlabelled nodes unchanged."""
    joined = join_lookup(df, labels.toDF(column, "_label"), [column], n_labels)
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _choose_merges(edges: DataFrame, n_nodes: int, iteration: int) -> DataFrame:
    """Map each node to the `cluster` it merges into. `n_nodes` is an upper bound on node count."""

    def sort_key(endpoint: str) -> Column:
        # The first iteration orders by node id, which collapses a star centred on its minimum.
        # After that each seed is used twice: a hub first merges into its lowest-hash neighbour,
        # then absorbs the remaining ones.
        node_hash = (
            F.xxhash64(endpoint, F.lit((iteration + 1) // 2)) if iteration else F.lit(0)
        )
        return F.struct(node_hash.alias("lot"), F.col(endpoint).alias("end"))

    min_endpoint = F.least(sort_key("a"), sort_key("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    parents = candidates.groupBy("node").agg(F.min("offer")["end"].alias("cluster"))
    return _relabel(parents, "cluster", parents, n_nodes)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return the `cluster` of each `node` linked to another in the two-column edge list `pairs`.

    Each cluster is identified by one of its nodes.
    """
    with scratch_space(pairs.sparkSession, "contraction") as scratch:
        edges, n_edges = scratch.save(_normalize_edges(pairs.toDF("a", "b")))
        merge_history = []
        while n_edges:
            merges, n_nodes = scratch.save(
                _choose_merges(edges, 2 * n_edges, len(merge_history))
            )
            merge_history.append((merges, n_nodes))
            contracted = _relabel(
                _relabel(edges, "a", merges, n_nodes), "b", merges, n_nodes
            )
            edges, n_edges = scratch.save(_normalize_edges(contracted))
        if not merge_history:
            return pairs.toDF("node", "cluster").limit(0)

        labels, n_labels = merge_history.pop()
        for merges, n_nodes in reversed(merge_history):
            labels, n_labels = _relabel(merges, "cluster", labels, n_labels), n_nodes
        return materialize(labels, "labels")


def with_cluster(df: DataFrame, node_col: str, links: DataFrame) -> DataFrame:
    """Add `cluster`, shared by all rows whose nodes are connected through common links.

    `links` has a `node` and a non-null `link` per row. Nodes sharing a link are connected to the
    smallest of them rather than pairwise, so even a very common link adds only one edge per node.
    """
    hubs = (
        links.groupBy("link")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    labels = connected_components(
        join_lookup(links, hubs, ["link"]).select("node", "hub")
    )
    return _relabel(df.withColumn("cluster", F.col(node_col)), "cluster", labels)
