"""Fixity audit of web archive replicas using Merkle trees.

The leaves of a file's tree are the hashes of its records. Each internal node hashes, in order, the
children that start within its offset range. Ranges are fixed, so replica trees stay aligned however
their bytes were altered, and corruption changes only the ancestors of the affected leaves. The
audit compares roots and descends only into mismatched branches, reading one hash per intact file.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordfold.llm.warc import hash_records
from recordfold.operators.joins import semi_join
from recordfold.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for all files and replicas, as one materialized table per level, leaves first.

    Each row has a `replica`, a `file`, a start `offset` and a `digest`. Non-root rows also have the
    offset of their `parent`.
    """

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    @property
    def roots(self) -> DataFrame:
        """The root digest for each file and replica."""
        return self.levels[-1].select("replica", "file", "digest")


def build_merkle_forest(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 1 << 16,
    fan_out: int = 16,
) -> MerkleForest:
    """Build Merkle trees for the WARC files in each replica's directory, reading each file once.

    The lowest internal nodes cover `range_bytes`, and ranges grow by a factor of `fan_out` per level.
    """
    leaves = (
        hash_records(spark, directory).withColumn("replica", F.lit(name))
        for name, directory in replicas.items()
    )
    nodes = materialize(reduce(DataFrame.union, leaves), "merkle")
    max_offset = nodes.agg(F.max("offset")).first()[0] or 0
    widths = [range_bytes]
    while widths[-1] <= max_offset:
        widths.append(widths[-1] * fan_out)

    levels = []
    children = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    for width in widths:
        levels.append(
            nodes.withColumn("parent", F.col("offset") - F.col("offset") % width)
        )
        parents = levels[-1].groupBy("replica", "file", "parent")
        parents = parents.agg(F.sha2(F.to_json(children), 256))
        nodes = materialize(
            parents.toDF("replica", "file", "offset", "digest"), "merkle"
        )
    return MerkleForest(tuple(replicas), (*levels, nodes))


def _classify_replica(copy: Column, copies: Column, n_replicas: int) -> Column:
    readable = F.filter(copies, lambda other: other["is_readable"])
    n_matching = F.size(
        F.filter(readable, lambda other: other["digest"] == copy["digest"])
    )
    is_absent_from_majority = 2 * F.size(copies) < n_replicas
    return (
        F.when(
            copy.isNull(),
            F.when(is_absent_from_majority, "intact").otherwise("missing"),
        )
        .when(~copy["is_readable"], "unreadable")
        .when(is_absent_from_majority, "surplus")
        .when(2 * n_matching > F.size(readable), "intact")
        .otherwise("conflicting")
    )


def _find_mismatched_leaves(forest: MerkleForest) -> DataFrame:
    """Return leaves not shared by all replicas, with the count of matching replicas (`n_alike`)."""
    n_replicas = len(forest.replicas)
    differs = (F.count("*") < n_replicas) | (F.min("digest") != F.max("digest"))
    *lower_levels, nodes = forest.levels
    for level in reversed(lower_levels):
        branches = nodes.groupBy("file", F.col("offset").alias("parent"))
        mismatched = (
            branches.agg(differs.alias("differs")).filter("differs").drop("differs")
        )
        nodes = semi_join(level, *materialize_with_count(mismatched, "merkle"))
    n_matching = F.count("*").over(Window.partitionBy("file", "offset", "digest"))
    return nodes.withColumn("n_alike", n_matching).filter(F.col("n_alike") < n_replicas)


def _with_moved_flag(leaves: DataFrame, n_replicas: int) -> DataFrame:
    """Add `has_moved`, which is true if every replica has these bytes at some offset in the file."""
    occurrence = F.row_number().over(
        Window.partitionBy("file", "digest", "replica").orderBy("offset")
    )
    n_matching = F.count("*").over(Window.partitionBy("file", "digest", "turn"))
    return leaves.withColumn("turn", occurrence).withColumn(
        "has_moved", n_matching == n_replicas
    )


def _compare(leaves: DataFrame, replicas: tuple[str, ...]) -> DataFrame:
    """Return the status of every replica at each file and offset in `leaves`."""
    copy = F.struct("replica", "digest", "length", "is_readable")
    records = leaves.groupBy("file", "offset").agg(
        F.min("record_id").alias("record_id"), F.collect_list(copy).alias("copies")
    )
    rows = records.withColumn("replica", F.explode(F.lit(list(replicas))))
    replica_copy = F.get(
        F.filter("copies", lambda other: other["replica"] == F.col("replica")), 0
    )
    status = _classify_replica(replica_copy, F.col("copies"), len(replicas))
    length = replica_copy["length"].alias("length")
    return rows.select(
        "file", "offset", "replica", "record_id", length, status.alias("status")
    )


def audit_replicas(forest: MerkleForest) -> DataFrame:
    """Report replica mismatches, with the record id, length and `status` per file, offset and replica.

    - `missing`: the replica has no record at an offset where at least half do, for example because
      its file is truncated.
    - `surplus`: most replicas have no record at this offset, and those are marked `intact`. The
      record is either spurious or the last surviving copy, so review it before replicating or
      deleting it.
    - `unreadable`: the bytes do not form a complete record, or fail their gzip checksum.
    - `intact`: this copy matches the majority of readable copies and can be used to repair the rest.
    - `conflicting`: the record is readable but is in the minority or tied.
    - `moved`: all replicas have these exact bytes, but no majority has them at this offset. Inserted
      or deleted bytes therefore corrupt only the affected record and merely shift those after it.

    Identical replicas, including empty ones, produce no rows. Corruption shared by all replicas is
    not reported; it appears in the leaves as rows where `is_readable` is false.
    """
    leaves = materialize(
        _with_moved_flag(_find_mismatched_leaves(forest), len(forest.replicas)),
        "merkle",
    )
    damaged = _compare(leaves.filter("NOT has_moved"), forest.replicas)
    moved = leaves.filter(
        F.col("has_moved") & (2 * F.col("n_alike") <= len(forest.replicas))
    )
    return damaged.union(
        moved.withColumn("status", F.lit("moved")).select(damaged.columns)
    )
