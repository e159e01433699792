"""Co-occurrence counts for the token ids of two vocabularies over an aligned corpus.

A *link* is an A token and a B token in the same alignment group, and a *pair* is their two ids. A
document's links are stored as distinct pairs with link counts, so even a group with thousands of
tokens, such as a long run of one letter, is never expanded into its cross product.

Frequent pairs would be hot keys in a join, so they are broadcast, up to a fixed limit. Only
occurrences of rarer pairs are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordfold.llm.words import (
    list_array,
    map_texts,
    slice_texts,
    slice_by_size,
    struct_array,
)
from recordfold.scratch import materialize, scratch_space

# 34 MB at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 2_000_000
# A task flushes its partial counts once they reach this many pairs.
MAX_PENDING_PAIRS = 1_000_000
TOKENS_PER_SLICE = 1 << 17

# A pair is bit-packed into one integer, with the A id above the B id. The remaining high bits hold
# the document's index within a slice.
_ID_BITS = 21
_PAIR_BITS = 2 * _ID_BITS
# Separator after an id in `groups`: within a side, between A and B, between groups, or at the end.
_SEPARATORS = (",", "|", ";", "")


def _low_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values & (1 << n_bits) - 1


def _exclusive_cumsum(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values for each."""
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(values[order], group_starts)


def _sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


def _pack_pair_counts(pairs: np.ndarray, n_links: np.ndarray) -> bytes:
    """Delta-encode sorted pairs, then byte-shuffle and compress them with their link counts."""
    planes = (
        np.stack([np.diff(pairs, prepend=0), n_links], axis=1)
        .astype("<i8")
        .view(np.uint8)
        .T
    )
    return len(pairs).to_bytes(4) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack_pair_counts(links: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed links into flat arrays of pairs, link counts and pair counts per document."""
    rows = []
    for packed in links.to_pylist():
        n_pairs = int.from_bytes(packed[:4])
        planes = np.frombuffer(
            pa.decompress(packed[4:], 16 * n_pairs, "zstd"), np.uint8
        )
        deltas, n_links = (
            np.ascontiguousarray(planes.reshape(16, n_pairs).T).view("<i8").T
        )
        rows.append((np.cumsum(deltas), n_links, [n_pairs]))
    return tuple(map(np.concatenate, zip(*rows)))


def _distinct_per_group(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the group index, id and token count for each distinct id in each group."""
    if ids.max(initial=0) >> _ID_BITS:
        raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS} ids")
    keys = np.repeat(np.arange(len(sizes)) << _ID_BITS, sizes) | ids
    distinct_keys, n_tokens = np.unique(keys, return_counts=True)
    return distinct_keys >> _ID_BITS, _low_bits(distinct_keys, _ID_BITS), n_tokens


def _build_packed_links(flat: dict[str, np.ndarray], n_groups: np.ndarray) -> pa.Array:
    a_groups, a_ids, a_counts = _distinct_per_group(flat["a_ids"], flat["a_sizes"])
    b_groups, b_ids, b_counts = _distinct_per_group(flat["b_ids"], flat["b_sizes"])
    b_sizes = np.bincount(b_groups)
    fanout = b_sizes[a_groups]
    b_indices = np.repeat(
        _exclusive_cumsum(b_sizes)[a_groups] - _exclusive_cumsum(fanout), fanout
    )
    b_indices += np.arange(len(b_indices))

    doc_prefixes = np.arange(len(n_groups) + 1) << _PAIR_BITS
    a_keys = np.repeat(doc_prefixes[:-1], n_groups)[a_groups] | a_ids << _ID_BITS
    keys, n_links = _sum_by_key(
        np.repeat(a_keys, fanout) | b_ids[b_indices],
        np.repeat(a_counts, fanout) * b_counts[b_indices],
    )
    pairs = _low_bits(keys, _PAIR_BITS)
    spans = pairwise(np.searchsorted(keys, doc_prefixes))
    return pa.array(
        [
            _pack_pair_counts(pairs[start:end], n_links[start:end])
            for start, end in spans
        ]
    )


def _format_groups(flat: dict[str, np.ndarray], n_groups: np.ndarray) -> pa.Array:
    a_sizes = flat["a_sizes"]
    b_sizes = flat["b_sizes"]
    side_sizes = np.stack([a_sizes, b_sizes], axis=1).ravel()
    is_b = np.repeat(np.tile([False, True], len(a_sizes)), side_sizes)
    ids = np.empty(len(is_b), np.int32)
    ids[~is_b], ids[is_b] = flat["a_ids"], flat["b_ids"]

    n_tokens = _sum_segments(a_sizes + b_sizes, n_groups)
    side_ends = np.cumsum(side_sizes) - 1
    sep_codes = np.zeros(len(ids), np.int32)
    sep_codes[side_ends[0::2]], sep_codes[side_ends[1::2]] = _SEPARATORS.index(
        "|"
    ), _SEPARATORS.index(";")
    sep_codes[np.cumsum(n_tokens)[n_tokens > 0] - 1] = _SEPARATORS.index("")
    encoded = pa.array(ids * len(_SEPARATORS) + sep_codes).dictionary_encode()
    token_ids, sep_codes = np.divmod(encoded.dictionary.to_numpy(), len(_SEPARATORS))
    parts = pa.array(token_ids).cast(pa.string()), pa.array(_SEPARATORS).take(sep_codes)
    formatted = pc.binary_join_element_wise(*parts, "").take(encoded.indices)
    return pc.binary_join(list_array(formatted, n_tokens), "")


def _list(alignments: pa.StructArray) -> pa.StructArray:
    fields = ("a_ids", "b_ids", "a_sizes", "b_sizes")
    flat = {name: alignments.field(name).flatten().to_numpy() for name in fields}
    n_a, n_b, n_groups = (
        alignments.field(n).value_lengths().cast(pa.int64()) for n in fields[:3]
    )
    return struct_array(
        n_a=n_a,
        n_b=n_b,
        n_groups=n_groups,
        groups=_format_groups(flat, n_groups.to_numpy()),
        links=_build_packed_links(flat, n_groups.to_numpy()),
    )


def list_links(aligned: DataFrame) -> DataFrame:
    """Return `n_a`, `n_b`, `n_groups`, `groups` and packed `links` per row of `alignment.align`.

    `groups` lists the ids in order, e.g. `a1,a2|b1;a3|b2,b3`, and is '' for a text without tokens.
    """

    @F.arrow_udf("n_a long, n_b long, n_groups long, groups string, links binary")
    def links_udf(alignments: pa.Array) -> pa.Array:
        n_tokens = alignments.field("a_ids").value_lengths().to_numpy()
        return pa.concat_arrays(
            map(_list, slice_by_size(alignments, n_tokens, TOKENS_PER_SLICE))
        )

    return aligned.select("doc_id", links_udf("alignment").alias("one")).select(
        "doc_id", "one.*"
    )


def count_pairs(doc_links: DataFrame) -> DataFrame:
    """Compute the document frequency (`n_documents`) of each (a_id, b_id) pair from `list_links`.

    `is_best` flags the most frequent pair for each A id, including ties.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = np.zeros(0, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in slice_texts(batch["links"])
        ):
            chunk_pairs, chunk_counts = np.unique(
                _unpack_pair_counts(chunk)[0], return_counts=True
            )
            pairs, counts = _sum_by_key(
                np.append(pairs, chunk_pairs), np.append(counts, chunk_counts)
            )
            if len(pairs) >= MAX_PENDING_PAIRS:
                yield pa.record_batch({"pair": pairs, "n": counts})
                pairs = counts = np.zeros(0, np.int64)
        yield pa.record_batch({"pair": pairs, "n": counts})

    id_cols = F.shiftright("pair", _ID_BITS).alias("a_id"), (
        F.col("pair") % 2**_ID_BITS
    ).alias("b_id")
    partial_counts = doc_links.select("links").mapInArrow(
        count_partition, "pair long, n long"
    )
    totals = partial_counts.groupBy(*id_cols).agg(F.sum("n").alias("n_documents"))
    # Window partitions are bounded: each A id has at most one row per id in the B vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return totals.withColumn("is_best", F.col("n_documents") == max_count)


def _collect_frequent_pairs(counts: DataFrame, max_pairs: int) -> list[np.ndarray]:
    """Collect up to `max_pairs` most frequent pairs, sorted, with `n_documents` and `is_best`."""
    log2_bucket = F.floor(F.log2("n_documents"))
    selected_buckets, n_pairs = [], 0
    for bucket, size in sorted(
        counts.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if (n_pairs := n_pairs + size) <= max_pairs:
            selected_buckets.append(bucket)
    table = counts.filter(log2_bucket.isin(selected_buckets)).toArrow().sort_by("pair")
    # Append a sentinel larger than any pair, so that binary searches always stay in bounds.
    sentinel = {"pair": 1 << _PAIR_BITS, "n_documents": 0, "is_best": False}
    return [
        np.append(table[name].to_numpy(), value) for name, value in sentinel.items()
    ]


def _score_frequent_pairs(
    doc_links: DataFrame, frequent_pairs: list[np.ndarray]
) -> DataFrame:
    """Replace `links` with a struct of sums over the frequent pairs and the unscored `rare` ones."""
    broadcast_pairs = doc_links.sparkSession.sparkContext.broadcast(frequent_pairs)

    def score_batch(links: pa.Array) -> pa.Array:
        (pairs, n_links, sizes), (lookup_pairs, n_documents, is_best) = (
            _unpack_pair_counts(links),
            broadcast_pairs.value,
        )
        encoded = pa.array(pairs).dictionary_encode()
        indices = np.searchsorted(lookup_pairs, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        is_rare = lookup_pairs[indices] != pairs
        indices[is_rare] = -1
        rare_pairs = struct_array(pair=pairs[is_rare], n_links=n_links[is_rare])
        return struct_array(
            n_links=_sum_segments(n_links, sizes),
            n_best=_sum_segments(n_links * is_best[indices], sizes),
            count_sum=_sum_segments(n_links * n_documents[indices], sizes),
            rare=list_array(rare_pairs, _sum_segments(is_rare, sizes)),
        )

    schema = "n_links long, n_best long, count_sum long, rare array<struct<pair long, n_links long>>"
    return doc_links.withColumn("links", map_texts(score_batch, F.col("links"), schema))


def _score_rare_pairs(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Join the rare pairs to `counts` and add their contributions to the sums in `links`."""
    rare_pairs = scored.select("row", F.inline("links.rare")).join(counts, "pair")
    rare_totals = rare_pairs.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n_links"))).alias("n_best"),
        F.sum(F.col("n_links") * F.col("n_documents")).alias("count_sum"),
    )
    links = F.col("links")
    for name in ("n_best", "count_sum"):
        links = links.withField(name, F.col(f"links.{name}") + F.zeroifnull(name))
    return scored.join(rare_totals, "row", "left").withColumn("links", links)


def rate_links(
    doc_links: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the `links` column from `list_links` with frequency metrics over the whole table.

    `n_links` counts a row's links, `n_best` counts those whose pair is flagged `is_best`, and
    `count_sum` sums the `n_documents` of each link's pair; see `count_pairs`. The result does not
    depend on `max_broadcast_pairs`.

    Texts without tokens get zeros. Every row counts as a document, including duplicates and rows
    with a null id. Existing columns named after these three metrics are overwritten; all others are
    passed through, whatever their names. Empty input gives an empty result.
    """
    metric_cols = ("n_links", "n_best", "count_sum")
    passthrough = F.struct(
        *(f"`{name}`" for name in doc_links.drop("links", *metric_cols).columns)
    )
    row_id = F.monotonically_increasing_id().alias("row")
    with scratch_space(doc_links.sparkSession, "links") as scratch:
        staged, _ = scratch.save(
            doc_links.select(row_id, passthrough.alias("carried"), "links")
        )
        pair = (F.shiftleft("a_id", _ID_BITS) + F.col("b_id")).alias("pair")
        counts, n_pairs = scratch.save(
            count_pairs(staged).select(pair, "n_documents", "is_best")
        )
        scored = _score_frequent_pairs(
            staged, _collect_frequent_pairs(counts, max_broadcast_pairs)
        )
        if n_pairs > max_broadcast_pairs:
            scored = _score_rare_pairs(scratch.save(scored)[0], counts)
        return materialize(
            scored.select("carried.*", *(f"links.{name}" for name in metric_cols)),
            "links",
        )
