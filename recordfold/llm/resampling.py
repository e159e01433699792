"""Data selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target text and one
on the whole raw corpus. A document's log weight is its log-likelihood ratio under the two models.
Adding Gumbel noise and taking the top k samples k documents without replacement, each in
proportion to a power of its weight.

Each word is counted in three forms. The original form captures all-caps text and stray symbols.
The normalised form drops case and punctuation, so it is independent of sentence position. The stem
lets rare words share statistics with related words. Bigrams use the normalised form.

A heavily duplicated text would inflate its n-gram counts in the raw corpus and make them look
atypical of the target, so both corpora are deduplicated before counting.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordfold.llm import minhash
from recordfold.llm.hashing import scale_to_range
from recordfold.llm.verdicts import (
    DOCUMENT_KEYS,
    filter_distinct_kept_documents,
    text_hash,
)
from recordfold.llm.words import Words, list_array, map_texts, slice_texts
from recordfold.operators.joins import join_lookup
from recordfold.operators.numbering import assign_range_slice
from recordfold.operators.sampling import uniform_sample
from recordfold.scratch import materialize, scratch_table

# Feature types, as (word form, n-gram size).
FEATURES = (("written", 1), ("bare", 1), ("stem", 1), ("bare", 2))
STEM_LETTERS = 6
# Partial counts are merged in this many segments, so that no single task receives all of them.
N_SEGMENTS = 512
# One in this many labelled documents is held out of the target to calibrate k.
HOLD_OUT_EVERY = 4
# Cost of dropping a good document relative to keeping a bad one, used when calibrating k.
COST_OF_LOSS = 5
# Duplicates match on any of four MinHash keys: 99.5% of pairs at similarity 0.9, and 10% at 0.3.
DEDUP_SETTINGS = minhash.Settings(half_keys=2)


@dataclass(frozen=True)
class Settings:
    """Parameters for importance weighting.

    Each feature type has 2^`bucket_bits` hash buckets. Both models are smoothed by `pseudo_count`
    per bucket, after scaling to the size of the target. Smaller log ratios are shrunk more, by half
    at a ratio of `min_ratio`, so that noise in common words does not swamp the few informative
    ones. Texts longer than `example_words` get their average log weight per `example_words` words,
    so the whole text contributes without a length bias.

    Sampling is proportional to weight^(1 / `temperature`). At 1 the sample approximates the target
    distribution; lower values reduce randomness, so that noise does not mask a few bad words.
    """

    bucket_bits: int = 20
    pseudo_count: float = 1.0
    min_ratio: float = 4.0
    example_words: int = 128
    temperature: float = 0.25
    seed: int = 0


def _extract_word_forms(texts: pa.Array) -> dict[str, Words]:
    def derive_forms(original: pa.Array) -> tuple[pa.Array, ...]:
        lower = pc.utf8_lower(original)
        has_non_alnum = pc.invert(pc.utf8_is_alnum(lower))
        stripped = pc.replace_substring_regex(
            lower.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
        )
        normalised = pc.replace_with_mask(lower, has_non_alnum, stripped)
        return (
            original,
            normalised,
            pc.utf8_slice_codeunits(normalised, 0, STEM_LETTERS),
        )

    return dict(zip(("written", "bare", "stem"), Words.in_forms(texts, derive_forms)))


def _hash_features(
    forms: dict[str, Words], n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the n-gram bucket at each word and a complete-n-gram mask."""
    remaining = forms["written"].remaining()
    for form, n in FEATURES:
        yield scale_to_range(forms[form].ngrams(n), n_buckets), remaining >= n


def _pack_counts(counts: np.ndarray) -> bytes:
    """Downcast and compress counts for the shuffle, since most are small or zero."""
    return zlib.compress(counts.astype(np.min_scalar_type(counts.max())), level=1)


def _unpack_counts(packed: bytes, n_counts: int) -> np.ndarray:
    raw = zlib.decompress(packed)
    return np.frombuffer(raw, f"u{len(raw) // n_counts}").astype(np.int64)


def count_features(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the hashed n-grams in `text` into a fixed-size (feature type, bucket) array."""
    shape = len(FEATURES), n_buckets

    def pack_segments(counts: np.ndarray) -> pa.RecordBatch:
        segments = counts.reshape(N_SEGMENTS, -1)
        nonempty = np.flatnonzero(segments.any(axis=1))
        packed = pa.array(
            (_pack_counts(segments[segment]) for segment in nonempty), pa.binary()
        )
        return pa.record_batch({"segment": nonempty, "counts": packed})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in slice_texts(batch["text"])
        ):
            for row, (buckets, is_complete) in zip(
                counts, _hash_features(_extract_word_forms(chunk), n_buckets)
            ):
                np.add.at(row, buckets[is_complete], 1)
        yield pack_segments(counts)

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        segments = np.zeros(shape, np.int64).reshape(N_SEGMENTS, -1)
        for batch in batches:
            for segment, counts in zip(batch["segment"].to_pylist(), batch["counts"]):
                segments[segment] += _unpack_counts(counts.as_py(), segments.shape[1])
        return segments.reshape(shape)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pack_segments(sum_counts(batches))

    schema = "segment long, counts binary"
    partial_counts = texts.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        count_partition, schema
    )
    return sum_counts(
        partial_counts.repartition("segment")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .to_batches()
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` (doc_id, text), keeping rows that rank first on all their MinHash keys."""

    def compute_keys(texts: pa.Array) -> pa.Array:
        keys = minhash.half_keys(
            minhash.build_shingle_sets(texts, DEDUP_SETTINGS.shingle_words),
            DEDUP_SETTINGS,
        )
        return list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

    keys = map_texts(compute_keys, F.col("text"), "array<long>").alias("keys")
    keyed = materialize(docs.select("doc_id", text_hash(), keys), "copies")
    identified = keyed.withColumn("name", F.struct(*DOCUMENT_KEYS))
    exploded = identified.select("name", F.explode("keys").alias("key"))
    min_max = F.min("name").alias("first"), F.max("name").alias("last")
    shared_keys = exploded.groupBy("key").agg(*min_max).where("first != last")
    duplicates = (
        join_lookup(exploded, shared_keys, ["key"])
        .where("name != first")
        .select("name")
        .distinct()
    )
    verdicts = join_lookup(
        identified, duplicates.withColumn("kept", F.lit(False)), ["name"]
    )
    return filter_distinct_kept_documents(docs, verdicts.fillna(True, ["kept"]))


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    settings: Settings = Settings(),
    raw: DataFrame | None = None,
) -> DataFrame:
    """Compute `log_weight` and the Gumbel-perturbed score `draw` per row of `docs` (doc_id, text).

    The two models are fitted on the `text` of `target` and of `raw`, which defaults to `docs`. Both
    outputs are null for a text without words. If the target is empty, every weight is 1. The noise
    is a hash of id and text, so it is deterministic and duplicate rows get the same score. Invalid
    UTF-8 bytes are read as U+FFFD.
    """
    n_buckets = 1 << settings.bucket_bits
    target_counts = count_features(target, n_buckets)
    raw_counts = count_features(raw or docs, n_buckets)
    expected = (
        raw_counts
        * (target_counts.sum(axis=1) / raw_counts.sum(axis=1).clip(1))[:, None]
    )
    log_ratios = np.log(
        (target_counts + settings.pseudo_count) / (expected + settings.pseudo_count)
    )
    if shrinkage := np.log(settings.min_ratio) ** 2:
        log_ratios *= 1 - shrinkage / (log_ratios**2 + shrinkage)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        forms = _extract_word_forms(texts)
        words = forms["written"]
        features = zip(broadcast_ratios.value, _hash_features(forms, n_buckets))
        totals = words.total(
            sum(
                ratios[buckets] * is_complete
                for ratios, (buckets, is_complete) in features
            )
        )
        length_factors = np.maximum(1, words.counts / settings.example_words)
        return pa.array(totals / length_factors, mask=words.counts == 0)

    log_weight = map_texts(
        compute_log_weights, F.make_valid_utf8("text"), "double"
    ).alias("log_weight")
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "doc_id", "text_hash"), 12
    )
    gumbel_noise = -F.log(-F.log((random_bits + 0.5) / 2**52))
    weights = docs.select("doc_id", log_weight, text_hash())
    score = F.col("log_weight") / settings.temperature + gumbel_noise
    return materialize(weights.withColumn("draw", score), "weights")


def _kth_largest(score_counts: DataFrame, k: int) -> float | None:
    """Return the k-th largest `draw` in (draw, count) rows, or the minimum if k exceeds the total.

    Only the range slice containing that value is sorted.
    """
    sliced = score_counts.withColumn("slice", assign_range_slice(score_counts, "draw"))
    target_slice, rank_in_slice = None, 0
    for slice_id, size in sorted(
        sliced.groupBy("slice").sum("count").collect(), reverse=True
    ):
        if k > 0:
            target_slice = slice_id
            rank_in_slice = k
            k = k - size
    window = Window.partitionBy("slice").orderBy(F.desc("draw"))
    n_larger = F.sum("count").over(window) - F.col("count")
    ranked = sliced.where(F.col("slice") == target_slice).withColumn(
        "n_larger", n_larger
    )
    return ranked.where(F.col("n_larger") < rank_in_slice).agg(F.min("draw")).first()[0]


def flag_top_k(weights: DataFrame, k: int) -> DataFrame:
    """Flag the top k rows of `compute_importance_weights` by `draw` as `kept`, including ties."""
    with scratch_table(
        weights.groupBy("draw").count().dropna(), "draws"
    ) as score_counts:
        threshold = _kth_largest(score_counts, k)
    is_kept = F.coalesce(F.col("draw") >= F.lit(threshold), F.lit(False))
    return weights.select(
        "doc_id", "log_weight", "draw", is_kept.alias("kept"), "text_hash"
    )


def _calibrate_sample_size(weights: DataFrame, held_out: DataFrame) -> int:
    """Return k for the lowest-cost threshold, placed midway between adjacent held-out scores."""
    labelled = weights.join(F.broadcast(held_out), "doc_id").groupBy(
        "doc_id", "is_good"
    )
    scored = (
        labelled.agg(F.max("draw").alias("draw"))
        .dropna()
        .toPandas()
        .sort_values("draw")
    )
    scores = scored["draw"].to_numpy()
    is_good = scored["is_good"].to_numpy()
    n_below = np.cumsum(np.append(0, np.where(is_good, COST_OF_LOSS, -1))).argmin()
    threshold = scores[n_below - 1 : n_below + 1].mean() if n_below else -np.inf
    return weights.where(F.col("draw") > float(threshold)).count()


def resample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    settings: Settings = Settings(),
    max_labels: int = 200_000,
) -> DataFrame:
    """Resample `docs` towards the documents marked good in `labels` (doc_id, quality, toxic).

    Uses at most `max_labels` labels, sampled by a hash of the id. Good documents (quality 1 and not
    toxic) form the target, except for a holdout set of labels used to calibrate k. Returns the
    output of `flag_top_k`, with one row per row of `docs`.

    Texts without words are never kept. Labels with a null id or quality are ignored; with no
    labels, all texts that have words are kept. Long texts are not truncated, and ties at the
    threshold, such as duplicate rows, are all kept. If texts share a held-out id, the highest score
    is used to calibrate k. Other columns are ignored, and empty input gives an empty result.
    """
    labels = labels.select("doc_id", "quality", "toxic").dropna(
        subset=["doc_id", "quality"]
    )
    sample = materialize(
        uniform_sample(labels, "doc_id", max_labels, labels.count()), "labels"
    )
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(HOLD_OUT_EVERY)) == 0
    target_ids = sample.where(is_good & ~is_held_out).select("doc_id")
    texts = docs.select("doc_id", "text")
    target = texts.join(F.broadcast(target_ids), "doc_id", "left_semi")
    weights = compute_importance_weights(
        texts, deduplicate_documents(target), settings, deduplicate_documents(texts)
    )
    held_out = sample.where(is_held_out).select("doc_id", is_good.alias("is_good"))
    return flag_top_k(weights, _calibrate_sample_size(weights, held_out))
