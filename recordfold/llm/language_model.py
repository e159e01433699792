"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

Each n-gram count is quantised to a level on a logarithmic scale, and the n-gram is inserted into
the filter once for each level up to its own. A lookup probes successive levels until one is absent.
False positives can occasionally overestimate a count, but the filter never underestimates one. Each
count is also capped by the counts of the n-gram's prefix and suffix.

Tokens are the ASCII-lowercased words of a text plus an end token. No training n-grams are pruned,
so the filter grows with the corpus. It is sharded by hash range. A small enough model is broadcast,
which avoids shuffling the texts; otherwise, lookup requests are shuffled to the shards. Both
strategies produce the same scores.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.llm import bloom
from recordfold.llm.hashing import scale_to_range, mix64
from recordfold.llm.words import Words, list_array, map_texts, slice_texts, struct_array
from recordfold.scratch import materialize

MAX_BROADCAST_BYTES = 256 << 20
# Training text size per model shard, which bounds how much one task builds at a time.
TEXT_BYTES_PER_SHARD = 2 << 20
# Target size of each bundle (hash partition of texts) in shuffle-based scoring.
TEXT_BYTES_PER_BUNDLE = 8 << 20
# Number of n-grams a task buffers before emitting partial counts.
NGRAMS_PER_FLUSH = 1_000_000

_BOUNDARY_TOKEN = np.uint64(1)
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
_SHARD_SCHEMA = (
    "shard long, blocks binary, word_keys binary, word_counts binary,"
    " n_words long, n_tokens long, quantised_tokens long"
)

# Maps sorted keys to their quantisation levels and, for unigrams, their exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Settings:
    """The n-gram order, the ratio between quantisation levels, and Bloom filter bits per entry.

    Smoothing uses Witten-Bell interpolation. The number of distinct tokens following a context of
    count c is not stored but estimated with Heaps' law as `novelty` * sqrt(c).
    """

    order: int = 2
    level_ratio: float = 2.0
    bits_per_entry: float = 12.0
    novelty: float = 30.0

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Return the 1-based quantisation level of each positive count."""
        return np.searchsorted(self._bounds(), counts, side="right")

    def estimates(self, levels: np.ndarray) -> np.ndarray:
        """Estimate each level's count as the geometric mean of its range, or 0 for level 0."""
        bounds = self._bounds()
        geometric_means = np.append(0, np.sqrt(bounds[:-1] * (bounds[1:] - 1)))
        return geometric_means.take(levels, mode="clip")

    def _bounds(self) -> np.ndarray:
        n_levels = math.ceil(math.log(2**63, self.level_ratio))
        return np.unique(np.ceil(self.level_ratio ** np.arange(n_levels + 1)))


@dataclass(frozen=True)
class TokenTotals:
    """Vocabulary size, exact token count, and token count estimated from the quantised counts."""

    n_words: int
    n_tokens: int
    quantised_tokens: int


@dataclass(frozen=True)
class Model:
    """A trained model. Each row of `shards` holds a Bloom filter and exact unigram counts."""

    settings: Settings
    totals: TokenTotals
    shards: DataFrame
    n_shards: int
    n_bytes: int


def _tokenize(texts: pa.Array) -> Words:
    """Tokenise each text and add start and end tokens. The start token is only used as context."""
    words = Words.of(texts, lower=True)
    hashes = np.full(len(words.hashes) + 2 * len(texts), _BOUNDARY_TOKEN)
    hashes[np.arange(len(words.hashes)) + 2 * words.owners() + 1] = words.hashes
    return Words(hashes, words.counts + 2)


def _keys(tokens: Words, order: int) -> np.ndarray:
    """Return n-gram keys indexed by length and start position. Only unigram keys are odd."""
    unigram_bit = np.uint64(1)
    higher_order_keys = (tokens.ngrams(n) & ~unigram_bit for n in range(2, order + 1))
    return np.stack([tokens.ngrams(1) | unigram_bit, *higher_order_keys])


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(1)).astype(bool)


def _group_by_shard(
    n_shards: int, keys: np.ndarray, **values: np.ndarray
) -> dict[str, pa.Array]:
    """Group sorted keys and their values into list columns with one row per shard."""
    shard_ids, sizes = np.unique(scale_to_range(keys, n_shards), return_counts=True)
    columns = {"keys": keys.view(np.int64), **values}
    return {"shard": shard_ids} | {
        name: list_array(flat, sizes) for name, flat in columns.items()
    }


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _count_ngrams(
    order: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []

    def flush() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        return pa.record_batch(
            _group_by_shard(n_shards, keys, counts=counts.astype(np.int32))
        )

    for texts in (chunk for batch in batches for chunk in slice_texts(batch["text"])):
        tokens = _tokenize(texts)
        is_valid = tokens.remaining() > np.arange(order)[:, None]
        is_valid[0] = ~tokens.is_first()
        buffer.append(_keys(tokens, order)[is_valid])
        if sum(map(len, buffer)) >= NGRAMS_PER_FLUSH:
            yield flush()
    if buffer:
        yield flush()


def _build_shard(settings: Settings, parts: pa.Table) -> pa.Table:
    keys, inverse = np.unique(
        _flatten_to_numpy(parts["keys"]).view(np.uint64), return_inverse=True
    )
    counts = np.bincount(inverse, _flatten_to_numpy(parts["counts"])).astype(np.int64)
    levels = settings.levels(counts)
    is_unigram = _is_unigram(keys)
    entries = np.concatenate(
        [mix64(keys[levels > n], seed=n) for n in range(levels.max())]
    )
    shard = {
        "shard": parts["shard"][0].as_py(),
        "blocks": bloom.build_shard(entries, settings.bits_per_entry),
        "word_keys": keys[is_unigram].tobytes(),
        "word_counts": counts[is_unigram].tobytes(),
        "n_words": is_unigram.sum(),
        "n_tokens": counts[is_unigram].sum(),
        "quantised_tokens": round(settings.estimates(levels[is_unigram]).sum()),
    }
    return pa.Table.from_pylist([shard])


def _estimate_partition_count(texts: DataFrame, bytes_per_partition: int) -> int:
    n_bytes = texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0]
    return math.ceil((n_bytes or 1) / bytes_per_partition)


def train(texts: DataFrame, settings: Settings = Settings()) -> Model:
    """Train an n-gram model on the `text` column. Null or empty texts have only an end token."""
    texts = texts.select("text")
    n_shards = _estimate_partition_count(texts, TEXT_BYTES_PER_SHARD)
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, settings.order, n_shards),
        "shard long, keys array<long>, counts array<int>",
    )
    built_shards = partial_counts.groupBy("shard").applyInArrow(
        lambda t: _build_shard(settings, t), _SHARD_SCHEMA
    )
    shards = materialize(built_shards, "language-model")
    shard_bytes = F.length("blocks") + 16 * F.col("n_words")
    sum_exprs = (
        F.zeroifnull(F.sum(c))
        for c in (shard_bytes, "n_words", "n_tokens", "quantised_tokens")
    )
    n_bytes, *totals = shards.agg(*sum_exprs).first()
    return Model(settings, TokenTotals(*totals), shards, n_shards, n_bytes)


def _lookup_counts(
    known: bloom.BlockedBloom,
    word_keys: np.ndarray,
    word_counts: np.ndarray,
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Look up levels and exact unigram counts in all shards, or in the one shard owning `keys`."""
    shard_ids = scale_to_range(keys, len(known.starts) - 1)
    levels = np.zeros(len(keys), np.int16)
    active = np.arange(len(keys))
    for level in count():
        active = active[
            known.may_hold(mix64(keys[active], seed=level), shard_ids[active])
        ]
        if not len(active):
            break
        levels[active] += 1

    word_keys = word_keys.view(np.uint64)
    exact_counts = np.zeros(len(keys), np.int64)
    if len(word_keys):
        unigram_idx = np.flatnonzero(_is_unigram(keys))
        vocab_idx = np.searchsorted(word_keys, keys[unigram_idx]).clip(
            max=len(word_keys) - 1
        )
        exact_counts[unigram_idx] = word_counts[vocab_idx] * (
            word_keys[vocab_idx] == keys[unigram_idx]
        )
    return levels, exact_counts


def _score_texts(
    texts: pa.Array, lookup: Lookup, settings: Settings, totals: TokenTotals
) -> pa.StructArray:
    tokens = _tokenize(texts)
    keys, inverse = np.unique(
        _keys(tokens, settings.order).ravel(), return_inverse=True
    )
    inverse = inverse.reshape(settings.order, -1)
    levels, exact_counts = lookup(keys)
    counts = settings.estimates(levels)[inverse]
    exact_counts = exact_counts[inverse[0]]

    probability = (counts[0] + 1) / (totals.quantised_tokens + totals.n_words + 1)
    for n in range(1, settings.order):
        context_counts = counts[n - 1]
        counts[n, :-1] = np.minimum.reduce(
            [counts[n, :-1], context_counts[:-1], context_counts[1:]]
        )
        idx = np.flatnonzero((tokens.remaining() > n) & (context_counts > 0))
        n_successors = settings.novelty * np.sqrt(context_counts[idx])
        probability[idx + n] = (
            counts[n, idx] + n_successors * probability[idx + n]
        ) / (context_counts[idx] + n_successors)

    is_scored = ~tokens.is_first()
    add_one_probability = (exact_counts + 1) / (totals.n_tokens + totals.n_words + 1)
    return struct_array(
        n_tokens=tokens.counts - 1,
        n_known=tokens.total((exact_counts > 0) & is_scored).astype(np.int64),
        train_tokens=np.full(len(texts), totals.n_tokens),
        base_score=tokens.total(np.log10(add_one_probability) * is_scored),
        score=tokens.total(np.log10(probability.clip(max=1)) * is_scored),
    )


def _score_by_broadcast(docs: DataFrame, model: Model) -> DataFrame:
    settings, totals = model.settings, model.totals
    collect_column = partial(bloom.concatenate, model.shards, n_shards=model.n_shards)
    word_counts = collect_column("word_counts")[0].view(np.int64)
    word_counts = word_counts.astype(np.min_scalar_type(word_counts.max(initial=0)))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (collect_column("blocks"), collect_column("word_keys")[0], word_counts)
    )

    def score_slice(texts: pa.Array) -> pa.Array:
        blocks, *vocab = broadcast_model.value
        return _score_texts(
            texts,
            partial(_lookup_counts, bloom.BlockedBloom(*blocks), *vocab),
            settings,
            totals,
        )

    return docs.select(
        "doc_id", map_texts(score_slice, F.col("text"), _SCORE_SCHEMA).alias("scores")
    )


def _lookup_in_shard(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up levels and exact counts for each bundle's keys in one shard, which may be empty."""
    blocks, word_keys, word_counts = (
        np.frombuffer(b"".join(shard[name].to_pylist()), np.uint8)
        for name in ("blocks", "word_keys", "word_counts")
    )
    bloom_filter = bloom.BlockedBloom(blocks, np.array([0, len(blocks)]))
    keys = _flatten_to_numpy(questions["keys"]).view(np.uint64)
    levels, exact_counts = _lookup_counts(
        bloom_filter, word_keys, word_counts.view(np.int64), keys
    )
    sizes = questions["keys"].combine_chunks().value_lengths().to_numpy()
    responses = {
        "levels": list_array(levels, sizes),
        "exact": list_array(exact_counts, sizes),
    }
    return pa.table(
        {"bundle": questions["bundle"], "shard": questions["shard"], **responses}
    )


def _score_by_shuffle(docs: DataFrame, model: Model) -> DataFrame:
    """Score texts by shuffling lookups to shards, deduplicating keys per bundle to avoid skew."""
    settings = model.settings
    totals = model.totals
    n_shards = model.n_shards

    def get_distinct_keys(bundle: pa.Table) -> np.ndarray:
        chunks = slice_texts(bundle["text"].combine_chunks())
        keys = np.sort(
            np.hstack([_keys(_tokenize(chunk), settings.order) for chunk in chunks]),
            None,
        )
        return keys[np.append(True, keys[1:] != keys[:-1])]

    def build_requests(bundle: pa.Table) -> pa.Table:
        requests = pa.table(_group_by_shard(n_shards, get_distinct_keys(bundle)))
        return requests.append_column(
            "bundle", pa.repeat(bundle["bundle"][0], len(requests))
        )

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        requested_keys = get_distinct_keys(bundle)
        responses = responses.sort_by("shard")
        levels = _flatten_to_numpy(responses["levels"])
        exact_counts = _flatten_to_numpy(responses["exact"])

        def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            idx = np.searchsorted(requested_keys, keys)
            return levels[idx], exact_counts[idx]

        chunks = slice_texts(bundle["text"].combine_chunks())
        scores = pa.concat_arrays(
            [_score_texts(chunk, lookup, settings, totals) for chunk in chunks]
        )
        return pa.table({"doc_id": bundle["doc_id"], "scores": scores})

    n_bundles = _estimate_partition_count(docs, TEXT_BYTES_PER_BUNDLE)
    bundle_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_bundles)).alias("bundle")
    bundles = docs.select("doc_id", "text", bundle_id).groupBy("bundle")
    requests = bundles.applyInArrow(
        build_requests, "shard long, keys array<long>, bundle long"
    )

    # When bundles outnumber shards, replicate each shard to spread its lookups across tasks.
    n_replicas = math.ceil(n_bundles / n_shards)
    salted_requests = requests.withColumn("copy", F.col("bundle") % n_replicas).groupBy(
        "shard", "copy"
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1).cast("long")))
    replicas = model.shards.withColumn("copy", replica_id).groupBy("shard", "copy")
    responses = salted_requests.cogroup(replicas).applyInArrow(
        _lookup_in_shard,
        "bundle long, shard long, levels array<short>, exact array<long>",
    )
    cogrouped = bundles.cogroup(materialize(responses, "probes").groupBy("bundle"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return cogrouped.applyInArrow(
        score_bundle, f"doc_id {id_type}, scores struct<{_SCORE_SCHEMA}>"
    )


def score(
    docs: DataFrame, model: Model, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the text's log10 probability as `score` for each row of `docs` (doc_id, text).

    The output also includes `n_tokens`, `n_known` (in-vocabulary tokens), the model's
    `train_tokens`, and `base_score`, a baseline log10 probability from exact unigram counts with
    add-one smoothing.

    A null or empty text has only an end token. Duplicate rows get the same scores, and empty input
    produces an empty result. A model trained on no data assigns probability 1 to every text. Long
    texts are not truncated, and other columns are ignored.
    """
    score_fn = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    return score_fn(docs, model).select("doc_id", "scores.*")
