"""Test the vectorized tokenization, hashing, slicing and Bloom filter helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recordfold.llm import bloom
from recordfold.llm.hashing import hash_strings, scale_to_range, mix64
from recordfold.llm.words import SLICE_BYTES, Words, slice_texts
from tests.llm.support import words

TEXTS = st.lists(st.none() | st.text("aAb É\n\x0b\xa0", max_size=20), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngram_hashes_match_iff_ngrams_match(texts, n, lower):
    tokenized = [words(text, lower) for text in texts]
    actual = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower)
    ngrams = [
        tuple(tokens[i : i + n]) for tokens in tokenized for i in range(len(tokens))
    ]
    hashes = actual.ngrams(n).tolist()
    assert actual.counts.tolist() == [len(tokens) for tokens in tokenized]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\x00é", max_size=40)))
def test_string_hash_uses_all_bytes_and_ignores_adjacent_elements(strings):
    strings += [f"{string}{suffix}" for string in strings for suffix in "\x00a"]
    batch_hashes = hash_strings(
        pa.array(["skipped", *strings, "skipped"])[1:-1]
    ).tolist()
    assert batch_hashes == [hash_strings(pa.array([string]))[0] for string in strings]
    assert len(set(batch_hashes)) == len(set(strings))


def test_similar_strings_hash_uniformly():
    hashes = hash_strings(pa.array([f"{'x' * (n % 30)}{n}" for n in range(256_000)]))
    assert len(np.unique(hashes)) == len(hashes)
    for buckets in scale_to_range(hashes, 256), hashes.astype(np.uint8):
        assert np.abs(np.bincount(buckets) - 1000).max() < 150


def test_slice_texts_preserves_values_and_order():
    texts = ["a", None, "b" * 3 * SLICE_BYTES, "", *["c" * (SLICE_BYTES // 3)] * 7]
    slices = list(slice_texts(pa.array(texts)))
    assert len(slices) > 3
    assert pa.concat_arrays(slices).to_pylist() == texts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys, absent_keys = mix64(np.arange(200_000, dtype=np.uint64)).reshape(2, -1)
    bitset = bloom.build_shard(keys, bits_per_key=12)
    bloom_filter = bloom.BlockedBloom(
        np.frombuffer(bitset, np.uint8), np.array([0, 0, len(bitset)])
    )
    empty_shard = np.zeros(len(keys), int)
    populated_shard = np.ones(len(keys), int)
    assert bloom_filter.may_hold(keys, populated_shard).all()
    assert 0.002 < bloom_filter.may_hold(absent_keys, populated_shard).mean() < 0.008
    assert not bloom_filter.may_hold(keys, empty_shard).any()
