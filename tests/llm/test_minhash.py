"""MinHash near-duplicate clusters match those from a brute-force all-pairs comparison."""

import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from recordfold.llm import minhash, queries
from recordfold.llm.minhash import (
    Settings,
    half_keys,
    near_duplicates,
    build_shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    prose,
    connected_components,
    with_clashing_columns,
    words,
)
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def brute_force_dedup(texts, shingle_size):
    shingles = {}
    inverted_index = defaultdict(set)
    shingle_ids = defaultdict(itertools.count().__next__)
    for doc_id, text in texts.items():
        tokens = words(text, lower=True)
        offsets = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            shingle_ids[tuple(tokens[i : i + shingle_size])] for i in offsets
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].add(doc_id)
    pairs = (
        (a, b)
        for a in shingles
        for b in set().union(*map(inverted_index.get, shingles[a]))
        if a < b
    )
    links = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingles[n]),
            "component_id": root,
            "kept": n == root,
        }
        for n, root in connected_components(shingles, links).items()
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_matches_brute_force_on_duplicates_chains_clusters_and_threshold_cases(spark):
    original = prose("original", 300)
    passage = prose("passage", 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        replace_words(EDGE_CASE_TEXTS[-1], 0, 2000),
        *[original.upper()] * 50,
        *(replace_words(original, seed, 1 + seed % 9) for seed in range(150)),
        *(f"{passage} {prose(seed, 5 + seed)}" for seed in range(80)),
        *(
            make_numbered_words("chain", start, start + 100)
            for start in range(0, 200, 8)
        ),
        # Sharing 80 of 100 shingles just meets the Jaccard threshold; sharing 79 does not.
        *(make_numbered_words("enough", 0, stop) for stop in (84, 104)),
        *(make_numbered_words("short", 0, stop) for stop in (83, 104)),
    ]
    result_df = near_duplicates(with_clashing_columns(make_documents(spark, texts)))
    assert_same_rows(
        collect_rows(result_df.drop("text_hash")),
        brute_force_dedup(dict(enumerate(texts)), 5),
    )


def make_near_duplicates(prefix, n_copies, n_words, n_edits):
    """Yield copies of a text, each with `n_edits` interior words replaced. Omit the original."""
    rng = random.Random(n_copies)
    for copy_id in range(n_copies):
        edit_positions = rng.sample(range(3, n_words - 3), n_edits)
        yield " ".join(
            f"{prefix}{copy_id}e" if n in edit_positions else f"{prefix}{n}"
            for n in range(n_words)
        )


@pytest.fixture
def n_verified(spark, monkeypatch):
    """Return a function that checks clusters against brute force and counts the verified pairs."""
    counts, original_verify = [], minhash._verified

    def verify_spy(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    def count_verified_pairs(texts):
        counts.clear()
        result_df = near_duplicates(
            make_documents(spark, texts), Settings(shingle_words=4)
        )
        expected = brute_force_dedup(dict(enumerate(texts)), 4)
        assert_same_rows(collect_rows(result_df.drop("text_hash")), expected)
        return sum(counts)

    monkeypatch.setattr(minhash, "_verified", verify_spy)
    return count_verified_pairs


def test_comparisons_scale_linearly_for_groups_without_original_text(n_verified):
    def make_groups(size):
        # Texts in the first group link only if their edits are close; the second has no links.
        return [
            *make_near_duplicates("chained", size, 60, 1),
            *make_near_duplicates("apart", size, 34, 1),
        ]

    n_pairs_small = n_verified(make_groups(400))
    n_pairs_large = n_verified(make_groups(800))
    assert n_pairs_large < 2.2 * n_pairs_small and n_pairs_large < 4 * 1600


def test_multi_round_verification_finds_all_links_among_near_misses(n_verified):
    # No similarity bound prunes these, so the worst case verifies every pair, plus each text
    # against its initial representative.
    assert (
        n_verified([*make_near_duplicates("sparse", 120, 100, 2)])
        <= 120 * 119 / 2 + 120
    )


def test_keeps_one_near_duplicate_when_ids_are_equal_or_null(spark):
    rows = [
        (n, replace_words(prose(str(n), 200), seed, 1))
        for n in (7, None)
        for seed in range(3)
    ]
    result_df = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(
        (row.doc_id for row in result_df.filter("kept").collect()), key=str
    ) == [7, None]


def test_handles_duplicate_rows_and_null_ids(spark):
    text, other_text = prose(0, 200), prose(1)
    rows = [
        (None, text),
        (4, replace_words(text, 0, 1)),
        *[(2, replace_words(text, 1, 1))] * 2,
        (None, other_text),
    ]
    result_df = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    actual = map(tuple, result_df.select("doc_id", "component_id", "kept").collect())
    expected = [
        (None, 2, False),
        (4, 2, False),
        (2, 2, True),
        (2, 2, True),
        (None, None, True),
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("n_shared", [20, 50, 80])
def test_lsh_collision_rate_matches_theoretical_probability(n_shared):
    settings = Settings(shingle_words=1)
    n_unshared = (100 - n_shared) // 2
    texts = [
        make_numbered_words(f"t{n}x", start, start + 100 - n_unshared)
        for n in range(2000)
        for start in (0, n_unshared)
    ]
    keys = half_keys(build_shingle_sets(pa.array(texts), 1), settings)
    matches = (keys[0::2] == keys[1::2]).reshape(-1, 2, settings.half_keys)
    half_match_prob = (
        1 - (1 - (n_shared / 100) ** settings.hashes_per_half) ** settings.half_keys
    )
    expected = half_match_prob**2
    tolerance = 4 * (expected * (1 - expected) / len(matches)) ** 0.5
    assert matches.any(axis=2).all(axis=1).mean() == pytest.approx(
        expected, abs=tolerance
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    actual = collect_rows(queries.near_duplicate_documents(spark, sample_dir))
    assert_same_rows(actual, brute_force_dedup(texts, 4))


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents(spark, [])).count() == 0
