"""Embedding deduplication matches a brute-force search, within the target recall."""

import math
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordfold.llm import embedding_dedup, queries
from recordfold.llm.embedding_dedup import Settings, find_near_duplicate_vectors
from recordfold.llm.multi_index import MultiIndex, l2_normalize
from recordfold.llm.tables import SCHEMAS
from recordfold.llm.vector_codes import Codes, encode
from recordfold.operators import joins
from tests.llm.support import collect_by_id, connected_components, with_clashing_columns
from tests.support.tables import read_rows


def table(spark, vectors, labels):
    rows = zip(
        range(len(vectors)), vectors.astype(np.float32).tolist(), labels.tolist()
    )
    return spark.createDataFrame(rows, SCHEMAS["embeddings"])


def brute_force_dedup(vectors, labels):
    normalized = l2_normalize(vectors.astype(np.float32))
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    components = connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return {
        n: {
            "vec_id": n,
            "n_links": adjacency[n].sum() - 1,
            "component_id": root,
            "kept": n == root,
        }
        for n, root in components.items()
    }


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def expected_link_counts(vectors):
    normalized = l2_normalize(vectors.astype(np.float32))
    batches = np.array_split(normalized, 20)
    return np.concatenate(
        [(batch @ normalized.T >= 0.93).sum(axis=1) - 1 for batch in batches]
    )


def actual_link_counts(spark, vectors, settings=Settings()):
    result_df = find_near_duplicate_vectors(
        table(spark, vectors, np.zeros(len(vectors), int)), settings
    )
    return result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()


def test_multi_index_traverses_cells_in_distance_order():
    rng = np.random.default_rng(0)
    codebook_a = rng.normal(size=(9, 4))
    codebook_b = rng.normal(size=(9, 3))
    points = rng.normal(size=(50, 7))
    centroids = np.array([[*a, *b] for a in codebook_a for b in codebook_b])
    expected = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)
    visited = list(islice(MultiIndex((codebook_a, codebook_b)).traverse(points), 100))
    assert (np.stack(visited, axis=1) == expected).all()


@pytest.mark.parametrize("min_crowd", [4, 10_000], ids=["counted", "tiled"])
def test_dense_cluster_links_are_counted_exactly_once(spark, monkeypatch, min_crowd):
    monkeypatch.setattr(embedding_dedup, "MIN_CROWD", min_crowd)
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(900, 32)))
    cluster = make_vectors_at_cosine(originals[[0] * 400], 0.998, rng)
    vectors = np.vstack(
        [originals, cluster, cluster[:30], 2 * originals[:40], originals[[1] * 100]]
    )
    labels = rng.integers(0, 2, len(vectors))
    df = with_clashing_columns(table(spark, vectors, labels))
    result_df = find_near_duplicate_vectors(
        df, Settings(tile_residents=100, tile_visitors=150)
    )
    assert collect_by_id(result_df, "vec_id") == brute_force_dedup(vectors, labels)


def test_dense_cluster_is_compared_with_neighbors_but_not_with_itself(
    spark, monkeypatch
):
    def links_with_size_check(tile, min_cosine, original_links=embedding_dedup._links):
        assert len(tile) <= 6010
        return original_links(tile, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_links", links_with_size_check)
    rng = np.random.default_rng(3)
    centroid = l2_normalize(rng.normal(size=(1, 32)))
    cluster = make_vectors_at_cosine(centroid[[0] * 6000], 0.995, rng)
    vectors = np.vstack(
        [cluster, make_vectors_at_cosine(centroid[[0] * 5], 0.935, rng)]
    )
    # A sample this small produces a single-cell index, so the search is exhaustive.
    settings = Settings(max_sample=20, tile_residents=10_000, tile_visitors=10_000)
    result_df = find_near_duplicate_vectors(
        table(spark, vectors, np.zeros(6005, int)), settings
    )
    normalized = l2_normalize(vectors.astype(np.float32))
    neighbor_links = normalized @ normalized[6000:].T >= 0.93
    expected = [
        *(5999 + neighbor_links[:6000].sum(axis=1)),
        *(neighbor_links.sum(axis=0) - 1),
    ]
    assert [row.n_links for row in result_df.orderBy("vec_id").collect()] == expected


@pytest.mark.parametrize("pairwise", [0.95, 0.89], ids=["dense", "sparse"])
def test_finds_all_links_in_large_diffuse_cluster(spark, pairwise):
    rng = np.random.default_rng(4)
    originals = l2_normalize(rng.normal(size=(16_000, 64)))
    cluster = make_vectors_at_cosine(originals[[0] * 8000], math.sqrt(pairwise), rng)
    vectors = np.vstack(
        [originals, cluster, make_vectors_at_cosine(cluster[:200], 0.9301, rng)]
    )
    np.testing.assert_array_equal(
        actual_link_counts(spark, vectors), expected_link_counts(vectors)
    )


def test_finds_all_links_in_small_clusters_missed_by_sampling(spark):
    rng = np.random.default_rng(5)
    centroids = l2_normalize(rng.normal(size=(600, 64)))
    vectors = make_vectors_at_cosine(centroids.repeat(15, axis=0), math.sqrt(0.94), rng)
    actual = actual_link_counts(spark, vectors, Settings(max_sample=400))
    np.testing.assert_array_equal(actual, expected_link_counts(vectors))


def test_search_depth_adapts_to_data_to_meet_target_recall(spark):
    # Unlike with random noise, pairs differ only along the few axes that the index partitions.
    rng = np.random.default_rng(6)
    high_var = l2_normalize(rng.normal(size=(4000, 8)))
    low_var = l2_normalize(rng.normal(size=(4000, 120)))
    high_var = math.sqrt(0.4) * np.vstack(
        [high_var, make_vectors_at_cosine(high_var, 0.83, rng)]
    )
    low_var = math.sqrt(0.6) * np.vstack([low_var, low_var])
    vectors = np.hstack([high_var[:, :4], low_var, high_var[:, 4:]])
    assert (
        actual_link_counts(spark, vectors).sum()
        >= Settings.target_recall * expected_link_counts(vectors).sum()
    )


def test_meets_target_recall_for_each_embedding_size(spark):
    rng = np.random.default_rng(7)
    groups = [rng.normal(size=(8000, 32))]
    for n_pairs, dim in (500, 128), (40, 200):
        # Paired vectors differ only in their first 32 dimensions.
        tails = l2_normalize(rng.normal(size=(n_pairs, dim - 32))).repeat(2, axis=0)
        groups.append(
            np.hstack([0.2 * l2_normalize(rng.normal(size=(2 * n_pairs, 32))), tails])
        )
    vectors = [
        vector for group in groups for vector in group.astype(np.float32).tolist()
    ]
    df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors)], SCHEMAS["embeddings"]
    )
    actual = (
        find_near_duplicate_vectors(df)
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    assert actual[8000:9000].sum() >= 0.98 * expected_link_counts(groups[1]).sum() > 900
    np.testing.assert_array_equal(actual[9000:], expected_link_counts(groups[2]))


@pytest.mark.parametrize("length", [2, 7, 64, 1001])
def test_code_prefilter_has_no_false_negatives_and_few_false_positives(length):
    rng = np.random.default_rng(length)
    originals = l2_normalize(
        np.vstack([rng.normal(size=(300, length)), rng.standard_cauchy((300, length))])
    )
    codes = Codes(
        encode(np.vstack([originals, make_vectors_at_cosine(originals, 0.93, rng)]))
    )
    indices = np.arange(len(originals))
    is_candidate = codes.may_link(indices, indices + len(originals), 0.93)
    assert is_candidate.diagonal().all() and (length < 64 or is_candidate.mean() < 0.02)
    assert all(
        codes.may_link(index, index + len(originals), 0.93)
        for index in indices[:, None]
    )


@pytest.fixture
def n_compared(monkeypatch):
    """Record the number of full vectors compared in each search pass."""
    counts = []
    original_compare = embedding_dedup._compare

    def compare_spy(vectors, *args):
        counts.append(vectors.count())
        return original_compare(vectors, *args)

    monkeypatch.setattr(embedding_dedup, "_compare", compare_spy)
    return counts


def test_shuffles_full_vectors_only_for_candidates(spark, n_compared):
    rng = np.random.default_rng(9)
    originals = l2_normalize(rng.normal(size=(3000, 64)))
    vectors = np.vstack([originals, make_vectors_at_cosine(originals[:50], 0.99, rng)])
    np.testing.assert_array_equal(
        actual_link_counts(spark, vectors), expected_link_counts(vectors)
    )
    assert n_compared == [100, 100]


def test_long_chain_keeps_index_links_and_skips_all_pairs_comparison(spark, n_compared):
    rng = np.random.default_rng(8)
    chain = [l2_normalize(rng.normal(size=(1, 64)))]
    for _ in range(11_999):
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, rng))
    vectors = np.vstack(chain)
    actual = actual_link_counts(spark, vectors)
    expected = expected_link_counts(vectors)
    assert (
        actual <= expected
    ).all() and actual.sum() >= Settings.target_recall * expected.sum()
    assert n_compared == [12_000, 0]


def test_orthogonal_vectors_have_no_links(spark):
    assert actual_link_counts(spark, np.eye(5)).tolist() == [0] * 5


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(4000, 64)))
    above = make_vectors_at_cosine(originals[:1500], 0.9301, rng)
    below = make_vectors_at_cosine(originals[-500:], 0.9299, rng)
    vectors = np.vstack([originals, above, below])
    labels = np.zeros(len(vectors), int)
    result_df = find_near_duplicate_vectors(
        table(spark, vectors, labels), Settings(max_sample=2000)
    )
    actual = collect_by_id(result_df, "vec_id")
    expected = brute_force_dedup(vectors, labels)
    assert all(actual[n]["n_links"] <= row["n_links"] for n, row in expected.items())
    assert sum(row["n_links"] for row in actual.values()) >= 0.98 * 2 * len(above)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (31, [1e38, 2e38], 1),
        *[(30, [1.0, 2.0], 1)] * 2,
        (None, [1e-40, 2e-40], 1),
    ]
    rows += [(40, [0.0, 0.0, 1.0], 1), (41, [0.0, 0.0, 3.0], 1), (42, [1.0], 1)]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMAS["embeddings"])
    )
    expected = [
        *singletons,
        (31, 3, 30, False),
        *[(30, 3, 30, True)] * 2,
        (None, 3, 30, False),
    ]
    expected += [(40, 1, 40, True), (41, 1, 40, False), (42, 0, 42, True)]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    expected = brute_force_dedup(vectors, labels)
    actual = collect_by_id(
        queries.near_duplicate_embeddings(spark, sample_dir), "vec_id"
    )
    ids = [row["vec_id"] for row in rows]
    assert actual == {
        ids[n]: row | {"vec_id": ids[n], "component_id": ids[row["component_id"]]}
        for n, row in expected.items()
    }


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], SCHEMAS["embeddings"])
        ).count()
        == 0
    )


@pytest.mark.parametrize(("max_broadcast", "n_shuffled"), [(100, 70), (5, 380)])
def test_shuffles_only_exact_duplicates_when_under_broadcast_limit(
    spark, monkeypatch, max_broadcast, n_shuffled
):
    row_counts = []
    original_distinct = embedding_dedup.distinct_contents

    def distinct_spy(df, *args):
        row_counts.append(df.count())
        return original_distinct(df, *args)

    monkeypatch.setattr(embedding_dedup, "distinct_contents", distinct_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = np.random.default_rng(9)
    originals = l2_normalize(rng.normal(size=(300, 32)))
    vectors = np.vstack(
        [originals, originals[:10].repeat(6, axis=0), 2 * originals[5:25]]
    )
    labels = np.zeros(len(vectors), int)
    result_df = find_near_duplicate_vectors(table(spark, vectors, labels))
    assert collect_by_id(result_df, "vec_id") == brute_force_dedup(vectors, labels)
    assert row_counts == [n_shuffled]


def test_only_finite_nonzero_vectors_are_valid(spark):
    values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e-40, -2.0]
    vectors = [None, [], *([a, b] for a in values for b in values)]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    actual = df.select(embedding_dedup._is_finite_nonzero(F.col("vector"))).collect()
    assert [bool(is_valid) for (is_valid,) in actual] == [
        any(vector or ()) and None not in vector and all(map(math.isfinite, vector))
        for vector in vectors
    ]
