"""Test importance weights against reference n-gram models, and sampling against the weights."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordfold.llm import queries
from recordfold.llm.resampling import (
    COST_OF_LOSS,
    HOLD_OUT_EVERY,
    Settings,
    count_features,
    flag_top_k,
    resample_by_labels,
    compute_importance_weights,
)
from recordfold.llm.tables import SCHEMAS, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_words,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.tables import read_rows


def bare(word):
    return "".join(filter(str.isalnum, word.lower()))


def ngrams(text, normalize, n):
    tokens = [normalize(word) for word in words(text)]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def retention_rates(results, labels):
    """Return the retention rates of good, low-quality and toxic documents."""
    good = [row for row in labels if row["quality"] and not row["toxic"]]
    groups = (
        good,
        [row for row in labels if not row["quality"]],
        [r for r in labels if r["toxic"]],
    )
    return [
        np.mean([results[row["doc_id"]]["kept"] for row in group]) for group in groups
    ]


def test_feature_counts_do_not_overflow(spark):
    counts = count_features(
        make_documents(spark, ["a " * 70_000, "b " * 300, "c", "a"]), 1 << 16
    )
    actual = [sorted(row[row > 0]) for row in counts]
    assert actual == [*[[1, 300, 70_001]] * 3, [299, 69_999]]


@pytest.mark.parametrize("min_ratio", [1, 2])
def test_weights_match_reference_ngram_log_ratios(spark, min_ratio):
    target = [prose(n, 30, vocabulary=5) for n in range(20)]
    raw = [*(prose(n, 10 * n, vocabulary=9) for n in range(1, 20)), "w1", "other words"]
    raw += ["W1, (w2) w3. --", "Überlange überlangsam ÜBERLANG!"] * 9
    expected = np.zeros(len(raw))
    for feature_spec in (
        (str, 1),
        (bare, 1),
        (lambda word: bare(word)[:6], 1),
        (bare, 2),
    ):
        grams = {text: ngrams(text, *feature_spec) for text in target + raw}
        target_freq, raw_freq = (
            Counter(g for t in texts for g in grams[t]) for texts in (target, raw)
        )
        scale = target_freq.total() / raw_freq.total()
        ratios = {
            g: math.log((target_freq[g] + 5) / (count * scale + 5))
            for g, count in raw_freq.items()
        }
        ratios = {
            g: r and r**3 / (r**2 + math.log(min_ratio) ** 2) for g, r in ratios.items()
        }
        expected += [
            sum(map(ratios.get, grams[t])) / max(1, len(words(t)) / 128) for t in raw
        ]
    settings = Settings(pseudo_count=5, min_ratio=min_ratio)
    actual = collect_by_id(
        compute_importance_weights(
            make_documents(spark, raw), make_documents(spark, target), settings
        )
    )
    assert expected.min() < -1
    assert [actual[n]["log_weight"] for n in range(len(raw))] == pytest.approx(expected)


@pytest.mark.parametrize(("temperature", "share"), [(1, 0.75), (0.5, 0.9)])
def test_samples_exactly_k_documents_in_proportion_to_weight(spark, temperature, share):
    # The two words differ only before normalization, so their weight ratio is 3:1.
    raw = make_documents(spark, ["a", "A"] * 20_000)
    target = make_documents(spark, ["a", "a", "a", "A"] * 50)
    weighted_df = compute_importance_weights(
        raw, target, Settings(pseudo_count=0.01, min_ratio=1, temperature=temperature)
    )
    sampled_rows = flag_top_k(weighted_df, 1000).filter("kept").collect()
    assert len(sampled_rows) == 1000
    assert np.mean([row.doc_id % 2 == 0 for row in sampled_rows]) == pytest.approx(
        share, abs=0.05
    )


def test_resampling_generalizes_to_held_out_labels(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter(F.col("doc_id") % 2 == 0)
    actual = collect_by_id(resample_by_labels(docs, train_labels, max_labels=900))
    held_out = [row for row in read_rows(large_dir, "labels") if row["doc_id"] % 2]
    good_rate, low_quality_rate, toxic_rate = retention_rates(actual, held_out)
    assert good_rate > 0.98 and low_quality_rate < 0.1 and toxic_rate < 0.7


def test_keeps_good_documents_with_many_duplicates(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    texts = {row["doc_id"]: row["text"] for row in read_rows(large_dir, "documents")}
    good_ids = [
        r["doc_id"] for r in read_rows(large_dir, "labels") if r["quality"] > r["toxic"]
    ]
    source_ids = [doc_id for doc_id in good_ids if len(words(texts[doc_id])) > 150][:20]
    duplicates = [
        (
            -100 * index - n - 1,
            replace_words(texts[doc_id], n, 1) if index % 2 else texts[doc_id],
        )
        for index, doc_id in enumerate(source_ids)
        for n in range(100)
    ]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(duplicates))
    actual = collect_by_id(
        resample_by_labels(docs, labels.filter(~F.col("doc_id").isin(source_ids)))
    )
    assert all(actual[doc_id]["kept"] for doc_id in source_ids)


def test_top_k_keeps_all_ties_at_cutoff(spark):
    rows = [(n, 0.0, 0, draw) for n, draw in enumerate([3.0, 2.0, 2.0, 2.0, 1.0, None])]
    weighted_df = spark.createDataFrame(
        rows, ["doc_id", "log_weight", "text_hash", "draw"]
    )
    assert [row.kept for row in flag_top_k(weighted_df, 2).collect()] == [True] * 4 + [
        False
    ] * 2


def test_penalizes_case_punctuation_and_suffix_variants(spark):
    # "grumbl" is a synthetic stem that never occurs in the target corpus.
    clean = [prose(n, vocabulary=50) for n in range(100)]
    last_words = ["grumble"] * 20 + ["Grumble!", "(GRUMBLE)", "grumbling", "unheard"]
    raw = [
        f"{prose(-n, vocabulary=50)} {word}" for n, word in enumerate(last_words)
    ] + clean
    actual = collect_by_id(
        compute_importance_weights(
            make_documents(spark, raw), make_documents(spark, clean)
        )
    )
    assert [actual[n]["log_weight"] < -2 for n in range(20, 24)] == [
        True,
        True,
        True,
        False,
    ]


def test_computes_weight_for_invalid_utf8(spark):
    # The malformed text is synthetic test data.
    docs = spark.sql("SELECT 0L AS doc_id, CAST(X'61FF20C3' AS string) AS text")
    assert compute_importance_weights(docs, docs).first().log_weight == 0


def test_keeps_all_non_blank_documents_without_usable_labels(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    labels = spark.createDataFrame([(None, 1, 0), (3, None, None)], SCHEMAS["labels"])
    rows = resample_by_labels(with_clashing_columns(docs.union(docs)), labels).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        expected = (0, True) if words(EDGE_CASE_TEXTS[row.doc_id]) else (None, False)
        assert (row.log_weight, row.kept) == expected


def test_importance_sample_flags_every_document_using_optimal_cutoff(spark, sample_dir):
    actual = collect_by_id(queries.importance_sample(spark, sample_dir))
    assert actual.keys() == {
        row["doc_id"] for row in read_rows(sample_dir, "documents")
    }
    good_rate, low_quality_rate, _ = retention_rates(
        actual, read_rows(sample_dir, "labels")
    )
    assert good_rate > 0.98 and low_quality_rate < 0.1

    # The top k rows by draw are kept, and k minimizes the cost on the held-out labels.
    def cost(k):
        top_ids = {row["doc_id"] for row in ranked[:k]}
        return sum(
            COST_OF_LOSS * (n not in top_ids) if is_good else n in top_ids
            for n, is_good in held_out
        )

    labels = read_table(spark, sample_dir, "labels").filter(
        F.hash("doc_id") % HOLD_OUT_EVERY == 0
    )
    held_out = labels.selectExpr("doc_id", "quality > toxic").collect()
    ranked = sorted(
        (r for r in actual.values() if r["draw"] is not None), key=lambda r: -r["draw"]
    )
    k = sum(row["kept"] for row in actual.values())
    assert all(row["kept"] for row in ranked[:k])
    assert cost(k) == min(map(cost, range(len(ranked) + 1)))


def test_empty_input_returns_no_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0)], SCHEMAS["labels"])
    assert resample_by_labels(make_documents(spark, []), labels).count() == 0
