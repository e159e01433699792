"""N-gram scores match a dict-based reference model and beat the unigram baseline on unseen text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from recordfold.llm import language_model, queries
from recordfold.llm.language_model import Settings, score, train
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_rows,
)


def tokens(text):
    return [None, *words(text, lower=True), None]


def count_ngrams(texts, order):
    return Counter(
        tuple(sequence[end - n : end])
        for sequence in map(tokens, texts)
        for end in range(2, len(sequence) + 1)
        for n in range(1, min(order, end) + 1)
    )


def make_base_scorer(texts):
    counts = count_ngrams(texts, 1)
    total = counts.total()

    def score_baseline(text):
        token_counts = [counts[token,] for token in tokens(text)[1:]]
        return {
            "n_tokens": len(token_counts),
            "n_known": sum(count > 0 for count in token_counts),
            "train_tokens": total,
            "base_score": sum(
                math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts
            ),
        }

    return score_baseline


def make_model_scorer(texts, settings):
    exact_counts = count_ngrams(texts, settings.order)
    quantized_counts = settings.estimates(
        settings.levels(np.array(list(exact_counts.values())))
    )
    counts = Counter(dict(zip(exact_counts, quantized_counts.tolist())))
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = round(sum(unigram_counts)) + len(unigram_counts) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / total
        backoff_prob = probability(ngram[1:])
        context_count = counts[ngram[:-1]]
        smoothing = settings.novelty * math.sqrt(context_count)
        return (
            (counts[ngram] + smoothing * backoff_prob) / (context_count + smoothing)
            if context_count
            else backoff_prob
        )

    def log_probability(text):
        sequence = tokens(text)
        ngrams = (
            sequence[max(0, end - settings.order) : end]
            for end in range(2, len(sequence) + 1)
        )
        return sum(math.log10(probability(tuple(ngram))) for ngram in ngrams)

    return log_probability


def test_scores_match_reference_model_with_oversized_filter(spark):
    settings = Settings(order=3, level_ratio=1.5, bits_per_entry=400)
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose(1)]
    texts = [*train_texts, prose("new"), "never seen", "two three one"]
    model = train(with_clashing_columns(make_documents(spark, train_texts)), settings)
    scored_df = score(with_clashing_columns(make_documents(spark, texts)), model)
    score_baseline = make_base_scorer(train_texts)
    log_probability = make_model_scorer(train_texts, settings)
    actual = collect_by_id(scored_df)
    for n, text in enumerate(texts):
        expected = {"doc_id": n, **score_baseline(text), "score": log_probability(text)}
        assert actual[n] == pytest.approx(expected, rel=1e-9)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_sharded_scoring_matches_broadcast_scoring(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 500)
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_BUNDLE", 700)
    model = train(make_documents(spark, [prose(0, 8), "again " * 2000]))
    docs = make_documents(spark, [*EDGE_CASE_TEXTS[:-1], *map(prose, range(80))])
    docs = docs.union(docs.limit(5)).union(
        docs.limit(5).replace([3, 4], None, "doc_id")
    )
    assert 1 < model.shards.count() < model.n_shards
    assert_same_rows(
        collect_rows(score(docs, model, 0)), collect_rows(score(docs, model))
    )


def test_learns_word_order_and_false_positives_do_not_inflate_shuffled_text_score(
    spark,
):
    rng = random.Random(0)

    def sample_markov_chain():
        states = np.cumsum([rng.choice((1, 7)) for _ in range(200)]) + rng.randrange(
            300
        )
        return [f"w{state % 300}" for state in states]

    model = train(
        make_documents(spark, [" ".join(sample_markov_chain()) for _ in range(600)])
    )
    sequence = sample_markov_chain()
    docs = make_documents(
        spark, [" ".join(sequence), " ".join(rng.sample(sequence, len(sequence)))]
    )
    ordered, shuffled = (
        row for _, row in sorted(collect_by_id(score(docs, model)).items())
    )
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert shuffled["score"] < shuffled["base_score"] < 2 * ordered["score"] < 0


def test_handles_empty_corpus(spark):
    empty_df = make_documents(spark, [])
    model = train(empty_df)
    assert score(empty_df, model).count() == 0
    assert tuple(score(make_documents(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0,
        0.0,
        0.0,
    )


def test_query_beats_baseline_on_one_seventh_holdout(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    score_baseline = make_base_scorer(
        [text for n, text in texts.items() if n not in held_out]
    )
    actual = collect_by_id(queries.language_model_scores(spark, sample_dir))
    assert sum(actual[n]["score"] - actual[n]["base_score"] for n in held_out) > 0
    for n, text in texts.items():
        assert actual[n].pop("score") < 0
        expected = {"doc_id": n, "held_out": n in held_out, **score_baseline(text)}
        assert actual[n] == pytest.approx(expected)
