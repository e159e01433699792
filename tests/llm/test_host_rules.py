"""Quality metrics match reference counts, and hosts are blocked only with enough evidence."""

import re
from collections import Counter

import numpy as np
import pytest

from recordfold.llm import queries
from recordfold.llm.host_rules import fit_beta_prior, evaluate_host_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.tables import read_rows


def expected_metrics(text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def test_metrics_for_edge_case_and_duplicate_rows(spark):
    ngram = "a b c d e "
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        *(ngram * 2 + prose(0, n) for n in (39, 40)),
    ]
    docs = make_documents(spark, texts, [None] * len(texts))
    rows = evaluate_host_quality(with_clashing_columns(docs.union(docs))).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.asDict().items() >= expected_metrics(texts[row.doc_id]).items()
        assert row.kept == (not row.base_failed)


def test_blocks_host_only_with_enough_evidence(spark):
    host_counts = {f"usual{n}": (n % 5, 40) for n in range(30)}
    host_counts |= {"spam": (36, 40), None: (90, 100), "unlucky": (2, 3)}
    rows = [
        ("short" if n < n_failed else prose(n), host)
        for host, (n_failed, n_docs) in host_counts.items()
        for n in range(n_docs)
    ]
    for row in evaluate_host_quality(make_documents(spark, *zip(*rows))).collect():
        assert row.host_blocked == (row.host in ("spam", None))
        assert row.kept == (not row.base_failed and not row.host_blocked)


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 60, 5000)
    rows = zip(n_docs.tolist(), rng.binomial(n_docs, rng.beta(2, 8, 5000)).tolist())
    prior = fit_beta_prior(spark.createDataFrame(rows, "n_docs long, n_failed long"))
    assert prior == pytest.approx((0.2, 10), rel=0.15)


def test_query_computes_metrics_and_keeps_high_quality_documents(spark, sample_dir):
    actual = collect_by_id(queries.host_quality(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        assert actual[row["doc_id"]].items() >= expected_metrics(row["text"]).items()
    labels = read_rows(sample_dir, "labels")
    assert (
        np.mean([actual[row["doc_id"]]["kept"] == row["quality"] for row in labels])
        > 0.95
    )


def test_handles_empty_input(spark):
    assert evaluate_host_quality(make_documents(spark, [])).count() == 0
