"""Document quality rules and host-level filtering based on document failure rates.

A host's raw failure rate is unreliable if it has few documents. Host rates are therefore modelled
with a shared beta prior, fitted by the method of moments, and each host is scored by its posterior
mean: small hosts shrink towards the prior mean, while large hosts stay near their observed rate.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.llm.verdicts import text_hash
from recordfold.llm.words import Words, map_texts, struct_array
from recordfold.operators.joins import join_lookup
from recordfold.scratch import materialize, materialize_with_count

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Bounds on the prior strength, as a pseudo-count of documents, regardless of variance across hosts.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Rules:
    """Document quality thresholds and the minimum host pass rate relative to the mean."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    min_relative_pass_rate: float = 0.5

    def fails_base(self) -> Column:
        """Return whether a document is too short or too repetitive."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def fails_any(self) -> Column:
        """Return whether a document fails the base, symbol or duplicate-line rules."""
        fails_symbols = 100 * F.col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * F.col("n_words")
        fails_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.fails_base() | fails_symbols | fails_dup_lines


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    ngram_hashes = words.ngrams(REPEAT_WINDOW) + words.owners().astype(np.uint64)
    starts = starts[pd.Series(ngram_hashes[starts]).duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(ngram_hashes), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.total(is_repeated).astype(np.int64)


def _count_characters_and_lines(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _NON_WORD_BYTES))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return word_chars, n_symbols, len(lines) - len(set(lines)), len(lines)


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    encoded_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    counts = np.array(
        [_count_characters_and_lines(text) for text in encoded_texts], np.int64
    )
    word_chars, n_symbols, n_dup_lines, n_lines = counts.T
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to `n_failed` / `n_docs` and return its mean and strength (alpha + beta)."""
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, sampling_noise = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / hosts.n_docs)
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_strength
    # Overdispersion, the normalised variance beyond binomial sampling noise, is 1 / (strength + 1).
    overdispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(min_strength, 1 / max(overdispersion, 1 / (max_strength + 1)) - 1)


def evaluate_host_quality(
    docs: DataFrame, host: Column | str = "source", rules: Rules = Rules()
) -> DataFrame:
    """Return metrics, rule failures and host status for each row of `docs` (doc_id, text, host).

    - `word_chars` counts the code points in words, and `n_symbols` the characters in SYMBOLS.
    - `n_dup_lines` counts the non-blank lines that duplicate an earlier line.
    - `n_repeat_words` counts the words covered by 5-grams that occur more than once.
    - `host_rate` is the smoothed failure rate. A host is blocked if its smoothed pass rate is below
      `min_relative_pass_rate` times the mean pass rate across hosts.
    - A document is `kept` if it has not `failed` any rule and its host is not blocked.

    A null or empty text has no words and fails. Null hosts are grouped as one host. Duplicate rows
    are all counted and returned. Long texts are not truncated, and a value exactly at a threshold
    passes. Other columns are ignored, and empty input produces an empty result.
    """
    metrics_schema = ", ".join(f"{name} long" for name in (*METRIC_COLUMNS, "n_lines"))
    metrics = docs.select(
        "doc_id",
        text_hash(),
        F.struct(F.coalesce(host).alias("name")).alias("host"),
        map_texts(_compute_text_metrics, F.col("text"), metrics_schema).alias(
            "measures"
        ),
    ).select("doc_id", "text_hash", "host", "measures.*")
    metrics = materialize(metrics.withColumn("failed", rules.fails_any()), "measures")

    count_exprs = F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    hosts, n_hosts = materialize_with_count(
        metrics.groupBy("host").agg(*count_exprs), "hosts"
    )
    mean, strength = fit_beta_prior(hosts)
    smoothed_rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    is_blocked = 1 - smoothed_rate < rules.min_relative_pass_rate * (1 - mean)
    host_status = hosts.select(
        "host", smoothed_rate.alias("host_rate"), is_blocked.alias("host_blocked")
    )

    return join_lookup(metrics, host_status, ["host"], n_hosts).select(
        "doc_id",
        *METRIC_COLUMNS,
        rules.fails_base().alias("base_failed"),
        (~F.col("failed") & ~F.col("host_blocked")).alias("kept"),
        "failed",
        F.col("host.name").alias("host"),
        "host_rate",
        "host_blocked",
        "text_hash",
    )
