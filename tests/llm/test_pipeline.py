"""Each corpus pipeline stage outputs the expected documents, including for edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from recordfold.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.tables import collect_rows

CLEAN_DOCS = {n: prose(n, 150, vocabulary=300) for n in range(200)}
# Synthetic low-quality documents: all-caps text and a repeated phrase.
UPPERCASE_DOCS = {n: prose(n, 150, vocabulary=300).upper() for n in range(200, 240)}
REPETITIVE_DOCS = {300: " ".join([prose("stuck", 50, vocabulary=300)] * 3)}
DUPLICATE_DOCS = {400: CLEAN_DOCS[0], 401: replace_words(CLEAN_DOCS[1], 0, 1)}
EMPTY_DOCS = {500: None, 501: " "}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *(
            CLEAN_DOCS | UPPERCASE_DOCS | REPETITIVE_DOCS | DUPLICATE_DOCS | EMPTY_DOCS
        ).items()
    ]
    texts += [
        texts[2],
        (None, prose("no id", 20_000, vocabulary=300)),
        (None, UPPERCASE_DOCS[200]),
    ]
    docs = [(n, text, None, [None, "a", "b"][(n or 0) % 3], None) for n, text in texts]
    labels = [
        (n, int(n in CLEAN_DOCS), None) for n in [*CLEAN_DOCS, *UPPERCASE_DOCS] if n % 4
    ]
    for name, rows in {"documents": docs, "labels": labels}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_stages_drop_expected_rows_with_and_without_broadcast_joins(
    spark, corpus_dir, tmp_path, monkeypatch, configure
):
    docs = with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == dtypes
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(collect_rows(docs))

    id_counts = (Counter(row["doc_id"] for row in rows) for rows in results)
    classifier_filtered, rule_filtered, deduplicated, mixed, encoded = id_counts
    assert classifier_filtered == Counter(
        [*CLEAN_DOCS, None, 2, *DUPLICATE_DOCS, *REPETITIVE_DOCS]
    )
    assert rule_filtered == Counter([*CLEAN_DOCS, None, 2, *DUPLICATE_DOCS])
    assert deduplicated == Counter([*CLEAN_DOCS, None])
    assert mixed.keys() < deduplicated.keys() and max(mixed.values()) > 1
    n_words_before, n_words_after = (
        sum(len(words(row["text"])) for row in rows) for rows in results[2:4]
    )
    assert n_words_after == pytest.approx(n_words_before, abs=1)
    assert encoded == mixed and all(row["round_trip"] for row in results[-1])

    monkeypatch.setattr("recordfold.operators.joins.MAX_BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        Counter(row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect())
        == mixed
    )


def test_each_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents(spark, []), corpus_dir).count() == 0


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_duplicate_rows_in_isolation(
    spark, corpus_dir, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        prose("long", 50_000, vocabulary=300),
        CLEAN_DOCS[0],
    ]
    rows = [(1000 + n, text, None, None, None) for n, text in enumerate(texts)]
    rows += [rows[-1], rows[-1], (None, CLEAN_DOCS[1], None, None, None)]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMAS["documents"]))
    all_ids = Counter(row[0] for row in rows)
    non_empty_ids = Counter(row[0] for row in rows if words(row[1]))
    # This text differs from the previous one only in case and whitespace.
    duplicate_id = 1000 + texts.index("one two three")
    expected = {
        "quality_classifier": non_empty_ids,
        "quality_rules": Counter(row[0] for row in rows[-5:]),
        "near_dedup": Counter(set(all_ids) - {duplicate_id}),
        "mixing": non_empty_ids,
        "sentencepiece": all_ids,
    }
    assert (
        Counter(row.doc_id for row in stage(spark, docs, corpus_dir).collect())
        == expected[name]
    )


def test_missing_tokenizer_fails_before_first_stage(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "no folder is read")
