"""Each source contributes its target word count to both the mix plan and the mixed documents."""

import itertools
import re
from collections import Counter, defaultdict

import pytest

from recordfold.llm import queries
from recordfold.llm.mixing import MixConfig, assign_cyclic_weights, mix, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.tables import get_physical_plan, read_rows, collect_rows

ROWS = [
    *((text, "odd") for text in EDGE_CASE_TEXTS),
    *((prose(n, 1 + n % 50), "Hot") for n in range(3000)),
    *((prose(n, 900), source) for n in range(90) for source in (None, "é", "😀", "￿")),
    ("tiny source", ""),
    (None, "wordless"),
]


def expected_target_sizes(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, itertools.cycle((1, 2, 3)))), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(plan, docs):
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words(doc["text"]))
        sampled_sizes[doc["source"]] += plan[doc["doc_id"]]["taken"]
    target_sizes = expected_target_sizes(sizes)
    assert len(plan) == len(docs)
    assert dict(sampled_sizes) == pytest.approx(target_sizes, abs=0.501)
    for doc in docs:
        row, source = plan[doc["doc_id"]], doc["source"]
        assert (row["size"], row["source_size"]) == (
            len(words(doc["text"])),
            sizes[source],
        )
        assert row["target"] == pytest.approx(target_sizes[source])
        assert 0 <= row["taken"] <= 3 * row["size"]


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    docs = with_clashing_columns(make_documents(spark, *zip(*ROWS)))
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = collect_by_id(plan_mix(docs, weights))
    originals = collect_by_id(docs)
    assert_meets_targets(plan, originals.values())

    mixed_df = mix(docs.repartition(3), weights)
    sampled_sizes = Counter()
    truncated_by_source = defaultdict(list)
    for row in collect_rows(mixed_df):
        original = originals[row["doc_id"]]
        sampled_sizes[row["doc_id"]] += len(words(row["text"]))
        assert row == original | {"text": original["text"][: row["n_chars"]]} | {
            "n_chars": len(row["text"])
        }
        if row != original:
            truncated_by_source[row["source"]].append(row)
    assert sampled_sizes == Counter({n: row["taken"] for n, row in plan.items()})
    assert set(map(len, truncated_by_source.values())) == {1}
    assert mixed_df.columns == docs.columns
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed_df))


def test_duplicate_rows_are_truncated_equally_and_unweighted_sources_are_excluded(
    spark,
):
    rows = [
        *[(1, prose(0, 10), "a")] * 4,
        *((None, prose(n, 10), "b") for n in range(4)),
    ]
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([*rows, (2, prose(0, 20), "c")], schema)
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0)], "source string, weight double"
    )
    plan = plan_mix(docs, weights, MixConfig(total_share=0.5))
    assert dict(plan.groupBy("source").sum("taken").collect()) == {
        "a": 24,
        "b": 25,
        "c": 0,
    }


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    plan = collect_by_id(queries.source_mix(spark, sample_dir))
    assert_meets_targets(plan, read_rows(sample_dir, "documents"))


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, (1, 2))).count() == 0
