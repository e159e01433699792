"""Test token alignments and link counts against a brute-force comparison of byte ranges."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from recordfold.llm import queries, token_links
from recordfold.llm.alignment import align, align_texts
from recordfold.llm.galloping import galloping_search
from recordfold.llm.vocabularies import ByteLevelBpe, SentencePieceVocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_rows,
)

TRICKY_TEXTS = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "the model's own mark ▁ comes back as a space",
    "  two  spaces   and　 others \n \n it's 12345 ",
    # The two tokenizations share no interior token boundary, so this forms a single group.
    "er" * 8000,
    "=" * 5001 + "ab" * 3000,
]


@cache
def vocabularies():
    return (
        ByteLevelBpe(queries.get_tokenizer_path(queries.BYTE_LEVEL_FILE)),
        SentencePieceVocabulary(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)),
    )


@cache
def libraries():
    bpe_tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.BYTE_LEVEL_FILE)
    )
    bpe_tokenizer.encode_special_tokens = True
    codepoints = sorted(map(ord, ByteLevel.alphabet()))
    remapped_bytes = iter(byte for byte in range(256) if byte not in codepoints)
    codepoint_to_byte = {
        cp: cp if cp < 256 else next(remapped_bytes) for cp in codepoints
    }
    sp_tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    return bpe_tokenizer, codepoint_to_byte, sp_tokenizer


def tokenize_both(text):
    """Return each token's id and byte range for tokenizers A (BPE) and B (SentencePiece)."""
    if not text:
        return [], []
    bpe_tokenizer, codepoint_to_byte, sp_tokenizer = libraries()
    a_encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text)
    a_bytes = [
        token.translate(codepoint_to_byte).encode("latin-1")
        for token in a_encoding.tokens
    ]
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(sp_tokenizer.id_to_piece, b_ids)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    return [
        list(zip(ids, pairwise(accumulate(map(len, token_bytes), initial=0))))
        for ids, token_bytes in ((a_encoding.ids, a_bytes), (b_ids, b_bytes))
    ]


def expected_groups(text):
    tokenizations = tokenize_both(text)
    shared_boundaries = set.intersection(
        *({end for _, (_, end) in tokens} for tokens in tokenizations)
    )
    grouped = [[[]], [[]]]
    for tokens, groups in zip(tokenizations, grouped):
        for token, (_, end) in tokens:
            groups[-1].append(token)
            if end in shared_boundaries:
                groups.append([])
    return list(zip(*grouped))[:-1]


def expected_links(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        b_counts = Counter(b_ids).items()
        links.update(
            {(a, b): m * n for a, m in Counter(a_ids).items() for b, n in b_counts}
        )
    return links


def brute_force_alignment(rows):
    groups = {text: expected_groups(text) for text in {text for _, text in rows}}
    links = {text: expected_links(groups[text]) for text in groups}
    counts = Counter(pair for _, text in rows for pair in links[text])
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups[text]),
            "n_b": sum(len(b) for _, b in groups[text]),
            "n_groups": len(groups[text]),
            "groups": ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in groups[text]
            ),
            "n_links": links[text].total(),
            "n_best": sum(
                n
                for pair, n in links[text].items()
                if counts[pair] == max_counts[pair[0]]
            ),
            "count_sum": sum(n * counts[pair] for pair, n in links[text].items()),
        }
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("n_wanted", [0, 1, 32, 33, 1025, 40_000])
def test_galloping_search_matches_searchsorted(n_wanted):
    rng = np.random.default_rng(n_wanted)
    sorted_values = np.cumsum(rng.integers(1, 4, 50_000))
    targets = np.sort(rng.integers(0, sorted_values[-1] + 1, n_wanted))
    assert np.array_equal(
        galloping_search(targets, sorted_values),
        np.searchsorted(sorted_values, targets),
    )


def test_galloping_search_probes_scale_with_gap_size_not_array_length():
    probes = []

    class ProbeCountingArray(np.ndarray):
        def __getitem__(self, indices):
            probes.append(np.size(indices))
            return np.asarray(self)[indices]

    sorted_values = np.arange(1 << 20)
    galloping_search(sorted_values[::4], sorted_values.view(ProbeCountingArray))
    assert sum(probes) < 8 * len(sorted_values[::4])
    with pytest.raises(ValueError, match="beyond the end"):
        galloping_search(sorted_values + 1, sorted_values)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(" \n\t\x85\xa0 ▁'stheé漢😀1.") | st.text(), min_size=1))
def test_groups_and_overlaps_match_byte_range_reference(texts):
    for text, actual in zip(
        texts, align_texts(pa.array(texts), *vocabularies()).to_pylist()
    ):
        (a_tokens, b_tokens), groups = tokenize_both(text), expected_groups(text)
        overlaps = [
            [
                i
                for i, (_, b_span) in enumerate(b_tokens)
                if b_span[0] < end and start < b_span[1]
            ]
            for _, (start, end) in a_tokens
        ]
        assert actual == {
            "a_ids": [token for token, _ in a_tokens],
            "b_ids": [token for token, _ in b_tokens],
            "a_sizes": [len(group[0]) for group in groups],
            "b_sizes": [len(group[1]) for group in groups],
            "overlap_starts": [indices[0] for indices in overlaps],
            "overlap_ends": [indices[-1] + 1 for indices in overlaps],
        }


@settings(max_examples=200, deadline=None)
@given(st.text("  \n▁'stheé1.", max_size=60))
def test_chunked_encoding_matches_full_text_encoding(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("recordfold.llm.vocabularies.SECTION_CHARS", 1)
        assert vocabularies()[1].encode(pa.array([text]))[0].as_py() == libraries()[
            2
        ].encode(text)


def test_aligns_over_a_million_consecutive_spaces():
    text = " " * 1_100_000 + "end"
    (actual,) = align_texts(pa.array([text]), *vocabularies()).to_pylist()
    assert actual["a_ids"] == libraries()[0].encode(f" {text}").ids


def test_text_is_not_split_when_vocabulary_has_multiword_tokens(tmp_path):
    tokenizer_config = json.loads(
        Path(queries.get_tokenizer_path(queries.BYTE_LEVEL_FILE)).read_text()
    )
    last_token = tokenizer_config["added_tokens"][-1]
    multiword_token = last_token | {
        "id": last_token["id"] + 1,
        "content": "New York",
        "special": False,
    }
    tokenizer_config["added_tokens"].append(multiword_token)
    (tmp_path / "wide.json").write_text(json.dumps(tokenizer_config))
    multiword_vocab = ByteLevelBpe(str(tmp_path / "wide.json"))
    (actual,) = align_texts(
        pa.array(["in New York"]), multiword_vocab, vocabularies()[1]
    ).to_pylist()
    assert actual["a_ids"][-1] == multiword_token["id"]


@pytest.mark.parametrize("max_broadcast", [0, 300, token_links.MAX_BROADCAST_PAIRS])
def test_counts_links_for_edge_case_and_duplicate_rows(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(token_links, "MAX_PENDING_PAIRS", 500)
    edge_cases = EDGE_CASE_TEXTS if max_broadcast == 300 else EDGE_CASE_TEXTS[:-1]
    rows = list(enumerate([*edge_cases, *TRICKY_TEXTS, *map(prose, range(40))]))
    rows += [rows[-1], rows[-1], (None, prose(0))]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    links_df = with_clashing_columns(
        token_links.list_links(align(docs_df, *vocabularies()))
    )
    rated_df = token_links.rate_links(links_df, max_broadcast)
    expected = brute_force_alignment(rows)
    assert_same_rows(collect_rows(rated_df.select(*expected[0])), expected)
    assert rated_df.select("row", "`a.b`").distinct().collect() == [("extra", "extra")]
    assert max(row["n_links"] for row in expected) > 10**7


def test_tied_pairs_are_all_marked_best(spark):
    aligned_df = spark.sql(
        """SELECT 0 AS doc_id, named_struct('a_ids', array(1), 'b_ids', b_ids,
        'a_sizes', array(1), 'b_sizes', array(size(b_ids))) AS alignment
        FROM VALUES (array(7, 8)), (array(7, 8, 9, 9, 9)) AS groups (b_ids)"""
    )
    counts_df = token_links.count_pairs(token_links.list_links(aligned_df))
    assert sorted(counts_df.collect()) == [
        (1, 7, 2, True),
        (1, 8, 2, True),
        (1, 9, 1, False),
    ]


def test_align_and_list_links_use_one_python_eval_and_no_shuffle(spark):
    plan = get_physical_plan(
        token_links.list_links(align(make_documents(spark, ["a"]), *vocabularies()))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = brute_force_alignment(rows)
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(collect_rows(queries.token_alignment(spark, sample_dir)), expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, texts):
    links_df = token_links.list_links(
        align(make_documents(spark, texts), *vocabularies())
    )
    assert_same_rows(
        collect_rows(token_links.rate_links(links_df)),
        brute_force_alignment([*enumerate(texts)]),
    )


def test_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        queries.load_piece_model()
